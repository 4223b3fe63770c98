"""Tests for streaming deduplication across micro-batches, restarts, replays and hash collisions."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gridform.llm import exact_dedup, jobs
from gridform.llm.exact_dedup import (
    read_duplicate_groups,
    find_exact_duplicates,
    start_deduplication,
)
from tests.helpers import assert_tables_equal, run_sql, collect_tuples
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS

INPUT_BATCHES = [
    {5: "Aa", 3: "bb", 4: "É"},
    {9: "aA", 1: "BB", 2: "cc", 6: "é"},
    {0: "aa", 7: "CC", 9: "aA", 8: None},
]


def write_batch(input_dir, index):
    input_dir.mkdir(exist_ok=True)
    rows = INPUT_BATCHES[index]
    pq.write_table(
        pa.table({"doc_id": list(rows), "text": list(rows.values())}),
        input_dir / f"part {index}+%.parquet",
    )


def assert_duplicate_groups(actual, texts):
    expected = [
        (doc_id, keep_id, size, doc_id == keep_id)
        for doc_id, (keep_id, size) in brute_force.find_duplicate_groups(texts).items()
    ]
    assert collect_tuples(actual, "doc_id", "keep_id", "group_size", "kept") == sorted(
        expected
    )


def test_job_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_tables_equal(
        jobs.exact_copies(spark, data_dir).toArrow(), run_sql(data_dir, "exact_copies")
    )


def test_hash_collisions_are_not_merged_across_crash_and_restart(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "arrivals"
    output_dir = tmp_path / "dedup"

    def run_deduplication():
        def length_digest(text):
            return F.octet_length(text).cast("string").cast("binary")

        start_deduplication(
            spark, input_dir, output_dir, digest=length_digest
        ).awaitTermination()

    def crash_after_recording(*args, record_batch=exact_dedup._record_batch):
        record_batch(*args)
        raise InterruptedError("crashed")

    write_batch(input_dir, 0)
    run_deduplication()
    write_batch(input_dir, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(exact_dedup, "_record_batch", crash_after_recording)
        run_deduplication()
    write_batch(input_dir, 2)
    monkeypatch.setattr(exact_dedup, "MAX_FILES_BY_NAME", 1)
    run_deduplication()
    assert_duplicate_groups(
        read_duplicate_groups(spark, output_dir),
        INPUT_BATCHES[0] | INPUT_BATCHES[1] | INPUT_BATCHES[2],
    )
    assert list(output_dir.glob("state/state/0/*/*.changelog"))


def test_edge_case_documents(odd_docs):
    assert_duplicate_groups(find_exact_duplicates(odd_docs), EDGE_CASE_TEXTS)


def test_empty_input(no_docs):
    assert_duplicate_groups(find_exact_duplicates(no_docs), {})
