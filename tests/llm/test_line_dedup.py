"""Tests for removing duplicate line spans, checked against a sequential reference implementation."""

import random

import pyarrow.parquet as pq

from gridform.llm import jobs
from gridform.llm.line_dedup import remove_repeated_lines
from tests.helpers import get_final_plan, collect_tuples
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, make_df


def assert_matches_brute_force(actual, texts):
    expected = brute_force.deduplicate_lines(texts)
    rows = actual.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        removed = [
            index for first, last in row.removed for index in range(first, last + 1)
        ]
        assert (row.text, removed) == expected[row.doc_id]
        assert (row.n_lines, row.n_removed) == (
            (texts[row.doc_id] or "").count("\n") + 1,
            len(removed),
        )


def test_removes_duplicate_passage_as_one_span_and_keeps_shorter_repeats(spark):
    texts = {
        1: "a\nb\nc\nd",
        2: "own\n a\nb\r\n\nc\nd\nend\n",
        3: "a\nb\nother\nc\nd",
        4: "b\nc\nd",
    }
    assert collect_tuples(
        remove_repeated_lines(make_df(spark, texts)), "doc_id", "text", "removed"
    ) == [
        (1, texts[1], []),
        (2, "own\nend\n", [(1, 5)]),
        (3, texts[3], []),
        (4, "", [(0, 2)]),
    ]


def test_matches_brute_force_on_skewed_lines_without_broadcast(
    cluster_like, monkeypatch
):
    monkeypatch.setattr("gridform.operators.skew.MAX_BROADCAST_BYTES", 0)
    rng = random.Random(3)
    lines = [*"abcdefg", "", " a", "x\ny\nz"]
    texts = {
        doc_id: "\n".join(rng.choices(lines, k=rng.randint(0, 25)))
        for doc_id in range(120)
    }
    assert_matches_brute_force(
        remove_repeated_lines(make_df(cluster_like, texts)), texts
    )


def test_edge_case_documents(odd_docs):
    assert_matches_brute_force(remove_repeated_lines(odd_docs), EDGE_CASE_TEXTS)


def test_empty_input(no_docs):
    assert_matches_brute_force(remove_repeated_lines(no_docs), {})


def test_job_matches_brute_force_without_python_udfs(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist()
    result = jobs.repeated_lines(spark, data_root / "sf0.01")
    assert_matches_brute_force(result, {doc["doc_id"]: doc["text"] for doc in docs})
    assert "Python" not in get_final_plan(result)
