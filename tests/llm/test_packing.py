"""Tests for sum-of-squares bin packing: placement against exhaustive search, and token id round trips."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridform.llm import jobs
from gridform.llm.corpus import CHUNK_BYTES, map_batches
from gridform.llm.packing import (
    pack_documents,
    assign_to_sequences,
    pack_sum_of_squares,
)
from tests.helpers import collect_tuples
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    gaps = []

    def placement_cost(candidate, length):
        counts = Counter(
            gap - length * (index == candidate) for index, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in counts.items() if gap)

    for length, sequence, offset in zip(
        lengths, *pack_sum_of_squares(lengths, 12), strict=True
    ):
        choices = [
            (placement_cost(candidate, length), gap)
            for candidate, gap in enumerate(gaps)
            if gap >= length
        ]
        if choices:
            assert (placement_cost(sequence, length), gaps[sequence]) == min(choices)
        else:
            assert sequence == len(gaps)
            gaps.append(12)
        assert offset == 12 - gaps[sequence]
        gaps[sequence] -= length


def test_prefers_frequent_gap_size_over_best_fit():
    assert pack_sum_of_squares([8, 6, 6, 6, 2], 10) == (
        [0, 1, 2, 3, 3],
        [0, 0, 0, 0, 6],
    )


def test_rejects_piece_exceeding_sequence_length():
    with pytest.raises(ValueError, match="11 tokens"):
        pack_sum_of_squares([11], 10)


def test_edge_case_documents_round_trip_through_packing(odd_docs, encoder):
    pieces = defaultdict(dict)
    for sequence in pack_documents(odd_docs, encoder, 500).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.n_tokens <= 500
        for piece in sequence.pieces:
            pieces[piece.doc_id][piece.piece] = ids[
                piece.offset : piece.offset + piece.length
            ]
    assert all(
        len(ids) == 500 for parts in pieces.values() for i, ids in parts.items() if i
    )
    reassembled = {
        doc_id: [token for i in range(len(parts)) for token in parts[i]]
        for doc_id, parts in pieces.items()
    }
    assert reassembled == {
        doc_id: brute_force.token_ids(text, 2)
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }


def test_empty_input(no_docs, encoder):
    assert pack_documents(no_docs, encoder, 8).isEmpty()


def test_sequence_ids_are_unique_across_shards_and_independent_of_partitioning(spark):
    pieces = spark.range(400).selectExpr(
        "id AS doc_id", "0 AS piece", "id * 7 % 16 + 1 AS length", "-1 AS offset"
    )
    first, second = (
        assign_to_sequences(pieces.repartition(count), 16, pieces_per_shard=100)
        for count in (1, 5)
    )
    assert collect_tuples(first) == collect_tuples(second)
    assert (
        first.groupBy("sequence_id").sum("length").where("`sum(length)` > 16").isEmpty()
    )


def test_job_padding_overhead_is_below_one_percent(spark, data_root):
    result = (
        jobs.packed_pieces(spark, data_root / "sf0.01")
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    assert result.sequence_id.nunique() < 1.01 * result.length.sum() / 1024
    assert (
        result.groupby("sequence_id").length.cumsum() - result.length == result.offset
    ).all()
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist()
    token_ids = {
        doc["doc_id"]: np.array(brute_force.token_ids(doc["text"], 2), "<u4")
        for doc in docs
    }
    assert result.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in token_ids.items()
    }
    for piece in result.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )


def test_packing_worker_input_batch_size_is_bounded(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield {
                "doc_id": batch["id"][:1],
                "piece": [0],
                "length": [1],
                "n_bytes": [batch.nbytes],
            }

    docs = spark.range(200, numPartitions=1).selectExpr(
        "id", "repeat('a', 100000) AS text"
    )
    pieces = map_batches(
        docs,
        measure_batch_sizes,
        "doc_id bigint, piece int, length bigint, n_bytes bigint",
    )
    assert (
        max(row.n_bytes for row in assign_to_sequences(pieces, 8).collect())
        < 2 * CHUNK_BYTES
    )
