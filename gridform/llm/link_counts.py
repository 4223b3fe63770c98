"""Exact per-document counts of Jaccard join matches (links), computed without materializing pairs.

The counts distinguish a heavily copied document from the endpoint of a similarity chain, and can be used to
downweight documents instead of dropping them. Documents with identical shingle sets are deduplicated to one
representative with a copy count. The distinct sets are compared within the join's cells; a pair that shares
several cells is compared only in the first. Large cells are split into blocks and processed one block pair
at a time, so a task never holds more than two blocks.

Unlike clustering, counting must evaluate every link, so its cost is quadratic in the number of distinct
near-duplicates of a text.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridform.llm.arrays import counts_to_offsets, concat_ranges
from gridform.llm.corpus import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    iter_text_chunks,
    select_texts,
)
from gridform.llm.jaccard_join import JaccardJoin
from gridform.llm.part_enum import build_shingle_sets
from gridform.operators.skew import attach, broadcast_if_small
from gridform.runtime import checkpoint

COUNTS_PER_BATCH = 10_000


class _BlockPairMember(NamedTuple):
    """A distinct shingle set in a block pair. `meeting` is the pair's key: [cell, lower block, higher block]."""

    meeting: list[int]
    block: int
    earlier_cells: list[int]
    doc_id: int
    n_copies: int
    shingles: np.ndarray


_MEMBER_COLUMNS = _BlockPairMember._fields[:-1]


def count_links(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return each `doc_id` with `n_links`, the number of other documents that meet the similarity threshold.

    Exact duplicates are included. A null text, or one without words, has no links. Rows with a null id are
    dropped. Rows sharing an id produce one row and do not count as duplicates. Other columns are ignored.
    """
    texts = select_texts(docs)
    digests = checkpoint(
        map_texts(
            texts, partial(_compute_digests, join), "doc_id bigint, digest binary"
        )
    )
    by_digest = digests.dropna().groupBy("digest")
    distinct_sets = checkpoint(
        by_digest.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"))
    )
    _, members = join.sizes_and_cells(
        texts.join(
            broadcast_if_small(distinct_sets.select("doc_id")), "doc_id", "left_semi"
        )
    )

    assignments = checkpoint(
        _assign_blocks(members, join).join(distinct_sets.drop("digest"), "doc_id")
    )
    member_texts = texts.join(
        broadcast_if_small(assignments, 8 * F.size("earlier_cells")), "doc_id"
    )
    member_texts = member_texts.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    member_texts = member_texts.withColumn(
        "meeting",
        F.array("cell", F.least("block", "other"), F.greatest("block", "other")),
    )
    block_pairs = (
        member_texts.select(*_MEMBER_COLUMNS, "text")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
    )
    partial_counts = map_batches(
        block_pairs, partial(_count_block_pair_links, join), "doc_id bigint, n bigint"
    )

    near_duplicate_counts = partial_counts.groupBy("doc_id").agg(
        F.sum("n").alias("n_near")
    )
    n_links = (F.col("n_copies") - 1 + F.coalesce("n_near", F.lit(0))).alias("n_links")
    links_per_set = distinct_sets.join(near_duplicate_counts, "doc_id", "left").select(
        "digest", n_links
    )
    return (
        attach(digests, links_per_set, ["digest"])
        .select("doc_id", "n_links")
        .fillna(0, "n_links")
    )


def _get_shingle_sets(chunk: pa.RecordBatch, join: JaccardJoin) -> list[np.ndarray]:
    shingles, offsets = build_shingle_sets(chunk["text"], join.shingle_words)
    return np.split(shingles, offsets[1:-1])


def _compute_digests(join: JaccardJoin, chunk: pa.RecordBatch) -> Columns:
    digests = [
        xxhash.xxh128_digest(shingles.tobytes()) if len(shingles) else None
        for shingles in _get_shingle_sets(chunk, join)
    ]
    return {"doc_id": chunk["doc_id"], "digest": digests}


def _assign_blocks(members: DataFrame, join: JaccardJoin) -> DataFrame:
    """Drop single-member cells, and add each member's `block`, its cell's `n_blocks` and its `earlier_cells`."""
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_blocks = F.ceil(F.sum("volume") / join.block_shingles).alias("n_blocks")
    cells = (
        members.groupBy("cell")
        .agg(n_blocks, F.count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    return attach(members, cells, ["cell"], "inner").withColumns(
        {
            "block": F.pmod(F.xxhash64("doc_id"), "n_blocks"),
            "earlier_cells": F.collect_list("cell").over(preceding_window),
        }
    )


def _count_block_pair_links(join: JaccardJoin, batches: Batches) -> Iterator[Columns]:
    def iter_members() -> Iterator[_BlockPairMember]:
        for chunk in iter_text_chunks(batches):
            yield from map(
                _BlockPairMember,
                *(chunk[name].to_pylist() for name in _MEMBER_COLUMNS),
                _get_shingle_sets(chunk, join),
            )

    counts: Counter[int] = Counter()
    for (_, low_block, high_block), group in groupby(
        iter_members(), attrgetter("meeting")
    ):
        members = list(group)
        for member, n_links in zip(
            members,
            _count_member_links(members, low_block == high_block, join.percent),
            strict=True,
        ):
            counts[member.doc_id] += n_links
        if len(counts) >= COUNTS_PER_BATCH:
            yield {"doc_id": list(counts), "n": list(counts.values())}
            counts.clear()
    yield {"doc_id": list(counts), "n": list(counts.values())}


def _count_member_links(
    members: Sequence[_BlockPairMember], within_block: bool, percent: int
) -> list[int]:
    """Count each member's linked documents: in its own block if `within_block`, otherwise in the other block."""
    shingle_index = _OverlapIndex([member.shingles for member in members])
    earlier_cell_index = _OverlapIndex(
        [np.array(member.earlier_cells, np.int64) for member in members]
    )
    blocks, n_copies = np.array(
        [(member.block, member.n_copies) for member in members]
    ).T
    n_links = np.zeros(len(members), np.int64)
    for i in range(len(members) - 1):
        candidates = (
            i + 1 + np.flatnonzero((blocks[i + 1 :] == blocks[i]) == within_block)
        )
        candidates = candidates[earlier_cell_index.between(i, candidates) == 0]
        thresholds = percent * (
            shingle_index.sizes[i] + shingle_index.sizes[candidates]
        )
        matches = candidates[
            (100 + percent) * shingle_index.between(i, candidates) >= thresholds
        ]
        n_links[i] += n_copies[matches].sum()
        n_links[matches] += n_copies[i]
    return n_links.tolist()


class _OverlapIndex:
    """An index for computing the intersection sizes of one set with many others in a vectorized pass."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(values) for values in sets])
        distinct, self._codes = np.unique(np.concatenate(sets), return_inverse=True)
        self._bounds = counts_to_offsets(self.sizes)
        self._marked = np.zeros(len(distinct), bool)

    def between(self, query: int, candidates: np.ndarray) -> np.ndarray:
        query_codes = self._codes[self._bounds[query] : self._bounds[query + 1]]
        sizes = self.sizes[candidates]
        self._marked[query_codes] = True
        cumulative_matches = counts_to_offsets(
            self._marked[self._codes[concat_ranges(self._bounds[candidates], sizes)]]
        )
        self._marked[query_codes] = False
        return np.diff(cumulative_matches[counts_to_offsets(sizes)])
