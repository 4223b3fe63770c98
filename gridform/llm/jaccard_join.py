"""Near-duplicate clustering: an exact self-join of documents on the Jaccard similarity of their word shingles.

Similar documents share `PartEnum` signatures. Documents that share a signature go to the same candidate
bucket, or *cell*, keyed by their smallest id, where their full shingle sets are compared. Candidate pairs are
never materialized: a cell emits only the edges needed to connect its components. Three optimizations keep
large clusters cheap while the result stays exact:

- A task emits a frequent signature only once, however many of its documents have it.
- Each document skips its most frequent signatures, which come from boilerplate, up to its `spare` count.
- A cell too large for one task is split into blocks, which is enough to connect a cluster of duplicates. Only
  documents that remain outside the cell's largest component are compared against all of its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.llm.arrays import (
    counts_to_offsets,
    to_byte_buffer,
    from_byte_buffer,
    is_run_start,
    offsets_to_parent_indices,
    concat_ranges,
)
from gridform.llm.components import connected_components, replace_with_roots
from gridform.llm.corpus import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    partition_by_shard,
    iter_text_chunks,
    select_texts,
    exclude_documents,
)
from gridform.llm.part_enum import PartEnum, build_shingle_sets
from gridform.operators.skew import attach, broadcast_if_small
from gridform.runtime import ScratchDir, checkpoint

# Signature generation uses about 50 times as much memory as the input text.
BYTES_PER_BATCH = 1_500_000
SIGNATURES_PER_SHARD = 1_000_000
SIGNATURES_PER_BATCH = 1_000_000

# Fixed per-document cost, in shingles. It also bounds the number of documents in a block.
DOCUMENT_OVERHEAD = 2_500

# The low bits of a stored signature hold its document frequency within the batch.
_COUNT_MASK = 31

_SIGNATURES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, spare bigint, n_signatures bigint, signatures binary,"
    "followed array<struct<signature: bigint, leader: bigint>>"
)


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join that matches documents whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    Text is split into words on ASCII whitespace, with A to Z lowercased. Shingles are compared by 64-bit
    hashes. `block_shingles` is the approximate size of a comparison block; it never affects the result.
    """

    shingle_words: int = 5
    percent: int = 80
    block_shingles: int = 500_000

    def components(self, docs_df: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its component.

        A text with fewer words than a shingle yields one shingle. A null text, or one without words, yields
        none and matches nothing. Rows with a null id are dropped, and duplicate ids produce a single row.
        """
        texts_df = select_texts(docs_df)
        sizes_df, members_df = self.sizes_and_cells(texts_df)
        block_counts_df = members_df.groupBy("cell").agg(
            self._n_blocks(F.sum("volume")).alias("n_blocks")
        )
        large_cells_df = checkpoint(block_counts_df.filter("n_blocks > 1"))
        members_df = attach(
            members_df, broadcast_if_small(large_cells_df), ["cell"]
        ).withColumn("label", F.col("doc_id"))

        block_id = F.xxhash64(
            "cell", _assign_random_block(F.coalesce("n_blocks", F.lit(1)))
        )
        assignments_df = members_df.withColumns(
            {"block": block_id, "probes": F.lit(True)}
        )
        roots_df = connected_components(self._compare(texts_df, assignments_df))
        components_df = replace_with_roots(
            sizes_df.withColumn("component_id", F.col("doc_id")),
            roots_df,
            "component_id",
        )
        if large_cells_df.isEmpty():
            return components_df
        assignments_df = self._seats_across_blocks(
            texts_df,
            replace_with_roots(members_df.filter("n_blocks > 1"), roots_df, "label"),
        )
        if assignments_df is None:
            return components_df
        return replace_with_roots(
            components_df,
            connected_components(self._compare(texts_df, assignments_df)),
            "component_id",
        )

    def drop_near_copies(self, docs_df: DataFrame) -> DataFrame:
        """Remove near-duplicates, keeping the document with the smallest id in each component."""
        return exclude_documents(
            docs_df, self.components(docs_df).filter("doc_id != component_id")
        )

    def sizes_and_cells(self, texts_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document's `n_shingles`, and its `cell` memberships with its `volume`.

        Expects the output of `select_texts`. Any two matching documents share at least one cell.
        """
        with ScratchDir(texts_df.sparkSession) as scratch:
            signatures_df = scratch.keep(
                map_texts(
                    texts_df,
                    _SignatureGenerator(self),
                    _SIGNATURES_SCHEMA,
                    BYTES_PER_BATCH,
                )
            )
            return checkpoint(signatures_df.select("doc_id", "n_shingles")), checkpoint(
                _get_cell_members(signatures_df)
            )

    def _n_blocks(self, volume: Column) -> Column:
        return F.ceil(volume / self.block_shingles)

    def _compare(self, texts_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
        """Compare the documents in each block and return edges between the labels of those that match.

        Each assignment maps a `doc_id` and its `label` to a `block`; `probes` marks the probe side.
        """
        by_document_df = assignments_df.groupBy("doc_id").agg(
            F.collect_list(F.struct("block", "label", "probes")).alias("seats")
        )
        candidates_df = broadcast_if_small(
            checkpoint(by_document_df), 40 * F.size("seats")
        )
        assigned_texts_df = texts_df.join(candidates_df, "doc_id").select(
            F.inline("seats"), "text"
        )
        partitioned_df = assigned_texts_df.repartition("block").sortWithinPartitions(
            "block", "label"
        )
        return map_batches(
            partitioned_df, self._link_blocks, "label bigint, linked bigint"
        )

    def _link_blocks(self, batches: Batches) -> Iterator[Columns]:
        def iter_assignments() -> Iterator[tuple]:
            for chunk in iter_text_chunks(batches):
                shingles, offsets = build_shingle_sets(
                    chunk["text"], self.shingle_words
                )
                columns = (
                    chunk[name].to_pylist() for name in ("block", "label", "probes")
                )
                yield from zip(*columns, np.split(shingles, offsets[1:-1]), strict=True)

        edges: set[tuple[int, int]] = set()
        for _, block_rows in groupby(iter_assignments(), itemgetter(0)):
            _, labels, is_probe, shingle_sets = zip(*block_rows, strict=True)
            roots = merge_similar(
                shingle_sets, np.array(labels), np.array(is_probe), self.percent
            )
            edges.update(
                (label, root)
                for label, root in zip(labels, roots.tolist(), strict=True)
                if label != root
            )
            if len(edges) >= 10_000:
                yield _link_columns(edges)
                edges = set()
        yield _link_columns(edges)

    def _seats_across_blocks(
        self, texts_df: DataFrame, members_df: DataFrame
    ) -> DataFrame | None:
        """Return block assignments that pair each outlier in a large cell with all of the cell's members.

        An outlier is a member outside the cell's largest component. Returns None if there are no outliers.
        """
        members_df = checkpoint(members_df.select("cell", "doc_id", "label", "volume"))
        members_df = checkpoint(
            members_df.join(
                self._too_original(texts_df, members_df), "doc_id", "left_anti"
            )
        )
        component_volumes_df = members_df.groupBy("cell", "label").agg(
            F.sum("volume").alias("volume")
        )
        cells_df = component_volumes_df.groupBy("cell").agg(
            F.max(F.struct("volume", "label"))["label"].alias("main"),
            self._n_blocks(F.sum("volume") - F.max("volume")).alias("n_rows"),
            self._n_blocks(F.sum("volume")).alias("n_columns"),
        )
        unresolved_cells_df = checkpoint(cells_df.filter("n_rows > 0"))
        if unresolved_cells_df.isEmpty():
            return None
        grid_df = attach(
            members_df, broadcast_if_small(unresolved_cells_df), ["cell"], "inner"
        )

        def explode_range(count_col: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

        outliers_df = grid_df.filter("label != main").withColumn(
            "column", explode_range("n_columns")
        )
        outliers_df = outliers_df.withColumns(
            {"row": _assign_random_block(F.col("n_rows")), "probes": F.lit(True)}
        )
        all_members_df = grid_df.withColumn("row", explode_range("n_rows"))
        all_members_df = all_members_df.withColumns(
            {"column": _assign_random_block(F.col("n_columns")), "probes": F.lit(False)}
        )
        return outliers_df.unionByName(all_members_df).withColumn(
            "block", F.xxhash64("cell", "row", "column")
        )

    def _too_original(self, texts_df: DataFrame, members_df: DataFrame) -> DataFrame:
        """Return the ids of members with too many unshared shingles to match any other member."""
        sizes_df = checkpoint(
            members_df.select(
                "doc_id", (F.col("volume") - DOCUMENT_OVERHEAD).alias("size")
            ).distinct()
        )
        member_texts_df = texts_df.join(
            broadcast_if_small(sizes_df), "doc_id", "left_semi"
        )
        shingles_df = map_texts(
            member_texts_df,
            partial(led_shingles, self.shingle_words),
            "doc_id bigint, signatures binary",
        )
        unshared_df = map_batches(
            _shard_signatures(shingles_df, sizes_df, "size"),
            _count_unshared_shingles,
            "doc_id bigint, n_sole bigint",
        )
        counts_df = (
            unshared_df.groupBy("doc_id")
            .agg(F.sum("n_sole").alias("n_sole"))
            .join(sizes_df, "doc_id")
        )
        return counts_df.filter(
            100 * (F.col("size") - F.col("n_sole")) < self.percent * F.col("size")
        ).select("doc_id")


class _SignatureGenerator:
    """Generates signatures for the batches of one task.

    Each signature is stored with one document, its leader. Other documents that have it, its followers, store
    a reference to the leader. A recurring signature keeps its leader as long as it appears in every batch.
    """

    def __init__(self, join: JaccardJoin) -> None:
        self._scheme = PartEnum(join.percent)
        self._shingle_words = join.shingle_words
        self._recurring, self._their_leaders = np.zeros((2, 0), np.int64)

    def __call__(self, chunk: pa.RecordBatch) -> Columns:
        doc_ids = chunk["doc_id"].to_numpy()
        n_cached = len(self._recurring)
        shingles, offsets = build_shingle_sets(chunk["text"], self._shingle_words)
        signatures, doc_indices = self._scheme.signatures(shingles, offsets)
        doc_order = np.argsort(doc_indices, kind="stable")
        signatures, doc_indices = (
            signatures[doc_order].view(np.int64) & ~_COUNT_MASK,
            doc_indices[doc_order],
        )

        codes = _factorize(np.append(self._recurring & ~_COUNT_MASK, signatures))[
            n_cached:
        ]
        is_leader = is_run_start(np.maximum.accumulate(codes)) & (codes >= n_cached)
        counts = np.bincount(codes, minlength=n_cached)
        new_signatures = signatures[is_leader] | np.minimum(
            counts[n_cached:], _COUNT_MASK
        )
        stored = np.append(self._recurring, new_signatures)
        leaders = np.append(self._their_leaders, doc_ids[doc_indices[is_leader]])
        is_recurring = (counts > 0) & (stored & _COUNT_MASK > 1)
        self._recurring, self._their_leaders = (
            stored[is_recurring],
            leaders[is_recurring],
        )

        n_new, n_references = (
            np.bincount(doc_indices[mask], minlength=len(chunk))
            for mask in (is_leader, ~is_leader)
        )
        references = pa.StructArray.from_arrays(
            [stored[codes[~is_leader]], leaders[codes[~is_leader]]],
            ["signature", "leader"],
        )
        return {
            "doc_id": doc_ids,
            "n_shingles": np.diff(offsets),
            "spare": self._scheme.spare(np.diff(offsets)),
            "n_signatures": n_new,
            "signatures": from_byte_buffer(new_signatures, counts_to_offsets(n_new)),
            "followed": pa.ListArray.from_arrays(
                counts_to_offsets(n_references), references
            ),
        }


def led_shingles(shingle_words: int, chunk: pa.RecordBatch) -> Columns:
    """Deduplicate a batch's shingles and store each, in signature format, with the first document that has it.

    The count overwrites a few hash bits, so an unshared shingle may appear shared, but never the reverse.
    """
    shingles, offsets = build_shingle_sets(chunk["text"], shingle_words)
    shingles = shingles.view(np.int64) & ~_COUNT_MASK
    codes = _factorize(shingles)
    first_indices = np.flatnonzero(is_run_start(np.maximum.accumulate(codes)))
    distinct_shingles = shingles[first_indices] | np.minimum(
        np.bincount(codes), _COUNT_MASK
    )
    return {
        "doc_id": chunk["doc_id"],
        "signatures": from_byte_buffer(
            distinct_shingles, np.searchsorted(first_indices, offsets)
        ),
    }


def merge_similar(
    shingle_sets: tuple[np.ndarray, ...],
    labels: np.ndarray,
    is_probe: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Merge each probe set with all sets similar to it, and return the smallest label in each set's component.

    Sets that already share a label are not compared, so a cluster of duplicates takes a single pass.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    set_indices = offsets_to_parent_indices(counts_to_offsets(sizes))
    codes = _factorize(np.concatenate(shingle_sets))
    in_probe = np.zeros(len(codes), bool)
    is_shared = np.bincount(codes)[codes] > 1
    codes = codes[is_shared]
    n_shared = np.bincount(set_indices[is_shared], minlength=len(shingle_sets))
    offsets = counts_to_offsets(n_shared)
    is_pending = 100 * n_shared >= percent * sizes
    roots = labels.copy()
    for probe in np.flatnonzero(is_pending & is_probe):
        is_pending[probe] = False
        thresholds = percent * (sizes + sizes[probe])
        can_match = (100 + percent) * np.minimum(
            n_shared, n_shared[probe]
        ) >= thresholds
        candidates = np.flatnonzero(is_pending & can_match & (roots != roots[probe]))
        if not len(candidates):
            continue
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        counts = n_shared[candidates]
        in_probe[probe_codes] = True
        overlaps = np.add.reduceat(
            in_probe[codes[concat_ranges(offsets[candidates], counts)]],
            counts_to_offsets(counts)[:-1],
            dtype=np.int64,
        )
        in_probe[probe_codes] = False
        matched_roots = np.append(
            roots[candidates[(100 + percent) * overlaps >= thresholds[candidates]]],
            roots[probe],
        )
        if len(matched_roots) > 1:
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    return roots


def _factorize(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as integer codes, numbered in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _link_columns(edges: set[tuple[int, int]]) -> Columns:
    return {
        "label": [label for label, _ in edges],
        "linked": [linked for _, linked in edges],
    }


def _assign_random_block(n_blocks: Column) -> Column:
    """Assign members to blocks by hash, salted with the cell so that blocks of different cells overlap."""
    return F.pmod(F.xxhash64("cell", "doc_id"), n_blocks)


def _get_cell_members(signatures_df: DataFrame) -> DataFrame:
    """Return each document's `doc_id` and `volume` for every `cell` in which it must be compared."""
    shards_df = _shard_signatures(signatures_df, signatures_df, "n_signatures")
    shared_df = map_batches(
        shards_df,
        _find_shared_signatures,
        "signature bigint, leader bigint, cell bigint, popularity bigint",
    )

    follower_groups = signatures_df.select("doc_id", F.inline("followed")).groupBy(
        "signature", "leader"
    )
    with_followers_df = shared_df.join(
        follower_groups.agg(F.collect_list("doc_id").alias("followers")),
        ["signature", "leader"],
        "left",
    )
    doc_id = F.explode(
        F.array_append(F.coalesce("followers", F.array()), F.col("leader"))
    ).alias("doc_id")
    signature_counts_df = (
        with_followers_df.select(doc_id, "cell", "popularity")
        .groupBy("doc_id", "cell", "popularity")
        .count()
    )
    # Matching documents share more signatures than either may skip, so both keep their rarest shared signature.
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("popularity"), "cell"
    )
    ranked_df = signature_counts_df.join(signatures_df, "doc_id").withColumn(
        "rank", F.sum("count").over(frequency_window)
    )
    volume = (F.col("n_shingles") + DOCUMENT_OVERHEAD).alias("volume")
    return ranked_df.filter("rank > spare").select("cell", "doc_id", volume).distinct()


def _shard_signatures(
    signatures_df: DataFrame, sizes_df: DataFrame, size_col: str
) -> DataFrame:
    """Pack the documents' `signatures` and partition them so that equal signatures go to the same task.

    The sum of `size_col` is an upper bound on the number of signatures.
    """
    n_signatures = sizes_df.agg(F.sum(size_col)).first()[0] or 0
    n_shards = max(
        signatures_df.sparkSession.sparkContext.defaultParallelism,
        ceil(n_signatures / SIGNATURES_PER_SHARD),
    )
    packed_schema = "shard int, signatures binary, leaders binary, n_each binary"
    packed_df = map_batches(
        signatures_df.select("doc_id", "signatures"),
        partial(_pack_signatures, n_shards),
        packed_schema,
    )
    return partition_by_shard(packed_df, n_shards, F.col("shard"))


def _pack_signatures(n_shards: int, batches: Batches) -> Iterator[Columns]:
    """Pack signatures by shard and run-length encode their leaders.

    One row per signature would be several times more expensive.
    """
    for batch in batches:
        data, offsets = to_byte_buffer(batch["signatures"])
        all_signatures = data.view(np.int64)
        doc_ids = batch["doc_id"].to_numpy()
        for start in range(0, len(all_signatures), SIGNATURES_PER_BATCH):
            signatures = all_signatures[start : start + SIGNATURES_PER_BATCH]
            doc_indices = offsets_to_parent_indices(
                np.clip(offsets // 8 - start, 0, len(signatures))
            )
            shard = ((signatures >> 16) % n_shards).astype(np.min_scalar_type(n_shards))
            order = np.argsort(shard, kind="stable")
            shard = shard[order]
            doc_indices = doc_indices[order]
            shard_offsets = np.append(np.flatnonzero(is_run_start(shard)), len(order))
            run_offsets = np.append(
                np.flatnonzero(is_run_start(shard) | is_run_start(doc_indices)),
                len(order),
            )
            yield {
                "shard": shard[shard_offsets[:-1]].astype(np.int32),
                "signatures": from_byte_buffer(signatures[order], shard_offsets),
                "leaders": from_byte_buffer(
                    doc_ids[doc_indices[run_offsets[:-1]]],
                    np.searchsorted(run_offsets, shard_offsets),
                ),
                "n_each": from_byte_buffer(
                    np.diff(run_offsets).astype(np.int32),
                    np.searchsorted(run_offsets, shard_offsets),
                ),
            }


def _unpack_signatures(
    packed_batches: list[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's signatures, their leaders, their codes and the document frequency of each code."""

    def unpack_column(name: str, dtype: type) -> np.ndarray:
        return np.concatenate(
            [to_byte_buffer(batch[name])[0] for batch in packed_batches]
        ).view(dtype)

    signatures = unpack_column("signatures", np.int64)
    leaders = np.repeat(
        unpack_column("leaders", np.int64), unpack_column("n_each", np.int32)
    )
    codes = _factorize(signatures & ~_COUNT_MASK)
    return (
        signatures,
        leaders,
        codes,
        np.bincount(codes, signatures & _COUNT_MASK).astype(np.int64),
    )


def _count_unshared_shingles(batches: Batches) -> Iterator[Columns]:
    """Count the shingles unique to each document in one shard of `led_shingles` output."""
    if packed_batches := list(batches):
        _, leaders, codes, doc_freq = _unpack_signatures(packed_batches)
        doc_ids, counts = np.unique(leaders[doc_freq[codes] == 1], return_counts=True)
        yield {"doc_id": doc_ids, "n_sole": counts}


def _find_shared_signatures(batches: Batches) -> Iterator[Columns]:
    """Yield a shard's signatures that occur in multiple documents, with their cell and document frequency."""
    packed_batches = list(batches)
    if not packed_batches:
        return
    signatures, leaders, codes, doc_freq = _unpack_signatures(packed_batches)
    shared_indices = np.flatnonzero(doc_freq[codes] > 1)
    signatures = signatures[shared_indices]
    leaders = leaders[shared_indices]
    codes = codes[shared_indices]
    cells = np.full(len(doc_freq), np.iinfo(np.int64).max)
    np.minimum.at(cells, codes, leaders)
    yield {
        "signature": signatures,
        "leader": leaders,
        "cell": cells[codes],
        "popularity": doc_freq[codes],
    }
