"""Document packing into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with room for exactly g more tokens. Each piece is placed to minimize
the sum of N(g) squared, which keeps gaps of every size available for later pieces.
Because all pieces are known in advance, they are processed longest first, and a new sequence is opened only
when a piece fits in no open one. Both choices reduce the number of partially filled sequences.
"""

from collections import defaultdict
from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.llm.arrays import (
    counts_to_offsets,
    from_byte_buffer,
    offsets_to_parent_indices,
    concat_ranges,
)
from gridform.llm.corpus import Columns, map_texts, limit_arrow_batch_size, select_texts
from gridform.llm.tokens import ENCODED_CHUNK_BYTES, Encoder
from gridform.runtime import checkpoint, ship_package

# Pieces are hashed into shards that are packed independently. At this size, sharding adds under 0.1% more sequences.
PIECES_PER_SHARD = 40_000


def split_into_pieces(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize documents and split them into pieces of `capacity` tokens; only the first piece can be shorter.

    Returns `doc_id`, the zero-based `piece` index, its `start` in the document, its `length`, and its `ids` as
    little-endian 32-bit integers. An empty or null text produces one piece containing the end token id. Rows
    with a null id are dropped, and duplicate ids are processed once.
    """

    def tokenize_and_split(chunk: pa.RecordBatch) -> Columns:
        ids, offsets = encoder.encode(chunk["text"])
        n_tokens = np.diff(offsets)
        n_pieces = -(-n_tokens // capacity)
        doc_indices = offsets_to_parent_indices(counts_to_offsets(n_pieces))
        piece_indices = concat_ranges(0, n_pieces)
        end = (
            n_tokens[doc_indices]
            - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
        )
        length = np.minimum(end, capacity)
        spans = {"piece": piece_indices, "start": end - length, "length": length}
        return {
            "doc_id": chunk["doc_id"].take(doc_indices),
            **spans,
            "ids": from_byte_buffer(ids, counts_to_offsets(length)),
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_texts(
        select_texts(docs), tokenize_and_split, schema, ENCODED_CHUNK_BYTES
    )


def assign_to_sequences(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece from `split_into_pieces` a `sequence_id` and an `offset`, packed contiguously from 0.

    Only `doc_id`, `piece` and `length` are read. Other columns pass through, except that `sequence_id` and
    `offset` are overwritten. Ties in length are broken by id, so the result does not depend on row order or
    partitioning.
    """

    def pack_shard(shard: pa.Table) -> pa.Table:
        ordered = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequences, offsets = pack_sum_of_squares(
            ordered["length"].to_pylist(), capacity
        )
        assignments = {
            "sequence_id": (ordered["shard"].to_numpy() << 32) + sequences,
            "offset": offsets,
        }
        return pa.table(
            {"doc_id": ordered["doc_id"], "piece": ordered["piece"], **assignments}
        )

    ship_package(pieces.sparkSession)
    with limit_arrow_batch_size(pieces.sparkSession):
        pieces = checkpoint(pieces.drop("sequence_id", "offset"))
    n_shards = max(1, ceil(pieces.count() / pieces_per_shard))
    shard_id = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards)).alias("shard")
    shards = pieces.select("doc_id", "piece", "length", shard_id).groupBy("shard")
    schema = "doc_id bigint, piece int, sequence_id bigint, offset bigint"
    return pieces.join(shards.applyInArrow(pack_shard, schema), ["doc_id", "piece"])


def pack_documents(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Pack documents into sequences, returning `sequence_id`, `n_tokens`, `ids` and `pieces` (for attention masks)."""
    assigned_pieces = assign_to_sequences(
        split_into_pieces(docs, encoder, capacity), capacity
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    pieces = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id", "n_tokens", ids.alias("ids"), pieces.alias("pieces")
    )


def pack_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack pieces in the given order and return their sequence indices and offsets. Ties go to the smallest gap."""
    n_open = np.zeros(capacity, np.int64)
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    sequences, offsets, n_sequences = [], [], 0
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens cannot go into a sequence of {capacity}"
            )
        residual_gaps = np.flatnonzero(n_open[length:])
        if len(residual_gaps):
            # N(old gap) decreases by one and N(residual gap) increases by one, unless the sequence fills and closes.
            cost_deltas = (
                1
                - 2 * n_open[residual_gaps + length]
                + (2 * n_open[residual_gaps] + 1) * (residual_gaps > 0)
            )
            gap = int(residual_gaps[cost_deltas.argmin()]) + length
            sequence = sequences_by_gap[gap].pop()
            n_open[gap] -= 1
        else:
            gap = capacity
            sequence = n_sequences
            n_sequences = n_sequences + 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence)
            n_open[gap - length] += 1
        sequences.append(sequence)
        offsets.append(capacity - gap)
    return sequences, offsets
