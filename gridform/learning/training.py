"""Encode labelled feature rows into blocks for gradient boosting."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gridform.columns import ENTRANT_KEY, NUMERIC_FEATURES
from gridform.functions.values import nan_to_null
from gridform.learning.boosting import Block
from gridform.learning.trees import (
    FIRST_CATEGORY_SLOT,
    MIN_CHILD_HESSIAN,
    MAX_HESSIAN_PER_ROW,
    N_BINS,
    N_NAMES,
    N_NUMBERS,
    NO_SPLIT,
    LocalVocabulary,
    bin_numeric_features,
)
from gridform.operators.encoding import (
    CATEGORY_KEY,
    INDICATOR_PREFIXES,
    VOCABULARY_COLUMNS,
    column_ordinal,
    with_feature_index,
)
from gridform.operators.running import with_running_total
from gridform.operators.skew import attach
from gridform.runtime import checkpoint, ship_package
from gridform.settings import Booster

# Each boosting step scans all blocks. A block must fit in worker memory but be large enough to justify task overhead.
# A task processes several blocks and merges their histograms. These sizes never affect the fitted model.
MIN_ROWS_PER_BLOCK = 20_000
MAX_ROWS_PER_BLOCK = 100_000
MAX_ROWS_PER_TASK = 2_000_000

_BLOCK_KEY = ["set_no", "block_no"]
_PACKED_SCHEMA = (
    "set_no int, block_no int, numbers binary, codes binary, labels binary, key_hashes binary,"
    "names array<struct<column_name: string, category: string, n_rows: bigint>>"
)


@dataclass(frozen=True)
class TrainingSets:
    """One or more training sets with the label `top5`, identified by `set_no`.

    Attributes:
        packed: One row per set and block, holding the block's serialized arrays and the categories they reference.
        names: Every event, driver and team category, however rare, with its `slot` and an `is_shared` flag for
            categories that occur in multiple blocks. Never collected to the Spark driver.
        edges: Inclusive upper edge of each bin except the last, per set and numeric feature.
        base_margins: Initial log odds for each set.
        sizes: Row count of each set.
        n_blocks: Number of blocks per set.
    """

    packed: DataFrame
    names: DataFrame
    edges: list[list[list[float]]]
    base_margins: list[float]
    sizes: list[int]
    n_blocks: int

    @classmethod
    def prepare(
        cls, df: DataFrame, conditions: Sequence[Column], n_boosters: int = 1
    ) -> TrainingSets:
        """Build one training set per condition, each with its own statistics. Raise `ValueError` if any is empty.

        Each row is shuffled once, even if it belongs to several sets. `df` is scanned more than once, so pass a
        stored or checkpointed DataFrame. With more boosters to distribute, fewer blocks are needed to use all cores.
        """
        spark = df.sparkSession
        numeric_cols = [nan_to_null(name).alias(name) for name in NUMERIC_FEATURES]
        set_ids = F.array_compact(
            F.array(*[F.when(condition, i) for i, condition in enumerate(conditions)])
        )
        df = df.select(
            "series_id", *ENTRANT_KEY, *numeric_cols, "top5", set_ids.alias("sets")
        ).filter("size(sets) > 0")
        counts_df = checkpoint(_value_counts(df))
        is_label = F.col("feature") == N_NUMBERS
        labels_by_set = counts_df.filter(is_label).groupBy("set_no")
        stats = sorted(
            labels_by_set.agg(
                F.sum("count"), F.sum(F.col("value") * F.col("count"))
            ).collect()
        )
        if len(stats) < len(conditions):
            raise ValueError("There are no rows to train on")
        base_margins = [
            log((n_positive + 0.5) / (n_rows - n_positive + 0.5))
            for _, n_rows, n_positive in stats
        ]
        sizes = [n_rows for _, n_rows, _ in stats]
        edges = _edges(counts_df.filter(~is_label).dropna(), len(conditions))
        n_blocks = _n_blocks(
            max(sizes), spark.sparkContext.defaultParallelism, n_boosters
        )

        ship_package(spark)
        # Most categories occur in only one series, so partitioning by series shrinks the histograms that blocks emit.
        partitioned_df = df.repartitionByRange(n_blocks, "series_id", *ENTRANT_KEY)
        keyed_df = partitioned_df.withColumns(
            {"key_hash": F.xxhash64(*ENTRANT_KEY), "block_no": F.spark_partition_id()}
        )
        packed = checkpoint(
            keyed_df.mapInArrow(partial(_pack_blocks, edges), _PACKED_SCHEMA)
        )
        return cls(
            packed, checkpoint(_names(packed)), edges, base_margins, sizes, n_blocks
        )

    @property
    def vocabulary(self) -> DataFrame:
        """Combined vocabulary of all sets, including each category's `slot`."""
        return self.names.select(*VOCABULARY_COLUMNS, "slot")

    @property
    def n_lanes(self) -> int:
        """Number of partitions that the blocks of all sets are distributed across."""
        n_cores = self.packed.sparkSession.sparkContext.defaultParallelism
        return min(
            self.n_blocks,
            n_cores * ceil(sum(self.sizes) / (n_cores * MAX_ROWS_PER_TASK)),
        )

    @property
    def n_shares(self) -> int:
        """Number of reduce tasks that merge one model's histograms, or 0 if a single task holds all its blocks."""
        return ceil(self.n_lanes / len(self.sizes)) if self.n_lanes > 1 else 0

    def count_shared_names(self) -> int:
        """Count the categories that span multiple blocks, whose gradient sums must be merged at every step."""
        return self.names.filter("is_shared").count() if self.n_blocks > 1 else 0

    def blocks(self, boosters: Sequence[Booster]) -> RDD[Block]:
        """Build the blocks for fitting all `boosters` on all sets, distributing the boosters across any spare cores."""
        n_groups = max(
            1,
            min(
                len(boosters),
                self.packed.sparkSession.sparkContext.defaultParallelism
                // self.n_lanes,
            ),
        )
        by_block = attach(
            _explode_block_categories(self.packed),
            self.names.hint("merge"),
            CATEGORY_KEY,
        ).groupBy(*_BLOCK_KEY)
        slots_df = by_block.agg(
            F.sort_array(F.collect_list(F.struct("code", "slot", "is_shared"))).alias(
                "found"
            )
        )
        lookup_df = slots_df.select(*_BLOCK_KEY, "found.slot", "found.is_shared")
        encoded_df = self.packed.drop("names").join(lookup_df.hint("merge"), _BLOCK_KEY)

        # Partition the concatenated sets into equal contiguous ranges so each task emits histograms for few models.
        set_no = F.col("set_no")
        offsets = np.cumsum([0.0, *self.sizes]).tolist()
        midpoint = (
            (F.lit(offsets)[set_no + 1] - F.lit(offsets)[set_no])
            * (F.col("block_no") + 0.5)
            / self.n_blocks
        )
        range_id = (
            (F.lit(offsets)[set_no] + midpoint) / offsets[-1] * self.n_lanes
        ).cast("int")
        replicated_df = encoded_df.withColumn(
            "crew", F.explode(F.lit(list(range(n_groups))))
        )
        partitioned_df = replicated_df.repartitionById(
            self.n_lanes * n_groups, range_id * n_groups + F.col("crew")
        )
        return partitioned_df.rdd.map(
            partial(
                _unpack_block, self.base_margins, _balance_boosters(boosters, n_groups)
            )
        )


def _n_blocks(n_rows: int, n_cores: int, n_boosters: int) -> int:
    """Choose a block count that is a divisor or multiple of the core count, to avoid idle cores at each step."""
    min_blocks = max(
        min(ceil(n_cores / n_boosters), ceil(n_rows / MIN_ROWS_PER_BLOCK)),
        ceil(n_rows / MAX_ROWS_PER_BLOCK),
    )
    return (
        n_cores // (n_cores // min_blocks)
        if min_blocks <= n_cores
        else n_cores * ceil(min_blocks / n_cores)
    )


def _pack_blocks(
    edges: list[list[list[float]]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize a partition into one block per set. A category's code is its index in the block's `names`."""
    if not (batch_list := list(batches)):
        return
    rows = pa.concat_batches(batch_list).sort_by("series_id")
    row_indices = pc.list_parent_indices(rows["sets"]).to_numpy()
    set_ids = rows["sets"].flatten().to_numpy()
    for set_no in np.unique(set_ids):
        set_rows, codes, categories = rows.take(row_indices[set_ids == set_no]), [], []
        for column in INDICATOR_PREFIXES:
            encoded = set_rows[column].dictionary_encode(null_encoding="encode")
            codes.append(encoded.indices.to_numpy() + sum(map(len, categories)))
            fields = [
                pa.repeat(column, len(encoded.dictionary)),
                encoded.dictionary,
                np.bincount(encoded.indices),
            ]
            categories.append(
                pa.StructArray.from_arrays(fields, [*CATEGORY_KEY, "n_rows"])
            )
        numeric_values = np.array(
            [
                set_rows[name].to_numpy(zero_copy_only=False)
                for name in NUMERIC_FEATURES
            ],
            float,
        )
        arrays = {
            "numbers": bin_numeric_features(numeric_values, edges[set_no]).astype(
                np.uint16
            ),
            "codes": np.array(codes, np.int32),
            "labels": set_rows["top5"].to_numpy().astype(np.int8),
            "key_hashes": set_rows["key_hash"].to_numpy(),
        }
        packed = {name: [array.tobytes()] for name, array in arrays.items()}
        vocabulary = pa.ListArray.from_arrays(
            [0, sum(map(len, categories))], pa.concat_arrays(categories)
        )
        yield pa.record_batch(
            {
                "set_no": [set_no],
                "block_no": set_rows["block_no"][:1],
                **packed,
                "names": vocabulary,
            }
        )


def _explode_block_categories(packed: DataFrame) -> DataFrame:
    return packed.select(
        *_BLOCK_KEY, F.posexplode("names").alias("code", "name")
    ).select(*_BLOCK_KEY, "code", "name.*")


def _names(packed: DataFrame) -> DataFrame:
    is_shared = (F.min("block_no") < F.max("block_no")).alias("is_shared")
    counts_df = (
        _explode_block_categories(packed)
        .groupBy(*CATEGORY_KEY)
        .agg(F.sum("n_rows").alias("n_rows"), is_shared)
    )
    slot = FIRST_CATEGORY_SLOT + F.col("feature_index") * N_NAMES + column_ordinal()
    return with_feature_index(counts_df).withColumn("slot", slot)


def _unpack_block(
    base_margins: list[float], crews: list[list[Booster]], packed: Row
) -> Block:
    """Deserialize a block and assign local slots. Categories too rare to split on share their column's first slot."""
    codes = np.frombuffer(packed.codes, np.int32).reshape(N_NAMES, -1)
    global_slots = np.array(packed.slot)
    is_shared = np.array(packed.is_shared)
    is_splittable = is_shared | (
        np.bincount(codes.ravel()) * MAX_HESSIAN_PER_ROW >= MIN_CHILD_HESSIAN
    )
    column_indices = (global_slots - FIRST_CATEGORY_SLOT) % N_NAMES
    local_slots = FIRST_CATEGORY_SLOT + column_indices
    for column_index in range(N_NAMES):
        splittable_codes = np.flatnonzero(
            is_splittable & (column_indices == column_index)
        )
        local_slots[splittable_codes] += N_NAMES * np.arange(
            1, len(splittable_codes) + 1
        )
    vocab = LocalVocabulary(
        np.full(local_slots.max() + 1, NO_SPLIT), np.zeros(local_slots.max() + 1, bool)
    )
    vocab.slots[local_slots[is_splittable]], vocab.is_shared[local_slots] = (
        global_slots[is_splittable],
        is_shared,
    )

    numeric_slots = np.frombuffer(packed.numbers, np.uint16).reshape(N_NUMBERS, -1)
    slot_matrix = np.vstack(
        [
            numeric_slots,
            local_slots.astype(np.min_scalar_type(local_slots.max()))[codes],
        ]
    )
    initial_margins = np.full(slot_matrix.shape[1], base_margins[packed.set_no])
    margins = {
        (packed.set_no, booster): initial_margins for booster in crews[packed.crew]
    }
    # Blocks are rewritten repeatedly as trees complete, so keep the key hashes only when subsampling needs them.
    uses_subsampling = any(booster.subsample < 1 for booster in crews[packed.crew])
    key_hashes = np.frombuffer(
        packed.key_hashes if uses_subsampling else b"", np.uint64
    )
    return Block(
        slot_matrix, np.frombuffer(packed.labels, np.int8), key_hashes, margins, vocab
    )


def _balance_boosters(
    boosters: Sequence[Booster], n_groups: int
) -> list[list[Booster]]:
    """Split boosters into groups with similar work per step, using tree depth as the cost estimate."""
    groups: list[list[Booster]] = [[] for _ in range(n_groups)]
    for booster in sorted(boosters, key=lambda b: -b.max_depth):
        min(groups, key=lambda group: sum(b.max_depth for b in group)).append(booster)
    return groups


def _value_counts(df: DataFrame) -> DataFrame:
    """Count each numeric feature and label value per set, including nulls. The label has the last feature index."""
    exploded_df = df.withColumn("set_no", F.explode("sets"))
    long_df = exploded_df.select(
        "set_no",
        F.posexplode(F.array(*NUMERIC_FEATURES, "top5")).alias("feature", "value"),
    )
    return long_df.groupBy("set_no", "feature", "value").count()


def _edges(counts_df: DataFrame, n_sets: int) -> list[list[list[float]]]:
    """Compute each set's bin edges from exact quantiles. Approximate quantiles would depend on the partitioning."""
    cumulative_df = with_running_total(
        counts_df, ["set_no", "feature"], ["value"], F.col("count"), "before", "total"
    )
    to_bin_sql = f"* {N_BINS - 1} div total"
    edges_df = cumulative_df.filter(
        f"before + count < total AND (before + count) {to_bin_sql} > before {to_bin_sql}"
    )
    edges: list[list[list[float]]] = [
        [[] for _ in NUMERIC_FEATURES] for _ in range(n_sets)
    ]
    for set_no, feature, value in sorted(
        edges_df.select("set_no", "feature", "value").collect()
    ):
        edges[set_no][feature].append(value)
    return edges
