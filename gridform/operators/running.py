"""Exact running totals and row numbers over groups of any size, including the whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.operators.frames import SortOrder
from gridform.operators.skew import SLICE_COLUMN, with_range_slices
from gridform.runtime import checkpoint


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    weight: Column,
    before: str,
    total: str | None = None,
) -> DataFrame:
    """Sum the integer `weight` over each group's preceding rows as `before`, and optionally all its rows as `total`.

    Rows are range-partitioned into even slices and summed per slice, so no task has to process a whole
    group. Only groups that cross a slice boundary need offsets from other slices. That gives at most
    two offset rows per slice regardless of data size, so they are broadcast.
    """
    group_key = F.struct(*keys) if keys else F.lit(0)
    sliced = checkpoint(
        with_range_slices(df, keys, order).withColumns(
            {"_group": group_key, "_weight": weight}
        )
    )
    slice_keys = ["_group", SLICE_COLUMN]

    def sum_preceding(window):
        running_sum = F.sum("_weight").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(running_sum, F.lit(0))

    group_window = Window.partitionBy("_group")
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *slice_keys,
            sum_preceding(group_window.orderBy(SLICE_COLUMN)).alias("_carried"),
            F.sum("_weight").over(group_window).alias("_total"),
            F.count("*").over(group_window).alias("_pieces"),
        )
        .filter(F.col("_pieces") > 1)
    )
    slice_window = Window.partitionBy(SLICE_COLUMN, *keys)
    new_cols = [
        (
            F.coalesce("_carried", F.lit(0))
            + sum_preceding(slice_window.orderBy(*order))
        ).alias(before)
    ]
    if total:
        new_cols.append(
            F.coalesce("_total", F.sum("_weight").over(slice_window)).alias(total)
        )
    # Hash partitioning on so few slice IDs would give some tasks several slices and others none.
    repartitioned = sliced.repartitionById(
        max(sliced.rdd.getNumPartitions(), 2), SLICE_COLUMN
    )
    return repartitioned.join(F.broadcast(offsets), slice_keys, "left").select(
        *df.columns, *new_cols
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    row_number_col: str,
    total: str | None = None,
) -> DataFrame:
    """Number each group's rows from 1, and optionally add the group size as `total`."""
    if not keys:
        return _with_global_row_number(df, order, row_number_col, total)
    counted = with_running_total(
        df, keys, order, F.lit(1), before=row_number_col, total=total
    )
    return counted.withColumn(row_number_col, F.col(row_number_col) + 1)


def _with_global_row_number(
    df: DataFrame, order: SortOrder, row_number_col: str, total: str | None
) -> DataFrame:
    """Add global row numbers from partition-local IDs and per-slice offsets, avoiding a second shuffle of the rows.

    The offsets are computed once, so the result is as cheap to reread as a checkpoint.
    """
    sorted_slices = with_range_slices(df, [], order).sortWithinPartitions(*order)
    sliced = checkpoint(
        sorted_slices.withColumn("_id", F.monotonically_increasing_id())
    )
    sizes = sliced.groupBy(SLICE_COLUMN).agg(
        F.count("*").alias("_size"), F.max("_id").alias("_last_id")
    )
    global_window = Window.partitionBy(F.lit(0))
    offset = (
        F.sum("_size").over(global_window.orderBy(SLICE_COLUMN)) - F.col("_last_id")
    ).alias("_shift")
    offsets = checkpoint(
        sizes.select(
            SLICE_COLUMN, offset, F.sum("_size").over(global_window).alias("_total")
        )
    )
    new_cols = [(F.col("_id") + F.col("_shift")).alias(row_number_col)]
    if total:
        new_cols.append(F.col("_total").alias(total))
    return sliced.join(F.broadcast(offsets), SLICE_COLUMN, "left").select(
        *df.columns, *new_cols
    )
