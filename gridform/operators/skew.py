"""Skew handling, so that a hot key (such as a team that enters every series) does not end up in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.operators.frames import SortOrder
from gridform.runtime import checkpoint

HOT_GROUP_ROWS_OPTION = "spark.gridform.hotGroupRows"
HOT_GROUP_ROWS = 20_000
MAX_HOT_GROUPS = 10_000

MAX_BROADCAST_BYTES = 32 * 2**20
BYTES_PER_BROADCAST_ROW = 64

SLICE_COLUMN = "_slice"


def attach(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    only_if: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and no downstream
    step relies on the join's partitioning. A plain join to a table just aggregated by `keys` does not qualify
    and sends the hot key to one task. A null-safe join hashes its keys differently, so it does qualify.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    if only_if is not None:
        conditions.append(only_if)
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose join key exists in `other_df`."""
    return attach(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose join key does not exist in `other_df`."""
    return attach(df, other_df.select(*keys).distinct(), keys, "left_anti")


def broadcast_if_small(df: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint to `df` if its estimated size is within `MAX_BROADCAST_BYTES`.

    `payload_bytes` is the size of a row beyond a few numeric fields. Estimating the size triggers an action,
    so `df` should be cheap to recompute.
    """
    size_bytes = df.agg(
        F.sum(F.lit(payload_bytes).cast("bigint") + BYTES_PER_BROADCAST_ROW)
    ).first()[0]
    return F.broadcast(df) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else df


def semi_join_batch(
    batch_df: DataFrame, table_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large table whose key is in the batch, without shuffling the table if possible.

    The batch's keys are broadcast if they are small enough; a large backlog falls back to a regular join.
    If `season` is a join key, the files of other seasons are pruned from the scan.
    """
    batch_keys_df = batch_df.select(*keys).distinct()
    key_bytes = F.octet_length(F.concat_ws("", *keys)) + BYTES_PER_BROADCAST_ROW
    agg_exprs = [F.sum(key_bytes).alias("size")]
    if "season" in keys:
        agg_exprs.append(F.collect_set("season").alias("seasons"))
    key_stats = batch_keys_df.agg(*agg_exprs).first()
    if "season" in keys:
        table_df = table_df.filter(F.col("season").isin(key_stats.seasons))
    can_broadcast = (key_stats.size or 0) <= MAX_BROADCAST_BYTES
    return attach(
        table_df,
        F.broadcast(batch_keys_df) if can_broadcast else batch_keys_df,
        keys,
        "left_semi",
    )


def anti_join_batch(
    batch_df: DataFrame, table_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large table whose key is not in the batch.

    The table is shuffled only if the batch's keys are too large to broadcast.
    """
    batch_keys_df = broadcast_if_small(
        batch_df.select(*keys).distinct(), F.octet_length(F.concat_ws("", *keys))
    )
    return attach(table_df, batch_keys_df, keys, "left_anti")


def split_hot_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows with regular keys and rows with hot keys; the latter is None if no key is hot.

    A key is hot if it has more than `spark.gridform.hotGroupRows` rows. Only the `MAX_HOT_GROUPS` largest qualify,
    which bounds the broadcast size; any other group then holds at most 1 / `MAX_HOT_GROUPS` of the table.
    Group sizes are computed eagerly, so `df` should be cheap to recompute.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_GROUP_ROWS_OPTION, str(HOT_GROUP_ROWS))
    )
    large_groups_df = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_size"))
        .filter(F.col("_size") > threshold)
    )
    hot_keys_df = checkpoint(
        large_groups_df.orderBy(F.desc("_size")).limit(MAX_HOT_GROUPS).select(*keys)
    )
    if hot_keys_df.isEmpty():
        return df, None
    return attach(df, F.broadcast(hot_keys_df), keys, "left_anti"), attach(
        df, F.broadcast(hot_keys_df), keys, "left_semi"
    )


def with_range_slices(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition `df` by `keys` and `order`, and add the partition ID as `SLICE_COLUMN`.

    Spark resamples the range bounds for each action, so checkpoint the result before reusing it.
    """
    return df.repartitionByRange(*keys, *order).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, to parallelize expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )
