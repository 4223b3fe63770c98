"""Generic helpers for creating, reshaping and deduplicating DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SortOrder = Sequence[Column | str]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows that appear in exactly one of the two DataFrames."""
    return left.subtract(right).union(right.subtract(left))


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator for `select` that expands each input row into one row per record of columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literal rows, such as the required rows of a report."""
    return spark.range(1, numPartitions=1).select(explode_records(records))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimiser detect that it is empty and prune it from any plan."""
    return spark.createDataFrame([], schema).limit(0)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so each input task shuffles at most `n` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `version_cols`. Rows that tie on version must be exact duplicates.

    Hot keys are partially deduplicated before the shuffle. Streams do not support ranking functions,
    so they use an aggregation instead, which in update mode emits the keys seen in each micro-batch.
    """
    if df.isStreaming:
        latest = F.max_by(F.struct(*df.columns), F.struct(*version_cols)).alias(
            "_newest"
        )
        return df.groupBy(*keys).agg(latest).select("_newest.*")
    return top_n_per_key(
        df, keys, [F.desc(name) for name in version_cols], 1, "_age"
    ).drop("_age")
