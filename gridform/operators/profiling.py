"""Data profiling: column types, missing values, frequencies and distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from gridform.functions.values import nan_to_null
from gridform.operators.frames import create_literal_df, explode_records
from gridform.operators.running import with_row_number, with_running_total

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def is_missing(df: DataFrame, col_name: str) -> Column:
    """Return whether a column of `df` is null or NaN."""
    if isinstance(df.schema[col_name].dataType, DoubleType | FloatType):
        return nan_to_null(col_name).isNull()
    return F.col(col_name).isNull()


def has_value(df: DataFrame, col_name: str, value: object) -> Column:
    """Return a null-safe check that a column of `df` equals `value`; None matches missing values."""
    return (
        is_missing(df, col_name) if value is None else F.col(col_name).eqNullSafe(value)
    )


def look_up_rows(df: DataFrame, lookups: Mapping[str, tuple[str, object]]) -> DataFrame:
    """Run named (column, value) lookups in one pass, returning each row once per matching lookup."""
    matches = [
        F.when(has_value(df, column, value), name)
        for name, (column, value) in lookups.items()
    ]
    return df.select(
        F.explode(F.array_compact(F.array(*matches))).alias("lookup_name"), "*"
    )


def rows_with_nulls(df: DataFrame) -> DataFrame:
    """Return the rows with any null or NaN value, listing the affected columns in `null_columns`."""
    null_columns = F.concat_ws(
        ",", *[F.when(is_missing(df, name), name) for name in sorted(df.columns)]
    )
    return df.withColumn("null_columns", null_columns).filter(
        F.col("null_columns") != ""
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, total row count and non-missing count."""
    non_missing_counts = F.array(
        *[F.count_if(~is_missing(df, name)) for name in df.columns]
    )
    profile_rows = explode_records(
        {
            "column_name": name,
            "data_type": dtype,
            "n_rows": F.col("n_rows"),
            "n_filled": F.col("filled")[i],
        }
        for i, (name, dtype) in enumerate(df.dtypes)
    )
    return df.agg(
        F.count("*").alias("n_rows"), non_missing_counts.alias("filled")
    ).select(profile_rows)


def value_counts(
    df: DataFrame, col_name: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count each non-missing value of a column and rank the values by descending frequency."""
    counts = (
        df.filter(~is_missing(df, col_name))
        .groupBy(*group_cols, col_name)
        .agg(F.count("*").alias("n_rows"))
    )
    ranked = with_row_number(
        counts, group_cols, [F.desc("n_rows"), col_name], "count_rank"
    )
    return ranked.withColumn("count_rank", F.col("count_rank").cast("int"))


def unpivot_numeric_columns(
    df: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `value_cols` into `column_name` and `value`, retaining `group_cols`.

    Without grouping columns, each column gets an extra null row so that it is reported even for an empty table.
    """
    records = [
        {"column_name": name, "value": nan_to_null(F.col(name).cast("double"))}
        for name in value_cols
    ]
    unpivoted = df.select(*group_cols, explode_records(records))
    if group_cols:
        return unpivoted
    null_records = [
        {"column_name": name, "value": F.lit(None).cast("double")}
        for name in value_cols
    ]
    return unpivoted.unionByName(create_literal_df(df.sparkSession, null_records))


def summarize(unpivoted: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles. Reads `unpivot_numeric_columns` output twice."""
    group_cols = unpivoted.drop("value").columns
    stats = unpivoted.groupBy(*group_cols).agg(
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    summary = stats.join(_exact_quartiles(unpivoted, group_cols), group_cols, "left")
    return summary.select(
        *group_cols,
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def _exact_quartiles(unpivoted: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute interpolated quartiles of `value` per group.

    Spark's exact `percentile` collects all of a group's distinct values in one task. This keeps them
    distributed and uses a running count to locate the quartiles.
    """
    counts = (
        unpivoted.dropna(subset="value")
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias("copies"))
    )
    cumulative = with_running_total(
        counts, group_cols, ["value"], F.col("copies"), before="below", total="n_values"
    )
    last_index = F.col("n_values") - 1
    quartiles = [
        _interpolate_at(last_index * level).alias(name)
        for name, level in QUARTILES.items()
    ]
    return cumulative.groupBy(*group_cols, "n_values").agg(*quartiles).drop("n_values")


def _interpolate_at(index: Column) -> Column:
    """Return the value at a zero-based index, interpolating linearly if the index is fractional."""
    lower, upper = (
        F.max(F.when(F.col("below") <= i, F.col("value")))
        for i in (F.floor(index), F.ceil(index))
    )
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * (index - F.floor(index))
    )


def estimate_quartiles(unpivoted: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate quartiles of `unpivot_numeric_columns` output, with a relative rank error of at most 1 / `accuracy`."""
    estimates = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    return unpivoted.groupBy(*unpivoted.drop("value").columns).agg(
        F.count("value").alias("n_values"),
        *[estimates[i].alias(name) for i, name in enumerate(QUARTILES)],
    )
