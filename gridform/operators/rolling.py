"""Rolling window aggregates that scale to time series of any length."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.operators.frames import top_n_per_key
from gridform.operators.skew import SLICE_COLUMN, with_range_slices, split_hot_groups


@dataclass(frozen=True, eq=False)
class Lag:
    """Definition of a rolling column: `aggregate` over up to `length` preceding rows, excluding the current row.

    `within` lists additional columns to partition the window by.
    """

    name: str
    aggregate: Column
    length: int
    within: tuple[str, ...] = ()

    def over(self, keys: Sequence[Column | str], order: Sequence[str]) -> Column:
        """Return the window expression, partitioned by `keys` and `within` and sorted by `order`."""
        window = (
            Window.partitionBy(*keys, *self.within)
            .orderBy(*order)
            .rowsBetween(-self.length, -1)
        )
        return self.aggregate.over(window)


def with_lags(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], lags: Sequence[Lag]
) -> DataFrame:
    """Add a column for each of `lags`, computed per key. `order` must be unique within a key.

    Regular keys need one shuffle for all lags. Hot keys are spread over many tasks, with the same
    result. `df` is read more than once, so pass a stored or checkpointed DataFrame.
    """
    regular, hot = split_hot_groups(df, keys)
    regular = regular.withColumns({lag.name: lag.over(keys, order) for lag in lags})
    if hot is None:
        return regular
    for within in dict.fromkeys(lag.within for lag in lags):
        lag_group = [lag for lag in lags if lag.within == within]
        hot = _lags_across_slices(
            with_range_slices(hot, [*keys, *within], order), keys, order, lag_group
        )
    return regular.unionByName(hot)


def _lags_across_slices(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[str], lags: Sequence[Lag]
) -> DataFrame:
    """Compute lags within each slice, then recompute the first rows, whose windows cross a slice boundary.

    Those windows contain only rows from the head or tail of a slice. The second pass therefore puts
    just the heads and tails (a few rows per slice) in one window partition; other rows stay split by slice.
    """
    max_lookback = max(lag.length for lag in lags)
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN, *lags[0].within).orderBy(
        *order
    )
    first_pass = sliced.withColumns(
        {
            "_head": F.row_number().over(slice_window) <= max_lookback,
            "_tail": F.lead(SLICE_COLUMN, max_lookback).over(slice_window).isNull(),
            **{lag.name: lag.over([*keys, SLICE_COLUMN], order) for lag in lags},
        }
    )
    boundary_keys = [
        *keys,
        F.when(F.col("_head") | F.col("_tail"), -1).otherwise(F.col(SLICE_COLUMN)),
    ]
    corrected_lags = {
        lag.name: F.when(F.col("_head"), lag.over(boundary_keys, order)).otherwise(
            F.col(lag.name)
        )
        for lag in lags
    }
    return first_pass.withColumns(corrected_lags).drop(SLICE_COLUMN, "_head", "_tail")


def compute_period_end_means(
    df: DataFrame,
    keys: Sequence[str],
    period_cols: Sequence[str],
    order: Sequence[str],
    means: Mapping[str, str],
    length: int,
) -> DataFrame:
    """Return the last row per key and period, with means over that row and the `length - 1` preceding rows.

    `means` maps output columns to source columns. Periods must be contiguous ranges of `order`, and a
    window may extend into earlier periods; without `period_cols` there is one row per key.
    Only the last `length` rows of a period are needed, so the rest are dropped before the shuffle.
    """
    last_rows = top_n_per_key(
        df, [*keys, *period_cols], [F.desc(name) for name in order], length, "_age"
    )
    window = Window.partitionBy(*keys).orderBy(*order).rowsBetween(1 - length, 0)
    averaged = last_rows.withColumns(
        {name: F.avg(source_col).over(window) for name, source_col in means.items()}
    )
    return averaged.filter(F.col("_age") == 1).drop("_age")
