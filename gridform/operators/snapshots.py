"""Form snapshots as of the latest race, or as of the last race of each period.

Unlike pre-race form, a snapshot includes the latest result, and its position form
skips mechanical failures, looking further back to fill the window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridform.columns import EVENT_ORDER, NAME_COLUMNS, ROW_ORDER
from gridform.functions.values import round_half_even
from gridform.operators.form import team_event_totals, with_score
from gridform.operators.rolling import compute_period_end_means
from gridform.operators.skew import attach

SNAPSHOT_VALUES = ["next_driver_pts", "next_driver_pos", "next_team_pts"]


def build_driver_snapshot(
    weekend_df: DataFrame, window: int = 3, period: Sequence[str] = ()
) -> DataFrame:
    """Return each driver's latest team and rolling means of points and finishing position.

    The position mean excludes mechanical failures and is null if the driver has no other result.
    """
    scored_df = with_score(weekend_df)
    placed_df = scored_df.filter(F.col("place").isNotNull())
    keys = [*period, "driver"]
    points_df = compute_period_end_means(
        scored_df, ["driver"], period, ROW_ORDER, {"next_driver_pts": "score"}, window
    )
    positions_df = compute_period_end_means(
        placed_df, ["driver"], period, ROW_ORDER, {"next_driver_pos": "place"}, window
    )
    snapshot_df = points_df.select(*keys, "team", "next_driver_pts").join(
        positions_df.select(*keys, "next_driver_pos"), keys, "left"
    )
    if not period:
        return snapshot_df
    # Forward-fill position form for periods that contain only mechanical failures.
    driver_window = Window.partitionBy("driver").orderBy(*period)
    return snapshot_df.withColumn(
        "next_driver_pos",
        F.last("next_driver_pos", ignorenulls=True).over(driver_window),
    )


def build_team_snapshot(
    weekend_df: DataFrame, window: int = 3, period: Sequence[str] = ()
) -> DataFrame:
    """Return each team's mean points over its latest events, regardless of driver."""
    return build_team_snapshot_from_totals(
        team_event_totals(weekend_df), window, period
    )


def build_team_snapshot_from_totals(
    totals_df: DataFrame, window: int = 3, period: Sequence[str] = ()
) -> DataFrame:
    """Build the team snapshot from the output of `team_event_totals`."""
    means_df = compute_period_end_means(
        totals_df,
        ["team"],
        period,
        EVENT_ORDER,
        {"next_team_pts": "event_points"},
        window,
    )
    return means_df.select(*period, "team", "next_team_pts")


def combine_snapshots(
    drivers_df: DataFrame, teams_df: DataFrame, period: Sequence[str] = ()
) -> DataFrame:
    """Join each driver's form to their latest team's form, rounded to two decimals."""
    rounded_cols = [
        round_half_even(F.col(name)).alias(name) for name in SNAPSHOT_VALUES
    ]
    return attach(drivers_df, teams_df, [*period, "team"]).select(
        *period, *NAME_COLUMNS, *rounded_cols
    )


def build_form_snapshot(
    weekend_df: DataFrame, window: int = 3, period: Sequence[str] = ()
) -> DataFrame:
    """Return driver and team form for every driver with a race start, optionally per `period` (such as season)."""
    drivers_df = build_driver_snapshot(weekend_df, window, period)
    return combine_snapshots(
        drivers_df, build_team_snapshot(weekend_df, window, period), period
    )
