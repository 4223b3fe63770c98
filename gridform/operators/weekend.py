"""The weekend table (race entrants joined to their qualifying and sprint results) and audits of that join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridform.columns import (
    ENTRANT_KEY,
    EVENT_KEY,
    QUALI,
    RACE,
    RESULT_BASE_COLUMNS,
    SERIES_SEASON_KEY,
    SESSION_LABELS,
)
from gridform.functions.results import (
    LAST_PLACE,
    fill_finish_position,
    fill_start_position,
)
from gridform.functions.values import has_driver_and_team
from gridform.operators.skew import attach
from gridform.runtime import checkpoint

WEEKEND_VALUES = [
    "finish_pos",
    "grid_pos",
    "status",
    "status_category",
    "points",
    "quali_pos",
    "best_quali_s",
    "sprint_points",
]
WEEKEND_COLUMNS = [*RESULT_BASE_COLUMNS, *WEEKEND_VALUES]


def require_unique_entrants(df: DataFrame, table_name: str) -> DataFrame:
    """Return `df` with a lazy assertion that fails on an incomplete or duplicate entrant key.

    Such a key would silently drop or duplicate rows in a join. The check runs inside the consuming job,
    on the partitioning that the join already requires.
    """
    is_key_complete = (
        has_driver_and_team()
        & F.col("season").isNotNull()
        & F.col("event_name").isNotNull()
    )
    # Including the partition ID also stops Spark from pushing the join's null filter below the check.
    key_json = F.to_json(
        F.struct(*ENTRANT_KEY, F.spark_partition_id().alias("partition"))
    )
    error_message = F.concat(
        F.lit(f"{table_name} has an incomplete or repeated key: "), key_json
    )
    counted_df = df.withColumn(
        "_copies", F.count("*").over(Window.partitionBy(*ENTRANT_KEY))
    )
    return counted_df.filter(
        F.assert_true(is_key_complete & (F.col("_copies") == 1), error_message).isNull()
    ).drop("_copies")


def join_sessions(
    race: DataFrame, quali: DataFrame | None, sprint: DataFrame | None
) -> DataFrame:
    """Left-join cleaned race rows to their qualifying results and sprint points."""
    joined_df = _left_join_session(race, quali, ["quali_pos", "best_quali_s"])
    return _left_join_session(joined_df, sprint, ["sprint_points"])


def _left_join_session(
    df: DataFrame, session_df: DataFrame | None, value_cols: list[str]
) -> DataFrame:
    if session_df is None or not set(value_cols) <= set(session_df.columns):
        return df.withColumns({name: F.lit(None).cast("double") for name in value_cols})
    return df.join(
        session_df.select(*ENTRANT_KEY, *value_cols), ENTRANT_KEY, "left"
    ).select(*df.columns, *value_cols)


def fill_positions(joined_df: DataFrame, last_place: float = LAST_PLACE) -> DataFrame:
    """Impute missing positions and sprint points row by row. Qualifying position falls back to grid position."""
    return joined_df.withColumns(
        {
            "finish_pos": fill_finish_position(F.col("finish_pos"), last_place),
            "grid_pos": fill_start_position(F.col("grid_pos"), last_place),
            "quali_pos": fill_start_position(
                F.coalesce("quali_pos", "grid_pos"), last_place
            ),
            "sprint_points": F.coalesce("sprint_points", F.lit(0.0)),
        }
    )


def fill_lap_times(joined_df: DataFrame) -> DataFrame:
    """Impute missing lap times with the slowest time of the same event, if it has one.

    Only the few rows with a missing time are shuffled. The result is cheap to reuse.
    """
    joined_df = checkpoint(joined_df)
    with_time_df = joined_df.filter(F.col("best_quali_s").isNotNull())
    missing_time_df = joined_df.filter(F.col("best_quali_s").isNull()).drop(
        "best_quali_s"
    )
    slowest_df = with_time_df.groupBy(*EVENT_KEY).agg(
        F.max("best_quali_s").alias("best_quali_s")
    )
    return with_time_df.unionByName(
        checkpoint(attach(missing_time_df, slowest_df, EVENT_KEY))
    )


def build_weekend(
    race: DataFrame,
    quali: DataFrame | None = None,
    sprint: DataFrame | None = None,
    last_place: float = LAST_PLACE,
) -> DataFrame:
    """Join cleaned sessions and impute missing values, returning exactly one row per race row.

    The result is checkpointed because the form operators read it more than once.
    """
    joined_df = fill_positions(join_sessions(race, quali, sprint), last_place)
    return checkpoint(joined_df) if quali is None else fill_lap_times(joined_df)


def count_filled_values(race: DataFrame, quali: DataFrame) -> DataFrame:
    """Count the values that `build_weekend` imputes, per series and season."""
    flagged_df = join_sessions(race, quali, None).select(
        "series_id",
        *EVENT_KEY,
        "best_quali_s",
        (F.col("grid_pos").isNull() | (F.col("grid_pos") == 0)).alias("no_grid"),
        F.col("finish_pos").isNull().alias("no_finish"),
        F.col("quali_pos").isNull().alias("no_quali"),
        (F.col("quali_pos") == 0).alias("zero_quali"),
        F.col("best_quali_s").isNull().alias("no_time"),
    )
    still_missing = F.col("best_quali_s").isNull()
    return (
        fill_lap_times(flagged_df)
        .groupBy(*SERIES_SEASON_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("no_grid").alias("grid_filled"),
            F.count_if("no_finish").alias("finish_filled"),
            F.count_if("no_quali").alias("quali_from_grid"),
            F.count_if("zero_quali").alias("quali_zero"),
            F.count_if(F.col("no_time") & ~still_missing).alias("time_filled"),
            F.count_if(still_missing).alias("time_missing"),
        )
    )


def find_unmatched_entrants(sessions_df: DataFrame) -> DataFrame:
    """Return the entrants in the unioned sessions who are missing from the race, qualifying or both.

    Rows without a driver or team are ignored. The `event_has_*` flags distinguish a missing entrant
    from a missing session.
    """

    def build_session_flag(session_type: str, prefix: str):
        return F.bool_or(F.col("session_type") == session_type).alias(
            prefix + SESSION_LABELS[session_type]
        )

    valid_df = sessions_df.filter(has_driver_and_team())
    entrants_df = valid_df.groupBy(*ENTRANT_KEY).agg(
        *[build_session_flag(kind, "in_") for kind in SESSION_LABELS]
    )
    events_df = valid_df.groupBy(*EVENT_KEY).agg(
        *[build_session_flag(kind, "event_has_") for kind in (RACE, QUALI)]
    )
    return attach(
        entrants_df.filter(~(F.col("in_race") & F.col("in_quali"))),
        events_df,
        EVENT_KEY,
    )
