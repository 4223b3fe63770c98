"""Clean and deduplicate raw session results to one valid row per entrant.

Names are matched exactly, since fuzzy matching could merge the records of different people.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.columns import (
    ENTRANT_KEY,
    NAME_COLUMNS,
    QUALI,
    RACE,
    RESULT_BASE_COLUMNS,
    SPRINT,
)
from gridform.functions.status import status_category
from gridform.functions.times import lap_seconds
from gridform.functions.values import has_driver_and_team, nan_to_null
from gridform.operators.frames import union_by_name, get_latest_records
from gridform.operators.skew import attach

QUALI_LAPS = ["q1", "q2", "q3"]

# Don't lead with season: it nearly always ties, and ties on the first sort column force full row comparisons.
_ENTRANT_DEDUP_KEY = ["event_name", "season", *NAME_COLUMNS]


def race_values(raw: DataFrame) -> DataFrame:
    """Select the required columns from race rows that have a driver and team, and add the status category."""
    return raw.filter(has_driver_and_team()).select(
        *RESULT_BASE_COLUMNS,
        nan_to_null("finish_pos").alias("finish_pos"),
        nan_to_null("grid_pos").alias("grid_pos"),
        "status",
        status_category(F.col("status")).alias("status_category"),
        nan_to_null("points").alias("points"),
    )


def quali_values(raw: DataFrame) -> DataFrame:
    """Return qualifying rows that have a driver and team, with the best available lap time in seconds."""
    null_lap_time = F.lit(None).cast("double")
    lap_times = [
        (
            lap_seconds(F.col(name), raw.schema[name].dataType)
            if name in raw.columns
            else null_lap_time
        )
        for name in QUALI_LAPS
    ]
    return raw.filter(has_driver_and_team()).select(
        *RESULT_BASE_COLUMNS,
        nan_to_null("quali_pos").alias("quali_pos"),
        F.least(*lap_times).alias("best_quali_s"),
    )


def sprint_values(raw: DataFrame) -> DataFrame:
    """Return sprint rows that have a driver and team, with `points` renamed to distinguish it from race points."""
    return (
        race_values(raw)
        .drop("status_category")
        .withColumnRenamed("points", "sprint_points")
    )


SESSION_VALUES = {RACE: race_values, QUALI: quali_values, SPRINT: sprint_values}


def clean_results(raw: DataFrame, session_type: str) -> DataFrame:
    """Return the most recently loaded row per entrant and event, dropping rows with no driver or team."""
    return get_latest_records(
        SESSION_VALUES[session_type](raw), _ENTRANT_DEDUP_KEY, ["result_id"]
    )


def union_sessions(sessions: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames for each session type, adding `session_type` as the first column."""
    return union_by_name(
        df.select(F.lit(session_type).alias("session_type"), "*")
        for session_type, df in sessions.items()
    )


def find_rejected_rows(raw_sessions: DataFrame, clean_sessions: DataFrame) -> DataFrame:
    """Return each result id in the unioned raw sessions that has rows dropped by cleaning, with the reason.

    Reasons are 'no_name' (missing driver or team), 'superseded' (reissued under `kept_id`) and 'repeated'
    (retained, duplicates dropped). Dropped rows plus the unioned `clean_sessions` add up to the input.
    """
    join_key = ["session_type", *ENTRANT_KEY]
    raw_counts = raw_sessions.groupBy(*join_key, "result_id").agg(
        F.count("*").alias("copies")
    )
    retained_ids = clean_sessions.select(*join_key, F.col("result_id").alias("kept_id"))
    is_retained = F.col("kept_id").eqNullSafe(F.col("result_id"))
    reason = (
        F.when(~has_driver_and_team(), "no_name")
        .when(~is_retained, "superseded")
        .otherwise("repeated")
    )
    return (
        attach(raw_counts, retained_ids, join_key)
        .withColumns(
            {
                "reason": reason,
                "dropped_rows": F.col("copies") - is_retained.cast("int"),
            }
        )
        .filter(F.col("dropped_rows") > 0)
        .select(
            "session_type",
            "result_id",
            *ENTRANT_KEY,
            "reason",
            "dropped_rows",
            "kept_id",
        )
    )
