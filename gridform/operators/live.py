"""Process the live feed of full-session snapshots and build weekend rows for upcoming races."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.columns import (
    ENTRANT_KEY,
    EVENT_KEY,
    NAME_COLUMNS,
    QUALI,
    RACE,
    SERIES_EVENT_KEY,
    SESSION_KEY,
    SESSION_LABELS,
    SPRINT,
)
from gridform.functions.status import status_category
from gridform.functions.times import micros_to_seconds
from gridform.functions.values import entry_count, has_driver_and_team, nan_to_null
from gridform.operators.frames import get_latest_records
from gridform.operators.skew import attach
from gridform.operators.weekend import WEEKEND_VALUES, fill_lap_times, fill_positions

# Snapshots are ordered by source publish time, never by arrival time.
SNAPSHOT_VERSION = ["published_at", "snapshot_id"]

UNRACED_STATUS = "Unknown"


def get_latest_snapshots(feed: DataFrame) -> DataFrame:
    """Return the latest non-empty snapshot per session. Supports batch and streaming input."""
    return get_latest_records(
        feed.filter(entry_count() > 0), SESSION_KEY, SNAPSHOT_VERSION
    )


def explode_snapshot_entries(snapshots: DataFrame) -> DataFrame:
    """Explode snapshots into one row per entry, with the array index as `entry_no`."""
    snapshot_cols = ["snapshot_id", *SERIES_EVENT_KEY, "session_type"]
    entry = F.col("entry")
    return snapshots.select(
        *snapshot_cols, F.posexplode("entries").alias("entry_no", "entry")
    ).select(
        *snapshot_cols,
        "entry_no",
        "entry.driver",
        "entry.team",
        nan_to_null(entry["pos"]).alias("pos"),
        nan_to_null(entry["grid_pos"]).alias("grid_pos"),
        "entry.status",
        nan_to_null(entry["points"]).alias("points"),
        micros_to_seconds(F.least("entry.q1_us", "entry.q2_us", "entry.q3_us")).alias(
            "best_quali_s"
        ),
    )


def snapshot_results(snapshots: DataFrame) -> DataFrame:
    """Return each entrant's last entry, dropping those missing a driver or team. Expects one snapshot per session."""
    valid_entries = explode_snapshot_entries(snapshots).filter(has_driver_and_team())
    return get_latest_records(
        valid_entries, [*SESSION_KEY, *NAME_COLUMNS], ["entry_no"]
    ).drop("entry_no")


def session_results(feed: DataFrame) -> DataFrame:
    """Return the latest published results of every session."""
    return snapshot_results(get_latest_snapshots(feed))


def build_placeholder_weekend(results: DataFrame, next_events: DataFrame) -> DataFrame:
    """Build placeholder weekend rows for the qualifiers of `next_events`, using qualifying order as the grid.

    Sprint points count only once the sprint's scheduled start has passed. The placeholders look
    like last-place finishes, so they must never be used as form history or training data.
    """
    session_type = F.col("session_type")
    quali_results = results.filter(session_type == QUALI).select(
        *ENTRANT_KEY, "pos", "best_quali_s"
    )
    sprint_results = results.filter(session_type == SPRINT).select(
        *ENTRANT_KEY, F.col("points").alias("sprint_points")
    )
    entrants = attach(
        quali_results.join(sprint_results, ENTRANT_KEY, "left"),
        next_events,
        EVENT_KEY,
        "inner",
    )
    placeholders = entrants.withColumns(
        {
            "finish_pos": F.lit(None).cast("double"),
            "grid_pos": F.col("pos"),
            "status": F.lit(UNRACED_STATUS),
            "status_category": status_category(F.lit(UNRACED_STATUS)),
            "points": F.lit(None).cast("double"),
            "quali_pos": F.col("pos"),
            "sprint_points": F.when(F.col("sprint_started"), F.col("sprint_points")),
        }
    ).select(*SERIES_EVENT_KEY, *NAME_COLUMNS, *WEEKEND_VALUES)
    return fill_lap_times(fill_positions(placeholders))


def filter_pre_race_snapshots(feed: DataFrame, events: DataFrame) -> DataFrame:
    """Return the snapshots of `events` that arrived before the race started."""
    landed_before_race = F.col("landed_at") < F.col("race_starts_at")
    return attach(
        feed,
        events.select(*EVENT_KEY, "race_starts_at"),
        EVENT_KEY,
        "left_semi",
        landed_before_race,
    )


def find_skipped_series(
    schedule: DataFrame, next_events: DataFrame, placeholders: DataFrame
) -> DataFrame:
    """Return the series without placeholder rows, with `reason` set to 'no_upcoming_event' or 'no_qualifying'."""
    series = schedule.select("series_id").distinct()
    skipped = series.join(
        placeholders.select("series_id").distinct(), "series_id", "left_anti"
    )
    reason = F.when(F.col("event_name").isNull(), "no_upcoming_event").otherwise(
        "no_qualifying"
    )
    return skipped.join(
        next_events.select("series_id", *EVENT_KEY), "series_id", "left"
    ).withColumn("reason", reason)


def get_latest_pre_race_snapshots(feed: DataFrame) -> DataFrame:
    """Collect each event's latest non-empty qualifying and sprint snapshots into a `snapshots` array.

    Supports batch and streaming input. A stream emits both sessions whenever either one changes.
    """
    session_types = (QUALI, SPRINT)
    candidates = feed.filter(
        (entry_count() > 0) & F.col("session_type").isin(*session_types)
    )
    latest_per_session = [
        F.max_by(
            F.struct(*feed.columns),
            F.when(F.col("session_type") == session_type, F.struct(*SNAPSHOT_VERSION)),
        )
        for session_type in session_types
    ]
    return candidates.groupBy(*EVENT_KEY).agg(
        F.array_compact(F.array(*latest_per_session)).alias("snapshots")
    )


def event_readiness(feed: DataFrame) -> DataFrame:
    """Return each event's snapshot counts, first non-empty arrival time per session, and readiness.

    Readiness is 'waiting', 'ready' or 'raced'. Supports batch and streaming input.
    """
    arrivals = feed.select(
        "snapshot_id", *SESSION_KEY, "landed_at", (entry_count() > 0).alias("filled")
    )
    first_landed = {
        session_type: F.min(
            F.when(
                F.col("filled") & (F.col("session_type") == session_type),
                F.col("landed_at"),
            )
        )
        for session_type in (QUALI, SPRINT, RACE)
    }
    readiness = (
        F.when(first_landed[RACE].isNotNull(), "raced")
        .when(first_landed[QUALI].isNotNull(), "ready")
        .otherwise("waiting")
    )
    return (
        arrivals.dropDuplicates(["snapshot_id"])
        .groupBy(*EVENT_KEY)
        .agg(
            F.count("*").alias("n_snapshots"),
            F.count_if(~F.col("filled")).alias("n_empty"),
            *[
                ts.alias(f"{SESSION_LABELS[session_type]}_landed_at")
                for session_type, ts in first_landed.items()
            ],
            readiness.alias("readiness"),
        )
    )
