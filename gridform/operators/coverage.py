"""Completeness checks that compare loaded data against the race calendars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.columns import (
    EVENT_KEY,
    SEASON_FILE_KEY,
    SERIES_SEASON_KEY,
    SESSION_KEY,
    SESSION_LABELS,
)
from gridform.functions.values import entry_count
from gridform.operators.frames import create_literal_df, explode_records
from gridform.operators.skew import attach, anti_join
from gridform.runtime import checkpoint


def cache_status(
    schedule: DataFrame, files: DataFrame, first_sprint_season: int
) -> DataFrame:
    """Report which session types are in `files` for each scheduled season, with an `is_complete` flag.

    A complete season has race and qualifying files and, from `first_sprint_season` on, a possibly empty sprint file.
    """
    flags = {
        session_type: f"has_{label}" for session_type, label in SESSION_LABELS.items()
    }
    file_flags = files.groupBy(*SERIES_SEASON_KEY).agg(
        *[
            F.bool_or(F.col("session_type") == session_type).alias(flag)
            for session_type, flag in flags.items()
        ]
    )
    seasons = schedule.select(*SERIES_SEASON_KEY).distinct()
    status = seasons.join(file_flags, SERIES_SEASON_KEY, "left").fillna(
        False, list(flags.values())
    )
    is_sprint_complete = F.col("has_sprint") | (F.col("season") < first_sprint_season)
    return status.withColumn(
        "is_complete", F.col("has_race") & F.col("has_quali") & is_sprint_complete
    )


def file_inventory(schedule: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Report file state ('absent', 'empty' or 'present') and line counts per scheduled season and session type."""
    seasons = schedule.select(*SERIES_SEASON_KEY).distinct()
    expected = seasons.select(
        "*",
        explode_records(
            {"session_type": session_type} for session_type in SESSION_LABELS
        ),
    )
    state = (
        F.when(F.col("is_empty"), "empty")
        .when(~F.col("is_empty"), "present")
        .otherwise("absent")
    )
    counts = [
        F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
        for name in ("n_rows", "n_rejected")
    ]
    return expected.join(line_counts, SEASON_FILE_KEY, "left").select(
        *SEASON_FILE_KEY, state.alias("file_state"), *counts
    )


def find_unfetched_sessions(expected: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return expected sessions for which no fetch returned results, with the attempt count and last error."""
    fetch_stats = fetches.groupBy(*SESSION_KEY).agg(
        F.count_distinct("fetch_id").alias("attempts"),
        F.max_by("error_text", "fetch_id").alias("last_error"),
        F.bool_or(F.col("error_text").isNull() & (entry_count() > 0)).alias("answered"),
    )
    missing = expected.join(fetch_stats, SESSION_KEY, "left").filter(
        ~F.col("answered").eqNullSafe(True)
    )
    return missing.select(
        *expected.columns,
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        "last_error",
    )


def find_uncached_sessions(expected: DataFrame, cached_rows: DataFrame) -> DataFrame:
    """Return expected sessions missing from their season file, with the number of events in that file."""
    session_key = [*SEASON_FILE_KEY, "event_name"]
    cached_sessions = checkpoint(cached_rows.select(*session_key).distinct())
    event_counts = cached_sessions.groupBy(*SEASON_FILE_KEY).agg(
        F.count("event_name").alias("cached_events")
    )
    missing = attach(
        anti_join(expected, cached_sessions, session_key), event_counts, SEASON_FILE_KEY
    )
    return missing.select(
        *expected.columns, F.coalesce("cached_events", F.lit(0)).alias("cached_events")
    )


def find_unstored_sessions(expected: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return expected sessions with no rows in `sessions`; `whole_event` is true if the entire event is missing."""
    stored = (
        sessions.select(*SESSION_KEY)
        .distinct()
        .groupBy(*EVENT_KEY)
        .agg(F.collect_set("session_type").alias("types"))
    )
    is_event_missing = F.col("types").isNull()
    is_stored = F.array_contains("types", F.col("session_type"))
    missing = expected.join(stored, EVENT_KEY, "left").filter(
        is_event_missing | ~is_stored
    )
    return missing.select(*expected.columns, is_event_missing.alias("whole_event"))


def load_counts(sessions: DataFrame, current_season: int) -> DataFrame:
    """Count rows and events per session type, split into historical and current season. Always returns six rows."""
    is_current = (F.col("season") == current_season).alias("is_current")
    per_event = (
        sessions.groupBy(*SESSION_KEY)
        .agg(F.count("*").alias("n_rows"))
        .select(
            "session_type",
            is_current,
            "n_rows",
            F.col("event_name").isNotNull().alias("is_event"),
        )
    )
    zero_count_rows = [
        {
            "session_type": session_type,
            "is_current": current,
            "n_rows": 0,
            "is_event": False,
        }
        for session_type in SESSION_LABELS
        for current in (False, True)
    ]
    return (
        per_event.unionByName(create_literal_df(sessions.sparkSession, zero_count_rows))
        .groupBy("session_type", "is_current")
        .agg(F.sum("n_rows").alias("n_rows"), F.count_if("is_event").alias("n_events"))
    )
