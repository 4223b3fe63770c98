"""Derive completed events, expected sessions and upcoming events from the schedule."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.columns import QUALI, RACE, SERIES_EVENT_KEY, SPRINT
from gridform.functions.times import parse_timestamp
from gridform.operators.frames import top_n_per_key

# A weekend has five session slots, and the race is in the last one.
SESSION_SLOTS = range(1, 6)
RACE_SLOT = 5

TESTING_FORMAT = "testing"
SPRINT_SESSION_NAME = "Sprint"


def _session_start(slot: int) -> Column:
    return parse_timestamp(F.col(f"session{slot}_date"))


def _slots() -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(slot).alias("slot_no"),
                F.col(f"session{slot}").alias("session_name"),
                _session_start(slot).alias("starts_at"),
            )
            for slot in SESSION_SLOTS
        ]
    )


def _is_race_weekend() -> Column:
    return ~F.col("event_format").eqNullSafe(TESTING_FORMAT)


def _has_sprint() -> Column:
    return F.col("event_format").rlike("(?i)sprint")


def explode_session_slots(schedule: DataFrame) -> DataFrame:
    """Return one row per event and slot, with the session name and start timestamp."""
    events = schedule.distinct()
    return events.select(*SERIES_EVENT_KEY, "event_format", F.inline(_slots()))


def get_completed_events(schedule: DataFrame, as_of: datetime) -> DataFrame:
    """Return the race weekends dated on or before `as_of`, plus those with a null date."""
    is_past_or_undated = F.col("event_date").isNull() | (
        F.col("event_date") <= F.lit(as_of)
    )
    completed = schedule.filter(_is_race_weekend() & is_past_or_undated)
    return completed.select(*SERIES_EVENT_KEY, "event_format", "event_date").distinct()


def expected_sessions(
    schedule: DataFrame, as_of: datetime, first_sprint_season: int
) -> DataFrame:
    """Return the sessions that should have results: the race, qualifying and any sprint of each completed event."""
    sprint = F.when((F.col("season") >= first_sprint_season) & _has_sprint(), SPRINT)
    session_types = F.array_compact(F.array(F.lit(RACE), F.lit(QUALI), sprint))
    return get_completed_events(schedule, as_of).select(
        *SERIES_EVENT_KEY, F.explode(session_types).alias("session_type")
    )


def _filter_future_races(schedule: DataFrame, as_of: datetime) -> DataFrame:
    current_season = schedule.filter(
        (F.col("season") == as_of.astimezone(UTC).year) & _is_race_weekend()
    )
    races = current_season.withColumn("race_starts_at", _session_start(RACE_SLOT))
    return races.filter(F.col("race_starts_at") > F.lit(as_of))


def get_upcoming_events(schedule: DataFrame, as_of: datetime) -> DataFrame:
    """Return the current season's race weekends with a known race start time after `as_of`."""
    return (
        _filter_future_races(schedule, as_of)
        .select(*SERIES_EVENT_KEY, "event_format", "race_starts_at")
        .distinct()
    )


def _sprint_start() -> Column:
    first_sprint = F.get(
        F.filter(_slots(), lambda slot: slot["session_name"] == SPRINT_SESSION_NAME), 0
    )
    return F.when(_has_sprint(), first_sprint["starts_at"]).alias("sprint_starts_at")


def next_events(schedule: DataFrame, as_of: datetime) -> DataFrame:
    """Return each series' next event, with its sprint start time and whether the sprint has started."""
    upcoming = _filter_future_races(schedule, as_of).select(
        *SERIES_EVENT_KEY, "race_starts_at", _sprint_start()
    )
    next_per_series = top_n_per_key(
        upcoming, ["series_id"], ["round_no", "event_name"], 1, "_rank"
    ).drop("_rank")
    return with_sprint_started(next_per_series, F.lit(as_of))


def get_events_as_of_race_start(schedule: DataFrame) -> DataFrame:
    """Return every event with a known race start time, in the `next_events` schema and evaluated as of that time."""
    events = schedule.select(
        *SERIES_EVENT_KEY,
        _session_start(RACE_SLOT).alias("race_starts_at"),
        _sprint_start(),
    )
    return with_sprint_started(
        events.dropna(subset="race_starts_at").distinct(), F.col("race_starts_at")
    )


def with_sprint_started(events: DataFrame, as_of: Column) -> DataFrame:
    """Set `sprint_started` to whether the event has a sprint with a known start time before `as_of`."""
    return events.withColumn(
        "sprint_started", F.coalesce(F.col("sprint_starts_at") < as_of, F.lit(False))
    )
