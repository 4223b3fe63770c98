"""Jobs that read the event calendars."""

from pyspark.sql import DataFrame, SparkSession

from gridform.columns import RACE
from gridform.operators import coverage, schedule
from gridform.operators.ranking import get_latest_events
from gridform.settings import DEFAULTS, Settings
from gridform.workspace import Workspace


def schedule_scan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode the five session slots of each event into rows with start timestamps."""
    return schedule.explode_session_slots(
        Workspace(spark, data_dir, settings).table("event_schedule")
    )


def completed_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the race weekends scheduled up to `settings.as_of`."""
    return schedule.get_completed_events(
        Workspace(spark, data_dir, settings).calendar, settings.as_of
    )


def expected_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the sessions that should have results by now."""
    return Workspace(spark, data_dir, settings).expected_sessions


def missing_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the sessions that should have results by now but were never loaded."""
    workspace = Workspace(spark, data_dir, settings)
    return coverage.find_unstored_sessions(
        workspace.expected_sessions, workspace.raw_sessions()
    )


def latest_event(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest race with stored results for each series, as a measure of data freshness."""
    return get_latest_events(Workspace(spark, data_dir, settings).cleaned(RACE))


def upcoming_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List this season's races that have not started yet."""
    return schedule.get_upcoming_events(
        Workspace(spark, data_dir, settings).table("event_schedule"), settings.as_of
    )


def next_event(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the next race for each series and whether its sprint has started."""
    return Workspace(spark, data_dir, settings).next_events
