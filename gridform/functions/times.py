"""Parsing and formatting of lap times and session start times."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DayTimeIntervalType, StringType

from gridform.functions.values import nan_to_null

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_DURATION_PATTERN = rf"^\d+ days {_TIME_PATTERN}(?:\.\d{{1,6}})?\z"
_TIMESTAMP_PATTERN = rf"^\d{{4}}-\d\d-\d\d {_TIME_PATTERN}[+-]\d\d:\d\d\z"


def micros_to_seconds(micros: Column) -> Column:
    """Convert microseconds to seconds."""
    return micros / MICROS_PER_SECOND


def parse_duration(text: Column) -> Column:
    """The seconds in a text like '0 days 00:01:31.471000'; null if it has any other form."""
    days = F.substring_index(text, " ", 1).try_cast("double")
    time_part = F.substring_index(text, " ", -1)
    hours, minutes, seconds = (
        F.substring(time_part, start, 2).try_cast("bigint") for start in (1, 4, 7)
    )
    fraction = F.rpad(F.substring(time_part, 10, 6), 6, "0").try_cast("bigint")
    micros = days * MICROS_PER_DAY + (
        ((hours * 60 + minutes) * 60 + seconds) * MICROS_PER_SECOND + fraction
    )
    return F.when(text.rlike(_DURATION_PATTERN), micros_to_seconds(micros))


def format_duration(seconds: Column) -> Column:
    """Format seconds as a `parse_duration` string with microsecond precision, or null if negative."""
    micros = F.rint(seconds * MICROS_PER_SECOND).try_cast("bigint")
    days, hours, minutes, whole_seconds = (
        F.call_function("div", micros, F.lit(unit_secs * MICROS_PER_SECOND))
        for unit_secs in (86_400, 3_600, 60, 1)
    )
    parts = (days, hours % 24, minutes % 60, whole_seconds % 60)
    return F.when(
        micros >= 0,
        F.format_string(
            "%d days %02d:%02d:%02d.%06d", *parts, micros % MICROS_PER_SECOND
        ),
    )


def lap_seconds(lap_time: Column, data_type: DataType) -> Column:
    """Convert a lap time stored as a duration string, an interval or numeric seconds to seconds."""
    if isinstance(data_type, StringType):
        return parse_duration(lap_time)
    if isinstance(data_type, DayTimeIntervalType):
        return lap_time.cast(DayTimeIntervalType()).cast("decimal(20,6)").cast("double")
    return nan_to_null(lap_time.cast("double"))


def parse_timestamp(text: Column) -> Column:
    """The instant in a text like '2025-09-14 15:00:00+05:30'; null if it has any other form."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
