"""Input table schemas. Columns declared non-nullable here must be present in the input."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from gridform.columns import SESSION_LABELS

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
INSTANT = TimestampType()


def _build_schema(
    required: dict[str, DataType], optional: dict[str, DataType]
) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name in optional)
            for name, data_type in (required | optional).items()
        ]
    )


_EVENT_FIELDS = {"series_id": LONG, "season": INT, "round_no": INT, "event_name": TEXT}
_NAME_FIELDS = {"driver": TEXT, "team": TEXT}
_OUTCOME_FIELDS = {"grid_pos": DOUBLE, "status": TEXT, "points": DOUBLE}
_ENTRIES_TYPE = ArrayType(
    _build_schema(
        {},
        {
            **_NAME_FIELDS,
            "pos": DOUBLE,
            **_OUTCOME_FIELDS,
            "q1_us": LONG,
            "q2_us": LONG,
            "q3_us": LONG,
        },
    )
)


def _results_schema(position_column: str) -> StructType:
    """Build the schema shared by race, qualifying and sprint results. Their descriptive columns are never read."""
    return _build_schema(
        {"result_id": LONG, **_EVENT_FIELDS, **_NAME_FIELDS},
        {
            "loaded_at": INSTANT,
            position_column: DOUBLE,
            **_OUTCOME_FIELDS,
            "q1": TEXT,
            "q2": TEXT,
            "q3": TEXT,
            "laps": DOUBLE,
        },
    )


RESULT_TABLES = {
    session_type: f"{label}_results" for session_type, label in SESSION_LABELS.items()
}
OPTIONAL_TABLES = {"sprint_results", "season_files"}

SCHEMAS = {
    "race_results": _results_schema("finish_pos"),
    "quali_results": _results_schema("quali_pos"),
    "sprint_results": _results_schema("finish_pos"),
    "event_schedule": _build_schema(
        _EVENT_FIELDS,
        {
            "event_format": TEXT,
            "event_date": INSTANT,
            **{
                f"session{slot}{suffix}": TEXT
                for slot in range(1, 6)
                for suffix in ("", "_date")
            },
        },
    ),
    "season_files": _build_schema(
        {"series_id": LONG, "file_name": TEXT, "csv_text": TEXT}, {}
    ),
    "session_fetches": _build_schema(
        {
            "fetch_id": LONG,
            "run_id": LONG,
            **_EVENT_FIELDS,
            "session_type": TEXT,
            "entries": _ENTRIES_TYPE,
        },
        {"error_text": TEXT},
    ),
    "live_sessions": _build_schema(
        {
            "snapshot_id": LONG,
            "landed_at": INSTANT,
            "published_at": INSTANT,
            **_EVENT_FIELDS,
            "session_type": TEXT,
            "entries": _ENTRIES_TYPE,
        },
        {},
    ),
    "forecasts": _build_schema(
        {
            "forecast_id": LONG,
            "issued_at": INSTANT,
            "forecaster": TEXT,
            "season": INT,
            "event_name": TEXT,
            **_NAME_FIELDS,
            "probability": DOUBLE,
        },
        {},
    ),
}
