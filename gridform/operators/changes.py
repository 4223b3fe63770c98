"""Change detection between incoming rows and a stored table."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.columns import (
    ENTRANT_KEY,
    NAME_COLUMNS,
    NUMERIC_FEATURES,
    SERIES_EVENT_KEY,
    SERIES_SEASON_KEY,
)
from gridform.functions.values import empty_to_null
from gridform.operators.frames import get_latest_records
from gridform.operators.skew import semi_join
from gridform.runtime import checkpoint

SESSION_RESULT_COLUMNS = [
    "session_type",
    *SERIES_EVENT_KEY,
    *NAME_COLUMNS,
    "pos",
    "grid_pos",
    "status",
    "points",
    "best_quali_s",
]

# Features and results within these absolute tolerances are treated as unchanged.
FEATURE_TOLERANCE = 1e-6
RESULT_TOLERANCE = 1e-7


def as_session_results(clean_sessions: DataFrame) -> DataFrame:
    """Convert unioned clean sessions to the live feed schema, where all session types share `pos` and `points`."""
    coalesced = {
        "pos": F.coalesce("finish_pos", "quali_pos"),
        "points": F.coalesce("points", "sprint_points"),
    }
    return clean_sessions.withColumns(coalesced).select(*SESSION_RESULT_COLUMNS)


def classify_result_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Tag each incoming session result as 'replaced' if its entrant is already stored, otherwise 'inserted'."""
    join_key = ["session_type", *ENTRANT_KEY]
    existing = stored.select(*join_key, F.lit("replaced").alias("change_type"))
    change_type = F.coalesce("change_type", F.lit("inserted")).alias("change_type")
    return incoming.join(existing, join_key, "left").select(
        *SESSION_RESULT_COLUMNS, change_type
    )


def feature_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming feature rows that are new ('inserted') or differ from the stored rows ('updated')."""
    value_cols = [*NUMERIC_FEATURES, "top5"]
    existing = stored.select(*ENTRANT_KEY, F.struct(*value_cols).alias("_stored"))
    changed = reduce(
        or_,
        [_values_differ(F.col(name), F.col("_stored")[name]) for name in value_cols],
    )
    change_type = (
        F.when(F.col("_stored").isNull(), "inserted")
        .when(changed, "updated")
        .alias("change_type")
    )
    classified = incoming.join(existing, ENTRANT_KEY, "left").select(
        *incoming.columns, change_type
    )
    return classified.filter(F.col("change_type").isNotNull())


def find_cache_mismatches(cached_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return entrants that are 'only_cached', 'only_stored' or 'changed', for sessions present in both inputs.

    `cached_rows` are season file rows, deduplicated to the latest per entrant; `stored` comes from `as_session_results`.
    """
    session_key = [*SERIES_SEASON_KEY, "event_name", "session_type"]
    key = [*session_key, *NAME_COLUMNS]
    value_cols = ["pos", "grid_pos", "status", "points", "best_quali_s"]
    with_best_lap = cached_rows.dropna(subset=key).withColumn(
        "best_quali_s", F.least("q1_s", "q2_s", "q3_s")
    )
    cached_side = get_latest_records(
        with_best_lap.select(*key, "row_no", F.struct(*value_cols).alias("cached")),
        key,
        ["row_no"],
    )
    stored = stored.withColumn("status", empty_to_null(F.col("status")))
    stored_side = stored.select(*key, F.struct(*value_cols).alias("stored"))

    cached_col = F.col("cached")
    stored_col = F.col("stored")
    diffs = [
        _values_differ(cached_col[name], stored_col[name], RESULT_TOLERANCE)
        for name in value_cols
        if name != "status"
    ]
    changed = reduce(or_, diffs, ~cached_col["status"].eqNullSafe(stored_col["status"]))
    finding = (
        F.when(stored_col.isNull(), "only_cached")
        .when(cached_col.isNull(), "only_stored")
        .when(changed, "changed")
    )
    output_cols = [
        F.col(side)[name].alias(f"{side}_{name}")
        for name in value_cols
        for side in ("cached", "stored")
    ]
    compared = checkpoint(
        cached_side.join(stored_side, key, "full").select(
            *key, finding.alias("finding"), *output_cols
        )
    )
    has_side = [
        F.bool_or(~F.col("finding").eqNullSafe(f"only_{side}"))
        for side in ("cached", "stored")
    ]
    shared_sessions = (
        compared.groupBy(*session_key)
        .agg((has_side[0] & has_side[1]).alias("is_shared"))
        .filter("is_shared")
    )
    return semi_join(compared.dropna(subset="finding"), shared_sessions, session_key)


def _values_differ(
    left: Column, right: Column, tolerance: float = FEATURE_TOLERANCE
) -> Column:
    return (left.isNull() != right.isNull()) | (F.abs(left - right) > tolerance)
