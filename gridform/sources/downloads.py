"""Process the timing service's call log. Each run downloads one season of one series, session by session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.columns import SEASON_FILE_KEY, SERIES_SEASON_KEY, SESSION_LABELS
from gridform.functions.times import micros_to_seconds
from gridform.functions.values import empty_to_null, entry_count, nan_to_null
from gridform.operators.running import with_running_total
from gridform.operators.skew import attach, semi_join, semi_join_batch
from gridform.runtime import checkpoint

# Matches the service's rate limit errors: "calls/h" (case-sensitive) or "limit" (case-insensitive).
RATE_LIMIT_PATTERN = "calls/h|(?i:limit)"

SAVED = "saved"


def get_latest_calls(fetches: DataFrame) -> DataFrame:
    """Return the deduplicated calls of each season's latest run, regardless of its outcome.

    The `entries` array is replaced by its count, `n_entries`.
    """
    calls = fetches.withColumn("n_entries", entry_count()).drop("entries")
    latest_runs = fetches.groupBy(*SERIES_SEASON_KEY).agg(
        F.max("run_id").alias("run_id")
    )
    return checkpoint(
        attach(
            calls, latest_runs, [*SERIES_SEASON_KEY, "run_id"], "left_semi"
        ).dropDuplicates(["fetch_id"])
    )


def explode_downloaded_rows(calls: DataFrame, fetches: DataFrame) -> DataFrame:
    """Explode successful calls from `get_latest_calls` into one row per entry, with event and per-file row number.

    Row offsets are computed from call metadata alone, so only the required entries are shuffled, and only once.
    """
    successful_calls = calls.filter(F.col("error_text").isNull()).select(
        *SEASON_FILE_KEY, "fetch_id", "event_name", "n_entries"
    )
    call_offsets = with_running_total(
        successful_calls,
        SEASON_FILE_KEY,
        ["fetch_id"],
        F.col("n_entries"),
        before="earlier",
    )
    entries = semi_join_batch(
        successful_calls, fetches.select("fetch_id", "entries"), ["fetch_id"]
    )
    entries_with_offsets = entries.dropDuplicates(["fetch_id"]).join(
        call_offsets, "fetch_id"
    )
    entry = F.col("entry")
    return entries_with_offsets.select(
        "*", F.posexplode("entries").alias("index", "entry")
    ).select(
        *SEASON_FILE_KEY,
        (F.col("earlier") + F.col("index") + 1).cast("int").alias("row_no"),
        "event_name",
        empty_to_null(entry["driver"]).alias("driver"),
        empty_to_null(entry["team"]).alias("team"),
        nan_to_null(entry["pos"]).alias("pos"),
        nan_to_null(entry["grid_pos"]).alias("grid_pos"),
        empty_to_null(entry["status"]).alias("status"),
        nan_to_null(entry["points"]).alias("points"),
        *[
            micros_to_seconds(entry[f"{lap}_us"]).alias(f"{lap}_s")
            for lap in ("q1", "q2", "q3")
        ],
    )


def classify_run_outcomes(calls: DataFrame) -> DataFrame:
    """Classify each run from `get_latest_calls` as 'stopped' (rate-limited), 'saved' (cacheable) or 'incomplete'."""
    succeeded = F.col("error_text").isNull()
    row_counts = {
        f"{label}_rows": F.sum(
            F.when(
                succeeded & (F.col("session_type") == session_type), F.col("n_entries")
            ).otherwise(0)
        )
        for session_type, label in SESSION_LABELS.items()
    }
    outcome = (
        F.when(F.bool_or(F.col("error_text").rlike(RATE_LIMIT_PATTERN)), "stopped")
        .when((row_counts["race_rows"] > 0) & (row_counts["quali_rows"] > 0), SAVED)
        .otherwise("incomplete")
    )
    return calls.groupBy(*SERIES_SEASON_KEY, "run_id").agg(
        outcome.alias("outcome"),
        *[count.alias(name) for name, count in row_counts.items()],
        F.count_if(~succeeded).alias("failed_calls"),
    )


def select_rows_to_save(results: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the race, qualifying and sprint rows of runs whose outcome is 'saved'."""
    supported_results = results.filter(F.col("session_type").isin(*SESSION_LABELS))
    return semi_join(
        supported_results, outcomes.filter(F.col("outcome") == SAVED), SERIES_SEASON_KEY
    )
