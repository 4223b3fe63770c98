"""Load whole seasons from the cache where it is complete, otherwise from the latest download."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.columns import (
    RACE,
    SEASON_FILE_KEY,
    SERIES_SEASON_KEY,
    SESSION_LABELS,
    SPRINT,
)
from gridform.functions.values import has_driver_and_team
from gridform.operators.coverage import cache_status
from gridform.operators.frames import union_by_name
from gridform.operators.running import with_row_number, with_running_total
from gridform.operators.skew import (
    attach,
    semi_join,
    anti_join,
    spread,
    semi_join_batch,
)
from gridform.runtime import checkpoint
from gridform.sources.downloads import (
    explode_downloaded_rows,
    get_latest_calls,
    select_rows_to_save,
    classify_run_outcomes,
)
from gridform.sources.season_csv import ENTRY_COLUMNS, line_counts, parse_rows
from gridform.sources.season_folder import to_season_files


@dataclass(frozen=True)
class SeasonCache:
    """The cached `files`, as returned by `season_files`, and any rows `saved` by later downloads.

    Saved rows override the file with the same season and session type.
    """

    files: DataFrame
    saved: DataFrame | None = None

    def status(self, schedule_df: DataFrame, first_sprint_season: int) -> DataFrame:
        """Return the `cache_status` of every scheduled season."""
        cached_keys_df = union_by_name(
            df.select(*SEASON_FILE_KEY)
            for df in (self.files, self.saved)
            if df is not None
        )
        return cache_status(schedule_df, cached_keys_df, first_sprint_season)

    def of_seasons(self, seasons_df: DataFrame) -> SeasonCache:
        """Filter the cache to the given seasons so that other files are never parsed."""
        saved_df = (
            None
            if self.saved is None
            else semi_join_batch(seasons_df, self.saved, SERIES_SEASON_KEY)
        )
        return SeasonCache(
            semi_join_batch(seasons_df, self.files, SERIES_SEASON_KEY), saved_df
        )

    def all_files(self) -> DataFrame:
        """Return all files, including the saved rows serialized in the same format."""
        if self.saved is None:
            return self.files
        saved_files_df = to_season_files(self.saved)
        return self._overlay(self.files.select(*saved_files_df.columns), saved_files_df)

    def rows(self) -> DataFrame:
        """Return the result rows of all files."""
        return self._overlay(parse_rows(spread(self.files)), self.saved)

    def line_counts(self) -> DataFrame:
        """Count the parsed and rejected lines of each file, and flag empty files."""
        agg_exprs = [
            F.lit(False).alias("is_empty"),
            F.count("*").alias("n_rows"),
            F.lit(0).alias("n_rejected"),
        ]
        saved_counts_df = (
            None
            if self.saved is None
            else self.saved.groupBy(*SEASON_FILE_KEY).agg(*agg_exprs)
        )
        return self._overlay(line_counts(spread(self.files)), saved_counts_df)

    @staticmethod
    def _overlay(base_df: DataFrame, saved_df: DataFrame | None) -> DataFrame:
        return (
            base_df
            if saved_df is None
            else anti_join(base_df, saved_df, SEASON_FILE_KEY).unionByName(saved_df)
        )


@dataclass(frozen=True)
class SeasonLoadResult:
    """The loaded `rows`, each tagged with its `origin`, and the download `outcomes`."""

    rows: DataFrame
    outcomes: DataFrame


def load_seasons(
    schedule_df: DataFrame,
    cache: SeasonCache,
    fetches_df: DataFrame,
    first_sprint_season: int,
) -> SeasonLoadResult:
    """Load each scheduled season from either the cache or the download log `fetches_df`, never from both."""
    status_df = checkpoint(cache.status(schedule_df, first_sprint_season))
    cached_df = cache.of_seasons(status_df.filter("is_complete")).rows()
    calls_df = get_latest_calls(
        semi_join(
            fetches_df, status_df.filter(~F.col("is_complete")), SERIES_SEASON_KEY
        )
    )
    downloaded_df = explode_downloaded_rows(calls_df, fetches_df)
    results_df = cached_df.withColumn("origin", F.lit("cache")).unionByName(
        downloaded_df.withColumn("origin", F.lit("download"))
    )
    return SeasonLoadResult(results_df, classify_run_outcomes(calls_df))


def build_backfill_files(
    incomplete_df: DataFrame, fetches_df: DataFrame, first_sprint_season: int
) -> DataFrame:
    """Build files from valid downloads for seasons with an incomplete `cache_status`, in a crash-safe write order.

    A season's files share a partition, with its missing required files sorted last. If the write is interrupted,
    the season therefore remains incomplete and is rewritten in full.
    """
    calls_df = get_latest_calls(semi_join(fetches_df, incomplete_df, SERIES_SEASON_KEY))
    files_df = to_season_files(
        select_rows_to_save(
            explode_downloaded_rows(calls_df, fetches_df),
            classify_run_outcomes(calls_df),
        )
    )
    session_type = F.col("session_type")
    is_missing = F.coalesce(
        *[
            F.when(session_type == session, ~F.col(f"has_{label}"))
            for session, label in SESSION_LABELS.items()
        ]
    )
    is_required = (session_type != SPRINT) | (F.col("season") >= first_sprint_season)
    partitioned_df = files_df.join(incomplete_df, SERIES_SEASON_KEY).repartition(
        *SERIES_SEASON_KEY
    )
    return checkpoint(
        partitioned_df.sortWithinPartitions(
            *SERIES_SEASON_KEY, is_missing & is_required
        ).select(*files_df.columns)
    )


def to_raw_results(df: DataFrame, schedule_df: DataFrame) -> DataFrame:
    """Map loaded rows to the result table columns, setting a rejection `reason` on invalid rows.

    Files have no round or ID, so the round is looked up in the schedule and the row number is used as the ID.
    """
    join_keys = [*SERIES_SEASON_KEY, "event_name"]
    joined_df = attach(
        df, schedule_df.select(*join_keys, "round_no").distinct(), join_keys
    )
    reason = F.when(~has_driver_and_team(), "no_name").when(
        F.col("round_no").isNull(), "not_scheduled"
    )
    renamed_df = joined_df.withColumnsRenamed(
        {"row_no": "result_id", "q1_s": "q1", "q2_s": "q2", "q3_s": "q3"}
    )
    return _with_positions(renamed_df).withColumn("reason", reason)


def parse_results_in_file_order(files_df: DataFrame) -> DataFrame:
    """Parse the output of `season_files` into the result table columns when no schedule is available.

    Rounds follow the order of events in the season's race file; events found only in other files
    come after those. IDs increase with the row order of a file and are unique per session type.
    """
    parsed_df = checkpoint(
        parse_rows(files_df, [*ENTRY_COLUMNS, "q1", "q2", "q3", "laps"])
    )
    event_keys = [*SERIES_SEASON_KEY, "event_name"]
    sort_key = F.struct(
        F.col("event_name").isNull(),
        F.col("session_type") != RACE,
        "session_type",
        "row_no",
    )
    events_df = parsed_df.groupBy(*event_keys).agg(
        F.min(sort_key).alias("_first"), F.max("row_no").alias("_rows")
    )
    rounds_df = with_row_number(events_df, SERIES_SEASON_KEY, ["_first"], "round_no")
    seasons_df = rounds_df.groupBy(*SERIES_SEASON_KEY).agg(
        F.max("_rows").alias("_rows")
    )
    offsets_df = with_running_total(
        seasons_df, [], SERIES_SEASON_KEY, F.col("_rows"), before="_earlier"
    ).drop("_rows")
    joined_df = attach(
        parsed_df,
        attach(rounds_df.drop("_first", "_rows"), offsets_df, SERIES_SEASON_KEY),
        event_keys,
    )
    results_df = joined_df.withColumn(
        "result_id", F.col("_earlier") + F.col("row_no")
    ).drop("_earlier", "row_no")
    return _with_positions(results_df)


def _with_positions(df: DataFrame) -> DataFrame:
    return df.withColumns({"finish_pos": F.col("pos"), "quali_pos": F.col("pos")}).drop(
        "pos"
    )
