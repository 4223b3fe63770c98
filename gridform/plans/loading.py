"""Jobs that ingest results from cached files, downloads and the live feed, and audit the stored data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.columns import (
    QUALI,
    RACE,
    RESULT_BASE_COLUMNS,
    SEASON_FILE_KEY,
    SERIES_SEASON_KEY,
    SESSION_KEY,
    SESSION_LABELS,
)
from gridform.functions.values import nan_to_null
from gridform.operators import changes, coverage
from gridform.operators.cleaning import QUALI_LAPS, clean_results
from gridform.operators.form import build_features
from gridform.operators.live import session_results
from gridform.operators.skew import broadcast_if_small, semi_join, anti_join, spread
from gridform.operators.weekend import build_weekend
from gridform.runtime import checkpoint
from gridform.settings import DEFAULTS, Settings
from gridform.sources import downloads, season_csv
from gridform.sources.schemas import RESULT_TABLES
from gridform.sources.season_folder import read_season_files, write_season_files
from gridform.sources.seasons import (
    SeasonCache,
    SeasonLoadResult,
    to_raw_results,
    build_backfill_files,
    load_seasons,
    parse_results_in_file_order,
)
from gridform.sources.store import StoredTable
from gridform.sources.tables import write_tables
from gridform.workspace import Workspace

SESSION_PARTITION_COLUMNS = ["session_type", "season"]


def _read_cached_files(workspace: Workspace) -> DataFrame:
    csv_dir = workspace.settings.csv_dir
    files = (
        season_csv.read_season_folder(workspace.spark, str(csv_dir))
        if csv_dir
        else workspace.table("season_files")
    )
    return season_csv.season_files(files)


def _saved_seasons_table(workspace: Workspace) -> StoredTable:
    cache_dir = workspace.settings.cache_dir or f"{workspace.out_dir}/season_cache"
    return StoredTable(workspace.spark, cache_dir, SESSION_PARTITION_COLUMNS, "csv")


def _load_season_cache(workspace: Workspace) -> SeasonCache:
    saved_seasons = _saved_seasons_table(workspace)
    return SeasonCache(
        _read_cached_files(workspace),
        saved_seasons.read() if saved_seasons.exists() else None,
    )


def _find_incomplete_seasons(workspace: Workspace, cache: SeasonCache) -> DataFrame:
    status = cache.status(workspace.calendar, workspace.settings.first_sprint_season)
    return status.filter(~F.col("is_complete")).drop("is_complete")


def _load(workspace: Workspace) -> SeasonLoadResult:
    return load_seasons(
        workspace.calendar,
        _load_season_cache(workspace),
        workspace.table("session_fetches"),
        workspace.settings.first_sprint_season,
    )


def season_csv_scan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the cached season CSV files, whose headers may differ, into one typed table.

    Lines that do not match their header are written to `rejected_lines`.
    """
    workspace = Workspace(spark, data_dir, settings)
    files = spread(_read_cached_files(workspace))
    workspace.output("rejected_lines").replace(season_csv.get_rejected_lines(files))
    return season_csv.parse_rows(files)


def cache_inventory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each scheduled season's cache files as absent, empty or present, and summarize their contents."""
    workspace = Workspace(spark, data_dir, settings)
    return coverage.file_inventory(
        workspace.calendar, _load_season_cache(workspace).line_counts()
    )


def seasons_to_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the seasons that are missing a cache file and must be downloaded again."""
    workspace = Workspace(spark, data_dir, settings)
    return _find_incomplete_seasons(workspace, _load_season_cache(workspace))


def pending_fetches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the unfetched sessions of uncached seasons so that a download can resume."""
    workspace = Workspace(spark, data_dir, settings)
    required_sessions = semi_join(
        workspace.expected_sessions,
        _find_incomplete_seasons(workspace, _load_season_cache(workspace)),
        SERIES_SEASON_KEY,
    )
    return coverage.find_unfetched_sessions(
        required_sessions, workspace.table("session_fetches")
    )


def stale_cache_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the sessions that a load would silently miss because their season's cache is considered complete."""
    workspace = Workspace(spark, data_dir, settings)
    cache = _load_season_cache(workspace)
    expected_in_cache = anti_join(
        workspace.expected_sessions,
        _find_incomplete_seasons(workspace, cache),
        SERIES_SEASON_KEY,
    )
    return coverage.find_uncached_sessions(expected_in_cache, cache.rows())


def cache_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find entrants whose cached and stored results differ, since cached files never receive corrections."""
    workspace = Workspace(spark, data_dir, settings)
    return changes.find_cache_mismatches(
        _load_season_cache(workspace).rows(),
        changes.as_session_results(workspace.cleaned_sessions()),
    )


def session_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten each season's latest download into result rows and write them to `downloaded_results`."""
    workspace = Workspace(spark, data_dir, settings)
    fetches = workspace.table("session_fetches")
    results = downloads.explode_downloaded_rows(
        downloads.get_latest_calls(fetches), fetches
    )
    return workspace.publish("downloaded_results", results, SESSION_PARTITION_COLUMNS)


def season_download(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cache each season's latest download as CSV, unless it was rate-limited or lacks race or qualifying results.

    Returns one row per season with the outcome and the row count read back from the files.
    """
    workspace = Workspace(spark, data_dir, settings)
    fetches = workspace.table("session_fetches")
    calls = downloads.get_latest_calls(fetches)
    outcomes = downloads.classify_run_outcomes(calls)
    cache = _saved_seasons_table(workspace)
    cache.upsert(
        downloads.select_rows_to_save(
            downloads.explode_downloaded_rows(calls, fetches), outcomes
        ),
        SERIES_SEASON_KEY,
    )
    row_counts = (
        cache.read().groupBy(*SERIES_SEASON_KEY).agg(F.count("*").alias("rows_written"))
    )
    saved_counts = row_counts.withColumn("outcome", F.lit(downloads.SAVED))
    report = outcomes.join(
        saved_counts, [*SERIES_SEASON_KEY, "outcome"], "left"
    ).fillna(0, ["rows_written"])
    return report.select(*outcomes.columns, "rows_written")


def season_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load every season up to the current one, from the cache if complete and from downloads otherwise.

    Valid downloads are upserted into the cache for the next load. The rows are written to `loaded_results`
    and their counts to `load_counts`.
    """
    workspace = Workspace(spark, data_dir, settings)
    load_result = _load(workspace)
    results = workspace.publish(
        "loaded_results",
        load_result.rows.withColumn("is_current", workspace.is_current),
        ["season"],
    )
    downloaded = results.filter(F.col("origin") == "download").drop(
        "origin", "is_current"
    )
    _saved_seasons_table(workspace).upsert(
        downloads.select_rows_to_save(downloaded, load_result.outcomes),
        SERIES_SEASON_KEY,
    )
    workspace.output("load_counts").replace(
        coverage.load_counts(results, settings.current_season)
    )
    return results


def season_cache_sync(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill a directory of season CSV files from valid downloads and return all of its rows.

    The directory is `csv_dir`. If that is unset, `csv_cache` is used and first seeded with any missing files
    from the `season_files` table. `origin` is 'download' for files that this run built from downloads.
    """
    workspace = Workspace(spark, data_dir, settings)
    csv_dir = str(settings.csv_dir or f"{workspace.out_dir}/csv_cache")

    def read_csv_dir(with_text: bool = True) -> DataFrame:
        return season_csv.season_files(read_season_files(spark, csv_dir, with_text))

    if not settings.csv_dir:
        write_season_files(
            spread(_read_cached_files(workspace)), csv_dir, replace=False
        )
    incomplete_seasons = checkpoint(
        _find_incomplete_seasons(workspace, SeasonCache(read_csv_dir(with_text=False)))
    )
    backfill_files = build_backfill_files(
        incomplete_seasons,
        workspace.table("session_fetches"),
        settings.first_sprint_season,
    )
    write_season_files(backfill_files, csv_dir, replace=True)
    origins = broadcast_if_small(
        backfill_files.select(*SEASON_FILE_KEY, F.lit("download").alias("origin"))
    )
    return (
        season_csv.parse_rows(read_csv_dir())
        .join(origins, SEASON_FILE_KEY, "left")
        .fillna("cache", ["origin"])
    )


def features_from_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the feature table directly from cached files and downloads and write it to `features_from_files`.

    Rows without a name or a scheduled event are written to `unusable_rows`.
    """
    workspace = Workspace(spark, data_dir, settings)
    raw_results = checkpoint(to_raw_results(_load(workspace).rows, workspace.calendar))
    workspace.output("unusable_rows").replace(
        raw_results.filter(F.col("reason").isNotNull())
    )
    valid_results = raw_results.filter(F.col("reason").isNull())
    sessions = [
        clean_results(
            valid_results.filter(F.col("session_type") == session_type), session_type
        )
        for session_type in SESSION_LABELS
    ]
    features = build_features(build_weekend(*sessions), settings.window)
    return workspace.publish(
        "features_from_files", features.drop("result_id"), ["season"]
    )


def import_season_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert season CSV files and saved downloads into the three result tables that other jobs read.

    The tables atomically replace those in the `imported` directory, and their union is returned.
    Rows with a null event name are written to `rows_without_event`.
    """
    workspace = Workspace(spark, data_dir, settings)
    import_dir = f"{workspace.out_dir}/imported"
    loaded_at = F.lit(settings.as_of)
    results = checkpoint(
        parse_results_in_file_order(spread(_load_season_cache(workspace).all_files()))
    ).withColumn("loaded_at", loaded_at)
    has_event = F.col("event_name").isNotNull()
    tables = {
        name: results.filter(has_event & (F.col("session_type") == session_type))
        for session_type, name in RESULT_TABLES.items()
    }
    write_tables(spark, tables, import_dir)
    workspace.output("rows_without_event").replace(results.filter(~has_event))
    return Workspace(spark, import_dir, settings).raw_sessions().drop("loaded_at")


def season_csv_sink(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the stored results of seasons with both race and qualifying data as CSV, and read them back.

    The files are written to `season_export`; re-exporting a season overwrites only that season.
    """
    workspace = Workspace(spark, data_dir, settings)
    complete_seasons = workspace.raw(RACE).select(*SERIES_SEASON_KEY).distinct()
    complete_seasons = complete_seasons.join(
        workspace.raw(QUALI).select(*SERIES_SEASON_KEY).distinct(), SERIES_SEASON_KEY
    )
    results = workspace.raw_sessions().select(
        "session_type",
        *RESULT_BASE_COLUMNS,
        nan_to_null(F.coalesce("finish_pos", "quali_pos")).alias("pos"),
        nan_to_null("grid_pos").alias("grid_pos"),
        "status",
        nan_to_null("points").alias("points"),
        *QUALI_LAPS,
    )
    export_table = workspace.output("season_export", SESSION_PARTITION_COLUMNS, "csv")
    export_table.upsert(
        semi_join(results, complete_seasons, SERIES_SEASON_KEY).distinct(),
        SERIES_SEASON_KEY,
    )
    return export_table.read()


def results_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the cleaned results to `session_results`, then upsert every session from the live feed.

    Each session is replaced in full, so entrants it no longer lists are deleted. `change_type` records
    how each row changed.
    """
    workspace = Workspace(spark, data_dir, settings)
    table = workspace.output("session_results", ["season"])
    table.replace(
        changes.as_session_results(workspace.cleaned_sessions()).withColumn(
            "change_type", F.lit("kept")
        )
    )
    table.upsert(
        changes.classify_result_changes(
            table.read(), session_results(workspace.table("live_sessions"))
        ),
        SESSION_KEY,
    )
    return table.read()


def load_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the stored rows and events per session type, for past seasons and for the current season."""
    workspace = Workspace(spark, data_dir, settings)
    return coverage.load_counts(
        workspace.raw_sessions().filter(workspace.in_loaded_seasons),
        settings.current_season,
    )
