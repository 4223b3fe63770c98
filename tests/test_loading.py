"""Tests for schema validation, the season cache, quarantine tables and idempotency of write jobs."""

from dataclasses import replace
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from gridform import Settings, StoredTable
from gridform.operators.form import build_features
from gridform.plans import cleaning, exploration, forecasts, form, loading
from gridform.plans.refresh import feature_table_refresh
from gridform.sources import season_csv
from gridform.sources.schemas import RESULT_TABLES, SCHEMAS
from gridform.sources.season_folder import to_season_files
from gridform.sources.seasons import build_backfill_files
from gridform.sources.tables import SchemaError, conform_to_schema, read_table
from gridform.sources.versions import VersionedFolder
from tests import made_up
from tests.helpers import assert_tables_equal, run_sql, collect_tuples

RESULT_KEY_SCHEMA = "result_id int, series_id long, season long, round_no int, event_name string, driver string, team string"


def read_output_table(spark, folder, name):
    return StoredTable(spark, folder / name).read()


def stop(*arguments):
    raise InterruptedError


def test_sprint_table_is_optional(spark, tmp_path):
    tables = made_up.make_edge_case_tables()
    for name in ("race_results", "quali_results"):
        made_up.write_rows(tmp_path, name, tables[name])
    assert set(
        collect_tuples(cleaning.weekend_table(spark, tmp_path), "sprint_points")
    ) == {(0.0,)}


def test_missing_optional_columns_become_typed_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1, 2024, 1, "Zeta", "A", "X", 25)], f"{RESULT_KEY_SCHEMA}, points int"
    )
    result_df = conform_to_schema(df, SCHEMAS["race_results"], "race_results")
    assert [field.dataType for field in result_df.schema] == [
        field.dataType for field in SCHEMAS["race_results"]
    ]
    assert collect_tuples(result_df, "points", "status") == [(25.0, None)]


def test_schema_error_lists_all_mismatches(spark):
    df = spark.createDataFrame([], f"{RESULT_KEY_SCHEMA}, points string").drop("team")
    with pytest.raises(
        SchemaError, match="race_results: team is absent; points is string, not double"
    ):
        conform_to_schema(df, SCHEMAS["race_results"], "race_results")


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    # The malformed lines are synthetic test data.
    files = {
        "race_2022.csv": 'Position,FullName\r\n1.0,"Lee, ""B"""\r\n\r\ncut\r\nNC, Ann \r\n"2,x\r\n',
        "series_id=7/quali_2022.csv": "FullName,Laps,Position\nCy,9,3",
        "8/sprint_2024.csv": "",
        "8/old_race_2024.csv": "FullName\nStray",
    }
    folder = tmp_path / "csv data"
    for name, text in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(text.encode())
    files_df = season_csv.season_files(
        season_csv.read_season_folder(spark, str(folder))
    )
    assert collect_tuples(
        season_csv.parse_rows(files_df),
        "series_id",
        "session_type",
        "row_no",
        "driver",
        "pos",
        "team",
    ) == [
        (0, "R", 1, 'Lee, "B"', 1, None),
        (0, "R", 2, " Ann ", None, None),
        (7, "Q", 1, "Cy", 3, None),
    ]
    assert collect_tuples(
        season_csv.get_rejected_lines(files_df), "file_name", "line", "reason"
    ) == [
        ("race_2022.csv", '"2,x', "broken_quoting"),
        ("race_2022.csv", "cut", "field_count"),
    ]
    assert collect_tuples(season_csv.line_counts(files_df).filter("is_empty")) == [
        (8, 2024, "S", True, 0, 0)
    ]


def test_load_from_csv_folder_matches_load_from_season_files_table(
    spark, odd_dir, tmp_path
):
    for file in pq.read_table(f"{odd_dir}/season_files.parquet").to_pylist():
        folder = tmp_path / str(file["series_id"])
        folder.mkdir(exist_ok=True)
        (folder / file["file_name"]).write_bytes(file["csv_text"].encode())
    loaded_df = loading.season_load(spark, odd_dir, Settings(csv_dir=str(tmp_path)))
    assert_tables_equal(loaded_df.toArrow(), run_sql(odd_dir, "season_load"))


def test_form_features_follow_row_order_of_imported_files(spark, tmp_path):
    files = {
        "race_2023.csv": "EventName,FullName,TeamName,Points\nZeta,A,X,25\n,A,X,99\nAlpha,A,X,15\n",
        "race_2024.csv": "FullName,TeamName,EventName\nA,X,Zeta\n",
        "quali_2024.csv": "FullName,TeamName,EventName,Q2\nA,X,Zeta,0 days 00:01:30\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    settings = Settings(csv_dir=tmp_path, out_dir=tmp_path / "out")
    loading.import_season_files(spark, tmp_path, settings)
    features_df = form.feature_table(spark, tmp_path / "out" / "imported")
    assert collect_tuples(
        features_df,
        "season",
        "round_no",
        "event_name",
        "driver_form_pts",
        "track_pts",
        "best_quali_s",
    ) == [
        (2023, 1, "Zeta", 0, 0, None),
        (2023, 2, "Alpha", 25, 25, None),
        (2024, 1, "Zeta", 20, 25, 90),
    ]
    assert collect_tuples(
        read_output_table(spark, tmp_path / "out", "rows_without_event"), "points"
    ) == [(99,)]


def test_missing_or_empty_folder_returns_no_files(spark, tmp_path):
    for folder in (tmp_path, tmp_path / "absent"):
        assert season_csv.read_season_folder(spark, str(folder)).isEmpty()


@pytest.fixture
def downloads_dir(tmp_path):
    """Write inputs for three uncached seasons: one complete, one rate-limited, and one missing its sprint."""
    events = [
        {"series_id": 1, "season": season, "round_no": 1, "event_name": "Zeta"}
        for season in (2022, 2023, 2024)
    ]
    entries = [
        {"driver": 'Lee, "B"', "team": " X", "pos": 1.0, "q1_us": 91_471_001},
        {"driver": None},
    ]
    api_calls = [
        event | {"session_type": session_type, "entries": entries}
        for event in events
        for session_type in "RQ"
    ]
    api_calls.append(
        events[1] | {"session_type": "R", "error_text": "Made-up error: limit reached"}
    )
    fetches = [
        call | {"fetch_id": fetch_id, "run_id": 1}
        for fetch_id, call in enumerate(api_calls)
    ]
    stale_file = {
        "series_id": 1,
        "file_name": "race_2022.csv",
        "csv_text": "FullName\nOutdated",
    }
    tables = {
        "event_schedule": events,
        "session_fetches": fetches,
        "season_files": [stale_file],
    }
    return made_up.write_tables(tmp_path / "in", tables)


def test_second_load_reads_complete_seasons_from_cache(spark, downloads_dir, tmp_path):
    settings = Settings(out_dir=tmp_path / "out", cache_dir=tmp_path / "cache")
    first_df, second_df = (
        loading.season_load(spark, downloads_dir, settings) for _ in range(2)
    )
    assert set(collect_tuples(first_df, "origin")) == {("download",)}
    assert dict(collect_tuples(second_df, "season", "origin")) == {
        2022: "cache",
        2023: "download",
        2024: "download",
    }
    assert collect_tuples(first_df.drop("origin")) == collect_tuples(
        second_df.drop("origin")
    )
    assert (
        collect_tuples(read_output_table(spark, tmp_path, "cache"), "season")
        == [(2022,)] * 4 + [(2024,)] * 4
    )
    counts_df = read_output_table(spark, tmp_path / "out", "load_counts")
    assert collect_tuples(counts_df.filter("n_rows > 0")) == [
        ("Q", False, 6, 3),
        ("R", False, 6, 3),
    ]


def test_audits_count_saved_downloads_as_cached(spark, downloads_dir, tmp_path):
    settings = Settings(cache_dir=tmp_path / "cache")
    loading.season_download(spark, downloads_dir, settings)
    assert collect_tuples(
        loading.seasons_to_load(spark, downloads_dir, settings), "season"
    ) == [(2023,), (2024,)]
    assert loading.stale_cache_sessions(spark, downloads_dir, settings).isEmpty()
    present_df = loading.cache_inventory(spark, downloads_dir, settings).filter(
        "file_state = 'present'"
    )
    assert collect_tuples(present_df, "season", "n_rows") == [
        (2022, 2),
        (2022, 2),
        (2024, 2),
        (2024, 2),
    ]


def test_download_interrupted_before_commit_saves_nothing(
    spark, downloads_dir, tmp_path, monkeypatch
):
    settings = Settings(cache_dir=tmp_path / "cache")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedFolder, "commit", stop)
        loading.season_download(spark, downloads_dir, settings)
    assert not StoredTable(spark, settings.cache_dir).exists()
    for _ in range(2):
        report_df = loading.season_download(spark, downloads_dir, settings)
        assert collect_tuples(report_df, "season", "outcome", "rows_written") == [
            (2022, "saved", 4),
            (2023, "stopped", 0),
            (2024, "saved", 4),
        ]
    assert {path.name for path in tmp_path.glob("cache/*/rows/session_type=*")} == {
        "session_type=R",
        "session_type=Q",
    }


def test_reexport_overwrites_only_exported_seasons(spark, tmp_path):
    def export(folder, drivers_by_series):
        rows = [
            {
                "result_id": ord(driver),
                "series_id": series_id,
                "season": 2024,
                "round_no": 1,
                "driver": driver,
            }
            for series_id, drivers in drivers_by_series.items()
            for driver in drivers
        ]
        data_dir = made_up.write_tables(
            tmp_path / folder, {"race_results": rows, "quali_results": rows}
        )
        return loading.season_csv_sink(
            spark, data_dir, Settings(out_dir=tmp_path / "out")
        )

    export("first", {1: "AB", 2: "C"})
    assert collect_tuples(export("second", {1: "D"}), "series_id", "driver") == [
        (1, "D"),
        (1, "D"),
        (2, "C"),
        (2, "C"),
    ]


def test_cleaned_and_rejected_counts_reconcile_with_input_after_rerun(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        cleaned_df = cleaning.clean_sessions(spark, odd_dir, Settings(out_dir=tmp_path))
    n_rejected = sum(
        row.dropped_rows
        for row in read_output_table(spark, tmp_path, "rejected_results").collect()
    )
    n_raw = sum(
        pq.read_table(f"{odd_dir}/{name}.parquet").num_rows
        for name in RESULT_TABLES.values()
    )
    assert cleaned_df.count() + n_rejected == n_raw
    assert list(tmp_path.glob("clean_race/*/rows/season=2024"))


def test_invalid_forecasts_are_quarantined_with_reason(spark, odd_dir, tmp_path):
    forecasts.labeled_forecasts(spark, odd_dir, Settings(out_dir=tmp_path))
    expected = [
        (
            row["forecast_id"],
            "bad_probability" if row["driver"] and row["team"] else "no_name",
        )
        for row in pq.read_table(f"{odd_dir}/forecasts.parquet").to_pylist()
        if not (
            row["driver"]
            and row["team"]
            and row["probability"] is not None
            and 0 <= row["probability"] <= 1
        )
    ]
    assert collect_tuples(
        read_output_table(spark, tmp_path, "invalid_forecasts"), "forecast_id", "reason"
    ) == sorted(expected)


def test_upsert_writes_only_season_partitions_in_batch(spark, odd_dir, tmp_path):
    loading.results_upsert(spark, odd_dir, Settings(out_dir=tmp_path))
    written_partitions = {
        path.name for path in tmp_path.glob("session_results/000002/rows/season=*")
    }
    assert written_partitions == {"season=2024", "season=2025"}


def test_incremental_refresh_resumes_after_interruption_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    tables = made_up.make_edge_case_tables()
    cutoff = datetime(2025, 9, 1, tzinfo=UTC)
    first_batch = {
        name: [row for row in tables[name] if row["loaded_at"] < cutoff]
        for name in RESULT_TABLES.values()
    }
    data_dir = made_up.write_tables(tmp_path / "in", first_batch)
    settings = Settings(out_dir=tmp_path)
    feature_table_refresh(spark, data_dir, settings)

    made_up.write_tables(tmp_path / "in", tables)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("gridform.plans.refresh.feature_changes", stop)
        feature_table_refresh(spark, data_dir, settings)
    resumed_df, rerun_df = (
        feature_table_refresh(spark, data_dir, settings) for _ in range(2)
    )
    features_df = resumed_df.drop("change_type")
    assert_tables_equal(
        features_df.toArrow(),
        run_sql(data_dir, "feature_table").select(features_df.columns),
    )
    assert set(rerun_df.inputFiles()) == set(resumed_df.inputFiles())


def test_refresh_handles_late_arriving_data_and_recomputes_only_affected_drivers(
    spark, tmp_path, monkeypatch
):
    loaded_at = datetime(2025, 9, 1, 12, tzinfo=UTC)
    race_rows = [
        {
            "result_id": round_no * 10 + i,
            "loaded_at": loaded_at,
            "series_id": 1,
            "season": 2025,
            "round_no": round_no,
        }
        | {
            "event_name": f"E{round_no}",
            "driver": driver,
            "team": team,
            "grid_pos": 9,
            "points": 1,
        }
        for round_no in (1, 2, 3)
        for i, (driver, team) in enumerate(
            ["AX", "BX", "CY"] if round_no < 3 else ["DZ"]
        )
    ]
    data_dir = made_up.write_tables(tmp_path / "in", {"race_results": race_rows})
    settings = Settings(out_dir=tmp_path)
    feature_table_refresh(spark, data_dir, settings)

    backdated_fields = {"loaded_at": loaded_at.replace(hour=11), "result_id": 99}
    quali_fields = {"quali_pos": 2, "q1": "0 days 00:01:30"}
    made_up.write_rows(
        data_dir,
        "quali_results",
        [race_rows[-1] | backdated_fields | quali_fields],
        "late",
    )
    made_up.write_rows(
        data_dir,
        "race_results",
        [race_rows[0] | backdated_fields | {"points": 25}],
        "late",
    )
    recomputed_drivers = set()

    def build_features_spy(weekend_df, *arguments):
        recomputed_drivers.update(row.driver for row in weekend_df.collect())
        return build_features(weekend_df, *arguments)

    monkeypatch.setattr("gridform.plans.refresh.build_features", build_features_spy)
    features_df = feature_table_refresh(spark, data_dir, settings).drop("change_type")
    assert_tables_equal(
        features_df.toArrow(),
        run_sql(data_dir, "feature_table").select(features_df.columns),
    )
    assert collect_tuples(
        features_df.filter("driver = 'D'"), "quali_pos", "best_quali_s"
    ) == [(2, 90)]
    assert recomputed_drivers == {"A", "B", "D"}


def test_cache_sync_writes_successful_downloads_and_is_idempotent(
    spark, downloads_dir, tmp_path
):
    settings = Settings(out_dir=tmp_path / "out")
    folder = tmp_path / "out" / "csv_cache" / "1"
    first_rows = collect_tuples(
        loading.season_cache_sync(spark, downloads_dir, settings)
    )
    assert {row[-1] for row in first_rows} == {"download"}
    assert {path.stem for path in folder.iterdir()} == {
        "race_2022",
        "quali_2022",
        "race_2024",
        "quali_2024",
    }
    assert (folder / "race_2022.csv").read_text().splitlines()[1:] == [
        '"Lee, ""B"""," X",1.0,,0 days 00:01:31.471001,,,,,"Zeta",2022',
        ',,,,,,,,,"Zeta",2022',
    ]
    second_rows = collect_tuples(
        loading.season_cache_sync(spark, downloads_dir, settings)
    )
    assert [row[:-1] for row in second_rows] == [row[:-1] for row in first_rows]
    assert {(row[1], row[-1]) for row in second_rows} == {
        (2022, "cache"),
        (2024, "download"),
    }


def test_backfill_writes_file_that_completes_season_last(spark, downloads_dir):
    schema = "series_id long, season int, has_race boolean, has_quali boolean, has_sprint boolean"
    incomplete_df = spark.createDataFrame(
        [(1, 2022, True, False, False), (1, 2024, False, True, True)], schema
    )
    files_df = build_backfill_files(
        incomplete_df, read_table(spark, downloads_dir, "session_fetches"), 2024
    )
    assert {file.season: file.session_type for file in files_df.collect()} == {
        2022: "Q",
        2024: "R",
    }


def test_csv_round_trip_preserves_rows_except_unrepresentable_values(spark):
    schema = (
        "series_id long, season int, session_type string, row_no int, event_name string, driver string, team string,"
        "pos double, grid_pos double, status string, points double, q1_s double, q2_s double, q3_s double"
    )
    prefix = (1, 2024, "S", 1, ' "Å", ', "Zoe\u0308")
    df = spark.createDataFrame(
        [
            (
                *prefix,
                "a\r\nb",
                1e-9,
                float("inf"),
                None,
                -0.1,
                1123199.999999,
                -1.0,
                0.0,
            )
        ],
        schema,
    )
    expected = (*prefix, "a  b", 1e-9, None, None, -0.1, 1123199.999999, None, 0)
    assert collect_tuples(season_csv.parse_rows(to_season_files(df))) == [expected]


def test_exploration_report_writes_auxiliary_tables(spark, odd_dir, tmp_path):
    exploration.exploration_report(spark, odd_dir, Settings(out_dir=tmp_path))
    folder = tmp_path / "exploration"
    for name in ("status_counts", "quali_position_counts"):
        assert_tables_equal(
            read_output_table(spark, folder, name).toArrow(), run_sql(odd_dir, name)
        )
    assert (
        read_output_table(spark, folder, "incomplete_rows").count()
        == run_sql(odd_dir, "rows_with_nulls").num_rows
    )
    assert (
        read_output_table(spark, folder, "form_leaderboard").count()
        == run_sql(odd_dir, "weekend_table").num_rows
    )
    assert set(
        collect_tuples(read_output_table(spark, folder, "quali_summary"), "table_name")
    ) == {("quali_results",)}
    assert (
        len(
            set(
                collect_tuples(
                    read_output_table(spark, folder, "columns"), "table_name"
                )
            )
        )
        == 3
    )
