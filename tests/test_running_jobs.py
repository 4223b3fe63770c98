"""Tests for settings, the shared directory, the CLI and physical query plans."""

import re
from datetime import UTC, datetime
from types import SimpleNamespace

import pyarrow.compute as pc
import pytest

from gridform import Settings, StoredTable
from gridform.__main__ import main
from gridform.catalog import JOBS, get_job_summary
from gridform.operators.cleaning import find_rejected_rows
from gridform.plans.calendar import completed_events, upcoming_events
from gridform.runtime import (
    ScratchDir,
    checkpoint,
    new_run_dir,
    run_concurrently,
    session_options,
    get_shared_dir,
)
from gridform.sources.files import path_exists
from gridform.sources.season_csv import season_files
from gridform.sources.seasons import SeasonCache, load_seasons
from gridform.workspace import Workspace
from tests.helpers import assert_tables_equal, get_final_plan, run_sql, collect_tuples


@pytest.mark.parametrize(
    "values",
    [{"as_of": datetime(2025, 1, 1)}, {"window": 0}, {"test_share": 1}, {"n_folds": 1}],
)
def test_invalid_settings_are_rejected(values):
    with pytest.raises(ValueError, match=next(iter(values))):
        Settings(**values)


def test_calendar_splits_events_at_as_of_time(spark, data_root):
    settings = Settings(as_of=datetime(2021, 6, 1, tzinfo=UTC))
    completed = collect_tuples(
        completed_events(spark, data_root / "sf0.01", settings), "season", "round_no"
    )
    upcoming = collect_tuples(
        upcoming_events(spark, data_root / "sf0.01", settings), "season", "round_no"
    )
    assert (2021, 1) <= completed[-1] < upcoming[0] <= upcoming[-1] < (2022, 0)


def test_run_dirs_are_unique_and_under_shared_dir(spark):
    assert new_run_dir(spark).startswith(get_shared_dir(spark))
    assert new_run_dir(spark) != new_run_dir(spark)


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("caller", "test")
    try:
        assert run_concurrently(
            spark, [spark.range(3).count, lambda: context.getLocalProperty("caller")]
        ) == [3, "test"]
    finally:
        context.setLocalProperty("caller", None)


def test_every_job_has_summary():
    assert all(get_job_summary(name).endswith(".") for name in JOBS)


def test_cli_saves_and_prints_result(spark, odd_dir, tmp_path, capsys):
    main(
        [
            "next_event",
            odd_dir,
            "--as-of",
            "2025-09-13T20:00+02:00",
            "--save-as",
            str(tmp_path),
        ]
    )
    assert "sprint_started" in capsys.readouterr().out
    assert_tables_equal(
        StoredTable(spark, tmp_path).read().toArrow(), run_sql(odd_dir, "next_event")
    )


def test_cli_filters_leaderboard_by_event(spark, odd_dir, tmp_path):
    leaderboard = run_sql(odd_dir, "event_form_leaderboard")
    event_name = min(
        leaderboard.filter(pc.field("season") == 2024)["event_name"].to_pylist()
    )
    main(
        [
            "event_form_leaderboard",
            odd_dir,
            "--event",
            f"2024:{event_name}",
            "--save-as",
            str(tmp_path),
        ]
    )
    expected = leaderboard.filter(
        (pc.field("season") == 2024) & (pc.field("event_name") == event_name)
    )
    assert_tables_equal(StoredTable(spark, tmp_path).read().toArrow(), expected)


def test_session_join_shuffles_each_table_once_with_pushdown_and_column_pruning(
    cluster_like, data_root
):
    cluster_like.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = get_final_plan(JOBS["joined_sessions"](cluster_like, data_root / "sf0.001"))
    assert plan.count("Exchange") == 3
    assert plan.count("GreaterThanOrEqual(season,2018)") == 3
    assert "headshot_url" not in plan
    assert plan.count("q1:string") == 1


def test_season_csv_scan_has_no_shuffle_or_python_udf(spark, data_root):
    plan = get_final_plan(JOBS["season_csv_scan"](spark, data_root / "sf0.001"))
    assert "hashpartitioning" not in plan
    assert "Python" not in plan


def test_load_seasons_filters_files_and_fetches_before_parsing_or_shuffling(
    cluster_like, odd_dir
):
    workspace = Workspace(cluster_like, odd_dir, Settings())
    cache = SeasonCache(season_files(workspace.table("season_files")))
    plan = get_final_plan(
        load_seasons(
            workspace.calendar, cache, workspace.table("session_fetches"), 2024
        ).rows
    )
    semi_join_pattern = r"BroadcastHashJoin.*LeftSemi.*\n(?:.*(?:Project|Filter |ColumnarToRow).*\n)*.*FileScan"
    assert len(re.findall(semi_join_pattern, plan)) == 2
    assert not re.search("SortMergeJoin.*LeftSemi", plan)


def test_find_rejected_rows_scans_each_raw_table_once(cluster_like, odd_dir):
    ws = Workspace(cluster_like, odd_dir, Settings())
    assert (
        get_final_plan(
            find_rejected_rows(ws.raw_sessions(), checkpoint(ws.cleaned_sessions()))
        ).count("FileScan")
        == 3
    )


def test_feature_matrix_computes_form_once(spark, data_root):
    plan = get_final_plan(JOBS["feature_matrix"](spark, data_root / "sf0.001"))
    assert (
        plan.count("Exchange hashpartitioning(driver")
        == plan.count("Exchange hashpartitioning(team")
        == 1
    )


def test_scratch_tables_and_session_options_are_cleaned_up_on_exit(spark):
    with ScratchDir(spark) as scratch, session_options(
        spark, {"spark.sql.shuffle.partitions": "3", "made.up": "1"}
    ):
        location = scratch.write(spark.range(3))
        assert path_exists(spark, location)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert not path_exists(spark, location)
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("made.up", None),
    ) == ("8", None)
