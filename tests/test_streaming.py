"""Tests that streaming output matches the batch result regardless of batching, ordering, duplicates and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from gridform import Booster, Settings, StoredTable
from gridform.catalog import JOBS
from gridform.learning.classifier import Classifier
from gridform.operators.ranking import rank_top_predictions
from gridform.plans.live import live_feature_rows
from gridform.sources.schemas import RESULT_TABLES
from gridform.sources.versions import VersionedFolder
from gridform.streaming.accuracy import forecast_accuracy_stream
from gridform.streaming.feed import (
    live_feature_stream,
    live_ingest_stream,
    live_scoring_stream,
)
from gridform.streaming.results import current_form_stream
from gridform.streaming.runner import run_stream
from gridform.workspace import Workspace
from tests import made_up
from tests.helpers import assert_tables_equal, get_final_plan, run_sql, collect_tuples

STREAMED_TABLES = {
    "live_ingest_stream": ["live_sessions"],
    "live_feature_stream": ["live_sessions"],
    "weekend_readiness_stream": ["live_sessions"],
    "weekend_table_stream": list(RESULT_TABLES.values()),
    "current_form_stream": ["race_results"],
    "forecast_accuracy_stream": ["forecasts"],
}

# The edge-case tables are shuffled, so these batches arrive out of order. The last duplicates rows and touches few keys.
BATCH_SLICES = [slice(0, -60), slice(-60, -5), slice(-8, None)]


def write_batches(data_dir, tables, table_names, *batch_ids):
    for name in table_names:
        for batch_id in batch_ids:
            made_up.write_rows(
                data_dir,
                name,
                tables[name][BATCH_SLICES[batch_id]],
                f"delivery-{batch_id}",
            )


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_batch_result_after_crash_and_restart(
    spark, tmp_path, monkeypatch, job
):
    tables = made_up.make_edge_case_tables()
    table_names = STREAMED_TABLES[job]
    data_dir = made_up.write_tables(
        tmp_path / "in", tables | dict.fromkeys(table_names, [])
    )
    settings = Settings(out_dir=tmp_path / "out")
    write_batches(data_dir, tables, table_names, 0)
    JOBS[job](spark, data_dir, settings)

    original_upsert = StoredTable.upsert

    def crash_after_writing(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise InterruptedError("crashed")

    write_batches(data_dir, tables, table_names, 1, 2)
    single_file_settings = replace(settings, files_per_batch=1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(StoredTable, "upsert", crash_after_writing)
        JOBS[job](spark, data_dir, single_file_settings)
    assert not spark.streams.active
    assert_tables_equal(
        JOBS[job](spark, data_dir, single_file_settings).toArrow(),
        run_sql(data_dir, job),
    )


def test_newer_snapshot_with_blank_driver_names_clears_session(spark, tmp_path):
    event = {"series_id": 1, "season": 2025, "round_no": 1, "event_name": "Zeta"}
    schedule = [event | {"session5_date": "2025-09-14 15:00:00+00:00"}]
    data_dir = made_up.write_tables(tmp_path / "in", {"event_schedule": schedule})
    settings = Settings(out_dir=tmp_path / "out")
    for snapshot_id, (driver, expected) in enumerate([("A", [("A",)]), ("", [])]):
        snapshot = event | {
            "snapshot_id": snapshot_id,
            "session_type": "Q",
            "published_at": settings.as_of,
        }
        snapshot["entries"] = [{"driver": driver, "team": "X"}]
        made_up.write_rows(
            data_dir, "live_sessions", [snapshot], f"delivery-{snapshot_id}"
        )
        for job in (live_ingest_stream, live_feature_stream):
            assert collect_tuples(job(spark, data_dir, settings), "driver") == expected
    assert collect_tuples(
        spark.read.parquet(f"{settings.out_dir}/quarantine/live_results"), "snapshot_id"
    ) == [(1,)]


def test_streaming_rankings_match_batch_scoring_with_initial_model(spark, tmp_path):
    tables = made_up.make_edge_case_tables()
    data_dir = made_up.write_tables(tmp_path / "in", tables | {"live_sessions": []})
    settings = Settings(
        out_dir=tmp_path / "out",
        booster=Booster(n_trees=3, max_depth=3),
        files_per_batch=1,
    )
    assert live_scoring_stream(spark, data_dir, settings).isEmpty()

    write_batches(data_dir, tables, ["live_sessions"], 0, 1, 2)
    actual_df = live_scoring_stream(
        spark, data_dir, replace(settings, booster=Booster(n_trees=1))
    )
    classifier = Classifier.load(VersionedFolder(spark, settings.out_dir / "model"))
    assert classifier.booster == settings.booster
    features_df = spark.createDataFrame(run_sql(data_dir, "live_feature_rows"))
    entrant_counts_df = (
        features_df.groupBy("event_name")
        .count()
        .withColumnRenamed("count", "n_entrants")
    )
    expected_df = rank_top_predictions(classifier.score(features_df)).join(
        entrant_counts_df, "event_name"
    )
    assert (
        collect_tuples(actual_df)
        == collect_tuples(expected_df, *actual_df.columns)
        != []
    )


def test_empty_feed_directory_produces_empty_table(spark, tmp_path):
    (tmp_path / "live_sessions.parquet").mkdir()
    assert (
        collect_tuples(live_ingest_stream(spark, tmp_path), "driver", "best_quali_s")
        == []
    )


def test_micro_batch_uses_adaptive_query_execution(spark, odd_dir):
    workspace = Workspace(spark, odd_dir, Settings())
    plans = []

    def process_batch(batch_df):
        plans.append(get_final_plan(batch_df.groupBy("count").count()))
        workspace.output("counts").replace(batch_df)

    run_stream(
        workspace,
        "counts",
        workspace.stream("forecasts").groupBy("driver").count(),
        process_batch,
    )
    assert [plan.split()[0] for plan in plans] == ["AdaptiveSparkPlan"]


def test_early_forecasts_are_counted_once_race_results_arrive(spark, tmp_path):
    tables = made_up.make_edge_case_tables()
    settings = Settings(out_dir=tmp_path / "out")
    data_dir = made_up.write_tables(tmp_path / "in", tables | {"race_results": []})
    assert forecast_accuracy_stream(spark, data_dir, settings).isEmpty()
    write_batches(data_dir, tables, ["race_results"], 0, 1, 2)
    actual_df = forecast_accuracy_stream(spark, data_dir, settings)
    assert_tables_equal(
        actual_df.toArrow(), run_sql(data_dir, "forecast_accuracy_stream")
    )


def make_two_weekends():
    """Return a sprint weekend on the default as-of date, a conventional one a week later, and their schedule."""
    first, second = (
        {"series_id": 1, "season": 2025, "round_no": i, "event_name": f"E{i}"}
        for i in (1, 2)
    )
    sprint = {
        "event_format": "sprint",
        "session3": "Sprint",
        "session3_date": "2025-09-13 19:00:00+00:00",
    }
    race_starts = [
        {"session5_date": f"2025-09-{day} 15:00:00+00:00"} for day in (14, 21)
    ]
    return first, second, [first | sprint | race_starts[0], second | race_starts[1]]


def write_live_snapshot(data_dir, snapshot_id, event, session_type, drivers="A"):
    entries = [{"driver": driver, "team": "X", "points": 8.0} for driver in drivers]
    snapshot = event | {
        "snapshot_id": snapshot_id,
        "session_type": session_type,
        "entries": entries,
    }
    made_up.write_rows(data_dir, "live_sessions", [snapshot], f"delivery-{snapshot_id}")


def test_polling_stream_includes_later_sprint_and_advances_to_next_race(
    spark, tmp_path, monkeypatch
):
    first, second, schedule = make_two_weekends()
    data_dir = made_up.write_tables(tmp_path / "in", {"event_schedule": schedule})
    settings, elapsed_hours = (
        Settings(out_dir=tmp_path / "out", poll_interval="1 second"),
        0,
    )
    monkeypatch.setattr(
        "gridform.streaming.feed.monotonic", lambda: elapsed_hours * 3600
    )
    arrivals = [(0, first, "Q", 0), (2, first, "S", 8), (168, second, "Q", 0)]
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(live_feature_stream, spark, data_dir, settings)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for elapsed_hours, event, session_type, points in arrivals:
                write_live_snapshot(data_dir, elapsed_hours, event, session_type)
                query.processAllAvailable()
                features_df = StoredTable(
                    spark, settings.out_dir / "live_features"
                ).read()
                assert collect_tuples(features_df, "event_name", "sprint_points") == [
                    (event["event_name"], points)
                ]
        finally:
            query.stop()
        assert future.result().count() == 1


def test_live_streams_advance_to_next_race_with_same_output_dir(spark, tmp_path):
    first, second, schedule = make_two_weekends()
    winner = {"driver": "A", "team": "X", "finish_pos": 1, "points": 25}
    history = [
        first | winner | {"season": season, "result_id": season, "points": 4}
        for season in (2023, 2024)
    ]
    data_dir = made_up.write_tables(
        tmp_path / "in", {"event_schedule": schedule, "race_results": history}
    )
    settings = Settings(
        out_dir=tmp_path / "out", booster=Booster(n_trees=1, max_depth=1)
    )

    def assert_streams_up_to_date(expected_ranks):
        streamed_df, batch_df = (
            job(spark, data_dir, settings)
            for job in (live_feature_stream, live_feature_rows)
        )
        assert collect_tuples(streamed_df) == collect_tuples(batch_df)
        assert (
            collect_tuples(
                live_scoring_stream(spark, data_dir, settings),
                "event_name",
                "pred_rank",
            )
            == expected_ranks
        )

    write_live_snapshot(data_dir, 1, first, "Q")
    write_live_snapshot(data_dir, 2, second, "Q", "AB")
    assert_streams_up_to_date([("E1", 1)])
    made_up.write_rows(
        data_dir, "race_results", [first | winner | {"result_id": 1}], "later"
    )
    settings = replace(settings, as_of=settings.as_of + timedelta(days=7))
    assert_streams_up_to_date([("E2", 1), ("E2", 2)])
    assert VersionedFolder(spark, settings.out_dir / "model").versions() == [1]


def test_form_stream_reads_earlier_seasons_only_for_corrections(spark, tmp_path):
    def make_result(result_id, season, position, status="Finished"):
        event = {
            "series_id": 1,
            "season": season,
            "round_no": 1,
            "event_name": "Zeta",
            "status": status,
        }
        return event | {
            "result_id": result_id,
            "driver": "A",
            "team": "X",
            "finish_pos": position,
            "points": position,
        }

    def ingest_and_get_form(*rows):
        made_up.write_rows(
            data_dir, "race_results", list(rows), f"delivery-{rows[0]['result_id']}"
        )
        return collect_tuples(
            current_form_stream(spark, data_dir, Settings(out_dir=tmp_path / "out"))
        )

    data_dir = made_up.write_tables(tmp_path / "in", {})
    assert ingest_and_get_form(
        *[make_result(i, 2020 + i, 3 * i) for i in (1, 2, 3, 4)]
    ) == [("A", "X", 9, 9, 9)]
    history_backup = {
        path: path.read_bytes()
        for path in tmp_path.glob("out/streamed_history/*/rows/*/*.parquet")
    }
    # Deliberately corrupt the history files so that any attempt to read them fails.
    for path, content in history_backup.items():
        path.write_bytes(bytes(len(content)))
    assert ingest_and_get_form(make_result(5, 2025, 15)) == [("A", "X", 12, 12, 12)]
    for path, content in history_backup.items():
        path.write_bytes(content)
    assert ingest_and_get_form(make_result(6, 2025, 15, "Engine")) == [
        ("A", "X", 12, 9, 12)
    ]


def test_weekend_stream_keeps_latest_result_without_state_store(spark, tmp_path):
    entrant = {
        "series_id": 1,
        "season": 2025,
        "round_no": 1,
        "event_name": "Zeta",
        "driver": "A",
        "team": "X",
    }
    data_dir = made_up.write_tables(tmp_path / "in", {})
    settings = Settings(out_dir=tmp_path / "out")
    for result_id in (2, 1):
        made_up.write_rows(
            data_dir,
            "race_results",
            [entrant | {"result_id": result_id}],
            f"delivery-{result_id}",
        )
        assert collect_tuples(
            JOBS["weekend_table_stream"](spark, data_dir, settings), "result_id"
        ) == [(2,)]
    assert not list(settings.out_dir.rglob("state"))
