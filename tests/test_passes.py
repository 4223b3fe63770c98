"""Tests that the pipeline from results to training blocks avoids redundant passes over the data."""

import re

from pyspark.sql import functions as F

from gridform import Booster, Settings
from gridform.columns import NUMERIC_FEATURES, QUALI, RACE, SPRINT
from gridform.functions.times import parse_duration
from gridform.learning.training import TrainingSets
from gridform.operators.splits import split_by_time
from gridform.operators.weekend import join_sessions
from gridform.workspace import Workspace
from tests.helpers import get_final_plan

SINGLE_SPLIT_SETTINGS = Settings(booster=Booster(n_trees=1, max_depth=1))


def test_join_sessions_sorts_by_event_name_first_and_avoids_extra_shuffle(
    cluster_like, odd_dir
):
    workspace = Workspace(cluster_like, odd_dir, SINGLE_SPLIT_SETTINGS)
    plan = get_final_plan(join_sessions(*map(workspace.cleaned, (RACE, QUALI, SPRINT))))
    assert set(re.findall(r"Sort \[(\w+)#", plan)) == {"event_name"}
    assert plan.count("Exchange") == 3


def test_parse_duration_includes_all_components(spark):
    expected = {
        "0 days 00:00:09": 9.0,
        "0 days 00:08:09.5": 489.5,
        "2 days 23:59:59.000008": 259_199.000008,
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(df.select("text", parse_duration(F.col("text"))).collect()) == expected


def test_reading_split_does_not_recount_rows(cluster_like):
    df = cluster_like.range(50).selectExpr(
        "2020 AS season", "1 AS round_no", "'A' AS event_name", "id AS result_id"
    )
    assert "Aggregate" not in get_final_plan(split_by_time(df))


def test_trial_checkpoints_features_once(spark, odd_dir, monkeypatch):
    df_class, checkpointed = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed.append(df.columns) or original_checkpoint(df),
    )
    Workspace(spark, odd_dir, SINGLE_SPLIT_SETTINGS).trial()
    assert sum("top5" in columns for columns in checkpointed) == 1


def test_sizes_and_bin_edges_are_computed_in_one_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)
    ids_df = (
        spark.sparkContext.range(40, numSlices=2)
        .map(lambda i: rows_read.add(1) or (i,))
        .toDF("id long")
    )
    category_exprs = [
        f"string(id) AS {name}" for name in ("event_name", "driver", "team")
    ]
    numeric_exprs = [
        f"double(nullif(id % 4, 3)) AS {name}" for name in NUMERIC_FEATURES
    ]
    df = ids_df.selectExpr(
        "id AS series_id",
        "2020 AS season",
        *category_exprs,
        *numeric_exprs,
        "int(id % 2) AS top5",
    )
    sets = TrainingSets.prepare(df, [F.lit(True)])
    assert (sets.sizes, sets.base_margins, sets.edges) == (
        [40],
        [0.0],
        [[[0.0, 1.0]] * len(NUMERIC_FEATURES)],
    )
    assert rows_read.value == 2 * 40
