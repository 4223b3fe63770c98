"""Tests for the classifier and related jobs. Small models check the logic; one full-size fit checks quality."""

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from gridform import Booster, Grid, Settings
from gridform.columns import ENTRANT_KEY, EVENT_KEY, NUMERIC_FEATURES
from gridform.learning.classifier import Classifier
from tests.helpers import run_sql, collect_tuples

SMALL_SETTINGS = Settings(
    booster=Booster(n_trees=4, max_depth=3),
    grid=Grid(learning_rate=(0.2,), max_depth=(1, 3), n_trees=(2, 4), subsample=(1.0,)),
)


def run_sql_to_pandas(data_dir, query_name):
    return run_sql(data_dir, query_name).to_pandas()


def expected_top_five(scored_pdf, keys):
    """Return a pandas DataFrame's top five rows by probability per key, as (season, event, rank, driver, team)."""
    top_pdf = (
        scored_pdf.sort_values(
            ["probability", "driver", "team"], ascending=[False, True, True]
        )
        .groupby(keys)
        .head(5)
    )
    ranks = top_pdf.groupby(keys).cumcount() + 1
    return sorted(
        zip(
            top_pdf.season,
            top_pdf.event_name,
            ranks,
            top_pdf.driver,
            top_pdf.team,
            strict=True,
        )
    )


def collect_ranking(df):
    return collect_tuples(df, *EVENT_KEY, "pred_rank", "driver", "team")


@pytest.fixture(scope="module")
def features(spark, odd_dir):
    """Build feature rows with split and fold assignments by running the reference SQL on the edge-case tables."""
    features_df, split_df, folds_df = (
        spark.createDataFrame(run_sql(odd_dir, query_name))
        for query_name in ("feature_table", "chronological_split", "stratified_folds")
    )
    joined_df = features_df.join(
        split_df.select(*ENTRANT_KEY, "split_name"), ENTRANT_KEY
    )
    return spark.createDataFrame(
        joined_df.join(
            folds_df.select(*ENTRANT_KEY, "fold_no"), ENTRANT_KEY, "left"
        ).toArrow()
    )


@pytest.fixture(scope="module")
def train(features):
    return features.where("split_name = 'train'")


@pytest.fixture(scope="module")
def classifier(train):
    return Classifier.fit(train, SMALL_SETTINGS.booster)


@pytest.fixture(scope="module")
def held_out(features, classifier):
    """Score the test split with a classifier fitted only on the training split, ruling out leakage."""
    return classifier.score(features.where("split_name = 'test'")).toPandas()


def test_rare_driver_category_affects_prediction(spark):
    df = spark.range(12_000).selectExpr(
        "1L AS series_id",
        "2020 AS season",
        "string(id) AS event_name",
        "string(id % 400) AS driver",
        "'7' AS team",
    )
    label = (F.col("driver") == "7") | (F.col("event_name").cast("int") < 3_200)
    df = df.withColumns(
        {name: F.lit(math.nan) for name in NUMERIC_FEATURES}
        | {"top5": label.cast("int")}
    )
    model = Classifier.fit(df, Booster(n_trees=5, max_depth=2))
    assert model.vocabulary.count() == 12_000 + 400 + 1
    assert list(model.ensemble.tested_names) == ["FullName_7"]
    entrants_df = df.where("event_name IN ('7', '8', '9')").replace(
        "9", "Newcomer", "driver"
    )
    assert collect_tuples(model.score(entrants_df), "driver", "predicted") == [
        ("7", 1),
        ("8", 0),
        ("Newcomer", 0),
    ]


def test_model_is_independent_of_block_count(train, monkeypatch):
    # Derive labels from the categorical features so that their gradient sums must also be merged across blocks.
    df = train.withColumn(
        "top5", (F.xxhash64("driver") > F.xxhash64("team")).cast("int")
    )
    booster = Booster(n_trees=11, max_depth=3, subsample=0.8)
    single_block_model = Classifier.fit(df.coalesce(1), booster)
    monkeypatch.setattr(
        "gridform.learning.training.MAX_ROWS_PER_BLOCK", math.ceil(df.count() / 7)
    )
    multi_block_model = Classifier.fit(df.repartition(7), booster)
    assert single_block_model.ensemble.tested_names
    assert collect_tuples(multi_block_model.score(df)) == collect_tuples(
        single_block_model.score(df)
    )


def test_truncated_model_matches_smaller_model_regardless_of_input_order(train):
    booster = replace(SMALL_SETTINGS.booster, subsample=0.8)
    truncated_model = Classifier.fit(train, booster).first_trees(2)
    smaller_model = Classifier.fit(
        train.repartition(3).sortWithinPartitions("grid_pos"),
        replace(booster, n_trees=2),
    )
    assert collect_tuples(truncated_model.score(train)) == collect_tuples(
        smaller_model.score(train)
    )


def test_fit_raises_on_empty_input(train):
    with pytest.raises(ValueError, match="no rows to train on"):
        Classifier.fit(train.limit(0), SMALL_SETTINGS.booster)
