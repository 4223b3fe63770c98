"""Tests for the source of the row counts reported with feature importances."""

from dataclasses import replace

from pyspark.sql import functions as F

from gridform import Booster
from gridform.columns import NUMERIC_FEATURES
from gridform.learning.trial import HoldoutTrial
from tests.helpers import collect_tuples


def test_importances_reuse_category_counts_from_training(spark):
    category_exprs = [
        "string(id) AS event_name",
        "string(id % 2) AS driver",
        "'X' AS team",
    ]
    df = spark.range(9).selectExpr(
        "1L AS series_id",
        "2020 AS season",
        *category_exprs,
        "1 AS top5",
        "'train' AS split_name"
    )
    trial = HoldoutTrial.run(
        df.withColumns(dict.fromkeys(NUMERIC_FEATURES, F.lit(1.0))),
        Booster(n_trees=1, max_depth=1),
    )
    result_df = replace(trial, train=trial.train.select(*NUMERIC_FEATURES)).importances(
        trial.classifier.vocabulary
    )
    drivers_df = result_df.filter(F.col("feature_name").startswith("FullName_"))
    assert collect_tuples(drivers_df, "feature_name", "n_train_rows") == [
        ("FullName_0", 5),
        ("FullName_1", 4),
    ]
