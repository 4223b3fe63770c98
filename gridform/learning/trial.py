"""Fit a classifier and evaluate it on a holdout set."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.columns import NUMERIC_FEATURES
from gridform.functions.values import safe_divide
from gridform.learning.classifier import Classifier
from gridform.operators.frames import explode_records
from gridform.operators.metrics import log_loss
from gridform.operators.running import with_row_number
from gridform.operators.splits import TEST, TRAIN, get_train_test_sets
from gridform.runtime import checkpoint
from gridform.settings import Booster


@dataclass(frozen=True)
class HoldoutTrial:
    """A fitted classifier with its training set and a chronologically later test set."""

    classifier: Classifier
    train: DataFrame
    test: DataFrame

    @classmethod
    def run(cls, split_df: DataFrame, booster: Booster) -> HoldoutTrial:
        """Fit a classifier on the training rows produced by `split_by_time`."""
        train_df, test_df = get_train_test_sets(split_df)
        return cls(Classifier.fit(train_df, booster), train_df, test_df)

    def scored_test(self) -> DataFrame:
        """Return the test set with predicted probabilities and classes."""
        return self.classifier.score(self.test)

    def importances(self, vocab_df: DataFrame) -> DataFrame:
        """Return training row count, split count and gain share for each numeric feature and `vocab_df` category."""
        counts_df = self.train.agg(
            *[F.count(name).alias(name) for name in NUMERIC_FEATURES]
        )
        numeric_df = counts_df.select(
            explode_records(
                {"feature_index": index, "feature_name": name, "n_rows": F.col(name)}
                for index, name in enumerate(NUMERIC_FEATURES)
            )
        )
        train_vocab_df = self.classifier.vocabulary.select("feature_name", "n_rows")
        categorical_df = vocab_df.select("feature_index", "feature_name").join(
            train_vocab_df, "feature_name", "left"
        )
        gain_share = safe_divide(
            F.sum("gain"), F.lit(float(self.classifier.ensemble.gains.sum()))
        )
        split_stats = self.classifier.splits().groupBy("feature_name")
        split_stats = split_stats.agg(
            F.count("*").alias("n_splits"), gain_share.alias("importance")
        )
        features_df = (
            numeric_df.unionByName(categorical_df)
            .join(split_stats, "feature_name", "left")
            .fillna(0)
        )
        columns = [
            "feature_index",
            "feature_name",
            F.col("n_rows").alias("n_train_rows"),
            "n_splits",
            "importance",
        ]
        order_by = [F.desc("importance"), "feature_index"]
        return with_row_number(
            checkpoint(features_df.select(*columns)), [], order_by, "importance_rank"
        )

    def loss_curve(self, step: int) -> DataFrame:
        """Compute mean train and test log loss after every `step` trees. `is_best` flags the lowest test loss."""
        n_trees = self.classifier.booster.n_trees
        stages_df = self.classifier.score_stages(
            self.train.unionByName(self.test), [*range(step, n_trees, step), n_trees]
        )
        is_train = F.col("split_name") == TRAIN
        is_test = F.col("split_name") == TEST
        curve_df = checkpoint(
            stages_df.groupBy("n_trees").agg(
                F.count_if(is_train).alias("n_train"),
                F.count_if(is_test).alias("n_test"),
                F.avg(F.when(is_train, log_loss())).alias("train_loss"),
                F.avg(F.when(is_test, log_loss())).alias("test_loss"),
            )
        )
        best_stage = curve_df.orderBy("test_loss", "n_trees").first()
        return curve_df.withColumn("is_best", F.col("n_trees") == best_stage.n_trees)
