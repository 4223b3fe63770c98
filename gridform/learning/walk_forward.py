"""Walk-forward validation: evaluate each season with a classifier trained only on earlier seasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.learning.classifier import fit_classifiers
from gridform.learning.training import TrainingSets
from gridform.operators.frames import union_by_name, create_empty_df
from gridform.operators.metrics import compute_classification_metrics
from gridform.runtime import checkpoint
from gridform.settings import Booster

_SCORED_SCHEMA = "season int, n_train bigint, top5 int, predicted int, probability double, grid_score double"


def walk_forward(features_df: DataFrame, booster: Booster) -> DataFrame:
    """Return one row of metrics for each season whose preceding seasons contain both classes.

    Reports the classifier's accuracy and ROC AUC alongside `grid_auc`, a baseline that uses only the starting
    grid position. `features_df` is scanned many times.
    """
    train_sizes = _find_testable_seasons(features_df)
    train_filters = [F.col("season") < season for season in train_sizes]
    models = (
        fit_classifiers(TrainingSets.prepare(features_df, train_filters), [booster])
        if train_filters
        else []
    )
    season_dfs = [
        classifiers[booster]
        .score(features_df.filter(F.col("season") == season))
        .withColumns(
            {"n_train": F.lit(train_sizes[season]), "grid_score": -F.col("grid_pos")}
        )
        .select("season", "n_train", "top5", "predicted", "probability", "grid_score")
        for season, classifiers in zip(train_sizes, models, strict=True)
    ]
    scored_df = checkpoint(
        union_by_name(
            [create_empty_df(features_df.sparkSession, _SCORED_SCHEMA), *season_dfs]
        )
    )
    baseline_df = compute_classification_metrics(
        scored_df, ["season"], "grid_score"
    ).select("season", F.col("roc_auc").alias("grid_auc"))
    metrics_df = compute_classification_metrics(
        scored_df, ["season", "n_train"]
    ).withColumnRenamed("n_rows", "n_test")
    report_df = metrics_df.join(baseline_df, "season")
    return report_df.select(
        "season", "n_train", "n_test", "n_positive", "grid_auc", "accuracy", "roc_auc"
    )


def _find_testable_seasons(features_df: DataFrame) -> dict[int, int]:
    """Map each season whose preceding seasons contain both classes to the total row count of those seasons."""
    season_stats = (
        features_df.groupBy("season").agg(F.collect_set("top5"), F.count("*")).collect()
    )
    seen_labels = set()
    n_prior_rows = 0
    train_sizes = {}
    for season, labels, n_rows in sorted(season_stats):
        if len(seen_labels) == 2:
            train_sizes[season] = n_prior_rows
        seen_labels.update(labels)
        n_prior_rows += n_rows
    return train_sizes
