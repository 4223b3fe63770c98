"""Jobs that rank and evaluate forecasts from external forecasters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.columns import EVENT_KEY, RACE
from gridform.operators import forecasts, metrics
from gridform.operators.ranking import RANKING_COLUMNS, rank_top_predictions
from gridform.settings import DEFAULTS, Settings
from gridform.workspace import Workspace

FORECASTER_KEY = ["forecaster"]


def _get_effective_forecasts(workspace: Workspace) -> DataFrame:
    latest_df = forecasts.get_latest_valid_forecasts(workspace.table("forecasts"))
    return forecasts.label_forecasts(
        latest_df, forecasts.outcomes(workspace.cleaned(RACE, all_seasons=True))
    )


def _get_labeled_forecasts(workspace: Workspace) -> DataFrame:
    return _get_effective_forecasts(workspace).filter(F.col("top5").isNotNull())


def _get_top_predictions(workspace: Workspace) -> DataFrame:
    keys = [*FORECASTER_KEY, *EVENT_KEY]
    return rank_top_predictions(
        forecasts.get_latest_valid_forecasts(workspace.table("forecasts")), keys
    ).select(*keys, *RANKING_COLUMNS)


def labeled_forecasts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join the latest valid forecasts to their outcomes and write invalid forecasts to `invalid_forecasts`."""
    workspace = Workspace(spark, data_dir, settings)
    workspace.output("invalid_forecasts").replace(
        forecasts.invalid_forecasts(workspace.table("forecasts"))
    )
    return _get_labeled_forecasts(workspace)


def predicted_top5(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each forecaster's top five per event, ranked by probability, with percentages for display."""
    return _get_top_predictions(Workspace(spark, data_dir, settings))


def confusion_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the confusion matrix for each forecaster."""
    counts_df = metrics.compute_confusion_metrics(
        _get_labeled_forecasts(Workspace(spark, data_dir, settings)), FORECASTER_KEY
    )
    return metrics.build_confusion_matrix(counts_df, FORECASTER_KEY)


def class_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each forecaster's precision, recall, F-score and support per class, and their averages."""
    counts_df = metrics.compute_confusion_metrics(
        _get_labeled_forecasts(Workspace(spark, data_dir, settings)), FORECASTER_KEY
    )
    return metrics.build_classification_report(counts_df, FORECASTER_KEY)


def accuracy_and_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each forecaster's accuracy and exact ROC AUC."""
    metrics_df = metrics.compute_classification_metrics(
        _get_labeled_forecasts(Workspace(spark, data_dir, settings)), FORECASTER_KEY
    )
    return metrics_df.select(
        *FORECASTER_KEY, "n_rows", "n_positive", "accuracy", "roc_auc"
    )


def roc_auc_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate ROC AUC per forecaster and season without sorting, for low-cost monitoring."""
    return metrics.estimate_roc_auc(
        _get_labeled_forecasts(Workspace(spark, data_dir, settings)),
        forecasts.FORECASTER_SEASON_KEY,
    )


def top5_hit_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how many of each forecaster's predicted top five actually finished in the top five."""
    workspace = Workspace(spark, data_dir, settings)
    return forecasts.hit_rates(
        _get_top_predictions(workspace), workspace.cleaned(RACE, all_seasons=True)
    )


def forecast_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each forecaster's observed top-five rate in ten bins of forecast probability."""
    return metrics.compute_calibration(
        _get_labeled_forecasts(Workspace(spark, data_dir, settings)), FORECASTER_KEY
    )


def recalibrated_forecasts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recalibrate the latest valid forecasts using each forecaster's errors in earlier seasons.

    `error_saved` is the squared error before recalibration minus that after; it is null until the outcome is known.
    """
    recalibrated_df = forecasts.recalibrate(
        _get_effective_forecasts(Workspace(spark, data_dir, settings)).drop("predicted")
    )
    error_before, error_after = (
        (F.col("top5") - F.col(name)) ** 2 for name in ("probability", "recalibrated")
    )
    return recalibrated_df.withColumn("error_saved", error_before - error_after)
