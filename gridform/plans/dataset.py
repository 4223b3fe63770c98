"""Jobs that split and encode the classifier's dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.columns import ENTRANT_KEY, RACE
from gridform.functions.results import top_finish
from gridform.functions.values import has_driver_and_team
from gridform.operators import encoding
from gridform.operators.splits import get_train_test_sets, with_folds
from gridform.settings import DEFAULTS, Settings
from gridform.workspace import Workspace


def chronological_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Index the labeled rows chronologically and hold out the latest as the test set."""
    workspace = Workspace(spark, data_dir, settings)
    label = top_finish(F.col("finish_pos")).alias("top5")
    split_df = workspace.split(
        workspace.cleaned(RACE).select("result_id", "round_no", *ENTRANT_KEY, label)
    )
    return split_df.select("result_id", *ENTRANT_KEY, "row_index", "split_name", "top5")


def stratified_folds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign the training rows to unshuffled, stratified cross-validation folds."""
    train_df, _ = get_train_test_sets(chronological_split(spark, data_dir, settings))
    return with_folds(
        train_df.select(*ENTRANT_KEY, "row_index", "top5"), settings.n_folds
    )


def category_vocabulary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign a one-hot column index to every event, driver and team, and write the result to `vocabulary`."""
    workspace = Workspace(spark, data_dir, settings)
    return workspace.publish(
        "vocabulary", encoding.build_vocabulary(workspace.cleaned(RACE))
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a sparse matrix of numeric features and three one-hot encoded categories, one output row per cell."""
    workspace = Workspace(spark, data_dir, settings)
    return encoding.build_sparse_matrix(
        workspace.features,
        workspace.weekend,
        encoding.build_vocabulary(workspace.weekend),
    )


def encoding_width_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate how many one-hot columns the encoding needs as seasons accumulate."""
    workspace = Workspace(spark, data_dir, settings)
    return encoding.estimate_cardinality(
        workspace.raw(RACE).filter(workspace.in_loaded_seasons & has_driver_and_team())
    )
