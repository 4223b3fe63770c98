"""Jobs that prepare model inputs for upcoming races from the current live feed."""

from pyspark.sql import DataFrame, SparkSession

from gridform.columns import ENTRANT_KEY, RACE
from gridform.operators import encoding
from gridform.operators.live import session_results
from gridform.runtime import checkpoint
from gridform.settings import DEFAULTS, Settings
from gridform.workspace import Workspace


def live_session_results(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest published results for each session in the live feed."""
    return session_results(Workspace(spark, data_dir, settings).table("live_sessions"))


def live_weekend_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build placeholder race rows for each series' next event from its live qualifying and sprint results."""
    return Workspace(spark, data_dir, settings).unraced


def live_feature_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the classifier's numeric features for the entrants of each series' next race."""
    workspace = Workspace(spark, data_dir, settings)
    return workspace.unraced_features(workspace.history)


def live_row_encoding(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Encode upcoming race entrants using the historical vocabulary; unseen names get no index."""
    workspace = Workspace(spark, data_dir, settings)
    vocabulary = checkpoint(encoding.build_vocabulary(workspace.cleaned(RACE)))
    encoded = encoding.with_indicator_indexes(workspace.unraced, vocabulary)
    return encoded.select(*ENTRANT_KEY, *encoding.INDEX_COLUMNS.values(), "n_unseen")
