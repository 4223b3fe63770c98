"""Streaming job that tracks forecast accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.columns import EVENT_KEY, NAME_COLUMNS, RACE
from gridform.operators.forecasts import (
    FORECAST_KEY,
    FORECASTER_SEASON_KEY,
    label_forecasts,
    outcomes,
    get_latest_valid_forecasts,
)
from gridform.operators.frames import symmetric_difference
from gridform.operators.metrics import (
    CONFUSION_CELLS,
    compute_confusion_metrics,
    roll_up_confusion_metrics,
)
from gridform.operators.skew import semi_join_batch
from gridform.runtime import checkpoint
from gridform.settings import DEFAULTS, Settings
from gridform.streaming.runner import run_stream
from gridform.workspace import Workspace

FORECASTER_EVENT_KEY = ["forecaster", *EVENT_KEY]


def forecast_accuracy_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain confusion counts and accuracy per forecaster and season in `forecast_accuracy`.

    A revised forecast must replace its previous version in the counts, so affected events are recomputed from
    the `standing_forecasts` table into `forecast_event_counts`, then rolled up by season. Race results
    are read at startup, and events whose outcomes have changed since the previous startup are recomputed.
    """
    workspace = Workspace(spark, data_dir, settings)
    labels_df = checkpoint(outcomes(workspace.cleaned(RACE, all_seasons=True)))
    forecasts_table, counts_table = (
        workspace.output(name, ["season"])
        for name in ("standing_forecasts", "forecast_event_counts")
    )
    digests_table = workspace.output("judged_events")
    accuracy_table = workspace.output("forecast_accuracy")

    def recompute_metrics(affected_df: DataFrame, keys: list[str]) -> None:
        labeled_df = label_forecasts(
            semi_join_batch(affected_df, forecasts_table.read(), keys),
            semi_join_batch(affected_df, labels_df, EVENT_KEY),
        )
        counts_df = checkpoint(
            compute_confusion_metrics(labeled_df, FORECASTER_EVENT_KEY).select(
                *FORECASTER_EVENT_KEY, *CONFUSION_CELLS
            )
        )
        counts_table.upsert(counts_df, FORECASTER_EVENT_KEY)
        season_metrics_df = roll_up_confusion_metrics(
            semi_join_batch(counts_df, counts_table.read(), FORECASTER_SEASON_KEY),
            FORECASTER_SEASON_KEY,
        )
        accuracy_df = season_metrics_df.filter(F.col("n_rows") > 0).select(
            *FORECASTER_SEASON_KEY, *CONFUSION_CELLS, "accuracy"
        )
        accuracy_table.upsert(accuracy_df, FORECASTER_SEASON_KEY, touched=counts_df)

    def process_batch(forecasts_df: DataFrame) -> None:
        forecasts_table.upsert(forecasts_df, FORECAST_KEY)
        recompute_metrics(forecasts_df, FORECASTER_EVENT_KEY)

    digests_df = labels_df.groupBy(*EVENT_KEY).agg(
        F.bit_xor(F.xxhash64(*NAME_COLUMNS, "top5")).alias("digest")
    )
    if digests_table.exists() and forecasts_table.exists():
        changed_events_df = checkpoint(
            symmetric_difference(digests_df, digests_table.read())
        )
        if not changed_events_df.isEmpty():
            recompute_metrics(changed_events_df, EVENT_KEY)
    digests_table.replace(digests_df)
    return run_stream(
        workspace,
        "forecast_accuracy",
        get_latest_valid_forecasts(workspace.stream("forecasts")),
        process_batch,
    )
