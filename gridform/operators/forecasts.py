"""Validate, evaluate and recalibrate top-five forecasts from external forecasters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.columns import ENTRANT_KEY, EVENT_KEY
from gridform.functions.results import TOP_PLACES, predicted_class, top_finish
from gridform.functions.values import has_driver_and_team
from gridform.operators.frames import get_latest_records
from gridform.operators.metrics import probability_bin
from gridform.operators.skew import attach, semi_join
from gridform.runtime import checkpoint

FORECAST_KEY = ["forecaster", *ENTRANT_KEY]
FORECASTER_SEASON_KEY = ["forecaster", "season"]

# Pseudocount of zero-error forecasts per probability bin, so a few outliers cause only a small correction.
TRUSTED_FORECASTS = 20


def _invalid_reason() -> Column:
    # Spark orders NaN above every number, so it fails the upper bound check.
    in_range = F.coalesce(F.col("probability").between(0, 1), F.lit(False))
    return F.when(~has_driver_and_team(), "no_name").when(~in_range, "bad_probability")


def invalid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return forecasts that lack a driver, a team or a probability in [0, 1], with the rejection `reason`."""
    return forecasts.withColumn("reason", _invalid_reason()).filter(
        F.col("reason").isNotNull()
    )


def get_latest_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest valid forecast per forecaster and entrant. Supports batch and streaming input."""
    return get_latest_records(
        forecasts.filter(_invalid_reason().isNull()),
        FORECAST_KEY,
        ["issued_at", "forecast_id"],
    )


def outcomes(race_results: DataFrame) -> DataFrame:
    """Return the `top5` label for each cleaned race row."""
    return race_results.select(
        *ENTRANT_KEY, top_finish(F.col("finish_pos")).alias("top5")
    )


def label_forecasts(latest_forecasts: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the predicted class and true label to the latest forecasts; the label is null if not in `outcomes`."""
    predicted = predicted_class(F.col("probability")).alias("predicted")
    labeled = latest_forecasts.join(labels, ENTRANT_KEY, "left")
    return labeled.select(
        "forecast_id", *FORECAST_KEY, "probability", predicted, "top5"
    )


def hit_rates(picks: DataFrame, race_results: DataFrame) -> DataFrame:
    """Compute top-five hit rates per forecaster and season over completed events. Non-starters count as misses."""
    race_results = checkpoint(race_results.select(*ENTRANT_KEY, "finish_pos"))
    per_event = (
        picks.join(outcomes(race_results), ENTRANT_KEY, "left")
        .groupBy("forecaster", *EVENT_KEY)
        .agg(F.count("*").alias("picks"), F.count_if(F.col("top5") == 1).alias("hits"))
    )
    return (
        semi_join(
            per_event, race_results.filter(F.col("finish_pos").isNotNull()), EVENT_KEY
        )
        .groupBy(*FORECASTER_SEASON_KEY)
        .agg(
            F.count("*").alias("n_events"),
            F.sum("picks").alias("n_picks"),
            F.sum("hits").alias("n_hits"),
            (F.sum("hits") / F.sum("picks")).alias("hit_rate"),
            F.count_if(F.col("hits") == TOP_PLACES).alias("perfect_events"),
        )
    )


def recalibrate(labeled: DataFrame) -> DataFrame:
    """Add a `recalibrated` probability to the output of `label_forecasts`, based on `n_earlier` past forecasts.

    The correction is the forecaster's smoothed mean error in the same 0.1-wide probability bin, using only prior
    seasons to avoid label leakage. Unlabeled forecasts are also recalibrated but do not affect the correction.
    """
    binned = checkpoint(labeled.withColumn("band_no", probability_bin()))
    bin_key = ["forecaster", "band_no"]
    error = F.col("top5") - F.col("probability")
    season_errors = binned.groupBy(*bin_key, "season").agg(
        F.count(error).alias("n"), F.sum(error).alias("error")
    )
    history_window = (
        Window.partitionBy(*bin_key)
        .orderBy("season")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_earlier, total_error = (
        F.coalesce(F.sum(name).over(history_window), F.lit(0))
        for name in ("n", "error")
    )
    correction = (total_error / (n_earlier + TRUSTED_FORECASTS)).alias("correction")
    bin_corrections = season_errors.select(
        *bin_key, "season", n_earlier.alias("n_earlier"), correction
    )
    recalibrated = F.least(
        F.greatest(F.col("probability") + F.col("correction"), F.lit(0.0)), F.lit(1.0)
    )
    with_correction = attach(binned, bin_corrections, [*bin_key, "season"])
    return with_correction.select(
        *labeled.columns, "n_earlier", recalibrated.alias("recalibrated")
    )
