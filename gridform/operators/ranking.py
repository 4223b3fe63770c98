"""Select events and rank their entrants. Ties are always broken by driver, then team."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.columns import (
    ENTRANT_KEY,
    EVENT_KEY,
    EVENT_ORDER,
    NAME_COLUMNS,
    SERIES_EVENT_KEY,
)
from gridform.functions.results import TOP_PLACES
from gridform.functions.values import percent_label
from gridform.operators.frames import top_n_per_key, get_latest_records
from gridform.operators.running import with_row_number

RANKING_COLUMNS = ["pred_rank", *NAME_COLUMNS, "probability", "probability_pct"]


def is_event(season: int, event_name: str) -> Column:
    """Return whether a row belongs to the given event. Null-safe, so its negation keeps all other rows."""
    return F.col("season").eqNullSafe(season) & F.col("event_name").eqNullSafe(
        event_name
    )


def get_latest_events(df: DataFrame) -> DataFrame:
    """Return each series' latest event in calendar order."""
    return get_latest_records(df.select(*SERIES_EVENT_KEY), ["series_id"], EVENT_ORDER)


def top_n_in_latest_event(
    df: DataFrame, score_col: str, rank_col: str, n: int = TOP_PLACES
) -> DataFrame:
    """Return the top `n` entrants by `score_col` in each series' latest event, numbered in `rank_col`.

    Sorting the latest event first finds both the event and its top entrants in a single top-k pass.
    """
    order = [*[F.desc(name) for name in EVENT_ORDER], F.desc(score_col), *NAME_COLUMNS]
    top_rows = top_n_per_key(df, ["series_id"], order, n, rank_col)
    event = F.struct(*EVENT_ORDER)
    in_latest = event == F.max(event).over(Window.partitionBy("series_id"))
    return (
        top_rows.withColumn("_in_latest", in_latest)
        .filter("_in_latest")
        .drop("_in_latest")
    )


def rank_top_predictions(
    scored: DataFrame, keys: Sequence[str] = tuple(EVENT_KEY), n: int = TOP_PLACES
) -> DataFrame:
    """Return the top `n` entrants by probability per key, with `pred_rank` and a formatted percentage."""
    return _with_percentage(
        top_n_per_key(
            scored, keys, [F.desc("probability"), *NAME_COLUMNS], n, "pred_rank"
        )
    )


def rank_top_predictions_with_field_size(scored: DataFrame, size_col: str) -> DataFrame:
    """Apply `rank_top_predictions` per event and add the scored entrant count as `size_col`. Reads its input twice."""
    return rank_top_predictions(scored).join(
        scored.groupBy(*EVENT_KEY).agg(F.count("*").alias(size_col)), EVENT_KEY
    )


def rank_latest_event_predictions(scored: DataFrame, n: int = TOP_PLACES) -> DataFrame:
    """Return the top `n` predictions for each series' latest event, ranked as in `rank_top_predictions`."""
    return _with_percentage(
        top_n_in_latest_event(scored, "probability", "pred_rank", n)
    )


def _with_percentage(ranked: DataFrame) -> DataFrame:
    return ranked.withColumn("probability_pct", percent_label(F.col("probability")))


def form_leaderboard(features: DataFrame) -> DataFrame:
    """Rank all entrants of each event by pre-race points form, and include the points they scored."""
    value_cols = ["points", "driver_form_pts", "driver_form_pos", "team_form_pts"]
    order = [F.desc("driver_form_pts"), *NAME_COLUMNS]
    ranked = with_row_number(
        features.select(*ENTRANT_KEY, *value_cols), EVENT_KEY, order, "form_rank"
    )
    return ranked.select(*ENTRANT_KEY, F.col("form_rank").cast("int"), *value_cols)
