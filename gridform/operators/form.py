"""Rolling pre-race form features for teams and drivers.

Form is a mean over the last few events before the race, across seasons and series, so a row's own
result never affects it. A mechanical failure counts towards the window but has a null position.
These operators read the weekend table more than once; the output of `build_weekend` is safe to reuse.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.columns import (
    EVENT_ORDER,
    NUMERIC_FEATURES,
    RESULT_BASE_COLUMNS,
    ROW_ORDER,
    TEAM_EVENT_KEY,
)
from gridform.functions.results import (
    finish_position_unless_mechanical,
    event_points,
    top_finish,
)
from gridform.operators.frames import explode_records
from gridform.operators.rolling import Lag, with_lags
from gridform.runtime import checkpoint

# Defaults when there is no history: a mid-field position, and team points split between two cars.
MIDFIELD_POSITION = 10.0
CARS_PER_TEAM = 2

TEAM_FORM_COLUMNS = ["team_form_pts", "team_form_pos"]


def with_score(weekend: DataFrame) -> DataFrame:
    """Add the form inputs: `score` (event points) and `place` (finish position, null on mechanical failure)."""
    return weekend.withColumns(
        {
            "score": event_points(F.col("points"), F.col("sprint_points")),
            "place": finish_position_unless_mechanical(
                F.col("finish_pos"), F.col("status_category")
            ),
        }
    )


def team_event_totals(weekend: DataFrame) -> DataFrame:
    """Return the car count, total points and mean `place` per team and event."""
    return aggregate_team_scores(with_score(weekend))


def aggregate_team_scores(scored: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute `team_event_totals` from `score` and `place`. Pass team-level columns as `extra_keys` to retain them."""
    return scored.groupBy(*TEAM_EVENT_KEY, *extra_keys).agg(
        F.count("*").alias("n_cars"),
        F.sum("score").alias("event_points"),
        F.avg("place").alias("mean_pos"),
    )


def with_team_form(totals: DataFrame, window: int = 3) -> DataFrame:
    """Add each team's pre-event points and position form to the output of `team_event_totals`.

    The window runs over events, because a per-car window would leak a team-mate's result from the same race.
    """
    lags = [
        Lag("team_form_pts", F.avg("event_points"), window),
        Lag("team_form_pos", F.avg("mean_pos"), window),
    ]
    return fill_team_form(_with_team_lags(totals, lags))


def team_form(weekend: DataFrame, window: int = 3) -> DataFrame:
    """Return each team's points and position form before every event."""
    return with_team_form(team_event_totals(weekend), window).select(
        *TEAM_EVENT_KEY, *TEAM_FORM_COLUMNS
    )


def _with_team_lags(totals: DataFrame, lags: Sequence[Lag]) -> DataFrame:
    return with_lags(checkpoint(totals), ["team"], EVENT_ORDER, lags)


def fill_team_form(df: DataFrame) -> DataFrame:
    """Fill null team form with zero points and a mid-field position."""
    return df.withColumns(
        {
            "team_form_pts": F.coalesce("team_form_pts", F.lit(0.0)),
            "team_form_pos": F.coalesce("team_form_pos", F.lit(MIDFIELD_POSITION)),
        }
    )


def fill_driver_form(df: DataFrame, prefix: str = "") -> DataFrame:
    """Fill null driver form from team form, and null track form from driver form. All columns begin with `prefix`."""
    points = F.coalesce(
        f"{prefix}driver_form_pts", F.col(f"{prefix}team_form_pts") / CARS_PER_TEAM
    )
    position = F.coalesce(f"{prefix}driver_form_pos", f"{prefix}team_form_pos")
    return df.withColumns(
        {
            f"{prefix}driver_form_pts": points,
            f"{prefix}driver_form_pos": position,
            f"{prefix}track_pts": F.coalesce(f"{prefix}track_pts", points),
            f"{prefix}track_pos": F.coalesce(f"{prefix}track_pos", position),
        }
    )


def driver_lags(
    window: int, prefix: str = "", within: tuple[str, ...] = ()
) -> list[Lag]:
    """Return the driver and track form lags over `score` and `place`. All these columns begin with `prefix`."""
    return [
        Lag(
            f"{prefix}{form_type}_{unit}",
            F.avg(prefix + source_col),
            window,
            (*within, *extra_keys),
        )
        for form_type, extra_keys in (("driver_form", ()), ("track", ("event_name",)))
        for unit, source_col in (("pts", "score"), ("pos", "place"))
    ]


def with_form(
    weekend: DataFrame, window: int = 3, teams: DataFrame | None = None
) -> DataFrame:
    """Add team, driver and track form, plus the race (`n_prior`) and track visit (`n_visits`) counts in the window.

    If `weekend` covers only a subset of drivers, pass precomputed team form as `teams`.
    """
    teams = (
        team_form(weekend, window)
        if teams is None
        else teams.select(*TEAM_EVENT_KEY, *TEAM_FORM_COLUMNS)
    )
    count_lags = [
        Lag("n_prior", F.count("*"), window),
        Lag("n_visits", F.count("*"), window, ("event_name",)),
    ]
    drivers = with_lags(
        with_score(weekend), ["driver"], ROW_ORDER, [*count_lags, *driver_lags(window)]
    )
    features = fill_driver_form(drivers.join(teams, TEAM_EVENT_KEY, "left"))
    return features.withColumns(
        {name: F.col(name).cast("int") for name in ("n_prior", "n_visits")}
    )


def build_features(
    weekend: DataFrame, window: int = 3, teams: DataFrame | None = None
) -> DataFrame:
    """Build the classifier's numeric features and the `top5` label for every weekend row."""
    label = top_finish(F.col("finish_pos")).alias("top5")
    return with_form(weekend, window, teams).select(
        *RESULT_BASE_COLUMNS, *NUMERIC_FEATURES, label
    )


def form_errors_by_window(weekend: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Compute the MAE and RMSE of driver points form against actual points, per window length and season.

    All window lengths share one sort of the teams and one of the drivers.
    """
    teams = _with_team_lags(
        team_event_totals(weekend),
        [Lag(f"team_{n}", F.avg("event_points"), n) for n in lengths],
    )
    lags = [Lag(f"driver_{n}", F.avg("score"), n) for n in lengths]
    drivers = with_lags(with_score(weekend), ["driver"], ROW_ORDER, lags)
    errors = explode_records(
        {
            "window_length": n,
            "error": F.coalesce(
                f"driver_{n}", F.col(f"team_{n}") / CARS_PER_TEAM, F.lit(0.0)
            )
            - F.col("score"),
        }
        for n in lengths
    )
    return (
        drivers.join(teams, TEAM_EVENT_KEY, "left")
        .select("season", errors)
        .groupBy("window_length", "season")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(F.abs("error")).alias("mean_abs_error"),
            F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rms_error"),
        )
    )
