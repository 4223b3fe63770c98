"""Jobs that compute driver and team form, both before each race and as a current snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.columns import (
    ENTRANT_KEY,
    FORM_FEATURES,
    NAME_COLUMNS,
    RACE,
    RESULT_BASE_COLUMNS,
    SERIES_EVENT_KEY,
    SPRINT,
)
from gridform.functions.values import round_half_even
from gridform.operators import form, ranking
from gridform.operators.cleaning import SESSION_VALUES
from gridform.operators.running import with_row_number
from gridform.operators.snapshots import build_form_snapshot, build_team_snapshot
from gridform.operators.spellings import (
    compare_form_by_spelling,
    find_spelling_variants,
)
from gridform.runtime import checkpoint
from gridform.settings import DEFAULTS, Settings
from gridform.workspace import Workspace

SWEEP_WINDOW_SIZES = (1, 2, 3, 5, 10)


def team_event_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum each team's points and average its earned positions per event."""
    return form.team_event_totals(Workspace(spark, data_dir, settings).history)


def team_form(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each team's points and position form before every event."""
    return form.team_form(Workspace(spark, data_dir, settings).history, settings.window)


def _load_history_with_form(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return form.with_form(Workspace(spark, data_dir, settings).history, settings.window)


def driver_form(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each driver's points and position form before every race; rookies fall back to team form."""
    return _load_history_with_form(spark, data_dir, settings).select(
        *ENTRANT_KEY, "n_prior", "driver_form_pts", "driver_form_pos"
    )


def track_affinity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each driver's prior performance at a track; first visits fall back to overall form."""
    return _load_history_with_form(spark, data_dir, settings).select(
        *ENTRANT_KEY, "n_visits", "track_pts", "track_pos"
    )


def event_form_leaderboard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each event's entrants by pre-race form, alongside the points they actually scored."""
    workspace = Workspace(spark, data_dir, settings)
    return ranking.form_leaderboard(
        form.with_form(workspace.history, settings.window).filter(
            workspace.in_chosen_event
        )
    )


def latest_event_form_top5(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top five drivers by pre-race form for each series' latest race."""
    top_drivers = ranking.top_n_in_latest_event(
        _load_history_with_form(spark, data_dir, settings),
        "driver_form_pts",
        "form_rank",
    )
    return top_drivers.select(
        *SERIES_EVENT_KEY, "form_rank", *NAME_COLUMNS, "driver_form_pts"
    )


def feature_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the classifier's features and label for every race entrant and write them to `feature_table`."""
    workspace = Workspace(spark, data_dir, settings)
    return workspace.publish("feature_table", workspace.features, ["season"])


def current_form(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all drivers, including retired ones, by current form, alongside their latest team's form."""
    snapshot = build_form_snapshot(
        Workspace(spark, data_dir, settings).history, settings.window
    )
    ranked = with_row_number(
        snapshot, [], [F.desc("next_driver_pts"), "driver"], "form_rank"
    )
    return ranked.select("form_rank", *snapshot.columns)


def current_team_form(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all teams, including those with no remaining drivers, by current points form."""
    teams = build_team_snapshot(
        Workspace(spark, data_dir, settings).history, settings.window
    )
    rounded = teams.withColumn("next_team_pts", round_half_even(F.col("next_team_pts")))
    return with_row_number(rounded, [], [F.desc("next_team_pts"), "team"], "form_rank")


def season_end_form(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return an end-of-season form snapshot for the drivers who raced in each season."""
    return build_form_snapshot(
        Workspace(spark, data_dir, settings).history, settings.window, ["season"]
    )


def form_with_merged_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute form with names normalized to their canonical spelling, and report the change in each feature.

    Each `_shift` is the normalized value minus the exact-name value. If two rows map to one entrant, the newer is kept.
    """
    workspace = Workspace(spark, data_dir, settings)
    variants = checkpoint(find_spelling_variants(workspace.cleaned_sessions()))
    race, sprint = (
        SESSION_VALUES[session_type](
            workspace.raw(session_type).filter(workspace.in_loaded_seasons)
        )
        for session_type in (RACE, SPRINT)
    )
    comparison = compare_form_by_spelling(race, sprint, variants, settings.window)
    shift_columns = [
        (F.col(name) - F.col(f"stored_{name}")).alias(f"{name}_shift")
        for name in FORM_FEATURES
    ]
    return comparison.select(
        *RESULT_BASE_COLUMNS,
        "stored_driver",
        "stored_team",
        *FORM_FEATURES,
        *shift_columns,
    )


def form_window_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    lengths: Sequence[int] = SWEEP_WINDOW_SIZES,
) -> DataFrame:
    """Compare window sizes by how well a driver's points form predicts the next result."""
    errors = form.form_errors_by_window(
        Workspace(spark, data_dir, settings).history, lengths
    )
    return errors.filter(F.col("season") >= settings.first_training_season)
