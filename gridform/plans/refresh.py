"""Incremental refresh of the stored feature table, avoiding a full recompute or rewrite."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.columns import (
    ENTRANT_KEY,
    EVENT_KEY,
    NAME_COLUMNS,
    NUMERIC_FEATURES,
    SESSION_LABELS,
    TEAM_EVENT_KEY,
    WEEKEND_FEATURES,
)
from gridform.operators.changes import feature_changes
from gridform.operators.cleaning import clean_results
from gridform.operators.form import (
    TEAM_FORM_COLUMNS,
    build_features,
    team_event_totals,
    with_team_form,
)
from gridform.operators.frames import union_by_name
from gridform.operators.skew import semi_join, anti_join, semi_join_batch
from gridform.operators.tails import TEAM_EVENTS
from gridform.operators.weekend import build_weekend
from gridform.runtime import checkpoint
from gridform.settings import DEFAULTS, Settings
from gridform.workspace import Workspace

WEEKEND = "refresh/weekend"
TEAMS = "refresh/teams"
FEATURES = "refresh/features"
CONSUMED = "refresh/consumed"

RESULT_KEY = ["session_type", "season", "result_id"]


def feature_table_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    baseline: datetime | None = None,
) -> DataFrame:
    """Merge new, late-arriving and corrected results into the `refresh/features` table.

    The first run writes the table as of `baseline`, which defaults to the start of the current quarter. Every run
    then merges all unconsumed results regardless of timestamp, and `change_type` records each row's most recent
    change. Consumed result IDs are committed last, so an interrupted run can safely be retried.
    """
    workspace = Workspace(spark, data_dir, settings)
    consumed_table = workspace.output(CONSUMED, ["season"])
    results = workspace.raw_sessions().filter(workspace.in_loaded_seasons)
    if not consumed_table.exists():
        known = F.col("loaded_at") < F.lit(baseline or _quarter_start(settings.as_of))
        _store_baseline(workspace, known)
        consumed_table.replace(results.filter(known).select(*RESULT_KEY))
        # Filter out the rows just marked as consumed to avoid shuffling them in the anti join.
        results = results.filter(~known.eqNullSafe(True))

    unconsumed = results.join(consumed_table.read(), RESULT_KEY, "left_anti")
    updates = checkpoint(unconsumed.select(*RESULT_KEY, "event_name", *NAME_COLUMNS))
    if not updates.isEmpty():
        _merge_updates(workspace, updates)
        consumed_table.upsert(updates.select(*RESULT_KEY), RESULT_KEY)
    return workspace.output(FEATURES).read()


def _quarter_start(timestamp: datetime) -> datetime:
    timestamp = timestamp.astimezone(UTC)
    return datetime(
        timestamp.year, timestamp.month - (timestamp.month - 1) % 3, 1, tzinfo=UTC
    )


def _rebuild_weekend(race: DataFrame, quali: DataFrame, sprint: DataFrame) -> DataFrame:
    return build_weekend(race.drop("status"), quali, sprint)


def _rebuild_features(
    workspace: Workspace, weekend: DataFrame, teams: DataFrame
) -> DataFrame:
    return build_features(weekend, workspace.settings.window, teams).select(
        *ENTRANT_KEY, *NUMERIC_FEATURES, "top5"
    )


def _store_baseline(workspace: Workspace, known: Column) -> None:
    sessions = [
        clean_results(
            workspace.raw(session_type).filter(workspace.in_loaded_seasons & known),
            session_type,
        )
        for session_type in SESSION_LABELS
    ]
    weekend = _rebuild_weekend(*sessions)
    teams = workspace.publish(
        TEAMS,
        with_team_form(team_event_totals(weekend), workspace.settings.window),
        ["season"],
    )
    features = _rebuild_features(workspace, weekend, teams).withColumn(
        "change_type", F.lit("unchanged")
    )
    workspace.publish_all({WEEKEND: weekend, FEATURES: features}, ["season"])


def _merge_updates(workspace: Workspace, updates: DataFrame) -> None:
    """Rebuild the updated events, then recompute form for only the affected teams and drivers.

    A driver is affected if they appear in `updates`, or if their imputed lap time or their team's form changes.
    Form depends only on prior events, so seasons before the earliest updated one are read but not compared.
    """
    weekend_table, teams_table, features_table = (
        workspace.output(name, ["season"]) for name in (WEEKEND, TEAMS, FEATURES)
    )
    rebuilt_weekend = _rebuild_weekend(
        *[
            clean_results(
                semi_join_batch(updates, workspace.raw(session_type), EVENT_KEY),
                session_type,
            )
            for session_type in SESSION_LABELS
        ]
    )
    weekend_table.upsert(rebuilt_weekend, EVENT_KEY)
    in_refresh_range = F.col("season") >= updates.agg(F.min("season")).first()[0]

    stored_teams = semi_join_batch(updates, teams_table.read(), ["team"])
    recomputed_teams = checkpoint(
        _recompute_team_form(
            stored_teams,
            rebuilt_weekend,
            updates,
            in_refresh_range,
            workspace.settings.window,
        )
    )
    changed_teams = checkpoint(
        _find_changed_rows(
            recomputed_teams,
            stored_teams.filter(in_refresh_range),
            [*TEAM_EVENT_KEY, *TEAM_FORM_COLUMNS],
        )
    )
    changed_entrants = _find_changed_rows(
        rebuilt_weekend,
        semi_join_batch(updates, features_table.read(), EVENT_KEY),
        [*ENTRANT_KEY, *WEEKEND_FEATURES],
    )
    affected_dfs = [
        updates,
        changed_entrants,
        semi_join_batch(changed_teams, weekend_table.read(), TEAM_EVENT_KEY),
    ]
    affected_drivers = checkpoint(
        union_by_name(df.select("driver") for df in affected_dfs).distinct()
    )

    driver_history = checkpoint(
        semi_join_batch(affected_drivers, weekend_table.read(), ["driver"])
    )
    other_teams = anti_join(
        semi_join_batch(
            driver_history.filter(in_refresh_range), teams_table.read(), TEAM_EVENT_KEY
        ),
        updates,
        ["team"],
    )
    recomputed_features = _rebuild_features(
        workspace, driver_history, recomputed_teams.unionByName(other_teams)
    ).filter(in_refresh_range)
    features_table.upsert(
        feature_changes(
            semi_join_batch(
                affected_drivers,
                features_table.read().filter(in_refresh_range),
                ["driver"],
            ),
            recomputed_features,
        ),
        ENTRANT_KEY,
    )
    # Upsert teams after features so that a retry still detects the changes in team form.
    teams_table.upsert(recomputed_teams, ["team", "season"])


def _recompute_team_form(
    stored_teams: DataFrame,
    rebuilt_weekend: DataFrame,
    updates: DataFrame,
    in_refresh_range: Column,
    window: int,
) -> DataFrame:
    """Recompute totals and form for updated teams in the refreshed seasons, with a lookback of `window` events."""
    totals = team_event_totals(semi_join(rebuilt_weekend, updates, ["team"]))
    unchanged_totals = anti_join(stored_teams, updates, EVENT_KEY).select(
        *totals.columns
    )
    lookback = TEAM_EVENTS.of(unchanged_totals.filter(~in_refresh_range), window)
    return with_team_form(
        union_by_name([lookback, unchanged_totals.filter(in_refresh_range), totals]),
        window,
    ).filter(in_refresh_range)


def _find_changed_rows(
    recomputed: DataFrame, stored: DataFrame, columns: list[str]
) -> DataFrame:
    return recomputed.select(*columns).subtract(stored.select(*columns))
