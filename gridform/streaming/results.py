"""Streaming jobs that consume the result tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.columns import ENTRANT_KEY, EVENT_KEY, NAME_COLUMNS, RACE, SPRINT
from gridform.functions.values import has_driver_and_team
from gridform.operators import snapshots
from gridform.operators.cleaning import SESSION_VALUES, union_sessions, clean_results
from gridform.operators.form import team_event_totals
from gridform.operators.frames import union_by_name, get_latest_records
from gridform.operators.skew import semi_join_batch
from gridform.operators.tails import DRIVER_RACES, TEAM_EVENTS, TimelineSpec
from gridform.operators.weekend import (
    WEEKEND_COLUMNS,
    build_weekend,
    fill_positions,
    join_sessions,
)
from gridform.runtime import checkpoint, run_concurrently
from gridform.settings import DEFAULTS, Settings
from gridform.sources.schemas import RESULT_TABLES
from gridform.streaming.runner import run_stream
from gridform.workspace import Workspace


def weekend_table_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain `streamed_weekend` as race, qualifying and sprint rows arrive in any order.

    One lap time can change the imputed times of a whole event, so affected events are rebuilt from the
    `streamed_sessions` table, which holds every session's latest rows. Incoming rows are deduplicated against
    that table, so the stream itself is stateless. Rows missing a driver or team are quarantined.
    """
    workspace = Workspace(spark, data_dir, settings)
    raw_dfs = {
        session: workspace.stream(name) for session, name in RESULT_TABLES.items()
    }
    cleaned_dfs = {
        session: SESSION_VALUES[session](df.filter(workspace.in_loaded_seasons))
        for session, df in raw_dfs.items()
    }
    result_key = ["session_type", *ENTRANT_KEY]
    sessions_table = workspace.output("streamed_sessions", ["season"])
    weekend_table = workspace.output("streamed_weekend", ["season"])

    def rebuild_events(batch_df: DataFrame) -> None:
        existing_dfs = (
            [semi_join_batch(batch_df, sessions_table.read(), result_key)]
            if sessions_table.exists()
            else []
        )
        sessions_table.upsert(
            get_latest_records(
                union_by_name([batch_df, *existing_dfs]), result_key, ["result_id"]
            ),
            result_key,
        )
        affected_df = (
            checkpoint(semi_join_batch(batch_df, sessions_table.read(), EVENT_KEY))
            if existing_dfs
            else sessions_table.read()
        )
        session_dfs = [
            affected_df.filter(F.col("session_type") == session).select(
                *cleaned_dfs[session].columns
            )
            for session in cleaned_dfs
        ]
        weekend_table.upsert(
            build_weekend(*session_dfs).select(*WEEKEND_COLUMNS), EVENT_KEY
        )

    quarantine_df = union_sessions(raw_dfs).filter(~has_driver_and_team())
    return run_stream(
        workspace,
        "streamed_weekend",
        union_sessions(cleaned_dfs),
        rebuild_events,
        quarantine_df,
    )


def current_form_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain every driver's form in `streamed_form` as race results and corrections arrive.

    Each batch recomputes its drivers, and drivers whose latest team is in the batch, from the small recent-history
    tables `streamed_driver_tails` and `streamed_team_tails`. All races are stored in `streamed_history`, but seasons
    outside the batch are read only after a correction, which can bring any older race back into the window.
    """
    workspace = Workspace(spark, data_dir, settings)
    window = settings.window
    sprint_df = checkpoint(
        workspace.cleaned(SPRINT).select(*ENTRANT_KEY, "sprint_points")
    )
    history_table = workspace.output("streamed_history", ["season"])
    form_table = workspace.output("streamed_form")
    tail_tables = {
        entity: workspace.output(f"streamed_{entity}_tails") for entity in NAME_COLUMNS
    }

    def update_tail(
        spec: TimelineSpec,
        updates_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        def load_history(entities_df: DataFrame) -> DataFrame:
            return transform(
                semi_join_batch(entities_df, history_table.read(), [spec.owner])
            )

        tail_table = tail_tables[spec.owner]
        tail_df = (
            spec.extended(tail_table.read(), updates_df, window, load_history)
            if tail_table.exists()
            else spec.of(updates_df, window)
        )
        tail_table.upsert(tail_df, [spec.owner])
        return tail_table.read()

    def update_driver_form(batch_df: DataFrame) -> None:
        incoming_df = checkpoint(
            fill_positions(
                join_sessions(
                    batch_df, None, semi_join_batch(batch_df, sprint_df, EVENT_KEY)
                )
            )
        )
        history_table.upsert(incoming_df, ENTRANT_KEY)
        totals_df = checkpoint(
            team_event_totals(
                semi_join_batch(batch_df, history_table.read(), TEAM_EVENTS.identity)
            )
        )
        tail_updates = [
            (DRIVER_RACES, incoming_df, lambda df: df),
            (TEAM_EVENTS, totals_df, team_event_totals),
        ]
        recent_races_df, recent_totals_df = run_concurrently(
            spark, [partial(update_tail, *args) for args in tail_updates]
        )
        affected_df = batch_df.select("driver")
        if form_table.exists():
            affected_df = affected_df.unionByName(
                semi_join_batch(batch_df, form_table.read(), ["team"]).select("driver")
            )
        drivers_df = checkpoint(
            snapshots.build_driver_snapshot(
                semi_join_batch(affected_df, recent_races_df, ["driver"]), window
            )
        )
        teams_df = snapshots.build_team_snapshot_from_totals(
            semi_join_batch(drivers_df, recent_totals_df, ["team"]), window
        )
        form_table.upsert(snapshots.combine_snapshots(drivers_df, teams_df), ["driver"])

    races_df = clean_results(
        workspace.stream(RESULT_TABLES[RACE]).filter(workspace.in_loaded_seasons), RACE
    ).drop("status")
    return run_stream(workspace, "streamed_form", races_df, update_driver_form)
