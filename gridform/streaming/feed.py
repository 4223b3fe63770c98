"""Streaming jobs that consume the live feed."""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.columns import EVENT_KEY, SESSION_KEY
from gridform.functions.values import has_driver_and_team
from gridform.learning.classifier import Classifier
from gridform.operators import live
from gridform.operators.frames import symmetric_difference
from gridform.operators.live_form import SeasonForm
from gridform.operators.ranking import (
    RANKING_COLUMNS,
    rank_top_predictions_with_field_size,
)
from gridform.operators.skew import semi_join, semi_join_batch
from gridform.runtime import checkpoint
from gridform.settings import DEFAULTS, Settings
from gridform.streaming.runner import run_stream
from gridform.workspace import Workspace


def live_ingest_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert each session's latest published results into `live_results`.

    Entries missing a driver or team are quarantined.
    """
    workspace = Workspace(spark, data_dir, settings)
    feed_df = workspace.stream("live_sessions")
    table = workspace.output("live_results", ["season"])

    def upsert_sessions(snapshots_df: DataFrame) -> None:
        table.upsert(
            live.snapshot_results(snapshots_df), SESSION_KEY, touched=snapshots_df
        )

    quarantine_df = live.explode_snapshot_entries(feed_df).filter(
        ~has_driver_and_team()
    )
    return run_stream(
        workspace,
        "live_results",
        live.get_latest_snapshots(feed_df),
        upsert_sessions,
        quarantine_df,
    )


def weekend_readiness_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track in `event_readiness` whether each event is awaiting qualifying, ready for prediction or complete."""
    workspace = Workspace(spark, data_dir, settings)
    table = workspace.output("event_readiness")
    readiness_df = live.event_readiness(workspace.stream("live_sessions"))
    return run_stream(
        workspace,
        "event_readiness",
        readiness_df,
        lambda events_df: table.upsert(events_df, EVENT_KEY),
    )


class _NextRaceSink:
    """A sink that maintains a table by applying `transform` to the features of each series' next race.

    The latest qualifying and sprint snapshots of every event are staged in `<name>_snapshots`, as they can arrive
    before their race is next. The current time is `as_of`, plus the elapsed run time for a polling stream.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._work = workspace
        self._derive = transform
        self._started = monotonic()
        self._table = workspace.output(name)
        self._waiting = workspace.output(f"{name}_snapshots", ["season"])
        self._move_on(workspace, checkpoint(workspace.next_events))

    def take_in(self, snapshots_df: DataFrame) -> None:
        """Process a micro-batch of events with their latest snapshots."""
        self._waiting.upsert(snapshots_df, EVENT_KEY)
        if self._work.settings.poll_interval:
            self._follow_the_clock()
        upcoming_df = semi_join(snapshots_df, self._events, EVENT_KEY)
        self._table.upsert(self._rows_for(upcoming_df), EVENT_KEY, touched=upcoming_df)

    def _follow_the_clock(self) -> None:
        settings = self._work.settings
        now = settings.as_of + timedelta(seconds=monotonic() - self._started)
        current_workspace = Workspace(
            self._work.spark, self._work.data_dir, replace(settings, as_of=now)
        )
        events_df = checkpoint(current_workspace.next_events)
        if not symmetric_difference(events_df, self._events).isEmpty():
            self._move_on(current_workspace, events_df)

    def _move_on(self, workspace: Workspace, events_df: DataFrame) -> None:
        """Set the next races to `events_df`, reload the history and overwrite the table with their rebuilt rows."""
        self._events = events_df
        self._form = SeasonForm.from_history(
            workspace.history,
            workspace.settings.current_season,
            events_df,
            workspace.settings.window,
        )
        if self._waiting.exists():
            self._table.replace(
                self._rows_for(
                    semi_join_batch(events_df, self._waiting.read(), EVENT_KEY)
                )
            )

    def _rows_for(self, upcoming_df: DataFrame) -> DataFrame:
        placeholder_df = live.build_placeholder_weekend(
            live.snapshot_results(upcoming_df.select(F.inline("snapshots"))),
            self._events,
        )
        return self._derive(
            self._form.narrowed_to(placeholder_df).features(placeholder_df)
        )


def _run_next_race_stream(
    workspace: Workspace, name: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    updates_df = live.get_latest_pre_race_snapshots(workspace.stream("live_sessions"))
    return run_stream(
        workspace, name, updates_df, _NextRaceSink(workspace, name, transform).take_in
    )


def live_feature_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the classifier's features for the next races in `live_features`."""
    workspace = Workspace(spark, data_dir, settings)
    return _run_next_race_stream(
        workspace, "live_features", lambda features_df: features_df
    )


def live_scoring_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each next race in `live_rankings` once qualifying results arrive, and again after a sprint or correction.

    The classifier is loaded from `model` in the output folder, and is trained first only if none exists.
    """
    workspace = Workspace(spark, data_dir, settings)
    model_folder = workspace.model_folder
    if model_folder.current() is None:
        workspace.trial(without_events=workspace.next_events).classifier.save(
            model_folder
        )
    classifier = Classifier.load(model_folder)

    def score_and_rank(features_df: DataFrame) -> DataFrame:
        rankings_df = rank_top_predictions_with_field_size(
            checkpoint(classifier.score(features_df)), "n_entrants"
        )
        return rankings_df.select(
            "series_id", *EVENT_KEY, *RANKING_COLUMNS, "n_entrants"
        )

    return _run_next_race_stream(workspace, "live_rankings", score_and_rank)
