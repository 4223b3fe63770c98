"""Context for a single job run: input tables, shared pipeline stages and output locations."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.columns import EVENT_KEY, QUALI, RACE, SPRINT
from gridform.learning.trial import HoldoutTrial
from gridform.operators import live, schedule
from gridform.operators.cleaning import union_sessions, clean_results
from gridform.operators.form import build_features
from gridform.operators.live_form import SeasonForm
from gridform.operators.ranking import is_event
from gridform.operators.skew import anti_join_batch
from gridform.operators.splits import split_by_time
from gridform.operators.weekend import build_weekend
from gridform.runtime import new_run_dir, run_concurrently
from gridform.settings import Settings
from gridform.sources.schemas import RESULT_TABLES
from gridform.sources.store import StoredTable
from gridform.sources.tables import resolve_tables_dir, read_table, stream_table
from gridform.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


class Workspace:
    """Connects the operators to a directory of input tables and an output directory.

    Stages are built lazily on first access and memoized for this run only.
    """

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings) -> None:
        self.spark = spark
        self.data_dir = resolve_tables_dir(spark, data_dir)
        self.settings = settings
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Read an input table, validated against its declared schema."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return stream_table(
            self.spark, self.data_dir, name, self.settings.files_per_batch
        )

    @property
    def in_loaded_seasons(self) -> Column:
        """Whether a row's season is between the first and the current season, inclusive."""
        return F.col("season").between(
            self.settings.first_season, self.settings.current_season
        )

    @property
    def is_current(self) -> Column:
        """Whether a row belongs to the current season."""
        return F.col("season") == self.settings.current_season

    @property
    def in_chosen_event(self) -> Column:
        """Whether a row belongs to the configured event; true for all rows if no event is configured."""
        return is_event(*self.settings.event) if self.settings.event else F.lit(True)

    def raw(self, session_type: str) -> DataFrame:
        """Return the raw results for one session type across all seasons."""
        return self.table(RESULT_TABLES[session_type])

    def raw_sessions(self) -> DataFrame:
        """Return the union of the raw results for all session types and seasons."""
        return union_sessions(
            {session_type: self.raw(session_type) for session_type in RESULT_TABLES}
        )

    def cleaned(self, session_type: str, all_seasons: bool = False) -> DataFrame:
        """Return the cleaned results for one session type, filtered to the loaded seasons by default."""
        raw_df = self.raw(session_type)
        return clean_results(
            raw_df if all_seasons else raw_df.filter(self.in_loaded_seasons),
            session_type,
        )

    def cleaned_sessions(self) -> DataFrame:
        """Return the union of the cleaned results for all session types and seasons."""
        return union_sessions(
            {kind: self.cleaned(kind, all_seasons=True) for kind in RESULT_TABLES}
        )

    @cached_property
    def weekend(self) -> DataFrame:
        """The weekend table without the status text, which can be long and is not needed once it is classified."""
        return build_weekend(
            self.cleaned(RACE).drop("status"), self.cleaned(QUALI), self.cleaned(SPRINT)
        )

    @cached_property
    def history(self) -> DataFrame:
        """The subset of `weekend` needed for form features. Avoids reading the qualifying results."""
        return build_weekend(
            self.cleaned(RACE).drop("status"), sprint=self.cleaned(SPRINT)
        )

    @cached_property
    def features(self) -> DataFrame:
        """The feature table."""
        return build_features(self.weekend, self.settings.window)

    def split(self, labeled_df: DataFrame) -> DataFrame:
        """Drop the warm-up seasons and split the labeled rows chronologically into train and test sets."""
        eligible_df = labeled_df.filter(
            F.col("season") >= self.settings.first_training_season
        )
        return split_by_time(eligible_df, self.settings.test_share)

    def trial(self, without_events: DataFrame | None = None) -> HoldoutTrial:
        """Fit an untuned classifier on the training split, optionally excluding the events to be predicted."""
        df = (
            self.features
            if without_events is None
            else anti_join_batch(without_events, self.features, EVENT_KEY)
        )
        return HoldoutTrial.run(self.split(df), self.settings.booster)

    @cached_property
    def calendar(self) -> DataFrame:
        """The event schedule for the loaded seasons."""
        return self.table("event_schedule").filter(self.in_loaded_seasons)

    @cached_property
    def expected_sessions(self) -> DataFrame:
        """The sessions in the loaded seasons that should have results by `settings.as_of`."""
        return schedule.expected_sessions(
            self.calendar, self.settings.as_of, self.settings.first_sprint_season
        )

    @cached_property
    def next_events(self) -> DataFrame:
        """The next race in each series."""
        return schedule.next_events(self.table("event_schedule"), self.settings.as_of)

    @cached_property
    def unraced(self) -> DataFrame:
        """Placeholder rows for the entrants of the next races, built from the full live feed."""
        return live.build_placeholder_weekend(
            live.session_results(self.table("live_sessions")), self.next_events
        )

    def unraced_features(self, weekend: DataFrame) -> DataFrame:
        """Build classifier features for the entrants of the next races, computing their form from `weekend`."""
        form = SeasonForm.from_history(
            weekend, self.settings.current_season, self.unraced, self.settings.window
        )
        return form.features(self.unraced)

    @cached_property
    def out_dir(self) -> str:
        """The output directory for this run."""
        path = str(self.settings.out_dir or new_run_dir(self.spark)).rstrip("/")
        log.info("The output folder is %s", path)
        return path

    @property
    def model_folder(self) -> VersionedFolder:
        """The versioned directory that stores the classifier."""
        return VersionedFolder(
            self.spark, self.settings.model_dir or f"{self.out_dir}/model"
        )

    def output(
        self, name: str, partition_by: Sequence[str] = (), file_format: str = "parquet"
    ) -> StoredTable:
        """Return a handle to an output table, which may exist from an earlier run with the same `out_dir`."""
        return StoredTable(
            self.spark, f"{self.out_dir}/{name}", partition_by, file_format
        )

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite an output table with `df` and read it back."""
        table = self.output(name, partition_by)
        table.replace(df)
        return table.read()

    def publish_all(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite several output tables concurrently."""
        writes = [
            partial(self.output(name, partition_by).replace, df)
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, writes)
