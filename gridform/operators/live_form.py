"""Point-in-time form lookups for upcoming races, based on the history before each round."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridform.columns import (
    EVENT_ORDER,
    NAME_COLUMNS,
    NUMERIC_FEATURES,
    ROW_ORDER,
    SERIES_EVENT_KEY,
)
from gridform.operators.form import (
    fill_driver_form,
    fill_team_form,
    team_event_totals,
    with_score,
)
from gridform.operators.rolling import compute_period_end_means
from gridform.operators.skew import attach, semi_join_batch
from gridform.runtime import checkpoint, run_concurrently


@dataclass(frozen=True)
class _FormSpec:
    """Definition of one form type: its keys, weekend table transform, sort order and columns to average."""

    keys: Sequence[str]
    rows_of: Callable[[DataFrame], DataFrame]
    order: Sequence[str]
    means: Mapping[str, str]

    def form_by_round(self, weekend: DataFrame, season: int, window: int) -> DataFrame:
        df = self.rows_of(weekend).withColumn(
            "_after", F.when(F.col("season") == season, F.col("round_no"))
        )
        round_end_form = compute_period_end_means(
            df, self.keys, ["_after"], self.order, self.means, window
        )
        next_round = F.lead("_after").over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        return round_end_form.select(
            *self.keys, "_after", next_round.alias("_through"), *self.means
        )


_FORM_SPECS = (
    _FormSpec(
        ["team"],
        team_event_totals,
        EVENT_ORDER,
        {"team_form_pts": "event_points", "team_form_pos": "mean_pos"},
    ),
    _FormSpec(
        ["driver"],
        with_score,
        ROW_ORDER,
        {"driver_form_pts": "score", "driver_form_pos": "place"},
    ),
    _FormSpec(
        ["driver", "event_name"],
        with_score,
        ROW_ORDER,
        {"track_pts": "score", "track_pos": "place"},
    ),
)


@dataclass(frozen=True)
class SeasonForm:
    """Lookup tables of team, driver and track form for one season.

    Each table has one row for a key's pre-season form and one for each round it raced, valid for
    rounds in the range (`_after`, `_through`]; null means unbounded. This reduces a hot key to one
    row per round and lets a stream look up form without rescanning history.
    """

    tables: Sequence[DataFrame]

    @classmethod
    def from_history(
        cls, weekend: DataFrame, season: int, races: DataFrame, window: int = 3
    ) -> SeasonForm:
        """Build the lookup tables for `races` in `season`. Reads `weekend` three times.

        `races` has the column `event_name`, plus `driver` and `team` if the entrants are already known.
        History is filtered to the keys present in `races`.
        """
        history = weekend.filter(F.col("season") <= season)

        def build_lookup_table(spec: _FormSpec) -> DataFrame:
            join_keys = [key for key in spec.keys if key in races.columns]
            filtered_history = (
                semi_join_batch(races, history, join_keys) if join_keys else history
            )
            return checkpoint(spec.form_by_round(filtered_history, season, window))

        return cls(
            run_concurrently(
                weekend.sparkSession,
                [partial(build_lookup_table, spec) for spec in _FORM_SPECS],
            )
        )

    def narrowed_to(self, entrants: DataFrame) -> SeasonForm:
        """Filter the tables to a small set of entrants, so that lookups do not shuffle the full tables."""
        pairs = zip(self.tables, _FORM_SPECS, strict=True)
        return SeasonForm(
            [semi_join_batch(entrants, table, spec.keys) for table, spec in pairs]
        )

    def features(self, placeholders: DataFrame) -> DataFrame:
        """Build the classifier's numeric features for placeholder rows of this season.

        Each row uses only earlier rounds, so placeholders never affect one another's form, and
        a race that is already in the history does not leak its own result.
        """
        valid_after = F.col("_after")
        valid_to = F.col("_through")
        round_no = F.col("round_no")
        in_range = (valid_after.isNull() | (valid_after < round_no)) & (
            valid_to.isNull() | (round_no <= valid_to)
        )
        df = placeholders
        for table, spec in zip(self.tables, _FORM_SPECS, strict=True):
            df = attach(df, table, spec.keys, only_if=in_range).drop(
                "_after", "_through"
            )
        return fill_driver_form(fill_team_form(df)).select(
            *SERIES_EVENT_KEY, *NAME_COLUMNS, *NUMERIC_FEATURES
        )
