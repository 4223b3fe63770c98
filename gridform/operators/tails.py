"""Timeline tails: the latest rows per driver or team, which are sufficient to compute current form."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.columns import ENTRANT_KEY, EVENT_KEY, EVENT_ORDER, ROW_ORDER
from gridform.functions.status import MECHANICAL
from gridform.operators.frames import top_n_per_key
from gridform.operators.skew import semi_join, anti_join, semi_join_batch
from gridform.runtime import checkpoint


@dataclass(frozen=True)
class TimelineSpec:
    """The partitioning, record key and sort order of a timeline.

    Attributes:
        owner: The entity column that partitions rows into timelines.
        identity: The upsert key; a newer row replaces an older one with the same key.
        order: The columns that sort a timeline.
        by_failure: Whether to keep separate tails for mechanical failures and other rows.
    """

    owner: str
    identity: Sequence[str]
    order: Sequence[str]
    by_failure: bool = False

    def of(self, df: DataFrame, length: int) -> DataFrame:
        """Return the latest `length` rows per entity, counting mechanical failures separately if `by_failure`."""
        keys = (
            [self.owner, F.col("status_category").eqNullSafe(MECHANICAL)]
            if self.by_failure
            else [self.owner]
        )
        return top_n_per_key(
            df, keys, [F.desc(name) for name in self.order], length, "_age"
        ).drop("_age")

    def extended(
        self,
        tails_df: DataFrame,
        updates_df: DataFrame,
        length: int,
        load_history: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Upsert `updates_df` into the tails and return the new tails of the affected entities.

        A correction that changes a tail row's sort key can bring any older row back into the tail. `load_history`
        is called only if there are such corrections, to load the full current timelines of just those entities.
        """
        existing_df = checkpoint(semi_join_batch(updates_df, tails_df, [self.owner]))
        position_keys = list(dict.fromkeys([*self.identity, *self.order]))
        reordered_df = checkpoint(
            anti_join(
                semi_join(existing_df, updates_df, self.identity),
                updates_df,
                position_keys,
            ).select(self.owner)
        )
        candidates_df = anti_join(existing_df, updates_df, self.identity).unionByName(
            updates_df
        )
        if not reordered_df.isEmpty():
            candidates_df = anti_join(
                candidates_df, reordered_df, [self.owner]
            ).unionByName(load_history(reordered_df))
        return self.of(candidates_df, length)


DRIVER_RACES = TimelineSpec("driver", ENTRANT_KEY, ROW_ORDER, by_failure=True)
TEAM_EVENTS = TimelineSpec("team", ["team", *EVENT_KEY], EVENT_ORDER)
