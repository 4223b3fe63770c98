"""Job configuration and model hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import UTC, datetime
from itertools import product


@dataclass(frozen=True)
class Booster:
    """Hyperparameters of a gradient-boosted tree model; `subsample` is the fraction of rows sampled per tree."""

    n_trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    subsample: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        if self.n_trees < 1 or not 1 <= self.max_depth <= 12:
            raise ValueError("n_trees must be at least 1, and max_depth from 1 to 12")
        if not 0 < self.subsample <= 1:
            raise ValueError("subsample must be above 0 and at most 1")


@dataclass(frozen=True)
class Grid:
    """Hyperparameter values for grid search."""

    learning_rate: tuple[float, ...] = (0.05, 0.1, 0.2)
    max_depth: tuple[int, ...] = (3, 5, 7)
    n_trees: tuple[int, ...] = (100, 200)
    subsample: tuple[float, ...] = (0.8, 1.0)

    def candidates(self, base: Booster) -> list[Booster]:
        """Return a copy of `base` per combination, sorted by learning rate, depth, tree count and subsample."""
        param_values = (
            self.learning_rate,
            self.max_depth,
            self.n_trees,
            self.subsample,
        )
        return [
            replace(
                base,
                learning_rate=rate,
                max_depth=depth,
                n_trees=n_trees,
                subsample=subsample,
            )
            for rate, depth, n_trees, subsample in sorted(set(product(*param_values)))
        ]


@dataclass(frozen=True)
class Settings:
    """Parameters of a job.

    Attributes:
        as_of: The timestamp used as the current time. Batch jobs never read the clock, so runs are reproducible.
        out_dir: Directory for output tables, models and streaming progress. If unset, each run
            uses a new directory under `spark.checkpoint.dir`.
        csv_dir: Directory of season CSV files to read instead of the `season_files` table.
        cache_dir: Directory for downloaded seasons; defaults to `season_cache` in `out_dir`.
        model_dir: Directory for saving and loading the classifier; defaults to `model` in `out_dir`.
        event: A season and event name used to filter leaderboards and rankings of held-out races.
        window: The number of prior events in the rolling form window.
        first_season: The first season to load.
        first_training_season: The first season used for training; earlier ones only warm up the form features.
        first_sprint_season: The first season whose sprints are downloaded.
        test_share: The fraction of rows held out as the test set, taken from the most recent.
        n_folds: The number of cross-validation folds.
        booster: The hyperparameters of an untuned model.
        grid: The hyperparameter grid used for tuning.
        files_per_batch: The maximum number of input files per micro-batch.
        poll_interval: The trigger interval for long-running streams, such as "30 seconds".
            If unset, streams process the available input and stop.
    """

    as_of: datetime = datetime(2025, 9, 13, 18, tzinfo=UTC)
    out_dir: str | None = None
    csv_dir: str | None = None
    cache_dir: str | None = None
    model_dir: str | None = None
    event: tuple[int, str] | None = None
    window: int = 3
    first_season: int = 2018
    first_training_season: int = 2019
    first_sprint_season: int = 2024
    test_share: float = 0.2
    n_folds: int = 3
    booster: Booster = Booster()
    grid: Grid = Grid()
    files_per_batch: int | None = None
    poll_interval: str | None = None

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")
        if self.window < 1:
            raise ValueError("window must be at least 1")
        if not 0 < self.test_share < 1:
            raise ValueError("test_share must lie between 0 and 1")
        if self.n_folds < 2:
            raise ValueError("n_folds must be at least 2")

    @property
    def current_season(self) -> int:
        """The season that `as_of` falls in."""
        return self.as_of.astimezone(UTC).year


DEFAULTS = Settings()
