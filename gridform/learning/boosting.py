"""Train many gradient-boosted tree models at once, with one Spark aggregation per step.

Rows are stored in blocks. In each step, every block sums gradients by fit, node and slot (a numeric bin or
category index). A shuffle merges these histograms, and only each node's best split is collected. Categories
that occur in a single block are pruned before the shuffle unless they could still be a node's best split.

Growing trees sequentially would take `n_trees * max_depth` steps. Instead, growth is pipelined: each tree is
one level behind its predecessor and uses all earlier trees at their current depth. This takes about
`n_trees + max_depth` steps for any number of fits. A tree's leaf values are set last, once all earlier trees
are final, so each is an exact Newton step and a truncated model equals one trained with fewer trees.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from math import ceil
from random import Random

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from gridform.learning.trees import (
    SplitMaskCache,
    Histogram,
    LocalVocabulary,
    Splits,
    Tally,
    Tree,
    compute_leaf_value,
    compute_gradients,
)
from gridform.settings import Booster
from gridform.sources.files import remove_owned_dir

# A fit is identified by its training set index and its hyperparameters.
FitKey = tuple[int, Booster]

# Interval, in steps, at which finished trees are added to the block margins and the blocks are checkpointed.
STEPS_PER_CHECKPOINT = 10

# A task flushes its per-category sums once it has buffered this many, regardless of how many blocks remain.
MAX_SUMS_TO_SEND = 250_000

# Merge parallelism is sized for about this many sums per task, even if every shared category occurs in every node.
MAX_SUMS_TO_MERGE = 1_000_000


@dataclass(frozen=True)
class Block:
    """A batch of rows from one training set: slots, labels, key hashes and per-fit margins (log odds).

    Category slots are block-local if `names` is set; otherwise they index the global vocabulary.
    """

    slots: np.ndarray
    labels: np.ndarray
    key_hashes: np.ndarray
    margins: dict[FitKey, np.ndarray]
    names: LocalVocabulary | None = None

    def after(self, fronts: Mapping[FitKey, Front]) -> Block:
        """Return a copy of the block with the finished trees in `fronts` added to its margins."""
        return replace(
            self,
            margins=dict(
                self._margins_after(fronts, SplitMaskCache(self.slots, self.names))
            ),
        )

    def histograms(
        self, fronts: Mapping[FitKey, Front]
    ) -> Iterator[tuple[FitKey, Histogram]]:
        """Yield each fit's gradient histogram for the deepest level of its growing trees."""
        mask_cache = SplitMaskCache(self.slots, self.names)
        builder = Tally(self.slots, self.names)
        for fit, margins in self._margins_after(fronts, mask_cache):
            _, booster = fit
            yield fit, builder.histogram(
                self._last_levels(fronts[fit], booster, margins, mask_cache),
                2**booster.max_depth,
            )

    def _last_levels(
        self,
        front: Front,
        booster: Booster,
        margins: np.ndarray,
        mask_cache: SplitMaskCache,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each growing tree, yield the rows' node ids and their gradients given all earlier trees."""
        for tree_idx, tree in front.growing.items():
            leaves = mask_cache.leaves(tree)
            sample_mask = (
                self._is_drawn(booster, tree_idx) if booster.subsample < 1 else None
            )
            yield leaves.astype(np.uint16) + len(tree.values), compute_gradients(
                margins, self.labels, sample_mask
            )
            if tree_idx + 1 in front.growing:
                margins += tree.values.take(leaves)

    def _margins_after(
        self, fronts: Mapping[FitKey, Front], mask_cache: SplitMaskCache
    ) -> Iterator[tuple[FitKey, np.ndarray]]:
        for fit in filter(fronts.__contains__, self.margins):
            margins = self.margins[fit].copy()
            for tree in fronts[fit].finished:
                margins += mask_cache.predict(tree)
            yield fit, margins

    def _is_drawn(self, booster: Booster, tree_idx: int) -> np.ndarray:
        """Return a tree's row subsample mask, based on a hash of the seed, tree index and row key."""
        multiplier = np.uint64(Random(f"{booster.seed}/{tree_idx}").getrandbits(64) | 1)
        return self.key_hashes * multiplier < np.uint64(booster.subsample * 2**64)


@dataclass(frozen=True)
class Front:
    """Per-fit state sent to the blocks: finished trees not yet in their margins, and growing trees by index."""

    finished: list[Tree]
    growing: dict[int, Tree]


@dataclass
class Forest:
    """The trees built so far for one fit, with each node's split gain."""

    booster: Booster
    trees: list[Tree] = field(default_factory=lambda: [Tree.seedling()])
    gains: list[np.ndarray] = field(default_factory=lambda: [np.zeros(1)])
    n_finished: int = 0
    n_in_margins: int = 0

    def front(self) -> Front:
        """Return the trees needed for the next step."""
        growing = dict(enumerate(self.trees[self.n_finished :], self.n_finished))
        return Front(self.trees[self.n_in_margins : self.n_finished], growing)

    def grow(self, splits: Splits) -> None:
        """Add a level to every growing tree, and start a new tree if more are needed."""
        for tree_idx, tree in self.front().growing.items():
            level = slice(len(tree.values), 2 * len(tree.values))
            child_sums = np.column_stack(
                [splits.totals[level] - splits.passing[level], splits.passing[level]]
            )
            values = self.booster.learning_rate * compute_leaf_value(child_sums.ravel())
            self.trees[tree_idx] = Tree(
                np.append(tree.tests, splits.tests[level]), values
            )
            self.gains[tree_idx] = np.append(self.gains[tree_idx], splits.gains[level])
            self.n_finished += len(values) == 2**self.booster.max_depth
        if len(self.trees) < self.booster.n_trees:
            self.trees.append(Tree.seedling())
            self.gains.append(np.zeros(1))


def boost(
    spark: SparkSession,
    blocks: RDD[Block],
    fits: Iterable[FitKey],
    n_shares: int,
    n_shared_names: int,
) -> dict[FitKey, Forest]:
    """Train all fits to completion.

    `n_shares` is the number of tasks that merge a fit's histograms, or 0 if one task holds all of its blocks.
    It is increased if `n_shared_names`, the number of categories spanning multiple blocks, would overload them.
    """
    forests = {fit: Forest(fit[1]) for fit in fits}
    blocks, n_steps = _cache_and_checkpoint(blocks), 0
    while fronts := {
        fit: forest.front()
        for fit, forest in forests.items()
        if forest.n_finished < fit[1].n_trees
    }:
        for fit, splits in _find_best_splits(
            blocks, fronts, n_shares, n_shared_names
        ).items():
            forests[fit].grow(splits)
        n_steps += 1
        if n_steps % STEPS_PER_CHECKPOINT == 0:
            blocks, stale_blocks = (
                _cache_and_checkpoint(blocks.map(partial(Block.after, fronts=fronts))),
                blocks,
            )
            _release_checkpoint(spark, stale_blocks)
            for fit, front in fronts.items():
                forests[fit].n_in_margins += len(front.finished)
    _release_checkpoint(spark, blocks)
    return forests


def _cache_and_checkpoint(blocks: RDD[Block]) -> RDD[Block]:
    """Cache the blocks for speed, and checkpoint them so that recovering from executor loss takes only a read."""
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    blocks.count()
    return blocks


def _release_checkpoint(spark: SparkSession, kept: RDD[Block]) -> None:
    kept.unpersist()
    remove_owned_dir(spark, kept.getCheckpointFile())


def _find_best_splits(
    blocks: RDD[Block],
    fronts: Mapping[FitKey, Front],
    n_shares: int,
    n_shared_names: int,
) -> dict[FitKey, Splits]:
    histograms = blocks.flatMap(partial(Block.histograms, fronts=fronts))
    n_tasks = blocks.getNumPartitions()
    if n_shares:
        tasks_per_fit = [
            n_shared_names * 2**booster.max_depth / MAX_SUMS_TO_MERGE
            for _, booster in fronts
        ]
        n_shares, n_tasks = max(n_shares, ceil(max(tasks_per_fit))), max(
            n_tasks, ceil(sum(tasks_per_fit))
        )
        partition_offsets = {
            fit: i * n_shares + i * n_shares // n_tasks for i, fit in enumerate(fronts)
        }

        def shard_histogram(
            pair: tuple[FitKey, Histogram],
        ) -> Iterator[tuple[int, tuple[FitKey, Histogram]]]:
            fit, histogram = pair
            return enumerate(
                [(fit, shard) for shard in histogram.shares(n_shares)],
                partition_offsets[fit],
            )

        partial_histograms = histograms.mapPartitions(
            partial(_merge_histograms, limit=MAX_SUMS_TO_SEND)
        )
        histograms = (
            partial_histograms.flatMap(shard_histogram)
            .partitionBy(n_tasks, int)
            .values()
        )
    candidates = histograms.mapPartitions(_merge_histograms).map(
        lambda pair: {pair[0]: pair[1].best_splits()}
    )
    best_splits = candidates.treeReduce(
        _merge_best_splits, depth=1 if n_tasks <= 64 else 2
    )
    if n_shares:
        # Otherwise each step's shuffle files stay on disk until JVM garbage collection happens to run.
        candidates.cleanShuffleDependencies()
    return best_splits


def _merge_histograms(
    shares: Iterable[tuple[FitKey, Histogram]], limit: int | None = None
) -> Iterator[tuple[FitKey, Histogram]]:
    """Merge histograms by fit. Size-tiered merging keeps the buffer small and limits repeated merges.

    With a `limit`, the buffer is flushed whenever it holds that many per-category sums, so a fit may be
    yielded more than once.
    """
    pending = defaultdict(list)
    for fit, histogram in shares:
        parts = pending[fit]
        parts.append(histogram)
        while len(parts) > 3 and len(parts[-4].name_keys) <= 2 * sum(
            len(part.name_keys) for part in parts[-3:]
        ):
            parts[-4:] = [Histogram.merged(parts[-4:])]
        if (
            limit
            and sum(
                len(part.name_keys)
                for fit_parts in pending.values()
                for part in fit_parts
            )
            >= limit
        ):
            yield from _merge_pending(pending)
            pending.clear()
    yield from _merge_pending(pending)


def _merge_pending(
    pending: Mapping[FitKey, list[Histogram]],
) -> Iterator[tuple[FitKey, Histogram]]:
    return (
        (fit, Histogram.merged(parts) if len(parts) > 1 else parts[0])
        for fit, parts in pending.items()
    )


def _merge_best_splits(
    some: dict[FitKey, Splits], others: dict[FitKey, Splits]
) -> dict[FitKey, Splits]:
    return some | {
        fit: splits.better_of(some[fit]) if fit in some else splits
        for fit, splits in others.items()
    }
