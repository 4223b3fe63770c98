"""Gradient-boosted trees over encoded rows, and the histograms used to grow them (Chen and Guestrin, 2016).

Each row is encoded as twelve *slots*: one bin per numeric feature and one indicator for each of its three
categorical features. Cost therefore scales with the row count, regardless of cardinality. A node splits on one
slot, testing whether a numeric value is in that bin or a lower one, or whether the row has that category.
Nodes are numbered from 1; a row moves from node n to 2n + 1 if the condition holds and to 2n otherwise.
Gradient sums are complex numbers, with the gradient in the real part and the Hessian in the imaginary part.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from math import prod
from typing import NamedTuple

import numpy as np
import pandas as pd

from gridform.columns import NUMERIC_FEATURES
from gridform.operators.encoding import INDICATOR_PREFIXES

N_NUMBERS = len(NUMERIC_FEATURES)
N_NAMES = len(INDICATOR_PREFIXES)
N_BINS = 64
FIRST_CATEGORY_SLOT = N_NUMBERS * N_BINS
NO_SPLIT = -1

# Standard defaults for the L2 penalty on leaf values and the minimum Hessian sum in each child of a split.
L2_REGULARIZATION = 1.0
MIN_CHILD_HESSIAN = 1.0
MIN_SPLIT_GAIN = 1e-6
MAX_HESSIAN_PER_ROW = 0.25

# Aggregate categories in a dense category-by-node table if it has at most this many cells per input value.
CELLS_PER_ADDEND = 16

# Bundle numeric features into a single pass as long as their joint histogram has at least this many rows per cell.
ROWS_PER_JOINT_CELL = 2

# Multiples of this step sum without rounding error, so results are independent of row order and partitioning.
QUANTIZATION_STEP = 2.0**-18

# The quantized gradient and Hessian sums of this many rows fit in one 64-bit integer, gradient in the low bits.
MAX_PACKED_ROWS = 2**14 - 1
_GRADIENT_BITS = 33
_PACKED_ROUNDING_OFFSET = 2 ** (_GRADIENT_BITS - 1)
_MIN_PACKED_HESSIAN = (
    int(MIN_CHILD_HESSIAN / QUANTIZATION_STEP) << _GRADIENT_BITS
) - _PACKED_ROUNDING_OFFSET


def bin_numeric_features(numbers: np.ndarray, edges: list[list[float]]) -> np.ndarray:
    """Map numeric features, one per row of `numbers`, to slots. The lowest bin is reserved for missing values."""
    bins = np.array(
        [
            np.searchsorted(bin_edges, values) + 1
            for bin_edges, values in zip(edges, numbers, strict=True)
        ]
    )
    return np.where(np.isnan(numbers), 0, bins) + np.arange(N_NUMBERS)[:, None] * N_BINS


def slots_to_columns(slots: np.ndarray) -> np.ndarray:
    """Map each slot to the index of one of the twelve feature columns."""
    category_columns = N_NUMBERS + (slots - FIRST_CATEGORY_SLOT) % N_NAMES
    return np.where(
        slots < FIRST_CATEGORY_SLOT, np.maximum(slots, 0) // N_BINS, category_columns
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    result = np.negative(margins, dtype=float)
    if result.max(initial=0) > 700:
        np.minimum(result, 700, out=result)
    np.exp(result, out=result)
    result += 1
    return np.divide(1, result, out=result)


def compute_gradients(
    margins: np.ndarray, labels: np.ndarray, sample_mask: np.ndarray | None = None
) -> np.ndarray:
    """Compute each row's log loss gradient and Hessian. Both are 0 for rows excluded by `sample_mask`."""
    gradients = sigmoid(margins)
    grad_pairs = np.empty(len(margins), complex)
    hessians = 1 - gradients
    scale = (
        QUANTIZATION_STEP if sample_mask is None else sample_mask * QUANTIZATION_STEP
    )
    hessians *= gradients
    gradients -= labels
    for values, round_fn, out in (
        (gradients, np.rint, grad_pairs.real),
        (hessians, np.ceil, grad_pairs.imag),
    ):
        values *= 1 / QUANTIZATION_STEP
        np.multiply(round_fn(values, out=values), scale, out=out)
    return grad_pairs


def compute_leaf_value(sums: np.ndarray) -> np.ndarray:
    """Compute the Newton step for a leaf from its gradient and Hessian sums."""
    return -sums.real / (sums.imag + L2_REGULARIZATION)


class Tree(NamedTuple):
    """A decision tree, stored as the split slot of each internal node and the leaf values of the last level."""

    tests: np.ndarray
    values: np.ndarray

    @classmethod
    def seedling(cls) -> Tree:
        """Create a root-only tree that predicts zero."""
        return cls(np.array([NO_SPLIT]), np.zeros(1))

    def leaves(self, slots: np.ndarray) -> np.ndarray:
        """Return each input row's leaf index within the last level. Each column of `slots` is one input row."""
        return SplitMaskCache(slots).leaves(self)

    def predict(self, slots: np.ndarray) -> np.ndarray:
        """Return the tree's contribution to each row's log odds."""
        return SplitMaskCache(slots).predict(self)


class LocalVocabulary(NamedTuple):
    """Mapping from a block's local category slots to global vocabulary slots.

    `is_shared` flags categories that also occur in other blocks. Slots that cannot be split on map to `NO_SPLIT`.
    """

    slots: np.ndarray
    is_shared: np.ndarray


class SplitMaskCache:
    """Bitmasks of the rows that satisfy each split condition, computed once and reused across trees."""

    def __init__(self, slots: np.ndarray, names: LocalVocabulary | None = None) -> None:
        self._slots = slots
        self._bits = {NO_SPLIT: np.packbits(np.zeros(slots.shape[1], bool))}
        self._own_slots = None
        if names is not None:
            splittable_slots = np.flatnonzero(names.slots != NO_SPLIT)
            self._own_slots = dict(
                zip(
                    names.slots[splittable_slots].tolist(),
                    splittable_slots.tolist(),
                    strict=True,
                )
            )

    def leaves(self, tree: Tree) -> np.ndarray:
        """Return each row's leaf index within the tree's last level."""
        split_slots = tree.tests.tolist()
        node_masks = ~self._bits[NO_SPLIT][None]
        leaf_indices = np.zeros(
            self._slots.shape[1], np.min_scalar_type(len(split_slots) - 1)
        )
        for level in range(len(split_slots).bit_length() - 1):
            split_masks = np.array(
                [self._passing(slot) for slot in split_slots[1 << level : 2 << level]]
            )
            split_masks &= node_masks
            leaf_indices += leaf_indices
            leaf_indices += np.unpackbits(
                np.bitwise_or.reduce(split_masks), count=len(leaf_indices)
            )
            if 2 << level < len(split_slots):
                node_masks ^= split_masks
                node_masks = np.hstack([node_masks, split_masks]).reshape(
                    2 << level, split_masks.shape[1]
                )
        return leaf_indices.astype(np.intp)

    def predict(self, tree: Tree) -> np.ndarray:
        """Return the tree's contribution to each row's log odds."""
        return tree.values.take(self.leaves(tree))

    def _passing(self, slot: int) -> np.ndarray:
        if slot not in self._bits:
            if slot < FIRST_CATEGORY_SLOT:
                self._bits[slot] = np.packbits(self._slots[slot // N_BINS] <= slot)
            elif local_slot := (
                slot if self._own_slots is None else self._own_slots.get(slot)
            ):
                self._bits[slot] = np.packbits(
                    self._slots[N_NUMBERS + (slot - FIRST_CATEGORY_SLOT) % N_NAMES]
                    == local_slot
                )
            else:
                self._bits[slot] = self._bits[NO_SPLIT]
        return self._bits[slot]


class Splits(NamedTuple):
    """Best split per node: its slot, its gain, and the gradient sums of the matching rows and of all rows."""

    tests: np.ndarray
    gains: np.ndarray
    passing: np.ndarray
    totals: np.ndarray

    def better_of(self, other: Splits) -> Splits:
        """Select the split with the higher gain for each node, breaking ties by the lower slot."""
        keep_self = (self.gains > other.gains) | (
            (self.gains == other.gains) & (self.tests <= other.tests)
        )
        return Splits(
            *(
                np.where(keep_self, current, candidate)
                for current, candidate in zip(self, other, strict=True)
            )
        )


@dataclass(frozen=True)
class Histogram:
    """Gradient sums per node: totals, dense numeric bins, and sparse entries for the categories in the node.

    Category entries are keyed by `slot * n_nodes + node`. A histogram shard may omit the numeric bins.
    """

    totals: np.ndarray
    bins: np.ndarray | None
    name_keys: np.ndarray
    name_sums: np.ndarray

    @classmethod
    def of(
        cls,
        slots: np.ndarray,
        nodes: Sequence[np.ndarray],
        addends: Sequence[np.ndarray],
        n_nodes: int,
        names: LocalVocabulary | None = None,
    ) -> Histogram:
        """Build a histogram from rows. `nodes` and `addends` hold one array per tree; trees must not share nodes.

        If a local vocabulary is passed as `names`, the categories are pruned with `contenders`.
        """
        return Tally(slots, names).histogram(zip(nodes, addends, strict=True), n_nodes)

    @classmethod
    def merged(cls, shards: list[Histogram]) -> Histogram:
        """Sum the corresponding shards of several histograms."""
        bins = None if shards[0].bins is None else sum(shard.bins for shard in shards)
        keys, sums = map(
            np.concatenate,
            zip(*((shard.name_keys, shard.name_sums) for shard in shards), strict=True),
        )
        return cls(
            sum(shard.totals for shard in shards), bins, *_sum_by_key(keys, sums)
        )

    def contenders(self, names: LocalVocabulary) -> Histogram:
        """Prune categories that cannot be a node's best split after merging, and map the rest to global slots.

        The sums of a category that occurs in no other block are final. For any node total, the gain is convex in
        those sums, so a category inside the convex hull of other such categories is dominated by one of them.
        """
        n_nodes, sums = len(self.totals), self.name_sums
        local_slots = self.name_keys // n_nodes
        global_slots = names.slots[local_slots]
        nodes = self.name_keys - local_slots * n_nodes
        keep = names.is_shared[local_slots]
        unshared_idx = np.flatnonzero(
            ~keep & (global_slots != NO_SPLIT) & (sums.imag >= MIN_CHILD_HESSIAN)
        )
        keep[unshared_idx] = True
        valid_idx = unshared_idx[
            self.totals.imag[nodes[unshared_idx]] - sums.imag[unshared_idx]
            >= MIN_CHILD_HESSIAN
        ]
        keep[valid_idx[_find_interior_points(nodes[valid_idx], sums[valid_idx])]] = (
            False
        )
        keep = np.flatnonzero(keep)
        return Histogram(
            self.totals,
            self.bins,
            global_slots[keep] * n_nodes + nodes[keep],
            sums[keep],
        )

    def shares(self, count: int) -> list[Histogram]:
        """Partition the categories by slot into `count` shards. Only the first shard includes the numeric bins."""
        shard_ids = self.name_keys // (len(self.totals) * N_NAMES) % count
        order = np.argsort(shard_ids.astype(np.min_scalar_type(count)), kind="stable")
        indices_by_shard = np.split(
            order, np.searchsorted(shard_ids[order], np.arange(1, count))
        )
        return [
            Histogram(
                self.totals,
                None if shard_id else self.bins,
                self.name_keys[indices],
                self.name_sums[indices],
            )
            for shard_id, indices in enumerate(indices_by_shard)
        ]

    def best_splits(self) -> Splits:
        """Find each node's best split among the candidates in this histogram."""
        n_nodes = len(self.totals)
        slots, nodes = np.divmod(self.name_keys, n_nodes)
        category_splits = self._best_of(nodes, slots, self.name_sums)
        if self.bins is None:
            return category_splits
        nonempty_idx = np.flatnonzero(self.bins.imag)
        cumulative_sums = self.bins.cumsum(axis=2).take(nonempty_idx)
        return category_splits.better_of(
            self._best_of(
                *np.divmod(nonempty_idx, FIRST_CATEGORY_SLOT), cumulative_sums
            )
        )

    def _best_of(
        self, nodes: np.ndarray, slots: np.ndarray, sums: np.ndarray
    ) -> Splits:
        valid_idx = np.flatnonzero(
            np.minimum(sums.imag, self.totals.imag[nodes] - sums.imag)
            >= MIN_CHILD_HESSIAN
        )
        nodes = nodes[valid_idx]
        slots = slots[valid_idx]
        sums = sums[valid_idx]
        gains = (
            _structure_score(sums)
            + _structure_score(self.totals[nodes] - sums)
            - _structure_score(self.totals)[nodes]
        )
        max_gains = np.full(len(self.totals), MIN_SPLIT_GAIN)
        np.maximum.at(max_gains, nodes, gains)
        tied_idx = np.flatnonzero(gains == max_gains[nodes])
        tied_idx = tied_idx[np.argsort(slots[tied_idx])]
        idx = tied_idx[np.unique(nodes[tied_idx], return_index=True)[1]]
        best = Splits(
            np.full(len(max_gains), NO_SPLIT),
            np.zeros_like(max_gains),
            np.zeros_like(self.totals),
            self.totals,
        )
        best.tests[nodes[idx]], best.gains[nodes[idx]], best.passing[nodes[idx]] = (
            slots[idx],
            gains[idx],
            sums[idx],
        )
        return best


class Tally:
    """Histogram builder for a fixed set of rows. Slot preprocessing is done once and reused across trees and models."""

    def __init__(self, slots: np.ndarray, names: LocalVocabulary | None = None) -> None:
        self._bins = (
            slots[:N_NUMBERS]
            - np.arange(0, FIRST_CATEGORY_SLOT, N_BINS, slots.dtype)[:, None]
        ).astype(np.uint16)
        self._widths = (self._bins.max(axis=1) + 1).tolist()
        self._columns = [
            _CategoricalColumn(column_slots, names)
            for column_slots in slots[N_NUMBERS:]
        ]
        self._names = names

    def histogram(
        self, trees: Iterable[tuple[np.ndarray, np.ndarray]], n_nodes: int
    ) -> Histogram:
        """Build a histogram like `Histogram.of`, consuming nodes and gradients one tree at a time to save memory."""
        bins = np.zeros((n_nodes, N_NUMBERS, N_BINS), complex)
        category_entries = []
        for nodes, grad_pairs in trees:
            node_offsets, packed = nodes.astype(np.uint16), _pack_gradients(grad_pairs)
            level = range(int(node_offsets.min()), int(node_offsets.max()) + 1)
            node_offsets -= level.start
            self._add_numbers(bins[level.start : level.stop], node_offsets, grad_pairs)
            column_sums = (
                column.sums(level, node_offsets, grad_pairs, packed, n_nodes)
                for column in self._columns
            )
            category_hist = Histogram(
                bins[:, 0].sum(axis=1),
                None,
                *map(np.concatenate, zip(*column_sums, strict=True)),
            )
            if self._names is not None:
                category_hist = category_hist.contenders(self._names)
            category_entries.append((category_hist.name_keys, category_hist.name_sums))
        return Histogram(
            bins[:, 0].sum(axis=1),
            bins,
            *map(np.concatenate, zip(*category_entries, strict=True)),
        )

    def _add_numbers(
        self, bins: np.ndarray, places: np.ndarray, addends: np.ndarray
    ) -> None:
        for features in _bundle_features(
            self._widths, len(places) // (ROWS_PER_JOINT_CELL * len(bins))
        ):
            n_cells = len(bins) * prod(self._widths[feature] for feature in features)
            cells = places.astype(
                np.promote_types(np.min_scalar_type(n_cells), places.dtype)
            )
            for feature in features:
                cells *= self._widths[feature]
                cells += self._bins[feature]
            joint_hist = _sum_by(cells, addends, n_cells)
            for feature in features[:-1]:
                joint_hist = joint_hist.reshape(len(bins), self._widths[feature], -1)
                bins[:, feature, : self._widths[feature]] += joint_hist.sum(axis=2)
                joint_hist = joint_hist.sum(axis=1)
            bins[:, features[-1], : self._widths[features[-1]]] += joint_hist.reshape(
                len(bins), -1
            )


class _CategoricalColumn:
    """A categorical column encoded as zero-based integer codes."""

    def __init__(self, slots: np.ndarray, names: LocalVocabulary | None) -> None:
        self._first_slot = int(slots.min())
        self._codes = (slots - self._first_slot) // N_NAMES
        self._n_names = int(self._codes.max()) + 1
        self._is_packed = (
            self._fits_a_table(1) and np.bincount(self._codes).max() <= MAX_PACKED_ROWS
        )
        self._shared = slice(None)
        if names is not None:
            self._shared = np.flatnonzero(
                names.is_shared[self._first_slot :: N_NAMES][: self._n_names]
            )

    def sums(
        self,
        level: range,
        places: np.ndarray,
        addends: np.ndarray,
        packed: np.ndarray,
        n_nodes: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return histogram keys and gradient sums by category and node.

        `places` holds each row's node offset within `level`. Unshared categories whose Hessian sum is too small
        to split on may be omitted.
        """
        n_cells = self._n_names * len(level)
        cells = np.multiply(
            self._codes,
            len(level),
            dtype=np.int32 if n_cells < 2**31 else np.int64,
            casting="unsafe",
        )
        cells += places
        if self._fits_a_table(len(level)):
            table = _sum_by(
                cells, packed if self._is_packed else addends, n_cells
            ).reshape(-1, len(level))
            keep_mask = (
                table >= _MIN_PACKED_HESSIAN
                if self._is_packed
                else table.imag >= MIN_CHILD_HESSIAN
            )
            keep_mask[self._shared] = table[self._shared] != 0
            cells = np.flatnonzero(keep_mask)
            sums = (
                _unpack_gradients(table.take(cells))
                if self._is_packed
                else table.take(cells)
            )
        else:
            cells, sums = _sum_by_key(cells.astype(np.int64), addends)
        codes = cells // len(level)
        return (
            cells
            + codes * (N_NAMES * n_nodes - len(level))
            + (self._first_slot * n_nodes + level.start),
            sums,
        )

    def _fits_a_table(self, n_nodes: int) -> bool:
        return self._n_names * n_nodes <= CELLS_PER_ADDEND * len(self._codes)


def _structure_score(sums: np.ndarray) -> np.ndarray:
    return sums.real * sums.real / (sums.imag + L2_REGULARIZATION) / 2


def _find_interior_points(nodes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return the indices of sums with both a higher and a lower gradient on each side in their node's Hessian order."""
    node_shifts = nodes * np.ceil(2 * np.abs(sums.view(float)).max(initial=0) + 1)
    order = np.argsort(node_shifts + sums.imag)
    node_shifts = node_shifts[order]
    gradients = sums.real[order]
    is_interior = np.ones(len(order), bool)
    for signed_gradients in (gradients, -gradients):
        forward = signed_gradients + node_shifts
        backward = (signed_gradients - node_shifts)[::-1]
        is_interior &= (forward < np.maximum.accumulate(forward)) & (
            backward < np.maximum.accumulate(backward)
        )[::-1]
    return order[is_interior]


def _bundle_features(widths: Sequence[int], max_cells: int) -> list[list[int]]:
    """Greedily bundle features so that the product of widths in any multi-feature bundle is at most `max_cells`."""
    bundles: list[list[int]] = []
    for feature in sorted(range(len(widths)), key=lambda i: -widths[i]):
        candidates = (
            b
            for b in bundles
            if widths[feature] * prod(widths[i] for i in b) <= max_cells
        )
        if bundle := next(candidates, None):
            bundle.insert(0, feature)
        else:
            bundles.append([feature])
    return bundles


def _pack_gradients(addends: np.ndarray) -> np.ndarray:
    packed = addends.imag * 2.0**_GRADIENT_BITS
    packed += addends.real
    packed *= 1 / QUANTIZATION_STEP
    return packed.astype(np.int64)


def _unpack_gradients(sums: np.ndarray) -> np.ndarray:
    hessians = (sums + _PACKED_ROUNDING_OFFSET) >> _GRADIENT_BITS
    return (
        (
            np.column_stack([sums - (hessians << _GRADIENT_BITS), hessians])
            * QUANTIZATION_STEP
        )
        .view(complex)
        .ravel()
    )


def _sum_by(places: np.ndarray, addends: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, addends.dtype)
    np.add.at(sums, places.astype(np.intp, copy=False), addends)
    return sums


def _sum_by_key(keys: np.ndarray, addends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, unique_keys = pd.factorize(keys, size_hint=len(keys) // 4)
    return unique_keys, _sum_by(codes, addends, len(unique_keys))
