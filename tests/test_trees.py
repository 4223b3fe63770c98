"""Tests split finding and boosting on in-memory arrays against a brute-force reference."""

import numpy as np
import pytest

from gridform import Booster
from gridform.learning.boosting import Block, Forest
from gridform.learning.trees import (
    FIRST_CATEGORY_SLOT,
    N_BINS,
    N_NAMES,
    N_NUMBERS,
    Histogram,
    sigmoid,
    compute_gradients,
)

N_ROWS = 600


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    bins = (
        rng.integers(6, size=(N_NUMBERS, N_ROWS))
        + np.arange(N_NUMBERS)[:, None] * N_BINS
    )
    categories = (
        FIRST_CATEGORY_SLOT
        + rng.integers(5, size=(N_NAMES, N_ROWS)) * N_NAMES
        + np.arange(N_NAMES)[:, None]
    )
    labels = rng.random(N_ROWS) < np.where(
        categories[1] == categories[1, 0], 0.9, bins[0] / 8
    )
    return (
        np.vstack([bins, categories]),
        labels.astype(int),
        rng.integers(2**64, size=N_ROWS, dtype=np.uint64),
    )


def grow(rows, booster):
    fit_key, forest = (0, booster), Forest(booster)
    while forest.n_finished < booster.n_trees:
        ((_, histogram),) = Block(*rows, {fit_key: np.zeros(N_ROWS)}).histograms(
            {fit_key: forest.front()}
        )
        forest.grow(histogram.best_splits())
    return forest


def test_best_splits_maximize_gain_for_each_node(rows):
    slots, labels, _ = rows
    nodes = np.arange(N_ROWS) % 8
    grad_hess = compute_gradients(np.zeros(N_ROWS), labels)
    splits = Histogram.of(slots, nodes[None], grad_hess[None], 8).best_splits()

    def score_node(mask):
        return grad_hess[mask].real.sum() ** 2 / (grad_hess[mask].imag.sum() + 1) / 2

    for node in range(8):
        candidates = []
        for column in slots:
            for slot in set(column):
                split_mask = (
                    column == slot if slot >= FIRST_CATEGORY_SLOT else column <= slot
                )
                child_masks = [
                    (nodes == node) & split_mask,
                    (nodes == node) & ~split_mask,
                ]
                if (
                    min(grad_hess[child_mask].imag.sum() for child_mask in child_masks)
                    >= 1
                ):
                    candidates.append(
                        (
                            sum(map(score_node, child_masks))
                            - score_node(nodes == node),
                            -slot,
                        )
                    )
        assert (splits.gains[node], -splits.tests[node]) == pytest.approx(
            max(candidates)
        )
    assert min(splits.tests) < FIRST_CATEGORY_SLOT <= max(splits.tests)


def test_leaf_values_are_newton_steps_from_accumulated_margins(rows):
    (slots, labels, _), margins, losses = rows, np.zeros(N_ROWS), []
    for tree in grow(rows, Booster(n_trees=8, max_depth=3)).trees:
        probs = sigmoid(margins)
        leaves = tree.leaves(slots)
        newton_steps = np.bincount(leaves, labels - probs, 8) / (
            np.bincount(leaves, probs * (1 - probs), 8) + 1
        )
        assert tree.values == pytest.approx(0.3 * newton_steps, abs=1e-4)
        margins += tree.predict(slots)
        losses.append(np.logaddexp(0, np.where(labels, -margins, margins)).mean())
    assert losses == sorted(losses, reverse=True)


def test_each_tree_uses_different_row_subsample(rows):
    booster = Booster(n_trees=3, max_depth=1, subsample=0.5, learning_rate=0)
    fit_key = (0, booster)
    forest = Forest(booster)
    sample_fractions = set()
    for _ in range(3):
        ((_, histogram),) = Block(*rows, {fit_key: np.zeros(N_ROWS)}).histograms(
            {fit_key: forest.front()}
        )
        sample_fractions.add(4 * histogram.totals[1].imag / N_ROWS)
        forest.grow(histogram.best_splits())
    assert len(sample_fractions) == 3
    assert all(0.43 < fraction < 0.57 for fraction in sample_fractions)
