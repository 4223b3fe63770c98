"""Tests for ensemble scoring on in-memory arrays."""

import numpy as np
import pandas as pd
import pytest

from gridform.columns import NUMERIC_FEATURES
from gridform.learning.classifier import INPUT_COLUMNS, Ensemble
from gridform.learning.explanations import _compute_contributions
from gridform.learning.trees import (
    FIRST_CATEGORY_SLOT,
    NO_SPLIT,
    SplitMaskCache,
    sigmoid,
)

DRIVER_A_SLOT = FIRST_CATEGORY_SLOT + 1
ENSEMBLE = Ensemble(
    base_margin=-1.0,
    edges=[[] for _ in NUMERIC_FEATURES],
    tested_names={"FullName_A": DRIVER_A_SLOT},
    tests=np.tile([NO_SPLIT, DRIVER_A_SLOT], (6, 1)),
    values=np.tile([-0.25, 0.5], (6, 1)),
    gains=np.zeros((6, 2)),
)
ROWS = pd.DataFrame(
    {"driver": ["A", "B"], "team": "X", "event_name": "Zeta"}
    | dict.fromkeys(NUMERIC_FEATURES, 1.0)
)


def test_staged_predictions_traverse_each_tree_once(monkeypatch):
    visited, leaves = [], SplitMaskCache.leaves
    monkeypatch.setattr(
        SplitMaskCache,
        "leaves",
        lambda cache, tree: visited.append(tree) or leaves(cache, tree),
    )
    assert ENSEMBLE.chances_after(ROWS, [4, 2, 6]) == pytest.approx(
        sigmoid(np.outer([0.5, -0.25], [4, 2, 6]) - 1)
    )
    assert len(visited) == 6


def test_contributions_reuse_split_mask_cache_across_trees(monkeypatch):
    caches, leaves = set(), SplitMaskCache.leaves
    monkeypatch.setattr(
        SplitMaskCache,
        "leaves",
        lambda cache, tree: caches.add(cache) or leaves(cache, tree),
    )
    contributions = _compute_contributions(
        ENSEMBLE, np.hstack([np.zeros((6, 2)), ENSEMBLE.values]), ROWS
    )
    assert list(contributions[:, INPUT_COLUMNS.index("driver")]) == [3, -1.5]
    assert len(caches) == 1
