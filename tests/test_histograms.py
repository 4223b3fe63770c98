"""Tests for gradient histograms against a naive per-slot sum."""

import numpy as np
import pytest

from gridform.learning import trees
from gridform.learning.trees import (
    FIRST_CATEGORY_SLOT,
    N_BINS,
    N_NAMES,
    N_NUMBERS,
    Histogram,
    compute_gradients,
)


def random_slots(rng, n_rows, bin_counts, cardinality):
    numeric = [
        rng.integers(n_bins, size=n_rows) + feature * N_BINS
        for feature, n_bins in enumerate(bin_counts)
    ]
    categorical = (
        FIRST_CATEGORY_SLOT
        + rng.integers(cardinality, size=(N_NAMES, n_rows)) * N_NAMES
        + np.arange(N_NAMES)[:, None]
    )
    return np.vstack([numeric, categorical]).astype(
        np.min_scalar_type(categorical.max())
    )


@pytest.mark.parametrize(
    "n_nodes, n_names", [(1, 1), (2, 500), (64, 500), (2_048, 30_000)]
)
@pytest.mark.parametrize("margin, label", [(0, 0), (40, 0), (-800, 1)])
def test_gradient_sums_are_exact_for_any_cardinality_and_node_count(
    n_nodes, n_names, margin, label
):
    rng = np.random.default_rng(n_nodes)
    n_rows = 70_000
    slots = random_slots(rng, n_rows, [23, 23, 64, 2, 50, 1, 57, 36, 64], n_names)
    nodes = rng.integers(n_nodes, size=n_rows)
    gradients = compute_gradients(margin + rng.normal(size=n_rows), label)
    expected, actual = np.zeros(
        (2, int(slots.max()) + 1, n_nodes if n_names < 1_000 else 1), complex
    )
    for feature_slots in slots:
        np.add.at(
            expected,
            (feature_slots, nodes % expected.shape[1]),
            gradients * (nodes + 1),
        )

    histogram = Histogram.of(slots, [nodes], [gradients], n_nodes)
    keys = np.concatenate(
        [np.arange(FIRST_CATEGORY_SLOT * n_nodes), histogram.name_keys]
    )
    sums = np.concatenate(
        [histogram.bins.reshape(n_nodes, -1).T.ravel(), histogram.name_sums]
    )
    np.add.at(
        actual, (keys // n_nodes, keys % actual.shape[1]), sums * (keys % n_nodes + 1)
    )
    np.testing.assert_array_equal(actual, expected)


def test_low_cardinality_features_are_aggregated_in_one_pass(monkeypatch):
    rng = np.random.default_rng(1)
    n_rows = 20_000
    sizes = []
    original_sum_by = trees._sum_by
    monkeypatch.setattr(
        trees, "_sum_by", lambda *args: sizes.append(args[-1]) or original_sum_by(*args)
    )
    slots = random_slots(rng, n_rows, [2] * N_NUMBERS, 5)
    Histogram.of(
        slots, [np.zeros(n_rows, int)], [compute_gradients(np.zeros(n_rows), 1)], 1
    )
    assert [size for size in sizes if size > 5] == [2**N_NUMBERS]
