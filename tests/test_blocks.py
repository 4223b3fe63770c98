"""Tests for training block storage and histogram aggregation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridform import Booster
from gridform.columns import NUMERIC_FEATURES
from gridform.learning.classifier import Classifier, fit_classifiers
from gridform.learning.training import MAX_ROWS_PER_BLOCK, TrainingSets, _n_blocks
from gridform.learning.trees import (
    FIRST_CATEGORY_SLOT,
    N_BINS,
    N_NAMES,
    N_NUMBERS,
    Histogram,
    LocalVocabulary,
    compute_gradients,
)


@pytest.fixture(scope="module")
def entrants(spark):
    """Return entrants for 20 series with disjoint drivers and shared teams."""
    category_exprs = [
        "string(id) AS event_name",
        "string(id div 20) AS driver",
        "string(id % 3) AS team",
    ]
    label_expr = "int(id div 20 % 7 = 0 OR id % 6 = 0) AS top5"
    df = spark.range(2_000).selectExpr(
        "id div 100 AS series_id",
        "int(2020 + id % 2) AS season",
        *category_exprs,
        label_expr,
    )
    return df.withColumns(
        {name: (F.col("series_id") % 2).cast("double") for name in NUMERIC_FEATURES}
    )


@pytest.mark.parametrize("spread", [0, 1])
def test_pruning_block_local_categories_preserves_best_splits(spread):
    rng = np.random.default_rng(spread)
    n_rows = 120_000
    n_nodes = 4
    numeric_slots = np.repeat(np.arange(N_NUMBERS)[:, None] * N_BINS, n_rows, axis=1)
    codes = np.array(
        [np.arange(n_rows) // 60, np.arange(n_rows) // 100, np.arange(n_rows) % 7]
    )
    slots = np.vstack(
        [
            numeric_slots,
            FIRST_CATEGORY_SLOT + codes * N_NAMES + np.arange(N_NAMES)[:, None],
        ]
    )
    nodes = rng.integers(n_nodes, size=n_rows)
    gradients = compute_gradients(
        spread * rng.normal(size=n_rows),
        rng.random(n_rows) < np.linspace(0.3, 0.6, n_rows),
    )
    all_slots = np.arange(slots.max() + 1)
    vocabulary = LocalVocabulary(all_slots, np.isin(all_slots, slots[-1]))

    full_hist = Histogram.of(slots, [nodes], [gradients], n_nodes)
    block_hists = [
        Histogram.of(slots[:, idx], [nodes[idx]], [gradients[idx]], n_nodes)
        for idx in np.s_[:60_000, 60_000:]
    ]
    pruned_hist = Histogram.merged(
        [hist.contenders(vocabulary) for hist in block_hists]
    )
    assert len(pruned_hist.name_keys) < len(full_hist.name_keys) / 10
    np.testing.assert_equal(pruned_hist.best_splits(), full_hist.best_splits())


def test_multi_block_fit_on_overlapping_sets_matches_separate_fits(
    entrants, monkeypatch
):
    booster = Booster(n_trees=2, max_depth=3)
    conditions = [F.col("season") < 2021, F.col("season") < 2022]
    baselines = [
        Classifier.fit(entrants.filter(condition), booster).ensemble
        for condition in conditions
    ]
    monkeypatch.setattr("gridform.learning.training.MAX_ROWS_PER_BLOCK", 500)
    for expected, actual in zip(
        baselines,
        fit_classifiers(TrainingSets.prepare(entrants, conditions), [booster]),
        strict=True,
    ):
        assert expected.tested_names
        assert (
            actual[booster].ensemble.tested_names.keys() == expected.tested_names.keys()
        )
        np.testing.assert_equal(actual[booster].ensemble.values, expected.values)


def test_paired_feature_aggregation_matches_per_feature_aggregation():
    rng, n_rows = np.random.default_rng(5), 20_000
    numeric_slots = (
        rng.integers(N_BINS, size=(N_NUMBERS, n_rows))
        + np.arange(N_NUMBERS)[:, None] * N_BINS
    )
    category_slots = (
        FIRST_CATEGORY_SLOT
        + rng.integers(1, 900, size=(N_NAMES, n_rows)) * N_NAMES
        + np.arange(N_NAMES)[:, None]
    )
    slots = np.vstack([numeric_slots, category_slots]).astype(np.uint16)
    nodes = rng.integers(2, 4, size=n_rows)
    gradients = compute_gradients(rng.normal(size=n_rows), rng.integers(2, size=n_rows))
    all_slots = np.arange(slots.max() + 1)
    paired = Histogram.of(
        slots, [nodes], [gradients], 4, LocalVocabulary(all_slots, all_slots % 10 == 0)
    )
    batches = np.split(np.arange(n_rows), 40)
    unpaired = Histogram.merged(
        [
            Histogram.of(slots[:, idx], [nodes[idx]], [gradients[idx]], 4)
            for idx in batches
        ]
    )
    np.testing.assert_equal(paired.bins, unpaired.bins)
    np.testing.assert_equal(paired.best_splits(), unpaired.best_splits())
    assert set(unpaired.name_keys[unpaired.name_keys // 4 % 10 == 0]) <= set(
        paired.name_keys
    )


def test_block_count_prefers_grid_parallelism_over_small_blocks():
    assert (
        _n_blocks(80_000, 8, n_boosters=1),
        _n_blocks(80_000, 8, n_boosters=18),
    ) == (4, 1)
    assert _n_blocks(1_000 * MAX_ROWS_PER_BLOCK, 12, n_boosters=18) == 1_008


def test_block_uses_two_bytes_per_slot_and_omits_rare_categories(entrants):
    (block,) = (
        TrainingSets.prepare(entrants, [F.lit(True)]).blocks([Booster()]).collect()
    )
    assert block.slots.nbytes == 2_000 * (N_NUMBERS + N_NAMES) * 2
    assert np.count_nonzero(block.names.slots >= FIRST_CATEGORY_SLOT) == 100 + 3


def test_block_stores_key_hashes_only_when_subsampling(entrants):
    training_sets = TrainingSets.prepare(entrants, [F.lit(True)])
    (full,), (subsampled,) = (
        training_sets.blocks([Booster(subsample=fraction)]).collect()
        for fraction in (1.0, 0.8)
    )
    assert (len(full.key_hashes), len(subsampled.key_hashes)) == (0, 2_000)
