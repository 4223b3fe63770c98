"""Tests for peak worker memory during a single boosting step."""

import tracemalloc

import numpy as np

from gridform import Booster
from gridform.learning.boosting import Block, Forest
from gridform.learning.training import MAX_ROWS_PER_BLOCK
from gridform.learning.trees import N_BINS, N_NUMBERS, LocalVocabulary
from tests.test_histograms import random_slots


def test_step_on_full_block_keeps_one_tree_in_memory_at_a_time():
    rng = np.random.default_rng(2)
    n_rows = MAX_ROWS_PER_BLOCK
    booster = Booster(max_depth=7)
    slots = random_slots(rng, n_rows, [N_BINS] * N_NUMBERS, 7_000)
    fit_key = (0, booster)
    forest = Forest(booster)
    vocab = LocalVocabulary(np.arange(slots.max() + 1), np.zeros(slots.max() + 1, bool))
    block = Block(
        slots,
        rng.random(n_rows) < 0.1,
        np.zeros(0, np.uint64),
        {fit_key: np.full(n_rows, -2.2)},
        vocab,
    )
    tracemalloc.start()
    try:
        for _ in range(booster.max_depth):
            ((_, histogram),) = block.histograms({fit_key: forest.front()})
            forest.grow(histogram.best_splits())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 250 * n_rows
