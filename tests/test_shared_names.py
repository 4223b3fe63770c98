"""Tests that each task holds a bounded number of per-category sums, even when categories span many blocks."""

import numpy as np
import pytest
from pyspark import RDD

from gridform import Booster
from gridform.columns import NUMERIC_FEATURES
from gridform.learning import boosting
from gridform.learning.classifier import Classifier
from gridform.learning.trees import Histogram

BOOSTER = Booster(n_trees=2, max_depth=2)


@pytest.fixture(scope="module")
def travellers(spark):
    """Return training data for 20 series that share 100 drivers, one team and one event."""
    categorical = [
        "'Open' AS event_name",
        "string(id % 100) AS driver",
        "'Works' AS team",
    ]
    numeric = [f"1D AS {name}" for name in NUMERIC_FEATURES]
    label = "int(id % 100 % 7 = 0 OR id % 13 = 0) AS top5"
    return spark.range(2_000).selectExpr(
        "id div 100 AS series_id", "2020 AS season", *categorical, *numeric, label
    )


@pytest.fixture(scope="module")
def from_one_block(travellers):
    return Classifier.fit(travellers, BOOSTER).ensemble


def test_merge_histograms_flushes_category_sums_at_limit():
    histograms = [
        Histogram(np.ones(2, complex), None, keys, keys + 1j)
        for keys in np.split(np.arange(5_000), 50)
    ]
    flushed = [
        partial
        for _, partial in boosting._merge_histograms(
            (((0, BOOSTER), h) for h in histograms), limit=300
        )
    ]
    assert max(len(partial.name_keys) for partial in flushed) == 300
    np.testing.assert_equal(
        vars(Histogram.merged(flushed)), vars(Histogram.merged(histograms))
    )


def test_flushing_after_each_block_produces_same_model(
    travellers, from_one_block, monkeypatch
):
    monkeypatch.setattr("gridform.learning.training.MAX_ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(boosting, "MAX_SUMS_TO_SEND", 1)
    assert from_one_block.tested_names
    np.testing.assert_equal(
        vars(Classifier.fit(travellers, BOOSTER).ensemble), vars(from_one_block)
    )


def test_merge_partitions_scale_with_shared_categories_without_changing_model(
    travellers, from_one_block, monkeypatch
):
    partition_counts = []
    partition_by = RDD.partitionBy
    monkeypatch.setattr(
        RDD,
        "partitionBy",
        lambda *args: partition_counts.append(args[1]) or partition_by(*args),
    )
    monkeypatch.setattr("gridform.learning.training.MAX_ROWS_PER_BLOCK", 1_000)
    monkeypatch.setattr(boosting, "MAX_SUMS_TO_MERGE", 68)
    np.testing.assert_equal(
        vars(Classifier.fit(travellers, BOOSTER).ensemble), vars(from_one_block)
    )
    assert set(partition_counts) == {102 * 2**BOOSTER.max_depth // 68}
