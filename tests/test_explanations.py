"""Tests for per-feature prediction contributions, using a hand-built tree. Names are synthetic."""

import numpy as np
from pytest import approx

from gridform.columns import NUMERIC_FEATURES
from gridform.learning.classifier import Ensemble
from gridform.learning.explanations import explain
from gridform.learning.trees import FIRST_CATEGORY_SLOT, NO_SPLIT
from gridform.operators.encoding import INDICATOR_PREFIXES
from gridform.operators.frames import create_literal_df
from tests.helpers import collect_tuples


def make_entrants(spark, *entries):
    defaults = dict.fromkeys(NUMERIC_FEATURES, 0.0) | {
        "event_name": "Zeta",
        "team": "X",
    }
    return create_literal_df(
        spark,
        [
            defaults | {"driver": driver, "grid_pos": grid_pos}
            for driver, grid_pos in entries
        ],
    )


def test_attributes_each_split_contribution_to_its_feature(spark):
    # The tree predicts -1 when grid_pos > 5. Otherwise it predicts 4 for driver A and 2 for other drivers.
    driver_a_slot = FIRST_CATEGORY_SLOT + list(INDICATOR_PREFIXES).index("driver")
    splits = np.array([[NO_SPLIT, 1, NO_SPLIT, driver_a_slot]])
    values = np.array([[-1.0, 0, 2, 4]])
    bin_edges = [[5.0]] * len(NUMERIC_FEATURES)
    ensemble = Ensemble(
        0.5,
        bin_edges,
        {INDICATOR_PREFIXES["driver"] + "A": driver_a_slot},
        splits,
        values,
        np.zeros((1, 4)),
    )
    entrants_df = make_entrants(spark, ("A", 1.0), ("B", 2.0), ("C", 9.0), ("A", 10.0))

    actual_df = explain(ensemble, entrants_df, entrants_df).filter("contribution != 0")
    assert collect_tuples(
        actual_df,
        "grid_pos",
        "feature_name",
        "feature_value",
        "contribution",
        "base_log_odds",
    ) == [
        (1, "driver", "A", 1, 1.5),
        (1, "grid_pos", "1.0", 2, 1.5),
        (2, "driver", "B", -1, 1.5),
        (2, "grid_pos", "2.0", 2, 1.5),
        (9, "grid_pos", "9.0", -2, 1.5),
        (10, "grid_pos", "10.0", -2, 1.5),
    ]
    assert explain(ensemble, entrants_df.limit(0), entrants_df.limit(0)).isEmpty()
