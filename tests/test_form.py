"""Test form features against hand-computed values for a small race history.

The history covers a cold start, a rookie (C), a move to a new team (B), mechanical failures and a crash, a sprint,
a track whose only earlier visit ended in a failure (A at Alpha), and event names that do not sort in calendar order.
"""

import pytest
from pyspark.sql import functions as F

from gridform.columns import FORM_FEATURES
from gridform.functions.status import status_category
from gridform.operators.form import build_features
from gridform.operators.live_form import SeasonForm
from gridform.operators.ranking import is_event
from gridform.operators.snapshots import build_form_snapshot
from tests.helpers import collect_tuples

# Pairs of input row and expected values: team points, driver points and position, track points and position, label.
HISTORY = [
    ((2023, 1, "Zeta", "A", "X", 1.0, 25.0, 0.0, "Finished"), (0, 0, 10, 0, 10, 1)),
    ((2023, 1, "Zeta", "B", "X", 4.0, 12.0, 0.0, "Finished"), (0, 0, 10, 0, 10, 1)),
    ((2023, 2, "Alpha", "B", "X", 2.0, 18.0, 0.0, "Finished"), (37, 12, 4, 12, 4, 1)),
    ((2023, 2, "Alpha", "A", "X", 18.0, 0.0, 0.0, "Engine"), (37, 25, 1, 25, 1, 0)),
    (
        (2023, 3, "Mid", "A", "X", 3.0, 15.0, 0.0, "Finished"),
        (27.5, 12.5, 1, 12.5, 1, 1),
    ),
    ((2023, 3, "Mid", "B", "X", 19.0, 0.0, 0.0, "Collision"), (27.5, 15, 3, 15, 3, 0)),
    (
        (2024, 1, "Alpha", "A", "X", 2.0, 18.0, 8.0, "Finished"),
        (70 / 3, 40 / 3, 2, 0, 2, 1),
    ),
    (
        (2024, 1, "Alpha", "C", "X", 6.0, 8.0, 2.0, "+1 Lap"),
        (70 / 3, 35 / 3, 31 / 6, 35 / 3, 31 / 6, 0),
    ),
    (
        (2024, 1, "Alpha", "B", "Y", 20.0, 0.0, 0.0, "Gearbox"),
        (0, 10, 25 / 3, 18, 2, 0),
    ),
    ((2024, 2, "Zeta", "C", "X", 5.0, 10.0, 0.0, "Finished"), (23, 10, 6, 10, 6, 1)),
    ((2024, 2, "Zeta", "B", "Y", 7.0, 6.0, 0.0, "Finished"), (0, 6, 10.5, 12, 4, 0)),
    (
        (2024, 2, "Zeta", "A", "X", 17.0, 0.0, 0.0, "Brakes"),
        (23, 41 / 3, 2.5, 25, 1, 0),
    ),
]


def history(spark):
    df = spark.createDataFrame(
        [(result_id, *result) for result_id, (result, _) in enumerate(HISTORY)][::-1],
        "result_id long, season int, round_no int, event_name string, driver string, team string, "
        "finish_pos double, points double, sprint_points double, status string",
    )
    constants = {
        name: F.lit(1.0)
        for name in ("series_id", "grid_pos", "quali_pos", "best_quali_s")
    }
    return df.withColumns(
        constants | {"status_category": status_category(F.col("status"))}
    )


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_computes_pre_race_form_features(request, session):
    actual = collect_tuples(
        build_features(history(request.getfixturevalue(session))),
        "result_id",
        *FORM_FEATURES,
        "top5"
    )
    assert [row[1:] for row in actual] == [
        pytest.approx(expected) for _, expected in HISTORY
    ]


def test_window_of_one_uses_previous_result(spark):
    features_df = build_features(history(spark), window=1).filter("driver = 'A'")
    assert collect_tuples(features_df, "result_id", "driver_form_pts") == [
        (0, 0),
        (3, 25),
        (4, 0),
        (6, 15),
        (11, 26),
    ]


def test_result_affects_only_later_races(spark):
    history_df = history(spark)
    is_mid_2023 = is_event(2023, "Mid")
    modified_df = history_df.withColumns(
        {
            name: F.when(is_mid_2023, 99.0).otherwise(F.col(name))
            for name in ("points", "finish_pos")
        }
    )
    before, after = (
        collect_tuples(build_features(df), "result_id", *FORM_FEATURES)
        for df in (history_df, modified_df)
    )
    assert before[:6] == after[:6]
    assert all(old != new for old, new in zip(before[6:], after[6:], strict=True))


def test_snapshot_position_skips_mechanical_failures(spark):
    assert collect_tuples(build_form_snapshot(history(spark))) == [
        ("A", "X", 13.67, 2, 20.33),
        ("B", "Y", 2, 9.33, 3),
        ("C", "X", 10, 5.5, 20.33),
    ]


def test_snapshot_includes_driver_with_only_mechanical_failures(spark):
    assert collect_tuples(
        build_form_snapshot(history(spark).filter("status = 'Gearbox'"))
    ) == [("B", "Y", 0, None, 0)]


def test_live_form_matches_training_features(spark):
    history_df = history(spark)
    races_df = history_df.filter("season = 2024")
    live_df = SeasonForm.from_history(history_df, 2024, races_df).features(races_df)
    assert collect_tuples(live_df) == collect_tuples(
        build_features(history_df).filter("season = 2024"), *live_df.columns
    )
