"""Tests session joins and missing-value imputation against hand-computed results."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridform.operators.cleaning import quali_values
from gridform.operators.weekend import build_weekend, require_unique_entrants
from tests.helpers import collect_tuples


def make_entrants(spark, rows, value_schema):
    df = spark.createDataFrame(
        rows, f"event_name string, driver string, {value_schema}"
    )
    return df.withColumns({"season": F.lit(2024), "team": F.lit("X")})


@pytest.fixture
def race(spark):
    rows = [
        ("Zeta", "A", 1.0, 1.0),
        ("Zeta", "B", 0.0, 9.0),
        ("Zeta", "C", 7.0, None),
        ("Zeta", "D", None, 0.0),
        ("Alpha", "E", 3.0, 2.0),
    ]
    return make_entrants(spark, rows, "grid_pos double, finish_pos double")


def test_missing_values_are_imputed_from_event_starters(spark, race):
    rows = [
        ("Zeta", "A", 1.0, 80.5),
        ("Zeta", "B", 4.0, 82.0),
        ("Zeta", "D", None, 81.0),
        ("Zeta", "did not start", 9.0, 99.0),
        ("Alpha", "E", 0.0, None),
    ]
    quali_df = make_entrants(spark, rows, "quali_pos double, best_quali_s double")
    sprint_df = make_entrants(
        spark, [("Zeta", "A", 8.0), ("Zeta", "B", None)], "sprint_points double"
    )
    weekend_df = build_weekend(race, quali_df, sprint_df)
    assert collect_tuples(
        weekend_df,
        "driver",
        "grid_pos",
        "finish_pos",
        "quali_pos",
        "best_quali_s",
        "sprint_points",
    ) == [
        ("A", 1, 1, 1, 80.5, 8),
        ("B", 20, 9, 4, 82, 0),
        ("C", 7, 20, 7, 82, 0),
        ("D", 20, 0, 20, 81, 0),
        ("E", 3, 2, 20, None, 0),
    ]


def test_sprint_points_default_to_zero_when_missing(spark, race):
    for sprint_df in (None, make_entrants(spark, [], "sprint_points double"), race):
        assert (
            collect_tuples(build_weekend(race, sprint=sprint_df), "sprint_points")
            == [(0.0,)] * 5
        )


def test_last_place_is_configurable(race):
    assert collect_tuples(build_weekend(race, last_place=33.0), "grid_pos") == [
        (1,),
        (3,),
        (7,),
        (33,),
        (33,),
    ]


def test_best_lap_uses_available_lap_columns(spark):
    raw_df = make_entrants(
        spark, [("Zeta", "A", 1.0, "0 days 00:01:32")], "quali_pos double, q2 string"
    )
    quali_df = raw_df.withColumns(
        {name: F.lit(1) for name in ("result_id", "series_id", "round_no")}
    )
    assert collect_tuples(quali_values(quali_df), "best_quali_s") == [(92.0,)]


@pytest.mark.parametrize("drivers", [["A", "A"], ["A", None], [""]])
def test_duplicate_or_incomplete_join_key_raises(spark, race, drivers):
    sprint_df = make_entrants(
        spark, [("Zeta", driver, 1.0) for driver in drivers], "sprint_points double"
    )
    with pytest.raises(
        PySparkException, match="sprints has an incomplete or repeated key"
    ):
        build_weekend(race, sprint=require_unique_entrants(sprint_df, "sprints"))
