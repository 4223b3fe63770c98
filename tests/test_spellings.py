"""Tests single-pass form features for canonical and original spellings against the reference SQL for each."""

from random import Random

import pytest

from gridform.columns import FORM_FEATURES, NAME_COLUMNS
from gridform.operators.cleaning import race_values, sprint_values
from gridform.operators.spellings import compare_form_by_spelling
from gridform.sources.tables import read_table
from tests import made_up
from tests.helpers import run_sql


def test_single_pass_form_matches_reference_for_both_spellings(spark, tmp_path):
    rng = Random(1)
    results = [
        {"result_id": i, "series_id": 1, "season": 2022 + i % 3, "round_no": i % 4}
        | {
            "event_name": f"Round {i % 4}",
            "driver": rng.choice("AaBbC"),
            "team": rng.choice("XxY"),
        }
        | {
            "finish_pos": rng.choice([None, 1.0, 4.0, 9.0]),
            "points": rng.choice([None, 2.0, 25.0]),
        }
        for i in range(200)
    ]
    canonical_results = [
        row | {name: row[name].upper() for name in NAME_COLUMNS} for row in results
    ]
    data_dirs = {
        prefix: made_up.write_tables(
            tmp_path / f"{prefix}in",
            {"race_results": rows[:120], "sprint_results": rows[120:]},
        )
        for prefix, rows in {"stored_": results, "": canonical_results}.items()
    }
    spellings = [("driver", "a", "A"), ("driver", "b", "B"), ("team", "x", "X")]
    variants_df = spark.createDataFrame(
        spellings, "column_name string, spelling string, usual_spelling string"
    )
    race_df, sprint_df = (
        read_table(spark, data_dirs["stored_"], name)
        for name in ("race_results", "sprint_results")
    )
    actual = compare_form_by_spelling(
        race_values(race_df), sprint_values(sprint_df), variants_df, 3
    ).toPandas()
    for prefix, data_dir in data_dirs.items():
        expected = run_sql(data_dir, "feature_table").to_pandas().set_index("result_id")
        values = actual[[prefix + name for name in FORM_FEATURES]].to_numpy()
        assert values == pytest.approx(
            expected.loc[actual.result_id, FORM_FEATURES].to_numpy()
        )
    assert sorted(actual.result_id) == sorted(expected.index)
