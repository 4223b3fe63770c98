"""Tests for column expressions against hand-computed values."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridform.functions.results import predicted_class, top_finish
from gridform.functions.status import status_category
from gridform.functions.times import lap_seconds, parse_duration, parse_timestamp
from gridform.functions.values import parse_number, percent_label, round_half_even


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")

    def apply(column_fn, values, data_type="string"):
        df = session.createDataFrame(
            [(value,) for value in values], f"value {data_type}"
        )
        return dict(df.select("value", column_fn(F.col("value"))).collect())

    return apply


def test_status_category_returns_first_matching_category(evaluate):
    cases = {
        "Finished": "Finished",
        "+2 Laps": "Finished",
        "Collapsed suspension": "Finished",
        "Spun off": "Crash",
        "Front wing": "Crash",
        "Engine damage": "Crash",
        "Rear wing": "Mechanical",
        "POWER UNIT": "Mechanical",
        "stopped\n" * 2000 + "gearbox": "Mechanical",
        "Clutch": "Other DNF",
        "": "Other DNF",
        None: "Other DNF",
    }
    assert evaluate(status_category, cases) == cases


def test_parse_duration_accepts_only_well_formed_strings(evaluate):
    cases = {
        "0 days 00:01:31.471000": 91.471,
        "0 days 00:01:09.5": 69.5,
        "0 days 00:01:35": 95.0,
        "2 days 01:00:00.000001": 176_400.000001,
    }
    malformed = [
        "1:31.471",
        "0 days 00:01",
        "1 day 00:00:01",
        "0 days 24:00:00",
        "0 days 00:01:31.",
        "NaT",
        None,
    ]
    cases |= dict.fromkeys(
        [*malformed, "-1 days 00:00:01", " 0 days 00:01:35", "0 days 00:01:35\n"]
    )
    assert evaluate(parse_duration, cases) == cases


def test_lap_seconds_supports_string_interval_and_double(spark):
    row = ("0 days 00:01:30.558000", timedelta(seconds=90.558), 90.558)
    df = spark.createDataFrame(
        [row], "text string, span interval day to second, seconds double"
    )
    actual = df.select(
        *[lap_seconds(F.col(field.name), field.dataType) for field in df.schema]
    ).first()
    assert tuple(actual) == (90.558, 90.558, 90.558)


def test_parse_timestamp_requires_offset_and_valid_date(evaluate):
    cases = {"1970-01-01 15:00:00+05:30": 34_200, "1970-01-01 00:00:00-01:00": 3_600}
    cases |= dict.fromkeys(
        [
            "2025-02-29 10:00:00+00:00",
            "2025-09-14 15:00:00",
            "2025-09-14T15:00:00+00:00",
            "TBC",
        ]
    )
    assert evaluate(lambda text: F.unix_seconds(parse_timestamp(text)), cases) == cases


def test_parse_number_returns_null_for_non_numeric_strings(evaluate):
    cases = {"3": 3.0, "12.5": 12.5, "-.5": -0.5, "1e1": 10.0} | dict.fromkeys(
        ["NaN", "NC", "4f", "0x1p3", ""]
    )
    assert evaluate(parse_number, cases) == cases


def test_round_half_even_matches_numpy(evaluate):
    numbers = [1.015, 0.125, 0.375, 2.675, -1.005, 41 / 3]
    assert evaluate(round_half_even, numbers, "double") == {
        number: np.round(number, 2) for number in numbers
    }


def test_percent_label_formats_with_one_decimal(evaluate):
    cases = {step / 4000: f"{np.round(step / 4000 * 100, 1)}%" for step in range(4001)}
    assert evaluate(percent_label, cases, "double") == cases


def test_top_finish_and_predicted_class_at_boundary_values(evaluate):
    assert evaluate(top_finish, [0.0, 5.0, 5.5, None], "double") == {
        0.0: 1,
        5.0: 1,
        5.5: 0,
        None: 0,
    }
    assert evaluate(predicted_class, [0.5, 0.5000001], "double") == {
        0.5: 0,
        0.5000001: 1,
    }
