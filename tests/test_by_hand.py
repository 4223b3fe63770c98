"""Test jobs against hand-computed results for one small series. Names and errors are synthetic.

Drivers A and B of team X race at Zeta in 2024 and 2025. In between, only A races at Mid:

    2024 Zeta   A: 1st, 25 points   B: 3rd, 15 points, pit lane start
    2024 Mid    A: engine failure, no finish or grid position, 8 sprint points
    2025 Zeta   A: 2nd, 18 points   B: 9th, 2 points, status Debris
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from math import sqrt

import pytest
from pytest import approx

from gridform.catalog import JOBS
from tests import made_up
from tests.helpers import collect_tuples

CALENDAR = [
    (2024, 1, "Zeta"),
    (2024, 2, "Mid"),
    (2025, 1, "Zeta"),
    (2025, 2, "Lost"),
    (2025, 3, "Mid"),
]
ZETA_24, MID_24, ZETA_25, LOST_25, MID_25 = (
    {"series_id": 1, "season": season, "round_no": round_no, "event_name": name}
    for season, round_no, name in CALENDAR
)


def result(result_id, event, driver, **overrides):
    return event | {"result_id": result_id, "driver": driver, "team": "X"} | overrides


def make_fetch(fetch_id, event, session_type, error=None, **entry):
    entries = [{"driver": "A", "team": "X"} | entry] if entry else None
    return event | {
        "fetch_id": fetch_id,
        "run_id": 1,
        "session_type": session_type,
        "error_text": error,
        "entries": entries,
    }


def make_forecast(forecast_id, event, driver, probability):
    return result(
        0,
        event,
        driver,
        forecast_id=forecast_id,
        forecaster="F",
        probability=probability,
    )


def make_season_file(name, *lines):
    text = "\n".join(["EventName,FullName,TeamName,Position,Points", *lines])
    return {"series_id": 1, "file_name": name, "csv_text": text}


TABLES = {
    "event_schedule": [
        ZETA_24,
        ZETA_24,
        MID_24 | {"event_format": "Sprint"},
        ZETA_25,
        LOST_25,
        LOST_25 | {"event_name": "Test", "event_format": "testing"},
        MID_25
        | {
            "event_date": datetime(2025, 9, 14, tzinfo=UTC),
            "session5_date": "2025-09-14 15:00:00+00:00",
        },
    ],
    "race_results": [
        result(1, ZETA_24, "A", finish_pos=1, grid_pos=2, points=25),
        result(2, ZETA_24, "B", finish_pos=3, grid_pos=0, points=15),
        result(3, MID_24, "A", status="Engine", points=made_up.NAN),
        result(5, ZETA_25, "A", finish_pos=2, grid_pos=1, points=18),
        result(4, ZETA_25, "B", finish_pos=9, grid_pos=4, points=2, status="Debris"),
    ],
    "quali_results": [
        result(1, ZETA_24, "A", quali_pos=1, q1="0 days 00:01:30"),
        result(2, ZETA_25, "A", quali_pos=0, q2="0 days 00:01:20"),
        result(3, ZETA_25, "b ", quali_pos=2),
    ],
    "sprint_results": [result(1, MID_24, "A", points=8)],
    "season_files": [
        make_season_file(
            "race_2024.csv",
            "Mid,A,X,4,12",
            "Zeta,A,X,7,6",
            "Zeta,A,X,1,24",
            "Nowhere,A,X,1,25",
            "Zeta,C,X,,",
        ),
        make_season_file("quali_2024.csv"),
        make_season_file("sprint_2024.csv", "Mid,A,X,,8"),
    ],
    "session_fetches": [
        make_fetch(1, ZETA_25, "R", pos=6.0),
        *[make_fetch(2, ZETA_25, "Q", "Timed out")] * 2,
        make_fetch(3, LOST_25, "R", "Timed out"),
        make_fetch(4, LOST_25, "R"),
    ],
    "live_sessions": [
        MID_25
        | {
            "snapshot_id": 1,
            "session_type": "Q",
            "entries": [{"driver": d, "team": t} for d, t in ("AX", "CY")],
        }
    ],
    "forecasts": [
        make_forecast(1, ZETA_25, "A", 1.0),
        make_forecast(2, ZETA_25, "B", 0.9),
        make_forecast(3, ZETA_25, "C", 0.5),
        make_forecast(4, MID_24, "A", 0.3),
    ],
}

# Job name -> (filter condition, columns to select, expected rows).
CASES = {
    "expected_sessions": (
        "true",
        "season event_name session_type",
        [(2024, "Mid", session_type) for session_type in "QRS"]
        + [
            (*event, session_type)
            for event in [(2024, "Zeta"), (2025, "Lost"), (2025, "Zeta")]
            for session_type in "QR"
        ],
    ),
    "missing_sessions": (
        "true",
        "event_name session_type whole_event",
        [("Lost", "Q", True), ("Lost", "R", True), ("Mid", "Q", False)],
    ),
    "pending_fetches": (
        "true",
        "event_name session_type attempts last_error",
        [("Lost", "Q", 0, None), ("Lost", "R", 2, None), ("Zeta", "Q", 1, "Timed out")],
    ),
    "unmatched_entries": (
        "true",
        "season driver in_race in_quali in_sprint event_has_quali",
        [
            (2024, "A", True, False, True, False),
            (2024, "B", True, False, False, True),
            (2025, "B", True, False, False, True),
            (2025, "b ", False, True, False, True),
        ],
    ),
    "imputation_audit": (
        "true",
        "*",
        [(1, 2024, 3, 2, 1, 2, 0, 1, 1), (1, 2025, 2, 0, 0, 1, 1, 1, 0)],
    ),
    "features_from_files": (
        "driver = 'A'",
        "season round_no sprint_points driver_form_pts driver_form_pos track_pts top5",
        [
            (2024, 1, 0, 0, 10, 0, 1),
            (2024, 2, 8, 24, 1, 24, 1),
            (2025, 1, 0, 22, 2.5, 24, 0),
        ],
    ),
    "season_end_form": (
        "true",
        "*",
        [
            (2024, "A", "X", 16.5, 1, 24),
            (2024, "B", "X", 15, 3, 24),
            (2025, "A", "X", 17, 1.5, 22.67),
            (2025, "B", "X", 8.5, 6, 22.67),
        ],
    ),
    "form_window_sweep": (
        "season = 2025 AND window_length < 3",
        "*",
        [
            (1, 2025, 2, 11.5, approx(sqrt((10**2 + 13**2) / 2))),
            (2, 2025, 2, 7.25, approx(sqrt((1.5**2 + 13**2) / 2))),
        ],
    ),
    "current_team_form": ("true", "team next_team_pts form_rank", [("X", 22.67, 1)]),
    "category_vocabulary": (
        "true",
        "feature_index feature_name n_rows",
        [
            (9, "EventName_Mid", 1),
            (10, "EventName_Zeta", 4),
            (11, "FullName_A", 3),
            (12, "FullName_B", 2),
        ]
        + [(13, "TeamName_X", 5)],
    ),
    "feature_matrix": (
        "result_id = 4",
        "feature_index feature_value",
        [*enumerate([4, 4, 80, 0, 24, 15, 3, 15, 3]), (10, 1), (12, 1), (13, 1)],
    ),
    "live_row_encoding": (
        "true",
        "*",
        [
            (2025, "Mid", "A", "X", 9, 11, 13, 0),
            (2025, "Mid", "C", "Y", 9, None, None, 2),
        ],
    ),
    "top5_hit_rate": ("true", "*", [("F", 2025, 1, 3, 1, approx(1 / 3), 0)]),
    "numeric_summary": (
        "table_name = 'race_results' AND season = 2024 AND column_name IN ('laps', 'points')",
        "column_name n_values mean_value std_value min_value p25 p50 p75 max_value",
        [
            ("laps", 0, *[None] * 7),
            ("points", 2, 20, approx(sqrt(50)), 15, 17.5, 20, 22.5, 25),
        ],
    ),
    "feature_summary": (
        "column_name = 'grid_pos'",
        "*",
        [("grid_pos", 5, approx(9.4), approx(sqrt(94.8)), 1, 2, 4, 20, 20)],
    ),
    "preview_rows": (
        "session_type = 'R'",
        "season row_no result_id",
        [(2024, 1, 1), (2024, 2, 2), (2024, 3, 3), (2025, 1, 4), (2025, 2, 5)],
    ),
    "row_lookup": (
        "true",
        "lookup_name result_id",
        [("no_quali_time", 3), ("status_debris", 4)],
    ),
    "forecast_calibration": (
        "band_no IN (3, 5, 9)",
        "band_no band_low n_rows n_positive mean_probability top5_share",
        [(3, 0.3, 1, 0, 0.3, 0), (5, 0.5, 0, 0, None, None), (9, 0.9, 2, 1, 0.95, 0.5)],
    ),
    "cache_reconciliation": (
        "true",
        "event_name session_type driver finding cached_points stored_points",
        [
            ("Mid", "R", "A", "changed", 12, None),
            ("Zeta", "R", "A", "changed", 24, 25),
            ("Zeta", "R", "B", "only_stored", None, 15),
            ("Zeta", "R", "C", "only_cached", None, None),
        ],
    ),
    "name_variants": (
        "true",
        "*",
        [
            ("driver", "B", "B", 2, 2, 2, 2024, 2025),
            ("driver", "b ", "B", 2, 1, 0, 2025, 2025),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = made_up.write_tables(tmp_path_factory.mktemp("tiny"), TABLES)

    def run_job(name):
        condition, columns, _ = CASES[name]
        return collect_tuples(
            JOBS[name](spark, data_dir).filter(condition), *columns.split()
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == CASES[name][-1]


def test_name_variants_match_by_full_case_folding_and_canonical_normalization(
    spark, tmp_path
):
    names = [
        "Zoël",
        "ZOËL\xa0",
        "Zoel",
        "Zo ël",
        "Straße",
        "STRASSE",
        "Straße\x1f",
        "Ａ",
        "A",
    ]
    race_rows = [result(i, ZETA_24, name) for i, name in enumerate(names)]
    actual_df = JOBS["name_variants"](
        spark, made_up.write_tables(tmp_path, {"race_results": race_rows})
    )
    expected = {
        "Zoël": names[1],
        names[1]: names[1],
        "Straße": "STRASSE",
        "STRASSE": "STRASSE",
    }
    assert dict(collect_tuples(actual_df, "spelling", "usual_spelling")) == expected


def test_merged_name_variants_share_driver_history(spark, tmp_path):
    race_rows = [
        result(1, ZETA_24, "Ann", points=25.0),
        result(2, MID_24, "ann ", points=1.0),
        result(3, MID_24, "Ann", points=15.0),
        result(4, ZETA_25, "ANN", points=2.0),
        result(5, MID_25, "Ann", points=0.0, team="x"),
    ]
    actual_df = JOBS["form_with_merged_names"](
        spark, made_up.write_tables(tmp_path, {"race_results": race_rows})
    )
    # With exact name matching, ANN is treated as a rookie and gets half the team's mean of 25 and 16,
    # and the 2 points are missing from Ann's history.
    assert collect_tuples(
        actual_df,
        *"result_id driver team stored_driver driver_form_pts driver_form_pts_shift".split()
    ) == [
        (1, "Ann", "X", "Ann", 0, 0),
        (3, "Ann", "X", "Ann", 25, 0),
        (4, "Ann", "X", "ANN", 20, 20 - 10.25),
        (5, "Ann", "X", "Ann", 14, 14 - 20),
    ]


def test_recalibration_uses_only_prior_seasons(spark, tmp_path):
    race_rows = [
        result(i, event, "A", finish_pos=9.0)
        for i, event in enumerate([ZETA_24, MID_24, ZETA_25])
    ]
    predictions = [
        (ZETA_24, "A", 0.9),
        (MID_24, "A", 1.0),
        (ZETA_24, "B", 0.9),
        (ZETA_25, "A", 0.95),
        (MID_25, "A", 0.9),
    ]
    forecasts = [
        make_forecast(i, *prediction)
        for i, prediction in enumerate([*predictions, (MID_25, "B", 0.2)])
    ]
    data_dir = made_up.write_tables(
        tmp_path, {"race_results": race_rows, "forecasts": forecasts}
    )
    actual_df = JOBS["recalibrated_forecasts"](spark, data_dir)
    bias = 1.9 / 22
    assert collect_tuples(
        actual_df, "forecast_id", "n_earlier", "recalibrated", "error_saved"
    ) == [
        (0, 0, 0.9, 0),
        (1, 0, 1.0, 0),
        (2, 0, 0.9, None),
        (3, 2, approx(0.95 - bias), approx(0.95**2 - (0.95 - bias) ** 2)),
        (4, 2, approx(0.9 - bias), None),
        (5, 0, 0.2, None),
    ]
