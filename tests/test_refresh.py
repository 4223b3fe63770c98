"""Tests for how an incremental refresh detects unprocessed results."""

from datetime import UTC, datetime

import pytest

from gridform.plans import refresh
from tests import made_up
from tests.helpers import collect_tuples


def test_initial_refresh_looks_up_only_results_loaded_after_baseline(
    spark, tmp_path, monkeypatch
):
    event = {
        "series_id": 1,
        "season": 2025,
        "round_no": 1,
        "event_name": "Zeta",
        "driver": "A",
        "team": "X",
    }
    rows = [
        event | {"result_id": month, "loaded_at": datetime(2025, month, 1, tzinfo=UTC)}
        for month in range(1, 9)
    ]
    lookup_ids = []

    def capture_ids_and_interrupt(df, *_):
        lookup_ids.extend(collect_tuples(df, "result_id"))
        raise InterruptedError

    monkeypatch.setattr(refresh, "_store_baseline", lambda *_: None)
    monkeypatch.setattr(type(spark.range(0)), "join", capture_ids_and_interrupt)
    with pytest.raises(InterruptedError):
        refresh.feature_table_refresh(
            spark, made_up.write_tables(tmp_path, {"race_results": rows})
        )
    assert lookup_ids == [(7,), (8,)]
