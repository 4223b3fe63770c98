"""Test that every job with a SQL definition returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gridform.catalog import JOBS
from gridform.definitions import has_sql
from tests import made_up
from tests.helpers import assert_tables_equal, run_sql

JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]

# Reports that still return rows when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {"load_counts": 6, "feature_summary": 9, "column_profile": 48}


@pytest.fixture(scope="module")
def inputs(spark, cluster_like, data_root, odd_dir, tmp_path_factory):
    empty_dir = made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
    return {
        "sample": (spark, data_root / "sf0.001"),
        "odd": (cluster_like, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Run the selected jobs concurrently, since a single job leaves most cores idle on tables this small."""

    def run_job(name, tables):
        return JOBS[name](*inputs[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_job_matches_sql_definition(results, inputs, name, tables):
    _, data_dir = inputs[tables]
    expected = run_sql(data_dir, name)
    assert expected.num_rows > 0 or tables == "sample"
    assert_tables_equal(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["empty"])
def test_job_handles_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
