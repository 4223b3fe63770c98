"""Tests for global row numbering."""

from pyspark.sql import functions as F

from gridform.operators.running import with_row_number
from tests.helpers import get_final_plan, collect_tuples


def test_sorted_rows_are_numbered_without_extra_shuffle(cluster_like):
    numbered_df = with_row_number(
        cluster_like.range(100), [], [F.desc("id")], "number", "total"
    )
    assert collect_tuples(numbered_df) == [
        (value, 100 - value, 100) for value in range(100)
    ]
    assert "shufflepartitionidpassthrough" not in get_final_plan(numbered_df).lower()


def test_with_row_number_handles_empty_input(spark):
    assert with_row_number(spark.range(0), [], ["id"], "number").isEmpty()
