"""Tests for StoredTable: overwrites, upserts and failed writes."""

from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridform import StoredTable
from tests.helpers import collect_tuples

SCHEMA = "season int, name string, points double"
SPECIAL_CHARACTERS = st.sampled_from(",\"\\\r\n\t #'é棄\U0001f3ce\ufeff\x00")


@pytest.fixture(params=["parquet", "csv"])
def table(request, spark, tmp_path):
    stored_table = StoredTable(
        spark, tmp_path / "table", ["season"], request.param, max_parts=3
    )
    stored_table.replace(
        spark.createDataFrame(
            [(2023, "A", 1.0), (2024, "A", 2.0), (2024, None, None)], SCHEMA
        )
    )
    return stored_table


def test_replace_overwrites_rows_without_affecting_existing_readers(spark, table):
    snapshot_df = table.read()
    table.replace(spark.createDataFrame([], SCHEMA))
    assert table.read().columns == ["season", "name", "points"]
    assert (table.read().count(), snapshot_df.count()) == (0, 3)


def test_upsert_replaces_all_rows_for_key_and_is_idempotent(spark, table):
    for _ in range(2):
        table.upsert(
            spark.createDataFrame([(2024, "C", 3.0), (2025, "D", 4.0)], SCHEMA),
            ["season"],
        )
        assert collect_tuples(table.read()) == [
            (2023, "A", 1),
            (2024, "C", 3),
            (2025, "D", 4),
        ]


def test_touched_key_without_rows_is_deleted_and_can_be_reinserted(spark, table):
    table.upsert(
        table.read().limit(0),
        ["season"],
        touched=spark.createDataFrame([(2024,)], "season int"),
    )
    assert collect_tuples(table.read()) == [(2023, "A", 1)]
    table.upsert(spark.createDataFrame([(2024, "B", 5.0)], SCHEMA), ["season"])
    assert collect_tuples(table.read()) == [(2023, "A", 1), (2024, "B", 5)]


def test_repeated_upserts_with_changing_key_columns_are_compacted(spark, table):
    for points in range(4):
        table.upsert(
            spark.createDataFrame([(2024, None, float(points))], SCHEMA),
            ["season", "name"],
        )
    table.upsert(spark.createDataFrame([(2023, "B", 9.0)], SCHEMA), ["season"])
    reloaded_df = StoredTable(spark, table.folder.path).read()
    assert collect_tuples(reloaded_df) == [
        (2023, "B", 9),
        (2024, None, 3),
        (2024, "A", 2),
    ]
    folders = map(table.folder.location, table.folder.versions())
    unreferenced = [
        folder
        for folder in folders
        if not any(folder in file for file in reloaded_df.inputFiles())
    ]
    assert table.unused_folders() == unreferenced != []


def test_compaction_skips_unchanged_partitions_and_deletes_only_own_parts(spark, table):
    table.upsert(spark.createDataFrame([(None, "N", 0.0)], SCHEMA), ["season", "name"])
    reopened = StoredTable(spark, table.folder.path, ["season"], max_parts=1)
    for points in range(5):
        reopened.upsert(
            spark.createDataFrame([(2024, "A", float(points))], SCHEMA),
            ["season", "name"],
        )
    assert collect_tuples(reopened.read()) == [
        (None, "N", 0),
        (2023, "A", 1),
        (2024, None, None),
        (2024, "A", 4),
    ]
    assert [
        path.parts[-3] for path in Path(table.folder.path).glob("*/rows/season=2023")
    ] == ["000001"]
    assert table.folder.versions() == [1, 2, 3, 9, 10, 11, 12]


def test_failed_write_leaves_table_unchanged(spark, table):
    original_rows = collect_tuples(table.read())
    failing_df = table.read().withColumn(
        "points", F.raise_error(F.lit("stopped")).cast("double")
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(failing_df, ["season"])
    assert collect_tuples(table.read()) == original_rows
    table.upsert(spark.createDataFrame([(2024, "B", 5.0)], SCHEMA), ["season"])
    assert collect_tuples(table.read()) == [(2023, "A", 1), (2024, "B", 5)]


def test_upsert_rejects_schema_mismatch(table):
    with pytest.raises(ValueError, match="holds"):
        table.upsert(table.read().withColumn("points", F.lit("many")), ["season"])


def test_replace_preserves_unrelated_files(table):
    notes_path = Path(table.folder.path) / "notes.txt"
    notes_path.write_text("keep")
    table.replace(table.read())
    assert notes_path.read_text() == "keep"


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path / "nothing").read()


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(SPECIAL_CHARACTERS | st.characters(codec="utf-8")), min_size=40)
)
@example(
    ["", " ", "a\r\nb", "\r", '""', "\\", '\\"', "null", "NaN", "\\N", "x" * 100_000]
)
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    table = StoredTable(spark, tmp_path_factory.mktemp("csv"), file_format="csv")
    rows = [(text, i, text) for i, text in enumerate(texts)]
    table.replace(spark.createDataFrame(rows, "first string, number int, last string"))
    expected = [(i, text or None, text or None) for i, text in enumerate(texts)]
    assert collect_tuples(table.read(), "number", "first", "last") == expected
