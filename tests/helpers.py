"""Helpers for comparing DataFrames with expected rows and reference SQL results."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gridform.definitions import build_sql


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(data_dir: str | Path, name: str) -> pa.Table:
    """Run the named reference query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE TABLE {path.stem} AS FROM read_parquet(?)", [str(files)]
            )
        return conn.sql(build_sql(name)).to_arrow_table()


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas()
    for name in pdf.select_dtypes("datetimetz"):
        pdf[name] = pdf[name].dt.tz_convert(None)
    sort_columns = sorted(pdf.columns, key=lambda name: pdf[name].dtype == float)
    return pdf.sort_values(sort_columns).reset_index(drop=True)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. NaN and null are treated as distinct."""
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-11, atol=1e-11
    )
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]


def brute_force_roc_auc(labels, scores) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    positives = [
        score for label, score in zip(labels, scores, strict=True) if label == 1
    ]
    negatives = [
        score for label, score in zip(labels, scores, strict=True) if label == 0
    ]
    if not positives or not negatives:
        return None
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
