"""One-hot encoding of event, driver and team.

Cardinality grows with the data, so the vocabulary is stored as a table and applied with a join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.columns import NUMERIC_FEATURES
from gridform.operators.frames import explode_records
from gridform.operators.running import with_row_number
from gridform.operators.skew import attach

# Indicator name prefix for each encoded column, in feature order.
INDICATOR_PREFIXES = {
    "event_name": "EventName_",
    "driver": "FullName_",
    "team": "TeamName_",
}
INDEX_COLUMNS = {
    "event_name": "event_index",
    "driver": "driver_index",
    "team": "team_index",
}

CATEGORY_KEY = ["column_name", "category"]
VOCABULARY_COLUMNS = [*CATEGORY_KEY, "feature_index", "feature_name", "n_rows"]

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def _unpivot_categories(df: DataFrame, *id_cols: str) -> DataFrame:
    return df.select(
        *id_cols,
        explode_records(
            {"column_name": c, "category": F.col(c)} for c in INDICATOR_PREFIXES
        )
    )


def _lookup_by_column(mapping: dict) -> Column:
    return F.create_map(*[F.lit(item) for pair in mapping.items() for item in pair])[
        F.col("column_name")
    ]


def column_ordinal() -> Column:
    """Return the zero-based position of a row's `column_name` among the encoded columns."""
    return _lookup_by_column(
        {name: ordinal for ordinal, name in enumerate(INDICATOR_PREFIXES)}
    )


def category_counts(df: DataFrame) -> DataFrame:
    """Return each event, driver and team category with its indicator name and row count."""
    return _with_feature_name(
        _unpivot_categories(df).groupBy(*CATEGORY_KEY).agg(F.count("*").alias("n_rows"))
    )


def _with_feature_name(categories: DataFrame) -> DataFrame:
    return categories.withColumn(
        "feature_name", F.concat(_lookup_by_column(INDICATOR_PREFIXES), "category")
    )


def build_vocabulary(df: DataFrame) -> DataFrame:
    """Index every category, regardless of frequency, after the numeric features: events, drivers, then teams."""
    return with_feature_index(category_counts(df)).select(*VOCABULARY_COLUMNS)


def with_feature_index(categories: DataFrame) -> DataFrame:
    """Add the vocabulary's `feature_index` and `feature_name` to a DataFrame of distinct categories."""
    numbered = with_row_number(
        categories, [], [column_ordinal(), "category"], "feature_index"
    )
    return _with_feature_name(numbered).withColumn(
        "feature_index", F.col("feature_index") - 1 + len(NUMERIC_FEATURES)
    )


def with_indicator_indexes(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add each row's three indicator indexes. Unseen categories get a null index and are counted in `n_unseen`."""
    for name, index_col in INDEX_COLUMNS.items():
        lookup = vocabulary.filter(F.col("column_name") == name)
        df = attach(
            df,
            lookup.select(
                F.col("category").alias(name), F.col("feature_index").alias(index_col)
            ),
            [name],
        )
    return df.withColumn(
        "n_unseen",
        sum(
            F.col(index_col).isNull().cast("int")
            for index_col in INDEX_COLUMNS.values()
        ),
    )


def build_sparse_matrix(
    features: DataFrame, base_rows: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Build the design matrix in coordinate (COO) format, with all numeric features and only nonzero indicators.

    Indicators come from `base_rows`, the same rows before form features are added, to avoid computing form twice.
    """
    numeric_entries = explode_records(
        {
            "feature_index": F.lit(index).cast("bigint"),
            "feature_name": name,
            "feature_value": F.col(name),
        }
        for index, name in enumerate(NUMERIC_FEATURES)
    )
    indicators = attach(
        _unpivot_categories(base_rows, "result_id"), vocabulary, CATEGORY_KEY, "inner"
    ).select(
        "result_id", "feature_index", "feature_name", F.lit(1.0).alias("feature_value")
    )
    return features.select("result_id", numeric_entries).unionByName(indicators)


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Estimate per-season and cumulative distinct counts for each encoded column using HyperLogLog sketches."""
    sketch = F.hll_sketch_agg(F.xxhash64("category"), _SKETCH_BITS).alias("sketch")
    cumulative_window = Window.partitionBy("column_name").orderBy("season")
    return (
        _unpivot_categories(df, "season")
        .groupBy("season", "column_name")
        .agg(sketch)
        .select(
            "season",
            "column_name",
            F.hll_sketch_estimate("sketch").alias("approx_in_season"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ).alias("approx_so_far"),
        )
    )
