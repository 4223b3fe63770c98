"""Tests for splits, metrics and rankings against hand-computed values, and for approximations against exact values."""

import math
import random

import pytest
from pyspark.sql import functions as F

from gridform.functions.results import predicted_class
from gridform.operators import metrics
from gridform.operators.encoding import estimate_cardinality
from gridform.operators.ranking import rank_top_predictions
from gridform.operators.splits import split_by_time, with_folds
from gridform.plans.dataset import encoding_width_approx
from gridform.plans.exploration import feature_quartiles_approx
from gridform.plans.forecasts import roc_auc_approx
from tests.helpers import brute_force_roc_auc, run_sql, collect_tuples


@pytest.fixture
def scored(spark):
    rows = [
        ("A", 1, 0.9),
        ("C", 1, 0.8),
        ("B", 0, 0.8),
        ("D", 1, 0.5),
        ("E", 0, 0.3),
        ("F", 0, 0.2),
        ("G", 0, 0.1),
    ]
    df = spark.createDataFrame(rows, "driver string, top5 int, probability double")
    constants = {"season": F.lit(2024), "event_name": F.lit("Zeta"), "team": F.lit("X")}
    return df.withColumns(
        constants | {"predicted": predicted_class(F.col("probability"))}
    )


def test_classification_metrics(scored):
    actual = metrics.compute_classification_metrics(scored).first()
    assert (actual.tp, actual.fp, actual.fn, actual.tn) == (2, 1, 1, 3)
    assert (actual.accuracy, actual.f_score, actual.roc_auc) == pytest.approx(
        (5 / 7, 2 / 3, 0.875)
    )


@pytest.mark.parametrize("condition", ["top5 = 0 AND predicted = 0", "false"])
def test_undefined_metrics_are_zero_and_roc_auc_is_null(scored, condition):
    result_df = metrics.compute_classification_metrics(scored.where(condition))
    assert collect_tuples(
        result_df, "tp", "precision_score", "recall_score", "f_score", "roc_auc"
    ) == [(0, 0, 0, 0, None)]


def test_classification_report(scored):
    report_df = metrics.build_classification_report(
        metrics.compute_confusion_metrics(scored)
    )
    assert collect_tuples(report_df, "report_row", "f_score", "support") == [
        ("0", pytest.approx(3 / 4), 4),
        ("1", pytest.approx(2 / 3), 3),
        ("macro avg", pytest.approx(17 / 24), 7),
        ("weighted avg", pytest.approx(5 / 7), 7),
    ]


def test_ranking_breaks_ties_by_name(scored):
    assert collect_tuples(
        rank_top_predictions(scored), "pred_rank", "driver", "probability_pct"
    ) == [
        (1, "A", "90.0%"),
        (2, "B", "80.0%"),
        (3, "C", "80.0%"),
        (4, "D", "50.0%"),
        (5, "E", "30.0%"),
    ]


@pytest.mark.parametrize(("n_rows", "n_test"), [(1, 1), (5, 1), (11, 3), (35, 7)])
def test_split_by_time_holds_out_last_20_percent_rounded_up(
    cluster_like, n_rows, n_test
):
    df = cluster_like.range(n_rows).selectExpr(
        "2024 AS season", "1 AS round_no", "'Zeta' AS event_name", "id AS result_id"
    )
    test_df = split_by_time(df).where("split_name = 'test'")
    assert collect_tuples(test_df, "result_id") == [
        (result_id,) for result_id in range(n_rows - n_test, n_rows)
    ]


@pytest.mark.parametrize(
    ("n_folds", "expected"), [(3, "00011122" + "01"), (5, "00112234" + "01")]
)
def test_stratified_folds_are_contiguous_with_larger_folds_first(
    cluster_like, n_folds, expected
):
    df = cluster_like.range(10).selectExpr("id AS row_index", "int(id >= 8) AS top5")
    assert (
        "".join(
            str(fold)
            for _, fold in collect_tuples(
                with_folds(df, n_folds), "row_index", "fold_no"
            )
        )
        == expected
    )


def test_approx_roc_auc_is_accurate_across_probability_distributions(spark):
    rng = random.Random(5)
    distributions = {
        "wide": lambda score: score,
        "packed": lambda score: 0.5 + score * 1e-9,
        "stepped": lambda score: round(score, 1),
        "constant": lambda score: 0.3,
    }
    scores = [rng.random() for _ in range(30_000)]
    rows = [
        (name, int(rng.random() < score**3), fn(score))
        for name, fn in distributions.items()
        for score in scores
    ]
    df = spark.createDataFrame(
        rows, "shape string, top5 int, probability double"
    ).withColumn("predicted", F.lit(0))
    exact = dict(
        collect_tuples(
            metrics.compute_classification_metrics(df, ["shape"]), "shape", "roc_auc"
        )
    )
    estimated = dict(
        collect_tuples(metrics.estimate_roc_auc(df, ["shape"]), "shape", "approx_auc")
    )
    assert estimated == pytest.approx(exact, abs=0.0015)


def test_approx_roc_auc_is_null_for_single_class(scored):
    result_df = metrics.estimate_roc_auc(scored.where("top5 = 1"), ["season"])
    assert collect_tuples(result_df) == [(2024, 3, 0, None)]


def test_approx_roc_auc_per_forecaster_and_season(cluster_like, odd_dir):
    labeled_pdf = run_sql(odd_dir, "labeled_forecasts").to_pandas()
    expected = [
        (
            *key,
            group.top5.sum(),
            (1 - group.top5).sum(),
            pytest.approx(
                brute_force_roc_auc(group.top5, group.probability), abs=0.0015
            ),
        )
        for key, group in labeled_pdf.groupby(["forecaster", "season"])
    ]
    assert collect_tuples(roc_auc_approx(cluster_like, odd_dir)) == expected


def test_approx_encoding_width_matches_distinct_counts(cluster_like, odd_dir):
    pdf = run_sql(odd_dir, "weekend_table").to_pandas()
    expected = [
        (
            season,
            column,
            pdf[pdf.season == season][column].nunique(),
            pdf[pdf.season <= season][column].nunique(),
        )
        for season in sorted(set(pdf.season))
        for column in ("driver", "event_name", "team")
    ]
    assert collect_tuples(encoding_width_approx(cluster_like, odd_dir)) == expected


def test_approx_encoding_width_with_high_cardinality(spark):
    df = spark.range(400_000).selectExpr(
        "int(id div 200000) AS season",
        "'Zeta' AS event_name",
        "string(id % 300000) AS driver",
        "'X' AS team",
    )
    actual = collect_tuples(
        estimate_cardinality(df).where("column_name = 'driver'"),
        "approx_so_far",
        "approx_in_season",
    )
    assert actual == [
        pytest.approx((200_000, 200_000), rel=0.03),
        pytest.approx((300_000, 200_000), rel=0.03),
    ]


@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_approx_quartiles_are_within_one_percent_rank_error(
    spark, odd_dir, data_root, tables
):
    data_dir = odd_dir if tables == "odd" else data_root / "sf0.01"
    groups = (
        run_sql(data_dir, "feature_values")
        .to_pandas()
        .groupby(["season", "feature_name"])
    )
    actual = feature_quartiles_approx(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = sorted(
            groups.get_group((row.season, row.column_name)).feature_value.dropna()
        )
        assert row.n_values == len(values)
        for estimate, quantile in ((row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)):
            min_rank = math.floor((quantile - 0.01) * len(values))
            max_rank = math.ceil((quantile + 0.01) * len(values))
            assert values[max(min_rank, 1) - 1] <= estimate <= values[max_rank - 1]
