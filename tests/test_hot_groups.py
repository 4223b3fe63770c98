"""Tests that skew-aware operators match a plain Python reference and spread hot keys across partitions."""

import random
from itertools import groupby
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from gridform import StoredTable
from gridform.operators import skew
from gridform.operators.frames import get_latest_records
from gridform.operators.rolling import Lag, compute_period_end_means, with_lags
from gridform.operators.running import with_row_number, with_running_total
from tests.helpers import get_final_plan, collect_tuples

SCHEMA = "name string, step int, lane int, amount int"


def make_skewed_rows(seed, n_rows=300):
    """Generate rows ordered by step. About half share one name, and some have a null name or amount."""
    rng = random.Random(seed)
    names = ["hot"] * 40 + ["warm"] * 8 + [None] * 4 + [f"rare {i}" for i in range(28)]
    return [
        (rng.choice(names), step, rng.randrange(3), rng.choice([None, 0, 1, 7, 30]))
        for step in range(n_rows)
    ]


def mean(amounts):
    non_null = [amount for amount in amounts if amount is not None]
    return fmean(non_null) if non_null else None


def make_session(spark, options):
    session = spark.newSession()
    for option, value in (
        options | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ).items():
        session.conf.set(option, value)
    return session


@pytest.fixture(params=[1, 7, 150], ids=lambda n_partitions: f"{n_partitions} slices")
def sliced(request, spark):
    """Vary the shuffle partition count. At 150, most partitions are smaller than a window, so windows span several."""
    return make_session(
        spark,
        {"spark.sql.shuffle.partitions": request.param, skew.HOT_GROUP_ROWS_OPTION: 8},
    )


def test_lags(sliced):
    rows = make_skewed_rows(1)
    lags = [
        Lag("last_three", F.avg("amount"), 3),
        Lag("seen", F.count("*"), 5),
        Lag("in_lane", F.avg("amount"), 2, ("lane",)),
    ]
    expected = []
    for name, step, lane, _ in rows:
        preceding = [row for row in rows[:step] if row[0] == name]
        amounts = [row[3] for row in preceding]
        lane_amounts = [row[3] for row in preceding if row[2] == lane]
        expected.append(
            (step, mean(amounts[-3:]), len(amounts[-5:]), mean(lane_amounts[-2:]))
        )
    result_df = with_lags(
        sliced.createDataFrame(rows, SCHEMA), ["name"], ["step"], lags
    )
    assert (
        collect_tuples(result_df, "step", "last_three", "seen", "in_lane") == expected
    )


@pytest.mark.parametrize("keys", [[], ["name"]], ids=["whole table", "per name"])
def test_running_totals(sliced, keys):
    rows = make_skewed_rows(2)

    def sum_weights(subset, name):
        return sum(row[2] for row in subset if not keys or row[0] == name)

    df = sliced.createDataFrame(rows, SCHEMA)
    result_df = with_running_total(
        df, keys, [F.desc("step")], F.col("lane"), "sum", "all"
    )
    expected = [
        (step, sum_weights(rows[step + 1 :], name), sum_weights(rows, name))
        for name, step, _, _ in rows
    ]
    assert collect_tuples(result_df, "step", "sum", "all") == expected


def test_period_end_means(spark):
    rows = make_skewed_rows(3)
    expected = []
    for name in {row[0] for row in rows}:
        history = []
        for _, period_rows in groupby(
            (row for row in rows if row[0] == name), key=lambda row: row[1] // 40
        ):
            history.extend(period_rows)
            expected.append((history[-1][1], mean(row[3] for row in history[-4:])))
    df = spark.createDataFrame(rows, SCHEMA).withColumn("period", F.expr("step div 40"))
    result_df = compute_period_end_means(
        df, ["name"], ["period"], ["step"], {"recent": "amount"}, 4
    )
    assert collect_tuples(result_df, "step", "recent") == sorted(expected)


def test_groups_beyond_max_hot_groups_are_treated_as_regular(cluster_like, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_GROUPS", 1)
    df = cluster_like.createDataFrame(make_skewed_rows(4), SCHEMA)
    regular_df, hot_df = skew.split_hot_groups(df, ["name"])
    assert set(collect_tuples(hot_df, "name")) == {("hot",)}
    assert collect_tuples(regular_df.union(hot_df)) == collect_tuples(df)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 60,000 rows, half sharing one key, with automatic broadcast joins disabled."""
    options = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = make_session(spark, options).range(60_000, numPartitions=16)
    return df.withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).when(F.col("id") > 1, F.col("id") % 1000)
    )


def largest_task_share(df):
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas()["task"]
    assert len(partition_ids) == 60_000
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_lags(df, ["key"], ["id"], [Lag("added", F.avg("id"), 3)]),
        lambda df: with_row_number(df, ["key"], ["id"], "added"),
        lambda df: with_row_number(df, [], ["id"], "added"),
        lambda df: skew.attach(
            df, df.groupBy("key").agg(F.max("id").alias("added")), ["key"]
        ),
    ],
    ids=["lags", "numbers per key", "numbers overall", "attach"],
)
def test_hot_key_is_spread_across_partitions(lopsided, operator):
    assert largest_task_share(operator(lopsided)) < 0.2


def test_get_latest_records_partially_deduplicates_before_shuffle(lopsided):
    pre_shuffle_plan = get_final_plan(
        get_latest_records(lopsided, ["key"], ["id"])
    ).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(
    ("n_keys", "join"), [(10, "BroadcastHashJoin"), (500, "SortMergeJoin")]
)
def test_semi_join_broadcasts_batch_keys_only_within_size_limit(
    lopsided, monkeypatch, n_keys, join
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10_000)
    matched_df = skew.semi_join_batch(
        lopsided.where(F.col("id") < n_keys), lopsided, ["id"]
    )
    assert join in get_final_plan(matched_df)
    assert matched_df.count() == n_keys


@pytest.mark.parametrize("upserted", ["key > 500", "key < 500"])
def test_reading_upserted_table_spreads_hot_key_across_partitions(
    lopsided, tmp_path, upserted
):
    table = StoredTable(lopsided.sparkSession, tmp_path)
    table.replace(lopsided)
    table.upsert(lopsided.where(upserted), ["key"])
    assert largest_task_share(table.read()) < 0.2


@pytest.mark.parametrize(
    "most_bytes, join", [(2**20, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_anti_join_broadcasts_batch_keys_only_within_size_limit(
    cluster_like, monkeypatch, most_bytes, join
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", most_bytes)
    unmatched_df = skew.anti_join_batch(
        cluster_like.range(2, 9), cluster_like.range(10), ["id"]
    )
    assert collect_tuples(unmatched_df) == [(0,), (1,), (9,)]
    assert join in get_final_plan(unmatched_df)
