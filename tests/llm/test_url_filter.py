"""Tests for Bloom filter cascade exactness and URL rule matching. All URLs are fictional."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridform.llm import jobs
from gridform.llm.bloom_cascade import BloomCascade
from gridform.llm.url_filter import apply_url_rules
from tests.helpers import assert_tables_equal, get_final_plan, run_sql, collect_tuples
from tests.llm.made_up import make_df, with_clashing_columns

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def test_cascade_is_exact_within_key_universe(spark):
    universe_df = spark.range(200_000).select(
        "id", F.concat(F.lit("key "), "id").alias("key")
    )
    cascade = BloomCascade.build(universe_df.filter("id % 20 = 0"), universe_df)
    assert len(cascade.levels) >= 3
    assert sum(len(level.words) for level in cascade.levels) * 8 < 3 * 10_000
    assert universe_df.filter(
        cascade.contains(F.col("key")) != (F.col("id") % 20 == 0)
    ).isEmpty()


def test_rejects_key_list_exceeding_max_filter_size(spark, monkeypatch):
    monkeypatch.setattr("gridform.llm.bloom_cascade.MAX_FILTER_BITS", 64)
    keys_df = spark.range(100).toDF("key")
    with pytest.raises(ValueError, match="split the list"):
        BloomCascade.build(keys_df, keys_df)


def test_handles_edge_case_pages_and_rules(spark):
    rules = [
        ("Test", "/", "allow"),
        ("a.test", "/x", "block"),
        ("test", "/xyz", "allow"),
        ("bare.test", None, "allow"),
        ("both.test", "/", "allow"),
        *[("both.test", "/", "block")] * 2,
        (None, "/", "allow"),
        ("a.test", "/x/long", None),
    ]
    long_host = "x." * 20_000 + "a.test"
    cases = {
        "HTTP://WWW.A.Test/x/long?q=/y#z": (
            "www.a.test",
            "/x/long",
            "a.test/x",
            "block",
        ),
        "http://a.test/X": ("a.test", "/X", "test/", "allow"),
        "http://a.test/xyz": ("a.test", "/xyz", "a.test/x", "block"),
        "http://aa.test/x": ("aa.test", "/x", "test/", "allow"),
        "http://É.test?to=http://a.test/x": ("É.test", "", None, "block"),
        "http://bare.test#top": ("bare.test", "", "bare.test", "allow"),
        "http://both.test/": ("both.test", "/", "both.test/", "block"),
        f"http://{long_host}/x": (long_host, "/x", "a.test/x", "block"),
        "a.test/x": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    pages = [*enumerate(cases), (1, "http://a.test/X"), (None, "")]
    actual_df = apply_url_rules(
        with_clashing_columns(make_df(spark, pages, PAGES)),
        make_df(spark, rules, RULES),
        default="block",
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        (page_id, url, *cases[url]) for page_id, url in pages
    )


def test_handles_empty_rules_or_pages(spark):
    pages_df = make_df(spark, [(1, "http://a.test/")], PAGES)
    rules_df = make_df(spark, [("test", "/", "block")], RULES)
    assert collect_tuples(
        apply_url_rules(pages_df, make_df(spark, [], RULES)), "rule", "verdict"
    ) == [(None, "allow")]
    assert apply_url_rules(make_df(spark, [], PAGES), rules_df).isEmpty()


def test_job_matches_sql_without_join_shuffle_udf_or_html_scan(spark, data_root):
    actual_df = jobs.url_verdicts(spark, data_root / "sf0.1")
    assert_tables_equal(
        actual_df.toArrow(), run_sql(data_root / "sf0.1", "url_verdicts")
    )
    assert not any(
        keyword in get_final_plan(actual_df)
        for keyword in ("Join", "Exchange", "Python", "html")
    )
