"""Tests for when documents are shuffled and which operators run without Python workers."""

import pytest
from pyspark.sql import functions as F

from gridform.llm import jobs
from gridform.llm.corpus import deduplicate_by_id
from tests.helpers import get_final_plan


def numbered_docs(spark):
    cores = spark.sparkContext.defaultParallelism
    return spark.range(0, 100 * cores, 1, cores).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text")
    )


def test_evenly_partitioned_documents_are_not_shuffled(spark):
    assert "Exchange" not in get_final_plan(deduplicate_by_id(numbered_docs(spark)))


def test_skewed_documents_are_repartitioned_across_all_cores(spark):
    result = deduplicate_by_id(numbered_docs(spark).where("doc_id < 100"))
    assert (
        result.select(F.spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    "job", [jobs.repeated_lines, jobs.benchmark_leaks, jobs.url_verdicts]
)
def test_native_jobs_use_only_builtin_spark_functions(
    spark, data_root, monkeypatch, job
):
    for python_api in ("rdd", "toArrow", "toPandas", "mapInArrow", "mapInPandas"):
        monkeypatch.setattr(
            type(spark.range(0)),
            python_api,
            property(lambda _, name=python_api: pytest.fail(name)),
        )
    assert "Python" not in get_final_plan(job(spark, data_root / "sf0.001"))
