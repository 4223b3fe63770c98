"""Shared fixtures for Spark sessions and input directories."""

import os
from pathlib import Path

import pytest

from gridform import build_session
from gridform.operators.skew import HOT_GROUP_ROWS_OPTION
from tests import made_up
from tests.side_by_side import ParallelTestPlugin

# Simulate cluster-scale execution on small data: disable automatic broadcast joins and partition coalescing,
# and treat all but the smallest groups as skewed. The unusual time zone must not affect any job's results.
CLUSTER_LIKE_OPTIONS = {
    HOT_GROUP_ROWS_OPTION: "6",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}

# On small data, compiling single-use code and writing checksum and marker files would dominate the run time.
SMALL_DATA_OPTIONS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
}


def pytest_configure(config):
    config.pluginmanager.register(ParallelTestPlugin(config))


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("gridform tests", options | SMALL_DATA_OPTIONS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark):
    session = spark.newSession()
    for option, value in CLUSTER_LIKE_OPTIONS.items():
        session.conf.set(option, value)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )
