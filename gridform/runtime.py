"""Spark session setup, shared storage, and concurrent execution of independent Spark jobs."""

from __future__ import annotations

import io
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from typing import TypeVar
from zipfile import ZipFile

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.sources.files import qualify_uri, remove_owned_dir, write_bytes

T = TypeVar("T")

CHECKPOINT_DIR_OPTION = "spark.checkpoint.dir"

PACKAGE_ARCHIVE = "gridform-modules.zip"
_SHIP_PACKAGE_LOCK = Lock()

# Spark reads entire row groups of wide rows at once, so small row groups limit reader memory usage.
SCRATCH_ROW_GROUP_BYTES = 16 * 2**20

# The streams accept arbitrarily late data, so their state must be able to grow beyond the heap.
ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SESSION_OPTIONS = ROCKSDB_STATE_OPTIONS | {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "gridform", options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended options. The jobs also run on any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_OPTIONS | (options or {}))
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_OPTION, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_OPTION} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="gridform-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique run path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/gridform-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


class ScratchDir:
    """A temporary directory on shared storage for intermediate tables, deleted when its `with` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_run_dir(spark)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_) -> None:
        remove_owned_dir(self._spark, self._folder)

    def new_path(self) -> str:
        """Return a unique path inside the directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def write(self, df: DataFrame) -> str:
        """Write `df` as Parquet and return its path."""
        path = self.new_path()
        df.write.option("parquet.block.size", SCRATCH_ROW_GROUP_BYTES).parquet(path)
        return path

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet. Unlike a checkpoint, it is compressed and supports column pruning."""
        return self._spark.read.schema(df.schema).parquet(self.write(df))


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Set session options for the duration of a `with` block, then restore the previous values."""
    previous_options = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def trigger_executor_gc(spark: SparkSession) -> None:
    """Request JVM garbage collection on the executors to release unused heap to the OS.

    Otherwise the heap stays at the size it reached in the last shuffle, leaving no memory for Python workers.
    """
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(parallelism, numPartitions=parallelism).select(
        F.java_method(F.lit("java.lang.System"), F.lit("gc"))
    ).collect()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so that Python workers can import it without installation."""
    with _SHIP_PACKAGE_LOCK:
        if any(name.endswith(PACKAGE_ARCHIVE) for name in spark.sparkContext.listFiles):
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        archive_uri = qualify_uri(spark, f"{new_run_dir(spark)}/{PACKAGE_ARCHIVE}")
        write_bytes(spark, archive_uri, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_uri)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group, returning results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
