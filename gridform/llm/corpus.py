"""Document DataFrame utilities: deduplication by id, Arrow batch processing and filtering."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridform.operators.skew import broadcast_if_small
from gridform.runtime import checkpoint, session_options, ship_package

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, object]

# Bytes of text processed per chunk. Intermediate arrays use about 20 times as much memory.
CHUNK_BYTES = 3 * 2**20


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null `doc_id`, preserving all columns.

    Texts are shuffled only if there are duplicate ids, or if the partitioning would leave half the cores idle.
    """
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    by_id = valid_docs.select("doc_id", F.spark_partition_id().alias("part")).groupBy(
        "doc_id"
    )
    id_counts = by_id.agg(F.count("*").alias("n_rows"), F.max("part").alias("part"))
    n_duplicate_ids, n_used_partitions = id_counts.agg(
        F.count_if(F.col("n_rows") > 1), F.count_distinct("part")
    ).first()
    if not n_duplicate_ids:
        return (
            valid_docs.repartition(n_cores)
            if 0 < 2 * n_used_partitions <= n_cores
            else valid_docs
        )
    canonical_row = F.max_by(F.struct("*"), F.struct("text", F.to_json(F.struct("*"))))
    return valid_docs.groupBy("doc_id").agg(canonical_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per document with `doc_id`, a non-null `text` and `extra_cols`."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("bigint"), text, *extra_cols)
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Deduplicate documents by id and drop those in `excluded_docs`, preserving all columns."""
    excluded_ids = broadcast_if_small(checkpoint(excluded_docs.select("doc_id")))
    unique_docs = deduplicate_by_id(docs).alias("kept")
    return unique_docs.join(
        excluded_ids.alias("gone"),
        F.col("kept.doc_id") == F.col("gone.doc_id"),
        "left_anti",
    )


def assign_fold(n_folds: int) -> Column:
    """Assign each document to one of `n_folds` by the CRC32 of its id, which is reproducible outside Spark."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` references it for each array element."""
    return F.transform(F.array(value), func)[0]


def integer_array(values: Iterable[int]) -> Column:
    """Build a constant bigint array from non-empty `values`, encoded as a string since `lit` is slow on long lists."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `chunk_bytes` of `text`."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // chunk_bytes
        )
        _, starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, counts)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at `CHUNK_BYTES`, since both the JVM and Python hold copies of a full batch."""
    return session_options(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES)}
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield mappings keyed by the column names in `schema`."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )
        # The Python worker is reused and would otherwise retain this task's peak memory in later stages.
        pa.default_memory_pool().release_unused()
        # Releasing the system pool trims the C heap, where NumPy arrays were allocated.
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk produced by `iter_text_chunks`."""
    return map_batches(
        df, lambda batches: map(func, iter_text_chunks(batches, chunk_bytes)), schema
    )


def partition_by_shard(df: DataFrame, n_shards: int, shard_id: Column) -> DataFrame:
    """Repartition by zero-based shard id, one partition per shard; hash partitioning would cause collisions."""
    return df.repartitionById(n_shards, shard_id.cast("int"))


def is_sampled(fraction: Column | float) -> Column:
    """Return whether a document is in a sample of the given fraction, determined only by its id."""
    return (
        F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(2**48))
        < F.lit(fraction) * 2**48
    )
