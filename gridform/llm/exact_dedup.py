"""Exact deduplication of Parquet documents with stateful Structured Streaming.

State is stored in RocksDB and never expires. For each digest it holds the id and file path of the first
document seen, the *anchor*, but not its text. A later document with the same digest is a duplicate
candidate: both texts are read from their files and compared byte for byte, so a hash collision never merges
distinct texts. Each micro-batch appends its results to a ledger, which `read_duplicate_groups` uses to
determine which documents to keep.

Texts are equal if they are identical after ASCII lowercasing; a null text is treated as an empty string.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridform.llm.corpus import lower_ascii, select_texts, exclude_documents
from gridform.operators.frames import create_empty_df
from gridform.operators.skew import attach, broadcast_if_small
from gridform.runtime import (
    ROCKSDB_STATE_OPTIONS,
    ScratchDir,
    checkpoint,
    session_options,
)
from gridform.sources.files import path_exists
from gridform.sources.tables import stream_files

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_LEDGER_SCHEMA = "doc_id bigint, digest binary, colliding_text string"

# A micro-batch reads only the files with its candidates and their anchors. Above this limit, it scans the source.
MAX_FILES_BY_NAME = 2_000

_STATE_OPTIONS = ROCKSDB_STATE_OPTIONS | {
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of `text`."""
    return F.unhex(F.sha2(text, 256))


def start_deduplication(
    spark: SparkSession,
    source: str,
    folder: str,
    files_per_batch: int | None = None,
    poll_interval: str | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> StreamingQuery:
    """Start the stream, or resume it from its checkpoint, and return the running query.

    Args:
        source: A Parquet file or a landing directory of Parquet files. Files must remain in place, unmodified.
        folder: Directory for the checkpoint and the ledger; must be accessible to all executors.
        files_per_batch: Maximum number of files per micro-batch.
        poll_interval: Trigger interval. If omitted, the query processes the available files and stops.
        digest: Hashes a lowercased text to its state key. A weak hash affects performance, not correctness.
    """
    docs = _select_with_file_path(
        stream_files(spark, source, _DOCUMENT_SCHEMA, files_per_batch)
    )
    keyed = docs.withColumn("digest", digest(_normalised_text()))
    # Each document updates two state keys: a per-digest key that retains the earliest entry, and its own key.
    keyed = keyed.withColumn("member", F.explode(F.array(F.lit(None), "doc_id")))
    entries = keyed.withColumn(
        "entry", F.struct(F.current_timestamp().alias("batch_time"), "doc_id", "file")
    )
    updates = entries.groupBy("digest", "member").agg(F.min("entry").alias("entry"))
    writer = (
        updates.select(
            "digest",
            F.isnull("member").alias("is_anchor"),
            "entry.doc_id",
            "entry.file",
        )
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/state")
        .foreachBatch(partial(_record_batch, spark, str(source), f"{folder}/ledger"))
        .trigger(
            **(
                {"processingTime": poll_interval}
                if poll_interval
                else {"availableNow": True}
            )
        )
    )
    # A single-batch query does not need to keep state stores loaded on the executors.
    unload_options = {
        "spark.sql.streaming.stateStore.unloadOnCommit": str(
            not (poll_interval or files_per_batch)
        )
    }
    with session_options(spark, _STATE_OPTIONS | unload_options):
        return writer.start()


def read_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document processed by the stream in `folder`, with the largest id in its duplicate group.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and `digest`. Redelivered documents are counted once.
    An id with multiple distinct texts gets one row per text; rows with a null id are omitted.
    """
    ledger_path = f"{folder}/ledger"
    raw_ledger = (
        spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_path)
        if path_exists(spark, ledger_path)
        else create_empty_df(spark, _LEDGER_SCHEMA)
    )
    # Deduplicate, since a micro-batch replayed after a failure appends the same rows again.
    ledger = raw_ledger.distinct()
    group_keys = ["digest", "colliding_text"]
    groups = ledger.groupBy(*group_keys).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return attach(ledger, groups, group_keys).select(
        "doc_id", "keep_id", "group_size", is_kept, "digest"
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Run the stream over a temporary copy of `docs` and return the result of `read_duplicate_groups`."""
    spark = docs.sparkSession
    with ScratchDir(spark) as scratch:
        folder = scratch.new_path()
        start_deduplication(
            spark, scratch.write(select_texts(docs)), folder
        ).awaitTermination()
        return checkpoint(read_duplicate_groups(spark, folder))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, keeping the largest id in each group."""
    return exclude_documents(docs, find_exact_duplicates(docs).filter(~F.col("kept")))


def _select_with_file_path(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", F.col("_metadata.file_path").alias("file"), "text"
    ).filter(F.isnotnull("doc_id"))


def _normalised_text() -> Column:
    return lower_ascii(F.coalesce("text", F.lit("")))


def _record_batch(
    spark: SparkSession, source: str, ledger: str, batch: DataFrame, _batch_id: int
) -> None:
    """Append a micro-batch to the ledger, storing a document's text only if it differs from its anchor's."""
    with ScratchDir(spark) as scratch:
        # Read the updates back through the caller's session so AQE can split skewed digests in the joins.
        updates = scratch.keep(batch)
        anchors = updates.filter("is_anchor").selectExpr(
            "digest", "doc_id AS anchor_id", "file AS anchor_file"
        )
        batch_docs = scratch.keep(
            attach(updates.filter("NOT is_anchor"), anchors, ["digest"])
        )
        candidates = batch_docs.filter("doc_id != anchor_id")
        lookup_keys = (
            candidates.select("doc_id", "file")
            .union(candidates.select("anchor_id", "anchor_file"))
            .distinct()
        )
        texts = scratch.keep(_fetch_texts(spark, source, scratch.keep(lookup_keys)))

        anchor_texts = texts.toDF("anchor_id", "anchor_file", "anchor_text")
        text_pairs = attach(
            candidates.join(texts, ["doc_id", "file"]),
            anchor_texts,
            ["anchor_id", "anchor_file"],
        )
        is_equal = F.col("text") == F.col("anchor_text")
        colliding_text = F.when(
            ~F.bool_or(is_equal), F.max(F.when(~is_equal, F.col("text")))
        )
        verified = text_pairs.groupBy("doc_id", "digest").agg(
            colliding_text.alias("colliding_text")
        )
        anchor_docs = batch_docs.filter("doc_id = anchor_id").select("doc_id", "digest")
        verified.unionByName(anchor_docs, allowMissingColumns=True).write.mode(
            "append"
        ).parquet(ledger)


def _fetch_texts(spark: SparkSession, source: str, wanted: DataFrame) -> DataFrame:
    """Read the lowercased `text` for each (`doc_id`, `file`) pair in `wanted`."""
    paths_df = wanted.select(
        F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    ).distinct()
    paths = [row[0] for row in paths_df.take(MAX_FILES_BY_NAME + 1)]
    docs = spark.read.schema(_DOCUMENT_SCHEMA).parquet(
        *(paths if len(paths) <= MAX_FILES_BY_NAME else [source])
    )
    matched_docs = _select_with_file_path(docs).join(
        broadcast_if_small(wanted, F.octet_length("file")),
        ["doc_id", "file"],
        "left_semi",
    )
    return matched_docs.select("doc_id", "file", _normalised_text().alias("text"))
