"""Compressed on-disk storage for token ids, with random access by document.

A dataset is a directory of `seekable` files plus a Parquet `manifest`. Each file has one frame per document,
sorted by document id, with token ids stored as little-endian 16-bit integers (32-bit for larger vocabularies).
The last frame is an index of each document's id and token count, stored as 64-bit integers.

Each task attempt writes uniquely named files, and only files in the manifest belong to the dataset. A lost
executor or speculative task can therefore leave an orphaned file, but never a corrupt or partial dataset.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.llm.arrays import counts_to_offsets, from_byte_buffer, is_run_start
from gridform.llm.corpus import (
    Batches,
    Columns,
    map_batches,
    iter_text_chunks,
    select_texts,
)
from gridform.llm.seekable import FrameReader, FrameWriter
from gridform.llm.tokens import ID_TYPE, Encoder
from gridform.operators.running import with_running_total
from gridform.runtime import checkpoint
from gridform.sources.files import qualify_uri, path_exists

TOKENS_PER_FILE = 2**26
MAX_DOCUMENTS_PER_FILE = 2**18
TOKENS_PER_READ = 2**20

_FILE_SUMMARY = "file string, id_bytes int, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame,
    dataset_dir: str,
    encoder: Encoder,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize all documents into a new dataset and return its manifest, with one row per file.

    A file is closed once it reaches `tokens_per_file`; documents are never split. Empty or null text is stored
    as just the end-of-document token. Rows with a null id are dropped, ids are deduplicated, and empty input
    produces an empty manifest. `dataset_dir` must be accessible to all executors through `pyarrow.fs`.
    """
    spark = docs.sparkSession
    manifest_path = f"{dataset_dir}/manifest"
    if path_exists(spark, manifest_path):
        raise FileExistsError(f"{dataset_dir} holds a data set already")
    sorted_docs = (
        select_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    write_partition = partial(
        _write_partition_files,
        qualify_uri(spark, dataset_dir),
        encoder,
        tokens_per_file,
    )
    files = checkpoint(map_batches(sorted_docs, write_partition, _FILE_SUMMARY))
    with_running_total(
        files, [], ["first_doc_id"], F.col("n_tokens"), before="start"
    ).write.parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def read_token_files(
    spark: SparkSession, dataset_dir: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read all documents in a dataset, or only those in `doc_ids`. Unknown ids are ignored.

    Returns `doc_id`, `start` (the token offset in the dataset), `n_tokens`, and `ids` as little-endian
    32-bit integers. A corrupt frame fails the read only if its document is requested.
    """
    id_filter = (
        None
        if doc_ids is None
        else spark.sparkContext.broadcast(np.unique(np.fromiter(doc_ids, np.int64)))
    )
    uri = qualify_uri(spark, dataset_dir)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for manifest_entry in chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            yield from _read_file(
                uri, manifest_entry, None if id_filter is None else id_filter.value
            )

    files = spark.read.parquet(f"{dataset_dir}/manifest")
    n_tasks = min(files.count(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(files.repartition(max(n_tasks, 1)), read_partition, schema)


def _write_partition_files(
    uri: str, encoder: Encoder, tokens_per_file: int, batches: Batches
) -> Iterator[Columns]:
    id_type = np.dtype("<u2") if encoder.n_ids <= 2**16 else ID_TYPE
    fs, dataset_dir = FileSystem.from_uri(uri)
    documents = _encode_documents(batches, encoder, id_type)
    for first_doc in documents:
        file_name = f"from-{first_doc[0]:020d}-{uuid.uuid4().hex}.zst"
        index = []
        n_tokens = 0
        fs.create_dir(dataset_dir)
        with fs.open_output_stream(
            f"{dataset_dir}/{file_name}", compression=None, buffer_size=2**20
        ) as file:
            writer = FrameWriter(file)
            for doc_id, token_ids in chain([first_doc], documents):
                writer.add(token_ids.tobytes())
                index.append((doc_id, len(token_ids)))
                n_tokens += len(token_ids)
                if n_tokens >= tokens_per_file or len(index) == MAX_DOCUMENTS_PER_FILE:
                    break
            writer.add(np.array(index, "<i8").tobytes())
            writer.finish()
        stats = {
            "first_doc_id": [first_doc[0]],
            "last_doc_id": [doc_id],
            "n_docs": [len(index)],
            "n_tokens": [n_tokens],
        }
        yield {"file": [file_name], "id_bytes": [id_type.itemsize], **stats}


def _encode_documents(
    batches: Batches, encoder: Encoder, id_type: np.dtype
) -> Iterator[tuple[int, np.ndarray]]:
    for chunk in iter_text_chunks(batches):
        token_ids, offsets = encoder.encode(chunk["text"])
        yield from zip(
            chunk["doc_id"].to_pylist(),
            np.split(token_ids.astype(id_type), offsets[1:-1]),
            strict=True,
        )


def _read_file(
    uri: str, manifest_entry: dict, id_filter: np.ndarray | None
) -> Iterator[Columns]:
    if id_filter is not None:
        id_filter = id_filter[
            (id_filter >= manifest_entry["first_doc_id"])
            & (id_filter <= manifest_entry["last_doc_id"])
        ]
        if not len(id_filter):
            return
    fs, dataset_dir = FileSystem.from_uri(uri)
    with fs.open_input_file(f"{dataset_dir}/{manifest_entry['file']}") as file:
        reader = FrameReader(file, file.size())
        doc_ids, lengths = (
            np.frombuffer(reader.read(reader.n_frames - 1)[0], "<i8").reshape(-1, 2).T
        )
        offsets = counts_to_offsets(lengths)
        selected = (
            np.arange(len(doc_ids))
            if id_filter is None
            else np.flatnonzero(np.isin(doc_ids, id_filter))
        )
        # Coalesce adjacent frames into a single read, up to a size limit.
        split_mask = is_run_start(selected - np.arange(len(selected))) | is_run_start(
            offsets[selected] // TOKENS_PER_READ
        )
        for run in np.split(selected, np.flatnonzero(split_mask))[1:]:
            token_ids = np.frombuffer(
                b"".join(reader.read(run[0], len(run))),
                f"<u{manifest_entry['id_bytes']}",
            )
            yield {
                "doc_id": pa.array(doc_ids[run]),
                "start": manifest_entry["start"] + offsets[run],
                "n_tokens": lengths[run],
                "ids": from_byte_buffer(
                    token_ids.astype(ID_TYPE), counts_to_offsets(lengths[run])
                ),
            }
