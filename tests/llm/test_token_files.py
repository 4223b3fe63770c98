"""Tests for seekable token files: round trips, lookup by document ID, and corruption detection."""

import io
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException

from gridform.llm import jobs
from gridform.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from gridform.llm.token_files import read_token_files, write_token_files
from gridform.llm.tokens import Encoder, resolve_tokenizer_path
from tests.helpers import collect_tuples
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, make_df, random_text

CONTENTS = [b"first " * 50, b"", b"third"]


def write_to_bytes(contents):
    buffer = io.BytesIO()
    writer = FrameWriter(buffer)
    for content in contents:
        writer.add(content)
    writer.finish()
    return buffer.getvalue()


def expected_rows(texts, end_id):
    rows, offset = [], 0
    for doc_id in sorted(texts):
        token_ids = brute_force.token_ids(texts[doc_id], end_id)
        rows.append(
            (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        offset += len(token_ids)
    return rows


def test_file_supports_standard_zstd_decoding_and_random_access():
    compressed = write_to_bytes(CONTENTS)
    assert zstandard.ZstdDecompressor().stream_reader(
        compressed, read_across_frames=True
    ).read() == b"".join(CONTENTS)
    assert compressed.endswith(bytes.fromhex("03000000 80 b1ea928f"))
    reader = FrameReader(io.BytesIO(compressed), len(compressed))
    assert (reader.read(2), reader.read(0, 3)) == ([b"third"], CONTENTS)


# These corruption cases are synthetic.
@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data[:-1],
        lambda data: data[1:],
        lambda data: b"",
        lambda data: data.replace(b"ird", b"ing"),
    ],
)
def test_detects_corruption(damage):
    corrupted = damage(write_to_bytes(CONTENTS))
    with pytest.raises(CorruptFileError):
        FrameReader(io.BytesIO(corrupted), len(corrupted)).read(2)


def test_edge_case_documents_round_trip_in_full_and_by_id(
    spark, odd_docs, encoder, tmp_path
):
    output_dir = tmp_path / "token files"
    assert (
        write_token_files(odd_docs, output_dir, encoder, tokens_per_file=3).count() > 8
    )
    expected = expected_rows(EDGE_CASE_TEXTS, 2)
    assert collect_tuples(read_token_files(spark, output_dir)) == expected
    assert collect_tuples(read_token_files(spark, output_dir, [7, 0, 7, 77])) == [
        row for row in expected if row[0] in (0, 7)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, output_dir, encoder)


def test_decompresses_only_requested_documents_and_preserves_large_token_ids(
    spark, tmp_path
):
    texts = {doc_id: random_text(doc_id, 50) for doc_id in range(40)}
    encoder = Encoder.from_file(
        spark, resolve_tokenizer_path(jobs.TOKENIZER), end_id=70_000
    )
    path = (
        tmp_path
        / write_token_files(make_df(spark, texts), tmp_path, encoder)
        .filter("first_doc_id = 0")
        .first()
        .file
    )
    # Deliberately corrupt the first document's frame.
    path.write_bytes(path.read_bytes()[:30] + b"damage" + path.read_bytes()[36:])
    assert (
        collect_tuples(read_token_files(spark, tmp_path, range(1, 40)))
        == expected_rows(texts, 70_000)[1:]
    )
    with pytest.raises(PythonException, match="CorruptFileError"):
        read_token_files(spark, tmp_path, [0]).collect()


def test_handles_empty_input(spark, no_docs, encoder, tmp_path):
    assert write_token_files(no_docs, tmp_path, encoder).isEmpty()
    assert read_token_files(spark, tmp_path).isEmpty()


def test_stored_tokens_job_includes_every_document(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    expected = expected_rows({doc["doc_id"]: doc["text"] for doc in docs}, 0)
    actual_df = jobs.stored_tokens(spark, data_root / "sf0.001")
    assert collect_tuples(actual_df) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]
