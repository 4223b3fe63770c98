"""Tests for language identification: the lattice against exhaustive segmentation, and held-out accuracy."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridform.llm import jobs
from gridform.llm.language import LanguageIdentifier, Lattice, PieceTrie
from tests.helpers import collect_tuples
from tests.llm.made_up import EDGE_CASE_TEXTS, make_df, random_text

MULTI_BYTE_PIECES = [b" a", b"ab", b"aba", b"ba", b"abab", b" abba", "é".encode()]
PIECES = PieceTrie.of(MULTI_BYTE_PIECES)
PIECE_IDS = {
    piece: index
    for index, piece in enumerate(
        sorted(MULTI_BYTE_PIECES + [bytes([b]) for b in range(256)])
    )
}
LABELED_SCHEMA = "doc_id bigint, text string, lang string"


def enumerate_segmentations(data):
    if not data:
        return [[]]
    prefixes = [
        data[:end] for end in range(1, len(data) + 1) if data[:end] in PIECE_IDS
    ]
    return [
        [PIECE_IDS[prefix], *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(data[len(prefix) :])
    ]


def test_lattice_sums_over_all_segmentations():
    words = ["ababab", "abba", "a", "béba", "xyz"]
    frequencies = np.array([3, 1, 2, 5, 1])
    probabilities = np.random.default_rng(1).dirichlet(np.ones(PIECES.n_pieces))
    likelihoods = []
    counts = np.zeros(PIECES.n_pieces)
    for word, frequency in zip(words, frequencies, strict=True):
        segmentations = enumerate_segmentations(f" {word}".encode())
        likelihoods.append(
            sum(
                math.prod(probabilities[segmentation]) for segmentation in segmentations
            )
        )
        for segmentation in segmentations:
            np.add.at(
                counts,
                segmentation,
                frequency * math.prod(probabilities[segmentation]) / likelihoods[-1],
            )
    lattice = Lattice(pa.array(words), PIECES)
    assert lattice.log_likelihood(probabilities) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(probabilities, frequencies) == pytest.approx(counts)


def test_identifies_language_of_held_out_documents(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pandas()
    result = jobs.languages(spark, data_root / "sf0.01").toPandas().merge(docs)
    assert len(result) == len(docs)
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.doc_id
    ]
    assert result.score.between(0, 1).all()
    assert (result.lang == result.lang_pred)[result.held_out].mean() > 0.98


def test_fits_on_sample_and_prediction_uses_end_of_long_text(spark):
    syllables = {"aa": ["ab", "ba"], "zz": ["zy", "xy"]}
    rows = [
        (doc_id, random_text(doc_id, 20, syllables[lang]), lang)
        for doc_id, lang in enumerate(["aa", "zz"] * 30)
    ]
    model = LanguageIdentifier.fit(
        make_df(spark, rows, LABELED_SCHEMA), PIECES, max_examples=10
    )
    texts = {
        1: "ABBA!",
        2: random_text(1, 3_000, syllables["aa"])
        + " "
        + random_text(2, 9_000, syllables["zz"]),
    }
    assert collect_tuples(model.predict(make_df(spark, texts)), "lang_pred") == [
        ("aa",),
        ("zz",),
    ]


def test_ties_break_alphabetically_and_low_confidence_documents_are_dropped(spark):
    docs = make_df(
        spark, [(1, "abab", "cc"), (2, "abab", "aa"), (3, "abab", "bb")], LABELED_SCHEMA
    )
    model = LanguageIdentifier.fit(docs, PIECES, n_rounds=1)
    assert collect_tuples(model.predict(docs)) == [
        (doc_id, "aa", pytest.approx(1 / 3)) for doc_id in (1, 2, 3)
    ]
    assert model.drop_unidentified(docs).isEmpty()


def test_edge_case_documents(odd_docs):
    expected = [
        (doc_id, "und", 0) if 0 <= doc_id <= 3 else (doc_id, "xx", 1)
        for doc_id in sorted(EDGE_CASE_TEXTS)
    ]
    assert (
        collect_tuples(
            LanguageIdentifier.fit(odd_docs, PIECES, n_rounds=1).predict(odd_docs)
        )
        == expected
    )


def test_untrained_model_predicts_undetermined_and_drops_nothing(no_docs, odd_docs):
    model = LanguageIdentifier.fit(no_docs, PIECES)
    assert model.predict(no_docs).isEmpty()
    assert set(collect_tuples(model.predict(odd_docs), "lang_pred", "score")) == {
        ("und", 0)
    }
    assert model.drop_unidentified(odd_docs).count() == len(EDGE_CASE_TEXTS)
