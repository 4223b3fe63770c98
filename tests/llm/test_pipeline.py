"""Tests for the corpus pipeline, per stage and end to end."""

import pytest

import corpus_pipeline
from gridform.runtime import checkpoint
from tests.helpers import collect_tuples
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_df,
    random_text,
)

BENCHMARK_ITEM = random_text("item", 25)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    base_text = random_text("story", 200)
    texts = [
        random_text(0, 900),
        "12 34",
        "Twice",
        "TWICE",
        base_text,
        replace_random_words(base_text, 1, 2),
        f"{random_text(6, 80)} {BENCHMARK_ITEM}",
        "kalo",
    ]
    rows = [(doc_id, text, "xx", "web") for doc_id, text in enumerate(texts)]
    docs = make_df(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    benchmark = make_df(
        spark,
        [(1, BENCHMARK_ITEM), (2, EDGE_CASE_TEXTS[6])],
        "item_id bigint, text string",
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, data_dir):
    pieces = collect_tuples(corpus_pipeline.run(spark, data_dir), "doc_id", "piece")
    assert pieces == [(0, 0), (0, 1), (0, 2), (3, 0), (4, 0), (7, 0)]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", {0, 1, 2, 3}),
        ("exact_dedup", {0, 4}),
        ("ngram_jaccard_join", {5, 2**40}),
        ("benchmark_decontamination", {6}),
    ],
)
def test_stage_filters_edge_case_documents_and_preserves_schema(
    spark, odd_docs, data_dir, name, dropped
):
    filtered_df = checkpoint(
        dict(corpus_pipeline.STAGES)[name](spark, odd_docs, data_dir)
    )
    assert filtered_df.dtypes == odd_docs.dtypes
    assert collect_tuples(filtered_df, "doc_id", "text") == [
        row for row in sorted(EDGE_CASE_TEXTS.items()) if row[0] not in dropped
    ]


def test_final_stage_packs_each_edge_case_document_once(spark, odd_docs, data_dir):
    first_pieces = corpus_pipeline.pack_sequences(spark, odd_docs, data_dir).filter(
        "piece = 0"
    )
    assert collect_tuples(first_pieces, "doc_id") == [
        (doc_id,) for doc_id in sorted(EDGE_CASE_TEXTS)
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, no_docs, data_dir, name):
    assert dict(corpus_pipeline.STAGES)[name](spark, no_docs, data_dir).isEmpty()
