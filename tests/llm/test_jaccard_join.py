"""Tests for PartEnum's recall guarantee, connected components, and the Jaccard join against brute force."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridform.llm import jobs
from gridform.llm.arrays import counts_to_offsets
from gridform.llm.components import connected_components
from gridform.llm.jaccard_join import DOCUMENT_OVERHEAD, JaccardJoin, led_shingles
from gridform.llm.part_enum import PartEnum
from tests.helpers import collect_tuples
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_df,
    random_text,
)


def assert_matches_brute_force(actual, texts, shingle_words, percent):
    expected = brute_force.jaccard_components(texts, shingle_words, percent)
    assert collect_tuples(actual) == sorted(
        (doc_id, *values) for doc_id, values in expected.items()
    )


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from([30, 50, 80, 90, 100]),
    st.integers(1, 600),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
def test_signature_overlap_exceeds_spare_count_at_threshold(
    percent, n_shared, split_ratio, seed
):
    n_different = n_shared * (100 - percent) // percent
    values = np.random.default_rng(seed).integers(
        2**64, size=n_shared + n_different, dtype="u8"
    )
    split = n_shared
    split += round(split_ratio * n_different)
    sets = [values[:split], np.concatenate([values[:n_shared], values[split:]])]
    scheme = PartEnum(percent)
    sizes = np.array([len(elements) for elements in sets])
    signatures, set_ids = scheme.signatures(
        np.concatenate(sets), counts_to_offsets(sizes)
    )
    assert (
        len(set(signatures[set_ids == 0]) & set(signatures[set_ids == 1]))
        > scheme.spare(sizes).max()
    )


def test_connected_components_with_chain_star_and_degenerate_edges(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((200, leaf) for leaf in range(100, 150)),
        (7, 7),
        (301, 300),
    ] * 2
    expected = brute_force.roots({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        make_df(spark, [*edges, (None, 400)], "one bigint, other bigint")
    )
    assert collect_tuples(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize(
    "join", [JaccardJoin(3, 90), JaccardJoin(5, 80, block_shingles=16_000)]
)
def test_matches_brute_force_with_skew_chains_and_boilerplate(spark, join, monkeypatch):
    monkeypatch.setattr("gridform.llm.jaccard_join.BYTES_PER_BATCH", 5_000)
    rng = random.Random(4)
    base = random_text("base", 120)
    footer = random_text("footer", 90)
    words = random_text("long", 400).split()
    texts = [base, base.upper()] * 20 + [
        replace_random_words(base, seed, rng.randint(1, 4)) for seed in range(120)
    ]
    texts += [f"{random_text(seed, rng.randint(2, 40))} {footer}" for seed in range(80)]
    texts += [
        " ".join(words[start : start + rng.randint(124, 136)])
        for start in range(0, 250, 6)
    ]
    texts += [" ".join(words[:length]) for length in range(30)]
    rng.shuffle(texts)
    corpus = dict(enumerate(texts))
    assert_matches_brute_force(
        join.components(make_df(spark, corpus)),
        corpus,
        join.shingle_words,
        join.percent,
    )


def test_finds_similar_pairs_across_single_document_blocks(spark):
    texts = {i: replace_random_words(random_text(i % 6, 100), i, 1) for i in range(18)}
    texts |= {100 + i: random_text(f"pair {i // 2}", 20) for i in range(30)}
    assert_matches_brute_force(
        JaccardJoin(block_shingles=900).components(make_df(spark, texts)), texts, 5, 80
    )


def test_duplicates_emit_shingles_once_and_are_not_pruned_as_unique(spark):
    words = [f"w{i}" for i in range(104)]
    texts = dict(enumerate([" ".join(words[:52])] * 30 + [" ".join(words[52:])]))
    shingle_batch = led_shingles(
        3, pa.record_batch({"doc_id": list(texts), "text": list(texts.values())})
    )
    assert [len(packed) // 8 for packed in shingle_batch["signatures"].to_pylist()] == [
        50,
        *[0] * 29,
        50,
    ]
    docs = make_df(spark, texts)
    members = docs.selectExpr("doc_id", f"{50 + DOCUMENT_OVERHEAD} AS volume")
    assert collect_tuples(JaccardJoin(3, 90)._too_original(docs, members)) == [(30,)]


def test_edge_case_documents(odd_docs):
    assert_matches_brute_force(
        JaccardJoin().components(odd_docs), EDGE_CASE_TEXTS, 5, 80
    )


def test_empty_input(no_docs):
    assert JaccardJoin().components(no_docs).isEmpty()


def test_job_matches_brute_force(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    texts = {doc["doc_id"]: doc["text"] for doc in docs}
    assert_matches_brute_force(
        jobs.near_copy_groups(spark, data_root / "sf0.001"), texts, 3, 90
    )
