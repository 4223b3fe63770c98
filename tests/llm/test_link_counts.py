"""Tests for per-document similarity link counts, checked against an all-pairs comparison."""

import random
from collections import Counter
from itertools import chain

import pytest

from gridform.llm.jaccard_join import JaccardJoin
from gridform.llm.link_counts import count_links
from tests.helpers import collect_tuples
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_df,
    random_text,
)


def assert_matches_brute_force(docs, texts, join):
    links = brute_force.jaccard_links(
        brute_force.shingle_sets(texts, join.shingle_words), join.percent
    )
    expected = Counter(chain.from_iterable(links))
    assert expected
    assert collect_tuples(count_links(docs, join)) == sorted(
        (doc_id, expected[doc_id]) for doc_id in texts
    )


@pytest.mark.parametrize(
    "join", [JaccardJoin(3, 90), JaccardJoin(5, 80, block_shingles=40_000)]
)
def test_counts_each_link_once_with_duplicates_chains_and_boilerplate(spark, join):
    rng = random.Random(5)
    base = random_text("base", 120)
    footer = random_text("footer", 90)
    words = random_text("long", 400).split()
    texts = [base, base.upper(), base.replace(" ", "\n")] * 10
    texts += [replace_random_words(base, i % 70, 1 + i % 2) for i in range(100)]
    texts += [f"{random_text(seed, rng.randint(2, 40))} {footer}" for seed in range(60)]
    texts += [
        " ".join(words[start : start + rng.randint(124, 136)])
        for start in range(0, 250, 6)
    ]
    texts += [" ".join(words[:length]) for length in range(30)]
    rng.shuffle(texts)
    corpus = dict(enumerate(texts))
    assert_matches_brute_force(make_df(spark, corpus), corpus, join)


def test_edge_case_documents(odd_docs):
    assert_matches_brute_force(odd_docs, EDGE_CASE_TEXTS, JaccardJoin())


def test_empty_input(no_docs):
    assert count_links(no_docs).isEmpty()
