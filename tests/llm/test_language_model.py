"""Tests for the language model: exact token counts, probability normalization and context features."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridform.llm import jobs
from gridform.llm.language_model import LanguageModel
from tests.helpers import collect_tuples
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, make_df, random_text


def assert_counts(actual, training_texts, texts):
    expected = brute_force.unigram_scores(training_texts, texts)
    assert sorted(actual.doc_id) == sorted(texts)
    for row in actual.itertuples():
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected[row.doc_id], rel=1e-10
        )
        assert -math.inf < row.score < 0


@pytest.fixture(scope="module")
def patterned():
    """Texts with a skip-gram pattern: a word determines the one two positions later, regardless of the word between."""
    rng = random.Random(1)
    templates = ["if {} then", "either {} or"]
    sentences = [
        rng.choice(templates).format(random_text(seed, 1)) for seed in range(6_000)
    ]
    return {doc_id: " ".join(sentences[doc_id::200]) for doc_id in range(200)}


@pytest.fixture(scope="module")
def model(spark, patterned):
    return LanguageModel.fit(make_df(spark, patterned), max_frequent=200)


def test_counts_are_exact_for_rare_and_frequent_tokens(spark, model, patterned):
    assert len(model.vocabulary.frequent) <= 200 < model.vocabulary.n_distinct
    texts = patterned | {-1: "IF unseen then"}
    assert_counts(
        model.score(make_df(spark, texts)).toPandas(), patterned.values(), texts
    )


def test_next_token_probabilities_sum_to_one(model):
    token_counts = model.counted.toArrow()
    leaves = model.vocabulary.leaves_of(token_counts["token"].combine_chunks())
    outcomes = pa.array([*leaves, *range(128, 256)]).to_numpy()
    weights = [
        *(token_counts["n"].to_numpy() + 1),
        *[1] * 128,
    ] / model.vocabulary.leaf_mass[outcomes]
    top_features = (
        model.table.visits.argsort()[-3:, None].repeat(len(outcomes), axis=1) - 16
    )
    assert (
        10 ** model.table.log10_probabilities(top_features, outcomes) * weights
    ).sum() == pytest.approx(1, rel=1e-5)


def test_word_order_and_skip_gram_context_improve_score(spark, model):
    texts = {
        1: "if new then either odd or",
        2: "if new or either odd then",
        3: "then or new odd if either",
    }
    (
        (_, ordered_score, ordered_base),
        (_, swapped_score, _),
        (_, shuffled_score, shuffled_base),
    ) = collect_tuples(
        model.score(make_df(spark, texts)), "doc_id", "score", "base_score"
    )
    assert ordered_base == pytest.approx(shuffled_base)
    assert ordered_score > swapped_score + 0.5 > shuffled_score + 1


def test_model_is_independent_of_partitioning(spark, model, patterned):
    repartitioned_model = LanguageModel.fit(
        make_df(spark, patterned).repartition(11), max_frequent=200
    )
    assert abs(repartitioned_model.table.weights - model.table.weights).max() < 1e-6


def test_edge_case_documents(odd_docs):
    assert_counts(
        LanguageModel.fit(odd_docs).score(odd_docs).toPandas(),
        EDGE_CASE_TEXTS.values(),
        EDGE_CASE_TEXTS,
    )


def test_untrained_model_treats_all_tokens_as_out_of_vocabulary(no_docs, odd_docs):
    untrained = LanguageModel.fit(no_docs)
    assert untrained.score(no_docs).isEmpty()
    assert_counts(untrained.score(odd_docs).toPandas(), [], EDGE_CASE_TEXTS)


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pandas()
    result = jobs.text_probabilities(spark, data_root / "sf0.01").toPandas().merge(docs)
    training = result[~result.held_out]
    held_out = result[result.held_out]
    assert_counts(result, training.text, dict(zip(docs.doc_id, docs.text, strict=True)))
    assert set(result.train_tokens) == {training.n_tokens.sum()}
    assert held_out.score.sum() > 0.98 * held_out.base_score.sum()
