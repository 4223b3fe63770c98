"""Tests for the factorization machine: reference formula, pairwise interactions, and held-out performance.

The insults and groups in these texts are fictional.
"""

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridform.llm import jobs
from gridform.llm.factorization import FactorizationMachine, SparseRows, TrainingConfig
from gridform.llm.toxicity import ToxicityModel
from tests.helpers import brute_force_roc_auc, collect_tuples
from tests.llm.made_up import EDGE_CASE_TEXTS, make_df, with_clashing_columns

LABEL_SCHEMA = "doc_id bigint, toxic int"
ROWS = SparseRows(
    np.array([0, 3, 3, 5]),
    np.array([0, 2, 3, 1, 2]),
    np.array([1.0, 0.5, 2.0, 1.0, 0.3]),
)
FM_MODEL = FactorizationMachine(0.3, np.random.default_rng(0).normal(0, 0.5, (4, 4)))


def test_probabilities_include_all_pairwise_interactions():
    (weights, *_), factors = FM_MODEL.parameters, FM_MODEL.parameters[1:].T
    logits = [
        0.3
        + weights @ row
        + sum(
            factors[i] @ factors[j] * row[i] * row[j]
            for i, j in combinations(range(4), 2)
        )
        for row in np.array([[1, 0, 0.5, 2], [0, 0, 0, 0], [0, 1, 0.3, 0]])
    ]
    assert FM_MODEL.probabilities(ROWS) == pytest.approx(
        1 / (1 + np.exp(-np.array(logits)))
    )


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0, 0])

    def compute_loss(delta):
        probabilities = FactorizationMachine(
            FM_MODEL.bias, FM_MODEL.parameters + delta
        ).probabilities(ROWS)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).sum()

    expected = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in np.eye(16).reshape(16, 4, 4) * 1e-6
    ]
    assert FM_MODEL.gradient(ROWS, labels)[1].ravel() == pytest.approx(
        expected, abs=1e-6
    )


def test_learning_toxic_word_pairs_requires_latent_factors(spark, monkeypatch):
    monkeypatch.setattr("gridform.llm.factorization.EXAMPLES_PER_SHARD", 200)
    rng = random.Random(1)
    fillers = ["so", "are", "all", "the", "here"]
    pairs = [
        (rng.choice(["zib", "quo"]), rng.choice(["elf", "orc"])) for _ in range(500)
    ]
    docs_df = make_df(
        spark,
        [
            (doc_id, " ".join([*pair, *rng.sample(fillers, 2)]))
            for doc_id, pair in enumerate(pairs)
        ],
    )
    labels = [int(pair in [("zib", "elf"), ("quo", "orc")]) for pair in pairs]

    def evaluate_accuracy(config):
        model = ToxicityModel.fit(
            docs_df,
            make_df(spark, list(enumerate(labels[:400])), LABEL_SCHEMA),
            training=config,
        )
        return np.mean(
            [
                (score >= 0.5) == labels[doc_id]
                for doc_id, score in collect_tuples(model.score(docs_df))[400:]
            ]
        )

    assert evaluate_accuracy(TrainingConfig()) == 1
    assert evaluate_accuracy(TrainingConfig(n_factors=0)) < 0.8


def test_held_out_predictions_meet_quality_thresholds(spark, data_root):
    scores = jobs.toxicity_scores(spark, data_root / "sf0.1").toPandas()
    assert (
        len(scores)
        == pq.read_metadata(data_root / "sf0.1" / "documents.parquet").num_rows
    )
    assert scores.score.between(0, 1).all()
    held_out = scores[scores.held_out].merge(
        pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pandas()
    )
    assert brute_force_roc_auc(held_out.toxic, held_out.score) > 0.97
    positive_rate_by_label = held_out.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[0] < 0.01 and positive_rate_by_label[1] > 0.85


def test_handles_edge_case_documents_and_labels_regardless_of_partitioning(
    spark, odd_docs
):
    clean_labels = [(0, 0), (4, 0), (6, 1), (8, 0), (9, 0)]
    edge_case_labels = [*clean_labels, (4, 0), (6, 0), (7, None), (None, 1), (99, 1)]
    expected, actual = (
        dict(
            collect_tuples(
                ToxicityModel.fit(
                    df, with_clashing_columns(make_df(spark, labels, LABEL_SCHEMA))
                ).score(df)
            )
        )
        for df, labels in (
            (make_df(spark, EDGE_CASE_TEXTS), clean_labels),
            (odd_docs.repartition(7), edge_case_labels),
        )
    )
    assert actual == pytest.approx(expected)
    assert actual[0] == actual[1] == actual[2] < 0.5 < actual[6]


def test_scores_default_to_one_third_without_training_data(spark, no_docs, odd_docs):
    model = ToxicityModel.fit(no_docs, make_df(spark, [], LABEL_SCHEMA))
    assert model.score(no_docs).isEmpty()
    assert dict(collect_tuples(model.score(odd_docs))) == pytest.approx(
        dict.fromkeys(EDGE_CASE_TEXTS, 1 / 3)
    )
