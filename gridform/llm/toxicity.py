"""Toxicity scoring with a factorization machine over hashed terms.

An insult is more toxic next to the name of a group than on its own. A linear model cannot capture this, so the
model learns pairwise term interactions. Terms are a text's lowercased words and their prefixes of three to
seven letters, so inflected forms share parameters. Two kinds of hash bucket are used as features:

- *Discriminative* buckets differ significantly in frequency between labels. Their feature value grows with
  that difference and is not normalized by text length, so long texts do not dilute abusive terms.
- *Common* buckets may matter only through interactions. Their values are L2-normalized per text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.llm.arrays import (
    hash_strings,
    tokenize_letters,
    is_run_start,
    offsets_to_parent_indices,
    sorted_distinct,
)
from gridform.llm.corpus import Columns, is_sampled, map_texts, select_texts
from gridform.llm.factorization import FactorizationMachine, SparseRows, TrainingConfig
from gridform.operators.skew import broadcast_if_small
from gridform.runtime import ScratchDir, checkpoint

STEM_LENGTHS = (3, 4, 5, 6, 7)
BUCKET_BITS = 32

# Significance threshold for a term's likelihood-ratio statistic (a p-value of about 0.003).
MIN_ASSOCIATION_SCORE = 9.0
MAX_DISCRIMINATIVE_TERMS = 20_000
MAX_COMMON_TERMS = 1_000


@dataclass(frozen=True)
class TermVocabulary:
    """The hash buckets used as model features, each with a fixed feature value and a common-term flag."""

    buckets: np.ndarray
    values: np.ndarray
    is_common: np.ndarray

    @classmethod
    def choose(cls, labeled_docs: DataFrame) -> TermVocabulary:
        """Select discriminative and common terms from a DataFrame with `text` and `label` columns."""
        partials = map_texts(
            labeled_docs, _count_terms, "bucket bigint, n bigint, n_toxic bigint"
        )
        with ScratchDir(labeled_docs.sparkSession) as scratch:
            counts = scratch.keep(
                partials.groupBy("bucket").agg(
                    F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
                )
            )
            n_total, n_total_toxic = counts.agg(F.sum("n"), F.sum("n_toxic")).first()
            prior = ((n_total_toxic or 0) + 1) / ((n_total or 0) + 2)
            n = F.col("n")
            n_toxic = F.col("n_toxic")
            n_clean = F.col("n") - F.col("n_toxic")
            g_statistic = 2 * (
                _log_likelihood_term(n_toxic, n * prior)
                + _log_likelihood_term(n_clean, n * (1 - prior))
            )
            log_odds_ratio = F.log((n_toxic / prior + 1) / (n_clean / (1 - prior) + 1))
            # Cubing shrinks the value to near zero for odds ratios below e; the cap stops any one term dominating.
            value = F.least(F.abs(log_odds_ratio) / 4, F.lit(1.25)) ** 3
            by_association = counts.filter(g_statistic > MIN_ASSOCIATION_SCORE).orderBy(
                g_statistic.desc(), "bucket"
            )
            discriminative = dict(
                by_association.limit(MAX_DISCRIMINATIVE_TERMS)
                .select("bucket", value)
                .collect()
            )
            by_frequency = counts.filter(n > 1).orderBy(n.desc(), "bucket")
            common = {
                row.bucket for row in by_frequency.limit(MAX_COMMON_TERMS).collect()
            }
        buckets = sorted(common | set(discriminative))
        values = np.array([discriminative.get(bucket, 0.0) for bucket in buckets])
        return cls(np.array(buckets, np.int64), values, np.isin(buckets, list(common)))

    def encode(self, texts: pa.Array) -> SparseRows:
        """Encode each text as a sparse row with one entry per in-vocabulary term."""
        rows, columns = _extract_terms(
            texts,
            lambda buckets: pc.index_in(buckets, pa.array(self.buckets)).fill_null(-1),
        )
        is_common = self.is_common[columns]
        common_values = (
            is_common
            / np.sqrt(np.maximum(np.bincount(rows, is_common, len(texts)), 1))[rows]
        )
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return SparseRows(
            offsets, columns, np.maximum(self.values[columns], common_values)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and its term vocabulary."""

    terms: TermVocabulary
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 100_000,
        training: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on the documents labeled 0 or 1 in `labels` (`doc_id`, `toxic`).

        Null labels and labels with no matching document are ignored; conflicts resolve to 1. With no labels,
        every text scores 1/3. If there are more than `max_examples` labels, roughly that many are sampled.
        """
        valid_labels = labels.select(
            F.col("doc_id").cast("bigint"), F.col("toxic").cast("int")
        ).filter("toxic IN (0, 1)")
        valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
        sample = checkpoint(
            valid_labels.filter(is_sampled(max_examples / max(valid_labels.count(), 1)))
        )
        labeled_docs = select_texts(docs).join(broadcast_if_small(sample), "doc_id")
        terms = TermVocabulary.choose(labeled_docs)

        def encode_chunk(chunk: pa.RecordBatch) -> Columns:
            offsets, columns, values = terms.encode(chunk["text"])
            flat_arrays = {
                "columns": columns.astype(np.int32),
                "values": values.astype(np.float32),
            }
            features = {
                name: pa.ListArray.from_arrays(offsets, array)
                for name, array in flat_arrays.items()
            }
            return {"doc_id": chunk["doc_id"], "label": chunk["label"], **features}

        examples = map_texts(
            labeled_docs,
            encode_chunk,
            "doc_id bigint, label int, columns array<int>, values array<float>",
        )
        return cls(
            terms, FactorizationMachine.fit(examples, len(terms.buckets), training)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id` and `score`, the probability that it is toxic based only on its text.

        Null or empty text is scored by the bias term alone. Rows with a null id are dropped; ids are deduplicated.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_chunk(chunk: pa.RecordBatch) -> Columns:
            model = broadcast_model.value
            return {
                "doc_id": chunk["doc_id"],
                "score": model.machine.probabilities(model.terms.encode(chunk["text"])),
            }

        return map_texts(select_texts(docs), score_chunk, "doc_id bigint, score double")


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _extract_terms(
    texts: pa.Array, to_index: Callable[[np.ndarray], object] = np.asarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, `to_index(bucket)`) pairs, dropping negative indices."""
    words = tokenize_letters(texts)
    bucket_mask = 2**BUCKET_BITS - 1
    occurrences = sorted_distinct(
        offsets_to_parent_indices(words.bounds) << BUCKET_BITS | words.codes
    )
    text_bits = occurrences & ~bucket_mask
    codes = occurrences & bucket_mask
    pairs = []
    for terms in (
        words.distinct,
        *(
            pc.utf8_slice_codeunits(words.distinct, 0, length)
            for length in STEM_LENGTHS
        ),
    ):
        indices = np.asarray(
            to_index(hash_strings(terms).view(np.int64) & bucket_mask)
        )[codes]
        pairs.append((text_bits | indices)[indices >= 0])
    distinct_pairs = sorted_distinct(np.concatenate(pairs))
    return distinct_pairs >> BUCKET_BITS, distinct_pairs & bucket_mask


def _count_terms(chunk: pa.RecordBatch) -> Columns:
    rows, buckets = _extract_terms(chunk["text"])
    packed_pairs = np.sort(buckets << 1 | chunk["label"].to_numpy()[rows])
    run_starts = np.flatnonzero(is_run_start(packed_pairs >> 1))
    n_texts = np.diff(run_starts, append=len(packed_pairs))
    n_toxic = np.add.reduceat(packed_pairs & 1, run_starts)
    return {"bucket": packed_pairs[run_starts] >> 1, "n": n_texts, "n_toxic": n_toxic}
