"""Language identification with unigram models over a fixed vocabulary, marginalized over all segmentations.

Each language has its own probabilities for the subword pieces of one public byte-level vocabulary. A text's
likelihood is the sum, over all of its segmentations, of the product of the piece probabilities.
The forward algorithm computes that sum, and expectation maximization (EM) fits the probabilities (Kudo, 2018).

Texts are split into lowercased words, each prefixed with a space. No piece spans two words, so the likelihood
is a product over words, and each distinct word is scored only once per batch.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.llm.arrays import (
    counts_to_offsets,
    to_byte_buffer,
    tokenize_letters,
    offsets_to_parent_indices,
    concat_ranges,
)
from gridform.llm.corpus import (
    Batches,
    Columns,
    is_sampled,
    map_batches,
    map_texts,
    select_texts,
    exclude_documents,
)
from gridform.runtime import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Longer words are split into parts of this size. With the floor below, no part's likelihood can underflow.
PART_BYTES = 32
MIN_PROBABILITY = 1e-9
PSEUDO_COUNT = 0.02
WORDS_PER_LATTICE = 2**15


@dataclass(frozen=True)
class PieceTrie:
    """A vocabulary stored as a trie. `steps[i]` is the transition to node `i + 1`, encoded as `256 * parent + byte`."""

    steps: pd.Index
    piece_at: np.ndarray
    n_pieces: int

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> PieceTrie:
        """Build a trie of `pieces` plus all single bytes, so any text can be segmented. Ids follow sorted order."""
        vocabulary = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in vocabulary:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(transitions) + 1, -1)
        piece_at[terminal_nodes] = np.arange(len(vocabulary))
        return cls(pd.Index(list(transitions)), piece_at, len(vocabulary))

    @classmethod
    def from_rank_file(cls, path: str | Path) -> PieceTrie:
        """Load the vocabulary from a `.tiktoken` file, which only needs to exist on the driver."""
        return cls.of(
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
            if line
        )


class Lattice:
    """Segmentation lattice for a batch of words, with a position per byte boundary and an edge per matching piece."""

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        data, word_offsets = to_byte_buffer(pc.binary_join_element_wise("", words, " "))
        n_parts = -(-np.diff(word_offsets) // PART_BYTES)
        self._word_of = offsets_to_parent_indices(counts_to_offsets(n_parts))
        starts = word_offsets[self._word_of] + concat_ranges(0, n_parts) * PART_BYTES
        ends = np.append(starts[1:], len(data))
        # Shift each part by its index so that its last position differs from the next part's first position.
        shift = np.arange(len(starts))
        self._first = starts + shift
        self._last = ends + shift
        next_bytes = np.insert(data.astype(np.int64), ends, -(2**40))
        self._n_points = len(next_bytes)
        self._edges: list[tuple[np.ndarray, int, np.ndarray]] = []
        for offset in range(PART_BYTES):
            positions = self._first[ends - starts > offset] + offset
            nodes = np.zeros(len(positions), np.int64)
            length = 0
            while len(positions):
                nodes = (
                    trie.steps.get_indexer(nodes * 256 + next_bytes[positions + length])
                    + 1
                )
                matched = np.flatnonzero(nodes)
                length = length + 1
                positions = positions[matched]
                nodes = nodes[matched]
                piece_ids = trie.piece_at[nodes]
                terminal_indices = np.flatnonzero(piece_ids >= 0)
                self._edges.append(
                    (positions[terminal_indices], length, piece_ids[terminal_indices])
                )

    def log_likelihood(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over its segmentations."""
        return np.bincount(
            self._word_of, np.log(self._forward(probabilities)[self._last])
        )

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm, weighted by `word_counts`."""
        forward = self._forward(probabilities)
        backward = np.zeros(self._n_points)
        backward[self._last] = 1 / forward[self._last]
        occurrences = np.repeat(
            word_counts[self._word_of], self._last - self._first + 1
        )
        counts = np.zeros(len(probabilities))
        for positions, length, piece_ids in reversed(self._edges):
            suffix_scores = probabilities[piece_ids] * backward[positions + length]
            backward[positions] += suffix_scores
            np.add.at(
                counts,
                piece_ids,
                forward[positions] * suffix_scores * occurrences[positions],
            )
        return counts

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros(self._n_points)
        forward[self._first] = 1
        for positions, length, piece_ids in self._edges:
            forward[positions + length] += forward[positions] * probabilities[piece_ids]
        return forward


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier holding a labeled document count and piece probabilities for each language, sorted by name."""

    pieces: PieceTrie
    languages: tuple[str, ...]
    n_documents: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        trie: PieceTrie,
        max_examples: int = 5_000,
        n_rounds: int = 3,
    ) -> LanguageIdentifier:
        """Train on the `text` and `lang` columns, ignoring documents whose `lang` is null or `und`.

        Args:
            max_examples: Languages with more documents are downsampled to about this many.
            n_rounds: Number of EM iterations, starting from uniform probabilities.
        """
        label = F.col("lang").cast("string")
        labeled_df = (
            select_texts(docs_df, "lang")
            .withColumn("lang", label)
            .where(label != UNDETERMINED)
        )
        doc_counts = dict(
            sorted(labeled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        languages = tuple(doc_counts)

        def build_model(counts: np.ndarray) -> LanguageIdentifier:
            smoothed_probs = (counts + PSEUDO_COUNT) / (counts + PSEUDO_COUNT).sum(
                axis=1, keepdims=True
            )
            clipped_probs = np.maximum(smoothed_probs, MIN_PROBABILITY).astype(
                np.float32
            )
            return cls(trie, languages, np.array([*doc_counts.values()]), clipped_probs)

        model = build_model(np.zeros((len(languages), trie.n_pieces)))
        if not languages:
            return model
        language_id = F.array_position(F.lit([*languages]), F.col("lang")) - 1
        sample_fraction = F.lit(
            [max_examples / n_docs for n_docs in doc_counts.values()]
        )[language_id.cast("int")]
        sample_df = labeled_df.where(is_sampled(sample_fraction)).select(
            language_id.alias("language"), "text"
        )
        partial_counts_df = map_texts(
            sample_df, _count_words, "language int, word string, n bigint"
        )
        word_counts_df = checkpoint(
            partial_counts_df.groupBy("language", "word").agg(F.sum("n").alias("n"))
        )
        for _ in range(n_rounds):
            e_step = partial(
                _compute_expected_counts,
                docs_df.sparkSession.sparkContext.broadcast(model),
            )
            grouped_counts = map_batches(
                word_counts_df, e_step, "language int, piece int, n double"
            ).groupBy("language", "piece")
            language_ids, piece_ids, expected_counts = (
                column.to_numpy()
                for column in grouped_counts.sum("n").toArrow().columns
            )
            counts = np.zeros(model.probabilities.shape)
            counts[language_ids, piece_ids] = expected_counts
            model = build_model(counts)
        return model

    def predict(self, docs_df: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, most likely language `lang_pred` and posterior probability `score`.

        Predictions use only the text. Texts that are null or have no letters get `und` and 0, as do all texts
        if the model has no languages. Ties are broken by language name, in ascending order. Rows with a null
        id are dropped, and duplicate ids produce a single row.
        """
        broadcast_model = docs_df.sparkSession.sparkContext.broadcast(self)
        schema = "doc_id bigint, lang_pred string, score double"
        return map_texts(
            select_texts(docs_df),
            lambda chunk: broadcast_model.value._predict_chunk(chunk),
            schema,
        )

    def drop_unidentified(
        self, docs_df: DataFrame, min_score: float = 0.5
    ) -> DataFrame:
        """Remove documents that have no letters or whose predicted language scores below `min_score`.

        If the model has no languages, no documents are removed.
        """
        return exclude_documents(
            docs_df,
            self.predict(docs_df).where(
                F.col("score") < (min_score if self.languages else 0)
            ),
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the natural log-likelihood of each text (columns) in each language (rows)."""
        words = tokenize_letters(texts)
        word_log_probs = np.zeros((len(self.languages), len(words.distinct)))
        for start in range(0, len(words.distinct), WORDS_PER_LATTICE):
            lattice = Lattice(
                words.distinct.slice(start, WORDS_PER_LATTICE), self.pieces
            )
            word_log_probs[:, start : start + WORDS_PER_LATTICE] = [
                *map(lattice.log_likelihood, self.probabilities)
            ]
        doc_indices = offsets_to_parent_indices(words.bounds)
        return np.array(
            [
                np.bincount(doc_indices, log_probs[words.codes], len(texts))
                for log_probs in word_log_probs
            ]
        )

    def _predict_chunk(self, chunk: pa.RecordBatch) -> Columns:
        predictions = np.full(len(chunk), UNDETERMINED, object)
        scores = np.zeros(len(chunk))
        if self.languages:
            has_letters = pc.match_substring_regex(chunk["text"], r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            log_joint = (
                self.log_likelihoods(chunk["text"])[:, has_letters]
                + np.log(self.n_documents)[:, None]
            )
            predictions[has_letters] = np.array(self.languages, object)[
                log_joint.argmax(axis=0)
            ]
            scores[has_letters] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
        return {"doc_id": chunk["doc_id"], "lang_pred": predictions, "score": scores}


def _count_words(chunk: pa.RecordBatch) -> Columns:
    words = tokenize_letters(chunk["text"])
    language_ids = chunk["language"].to_numpy()[offsets_to_parent_indices(words.bounds)]
    pair_keys, counts = np.unique(
        words.codes * MAX_LANGUAGES + language_ids, return_counts=True
    )
    return {
        "language": pair_keys % MAX_LANGUAGES,
        "word": words.distinct.take(pair_keys // MAX_LANGUAGES),
        "n": counts,
    }


def _compute_expected_counts(shared: Broadcast, batches: Batches) -> Iterator[Columns]:
    model = shared.value
    counts = np.zeros(model.probabilities.shape)
    for batch in batches:
        for language_id in pc.unique(batch["language"]).to_pylist():
            language_batch = batch.filter(pc.equal(batch["language"], language_id))
            lattice = Lattice(language_batch["word"], model.pieces)
            counts[language_id] += lattice.expected_counts(
                model.probabilities[language_id], language_batch["n"].to_numpy()
            )
    language_ids, piece_ids = np.nonzero(counts)
    yield {
        "language": language_ids,
        "piece": piece_ids,
        "n": counts[language_ids, piece_ids],
    }
