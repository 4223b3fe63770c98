"""Text scoring with a hashed maximum-entropy language model (Goodman, 2001; Mikolov et al., 2011).

Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended.
Every token belongs to one of 16 subclasses of one of 16 classes: the most frequent tokens each get a
dedicated subclass, and the rest are bucketed by suffix hash. A token's probability is

    P(class | context) * P(subclass | class, context) * P(token | subclass).

The first two factors are softmaxes over summed feature weights. The features are the bigram, trigram and
skip-gram contexts, all hashed into one table. The last factor is the token's relative frequency within its
subclass, using exact counts with add-one smoothing and one shared entry for all out-of-vocabulary tokens.

Training shards the corpus by document id. Each shard runs gradient updates starting from the broadcast
weights, and the weight deltas are averaged (McDonald et al., 2010). Every training token is therefore used,
and the model does not depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.llm.arrays import (
    TokenizedTexts,
    counts_to_offsets,
    from_byte_buffer,
    hash_strings,
    mix64,
    offsets_to_parent_indices,
    tokenize_whitespace,
)
from gridform.llm.corpus import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    partition_by_shard,
    iter_text_chunks,
    select_texts,
)
from gridform.operators.skew import attach
from gridform.runtime import ScratchDir, checkpoint

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""

BRANCHING_FACTOR = 16
N_LEAVES = BRANCHING_FACTOR * BRANCHING_FACTOR
N_FREQUENT_TOKEN_LEAVES = N_LEAVES // 2
SUFFIX_BYTES = 3

TOKENS_PER_STEP = 2_048
TOKENS_PER_SHARD = 4_000_000
MIN_SHARDS, MAX_SHARDS = 4, 4_096
WEIGHT_BLOCKS = 16

_ROW_DTYPE = np.dtype((np.void, 4 * BRANCHING_FACTOR))


@dataclass(frozen=True)
class Vocabulary:
    """Token statistics broadcast to every task: the most frequent tokens by descending count, and corpus totals."""

    frequent: pa.Array
    counts: np.ndarray
    leaf_mass: np.ndarray
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(cls, token_counts: DataFrame, max_frequent: int) -> Vocabulary:
        """Build a vocabulary from every training `token`, its suffix-based `leaf` and its count `n`."""
        level = F.floor(4 * F.log2("n")).alias("level")
        histogram = (
            token_counts.groupBy("leaf", level).agg(F.count("*"), F.sum("n")).collect()
        )
        leaf, levels, n_distinct, n_tokens = (
            np.array(histogram, np.int64).reshape(-1, 4).T
        )
        n_at_or_above = np.cumsum(np.bincount(levels, n_distinct)[::-1])[::-1]
        top = token_counts.filter(
            level >= int((n_at_or_above > max_frequent).sum())
        ).toArrow()
        top = top.sort_by([("n", "descending"), ("token", "ascending")])
        counts = top["n"].to_numpy()

        mass = np.bincount(leaf, n_tokens + n_distinct, N_LEAVES) + (
            np.arange(N_LEAVES) >= N_FREQUENT_TOKEN_LEAVES
        )
        frequent_mass = counts[:N_FREQUENT_TOKEN_LEAVES] + 1
        np.subtract.at(
            mass, top["leaf"].to_numpy()[:N_FREQUENT_TOKEN_LEAVES], frequent_mass
        )
        mass[: len(frequent_mass)] = frequent_mass
        totals = int(n_tokens.sum()), int(n_distinct.sum())
        return cls(
            top["token"].combine_chunks(), counts, np.maximum(mass, 1e-12), *totals
        )

    def leaves_of(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's leaf index, 16 * class + subclass."""
        rank = pc.index_in(tokens, self.frequent[:N_FREQUENT_TOKEN_LEAVES])
        return pc.coalesce(rank, pa.array(_assign_leaf_by_suffix(tokens))).to_numpy()

    def counts_of(self, distinct_tokens: pa.Array) -> np.ndarray:
        """Return the training count of each distinct token, or 0 if it is not a frequent token."""
        counts = np.zeros(len(distinct_tokens) + 1, np.int64)
        counts[pc.index_in(self.frequent, distinct_tokens).fill_null(-1).to_numpy()] = (
            self.counts
        )
        return counts[:-1]


@dataclass(frozen=True)
class FeatureTable:
    """Hashed feature table: a row of `weights` per feature, and its per-shard update count in `visits`.

    `priors` holds the context-independent logits: one row for each class's subclasses, then one for the classes.
    """

    priors: np.ndarray
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def untrained(cls, leaf_mass: np.ndarray, table_bits: int) -> FeatureTable:
        """Create a zero-weight table that predicts each leaf in proportion to its mass, regardless of context."""
        by_class = leaf_mass.reshape(BRANCHING_FACTOR, BRANCHING_FACTOR)
        masses = np.vstack([by_class, by_class.sum(axis=1)])
        priors = np.log(masses / masses.sum(axis=1, keepdims=True)).astype(np.float32)
        return cls(
            priors,
            np.zeros((2**table_bits, BRANCHING_FACTOR), np.float32),
            np.zeros(2**table_bits),
        )

    def working_copy(self) -> FeatureTable:
        """Return a copy for training, with NumPy's built-in dtypes because `np.add.at` is slow with unpickled ones."""
        arrays = (self.priors, self.weights, self.visits)
        return FeatureTable(*(array.view(array.dtype.type).copy() for array in arrays))

    def log10_probabilities(
        self, contexts: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        """Return each leaf's log10 probability, given the context hashes in the matching column of `contexts`."""
        result = np.zeros(len(leaves))
        for start in range(0, len(leaves), TOKENS_PER_STEP):
            batch = slice(start, start + TOKENS_PER_STEP)
            for _, exp_logits, totals, targets in self._softmaxes(
                contexts[:, batch], leaves[batch]
            ):
                result[batch] += np.log10(exp_logits.take(targets) / totals)
        return result

    def learn(self, contexts: np.ndarray, leaves: np.ndarray, rate: float) -> None:
        """Run one pass of in-place gradient updates. Each minibatch is strided across the whole input."""
        n_steps = ceil(len(leaves) / TOKENS_PER_STEP)
        for step in range(n_steps):
            for rows, exp_logits, totals, targets in self._softmaxes(
                contexts[:, step::n_steps], leaves[step::n_steps]
            ):
                gradient = exp_logits * (-1 / totals)[:, None]
                gradient.reshape(-1)[targets] += 1
                for row in rows:
                    self._step(row, gradient, rate)

    def _step(self, rows: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        old_visits = self.visits.take(rows)
        np.add.at(self.visits, rows, 1.0)
        new_visits = self.visits.take(rows)
        # Decay the step size with a feature's update count, and further if it repeats within the minibatch.
        step_sizes = (
            rate / (np.sqrt(new_visits + 4) + (new_visits - old_visits) / 8)
        ).astype(np.float32)
        _scatter_add_rows(
            self.weights,
            rows,
            gradient * step_sizes[:, None],
            np.flatnonzero(new_visits - old_visits > 1),
        )

    def _softmaxes(
        self, contexts: np.ndarray, leaves: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (feature rows, exp(logits), softmax denominators, flat target indices) for class, then subclass."""
        classes = leaves // BRANCHING_FACTOR
        row_offsets = np.arange(len(leaves)) * BRANCHING_FACTOR
        ones = np.ones(BRANCHING_FACTOR, np.float32)
        for parent, label in (
            (np.full(len(leaves), BRANCHING_FACTOR), classes),
            (classes, leaves % BRANCHING_FACTOR),
        ):
            rows = (contexts + parent) & (len(self.weights) - 1)
            logits = self.priors.take(parent, axis=0)
            for row in rows:
                logits += self.weights.take(row, axis=0)
            exp_logits = np.exp(logits, out=logits)
            yield rows, exp_logits, exp_logits @ ones, row_offsets + label


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `counted` holds the count of every training token and stays distributed."""

    vocabulary: Vocabulary
    table: FeatureTable
    counted: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        table_bits: int = 18,
        n_rounds: int = 2,
        rate: float = 0.5,
        max_frequent: int = 2**18,
    ) -> LanguageModel:
        """Train on all tokens of all documents. With an empty corpus, every token is out of vocabulary.

        Args:
            table_bits: Features are hashed into `2**table_bits` rows of 64 bytes.
            n_rounds: Number of weight-averaging rounds. Each round trains on a disjoint split of the corpus.
            rate: Learning rate.
            max_frequent: Maximum number of token counts to broadcast; the rest are looked up with a join.
        """
        texts = select_texts(docs)
        partial_counts = map_texts(
            texts.select("text"), _count_tokens, "token string, leaf int, n bigint"
        )
        token_counts = checkpoint(
            partial_counts.groupBy("token", "leaf").agg(F.sum("n").alias("n"))
        )
        vocabulary = Vocabulary.of(token_counts, max_frequent)
        table = FeatureTable.untrained(vocabulary.leaf_mass, table_bits)
        n_shards = int(
            np.clip(
                ceil(vocabulary.n_tokens / n_rounds / TOKENS_PER_SHARD),
                MIN_SHARDS,
                MAX_SHARDS,
            )
        )
        shard_hash = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("shard")), 1)
        for round_index in range(n_rounds):
            round_texts = texts.filter(
                F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(n_rounds))
                == round_index
            )
            shards = partition_by_shard(
                round_texts, n_shards, shard_hash % n_shards
            ).sortWithinPartitions(shard_hash)
            table = _train_round(
                shards.select("text"), vocabulary, table, rate, n_shards
            )
        return cls(vocabulary, table, token_counts.select("token", "n"))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` per document.

        `score` is the model's log10 probability of the text. `base_score` is the add-one unigram baseline,
        the sum of log10((count + 1) / (tokens + distinct tokens + 1)). A null or empty text is scored as just
        the end token. Rows with a null id are dropped, and duplicate ids produce one row.
        """
        spark = docs.sparkSession
        vocabulary = self.vocabulary
        schema = "doc_id bigint, n_tokens bigint, n_rare bigint, by_leaf double, by_count double, rare array<string>"
        score_chunk = partial(
            _score_chunk, spark.sparkContext.broadcast((vocabulary, self.table))
        )
        with ScratchDir(spark) as scratch:
            partial_scores = scratch.keep(
                map_texts(select_texts(docs), score_chunk, schema)
            )
            rare_counts = attach(
                partial_scores.select("doc_id", F.explode("rare").alias("token")),
                self.counted,
                ["token"],
                "inner",
            )
            rare_log_sum = F.sum(F.log10(F.col("n") + 1)).alias("more")
            rare_totals = rare_counts.groupBy("doc_id").agg(
                F.count("*").alias("n_found"), rare_log_sum
            )
            count_score = F.col("by_count") + F.coalesce("more", F.lit(0))
            log_normalizer = log10(vocabulary.n_tokens + vocabulary.n_distinct + 1)
            scores = partial_scores.join(rare_totals, "doc_id", "left").select(
                "doc_id",
                "n_tokens",
                (
                    F.col("n_tokens")
                    - F.col("n_rare")
                    + F.coalesce("n_found", F.lit(0))
                ).alias("n_known"),
                (count_score - F.col("n_tokens") * log_normalizer).alias("base_score"),
                (count_score + F.col("by_leaf")).alias("score"),
            )
            return checkpoint(scores)


def _scatter_add_rows(
    table: np.ndarray,
    rows: np.ndarray,
    deltas: np.ndarray,
    duplicate_indices: np.ndarray,
) -> None:
    """Scatter-add `deltas` into `table` at `rows`, using the slow `np.add.at` only at `duplicate_indices`."""
    duplicate_deltas = deltas.take(duplicate_indices, axis=0)
    deltas.view(_ROW_DTYPE).put(duplicate_indices, np.zeros(1, _ROW_DTYPE))
    deltas += table.take(rows, axis=0)
    table.view(_ROW_DTYPE).put(rows, deltas.view(_ROW_DTYPE))
    np.add.at(
        table.reshape(-1),
        (
            rows[duplicate_indices, None] * BRANCHING_FACTOR
            + np.arange(BRANCHING_FACTOR)
        ).ravel(),
        duplicate_deltas.ravel(),
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = tokenize_whitespace(texts)
    codes = np.insert(words.codes, words.bounds[1:], len(words.distinct))
    distinct = pa.concat_arrays(
        [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
    )
    return TokenizedTexts(distinct, codes, words.bounds + np.arange(len(words.bounds)))


def _assign_leaf_by_suffix(tokens: pa.Array) -> np.ndarray:
    suffix_hashes = hash_strings(
        pc.binary_slice(tokens.cast(pa.binary()), -SUFFIX_BYTES, 2**31 - 1)
    )
    return N_FREQUENT_TOKEN_LEAVES + (
        suffix_hashes % np.uint64(N_LEAVES - N_FREQUENT_TOKEN_LEAVES)
    ).astype(np.int64)


def _hash_contexts(tokens: TokenizedTexts) -> np.ndarray:
    """Return bigram, trigram and skip-gram context hashes, one column per token. Texts are left-padded with 0."""

    def lag(hashes: np.ndarray) -> np.ndarray:
        shifted = np.roll(hashes, 1)
        shifted[tokens.bounds[:-1]] = 0
        return shifted

    previous = lag(hash_strings(tokens.distinct)[tokens.codes])
    skip_gram = mix64(lag(previous))
    return np.stack([previous, mix64(previous + skip_gram), skip_gram]).view(np.int64)


def _count_tokens(chunk: pa.RecordBatch) -> Columns:
    tokens = _tokenize(chunk["text"])
    return {
        "token": tokens.distinct,
        "leaf": _assign_leaf_by_suffix(tokens.distinct),
        "n": np.bincount(tokens.codes),
    }


def _train_round(
    shards: DataFrame,
    vocabulary: Vocabulary,
    table: FeatureTable,
    rate: float,
    n_shards: int,
) -> FeatureTable:
    """Train a copy of the table on each shard, then apply each row's mean delta, weighted by update count."""
    shared = shards.sparkSession.sparkContext.broadcast((vocabulary, table))
    schema = "block int, changes binary, visits binary"
    shard_updates = map_batches(shards, partial(_train_shard, shared, rate), schema)
    blocks = map_batches(
        partition_by_shard(shard_updates, WEIGHT_BLOCKS, F.col("block")),
        _average_block,
        schema,
    )
    averaged = sorted(blocks.collect())
    shared.destroy()
    if not averaged:
        return table
    deltas = np.frombuffer(
        b"".join(block.changes for block in averaged), np.float16
    ).reshape(-1, BRANCHING_FACTOR)
    visits = np.frombuffer(b"".join(block.visits for block in averaged), np.float32)
    return replace(
        table, weights=table.weights + deltas, visits=table.visits + visits / n_shards
    )


def _train_shard(shared: Broadcast, rate: float, batches: Batches) -> Iterator[Columns]:
    vocabulary, initial_table = shared.value
    table = initial_table.working_copy()
    for chunk in iter_text_chunks(batches):
        tokens = _tokenize(chunk["text"])
        table.learn(
            _hash_contexts(tokens),
            vocabulary.leaves_of(tokens.distinct)[tokens.codes],
            rate,
        )
    visits = (table.visits - initial_table.visits).astype(np.float32)
    if visits.any():
        offsets = np.arange(WEIGHT_BLOCKS + 1) * len(visits) // WEIGHT_BLOCKS
        deltas = (table.weights - initial_table.weights).astype(np.float16).ravel()
        yield {
            "block": np.arange(WEIGHT_BLOCKS),
            "changes": from_byte_buffer(deltas, offsets * BRANCHING_FACTOR),
            "visits": from_byte_buffer(visits, offsets),
        }


def _average_block(batches: Batches) -> Iterator[Columns]:
    block, weighted_sum, total_visits = None, 0.0, 0.0
    for batch in batches:
        for block, delta_bytes, visit_bytes in zip(*batch.columns, strict=True):
            shard_visits = np.frombuffer(visit_bytes.as_buffer(), np.float32).astype(
                np.float64
            )
            weighted_sum += (
                np.frombuffer(delta_bytes.as_buffer(), np.float16).reshape(
                    -1, BRANCHING_FACTOR
                )
                * shard_visits[:, None]
            )
            total_visits += shard_visits
    if block is not None:
        mean = (weighted_sum / np.maximum(total_visits, 1)[:, None]).astype(np.float16)
        yield {
            "block": [block.as_py()],
            "changes": [mean.tobytes()],
            "visits": [total_visits.astype(np.float32).tobytes()],
        }


def _score_chunk(shared: Broadcast, chunk: pa.RecordBatch) -> Columns:
    """Compute each text's log10 probability as two partial sums, excluding the count terms of its `rare` tokens."""
    vocabulary, table = shared.value
    tokens = _tokenize(chunk["text"])
    leaves = vocabulary.leaves_of(tokens.distinct)[tokens.codes]
    counts = vocabulary.counts_of(tokens.distinct)
    doc_indices = offsets_to_parent_indices(tokens.bounds)
    leaf_scores = (
        table.log10_probabilities(_hash_contexts(tokens), leaves)
        - np.log10(vocabulary.leaf_mass)[leaves]
    )
    rare_indices = np.flatnonzero((counts == 0)[tokens.codes])
    n_rare = np.bincount(doc_indices[rare_indices], minlength=len(chunk))
    return {
        "doc_id": chunk["doc_id"],
        "n_tokens": np.diff(tokens.bounds),
        "n_rare": n_rare,
        "by_leaf": np.bincount(doc_indices, leaf_scores),
        "by_count": np.bincount(doc_indices, np.log10(counts + 1)[tokens.codes]),
        "rare": pa.ListArray.from_arrays(
            counts_to_offsets(n_rare), tokens.distinct.take(tokens.codes[rare_indices])
        ),
    }
