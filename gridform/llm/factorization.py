"""A factorization machine for binary classification (Rendle, 2010), trained by parameter averaging across shards.

The logit of a row x is  bias + sum of w[i] x[i] + sum over i < j of (v[i] . v[j]) x[i] x[j].
Each interaction weight is the dot product of two latent vectors, so pairwise terms are computed in linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.llm.arrays import (
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from gridform.llm.corpus import Batches, Columns, map_batches, partition_by_shard
from gridform.runtime import checkpoint

EXAMPLES_PER_SHARD = 8_000
MAX_SHARDS = 64
EXAMPLES_PER_STEP = 128
MIN_STEPS_PER_ROUND = 40


class SparseRows(NamedTuple):
    """Sparse rows in CSR format: row `i` spans `bounds[i]` to `bounds[i + 1]` of `columns` and `values`."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        counts = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], counts)
        return SparseRows(
            counts_to_offsets(counts),
            self.columns[entry_indices],
            self.values[entry_indices],
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. In each of `n_rounds`, every shard runs AdaGrad over its examples."""

    n_factors: int = 8
    n_rounds: int = 6
    rate: float = 0.5
    weight_decay: float = 0.1
    factor_decay: float = 1.0
    seed: int = 42


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a `bias` and one `parameters` column per feature: its linear weight, then its latent factors."""

    bias: float
    parameters: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, n_features: int, training: TrainingConfig
    ) -> FactorizationMachine:
        """Fit a model on rows with `doc_id`, a 0/1 `label`, and sparse features in the `columns` and `values` arrays.

        Shard assignment and row order are determined by id, so the result is independent of the input partitioning.
        """
        examples = checkpoint(examples)
        n_examples, n_positive = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        initial_params = np.random.default_rng(training.seed).normal(
            0, 0.01, (1 + training.n_factors, n_features)
        )
        initial_params[0] = 0
        model = cls(
            log((n_positive + 1) / (n_examples - n_positive + 2)), initial_params
        )
        if not n_examples:
            return model
        n_shards = min(ceil(n_examples / EXAMPLES_PER_SHARD), MAX_SHARDS)
        shards = partition_by_shard(
            examples, n_shards, F.pmod(F.xxhash64("doc_id"), F.lit(n_shards))
        )
        shards = checkpoint(shards.sortWithinPartitions("doc_id"))
        grad_sq_sum = np.ones_like(initial_params)
        for round_no in range(training.n_rounds):
            broadcast_state = examples.sparkSession.sparkContext.broadcast(
                (model, grad_sq_sum)
            )
            train_func = partial(
                _train_shard, broadcast_state, training, round_no, n_examples
            )
            shard_results = map_batches(
                shards, train_func, "bias double, state binary"
            ).collect()
            state = np.mean(
                [np.frombuffer(shard.state, np.float32) for shard in shard_results],
                axis=0,
                dtype=float,
            )
            parameters, grad_sq_sum = state.reshape(2, *initial_params.shape)
            model = cls(
                float(np.mean([shard.bias for shard in shard_results])), parameters
            )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of class 1 for each row."""
        return self._forward(rows)[0]

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the gradient of the summed log loss with respect to the bias and the parameters."""
        probs, factor_sums = self._forward(rows)
        errors = probs - labels
        row_indices = offsets_to_parent_indices(rows.bounds)
        n_features = self.parameters.shape[1]
        weighted_errors = errors[row_indices] * rows.values
        self_interaction_grad = (
            np.bincount(rows.columns, weighted_errors * rows.values, n_features)
            * self.parameters[1:]
        )
        pairwise_grad = [
            np.bincount(
                rows.columns, weighted_errors * factor_sum[row_indices], n_features
            )
            for factor_sum in factor_sums
        ]
        factor_grad = (
            np.reshape(pairwise_grad, self_interaction_grad.shape)
            - self_interaction_grad
        )
        return errors.sum(), np.vstack(
            [np.bincount(rows.columns, weighted_errors, n_features), factor_grad]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        def sum_by_row(terms: np.ndarray) -> np.ndarray:
            return np.bincount(row_indices, terms, len(rows.bounds) - 1)

        row_indices = offsets_to_parent_indices(rows.bounds)
        linear, *factor_sums = [
            sum_by_row(parameter[rows.columns] * rows.values)
            for parameter in self.parameters
        ]
        self_interactions = sum_by_row(
            np.square(self.parameters[1:]).sum(axis=0)[rows.columns]
            * np.square(rows.values)
        )
        logits = (
            self.bias
            + linear
            + (sum(map(np.square, factor_sums)) - self_interactions) / 2
        )
        return np.exp(-np.logaddexp(0, -logits)), factor_sums


def _train_shard(
    shared: Broadcast,
    training: TrainingConfig,
    round_no: int,
    n_examples: int,
    batches: Batches,
) -> Iterator[Columns]:
    """Train the broadcast model on a shard for one round; yield its bias, parameters and summed squared gradients."""
    record_batches = list(batches)
    if not record_batches:
        return
    shard = pa.concat_batches(record_batches)
    offsets = counts_to_offsets(pc.list_value_length(shard["columns"]).to_numpy())
    labels = shard["label"].to_numpy()
    rows = SparseRows(
        offsets,
        shard["columns"].flatten().to_numpy(),
        shard["values"].flatten().to_numpy(),
    )
    (model, grad_sq_sum), bias_grad_sq_sum = shared.value, 1.0 + round_no * len(shard)
    decay = np.array(
        [training.weight_decay] + [training.factor_decay] * training.n_factors
    )[:, None]

    steps_per_epoch = ceil(len(shard) / EXAMPLES_PER_STEP)
    rng = np.random.default_rng([training.seed, round_no])
    for _ in range(ceil(MIN_STEPS_PER_ROUND / steps_per_epoch)):
        for batch_indices in np.array_split(
            rng.permutation(len(shard)), steps_per_epoch
        ):
            bias_grad, param_grad = model.gradient(
                rows.take(batch_indices), labels[batch_indices]
            )
            param_grad += decay * model.parameters * len(batch_indices) / n_examples
            grad_sq_sum = grad_sq_sum + np.square(param_grad)
            bias_grad_sq_sum = bias_grad_sq_sum + bias_grad**2
            model = FactorizationMachine(
                model.bias - training.rate * bias_grad / np.sqrt(bias_grad_sq_sum),
                model.parameters - training.rate * param_grad / np.sqrt(grad_sq_sum),
            )
    yield {
        "bias": [model.bias],
        "state": [np.array([model.parameters, grad_sq_sum], np.float32).tobytes()],
    }
