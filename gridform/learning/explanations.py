"""Per-feature attribution of the classifier's predictions.

Every tree node has a mean value over the rows that reach it. Each split on the decision path changes that mean,
and the change is attributed to the split feature. The contributions and the baseline sum exactly to the
entrant's log odds. One-hot indicators are grouped under their source column, such as `driver`.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.learning.classifier import INPUT_COLUMNS, Ensemble
from gridform.learning.trees import SplitMaskCache, slots_to_columns
from gridform.runtime import ship_package


def explain(ensemble: Ensemble, background_df: DataFrame, df: DataFrame) -> DataFrame:
    """Explode each row into one row per feature, with `feature_name`, `feature_value` and log-odds `contribution`.

    Contributions are relative to `base_log_odds`, the mean over `background_df` (ideally the training data).
    """
    spark = df.sparkSession
    ship_package(spark)
    node_means = _compute_node_means(
        ensemble.values, _count_rows_per_leaf(ensemble, background_df)
    )
    model_bc = spark.sparkContext.broadcast((ensemble, node_means))

    @F.arrow_udf("array<double>")
    def contributions_udf(inputs: pa.Array) -> pa.Array:
        contributions = _compute_contributions(
            *model_bc.value, pa.Table.from_struct_array(inputs).to_pandas()
        )
        return pa.ListArray.from_arrays(
            np.arange(len(contributions) + 1) * len(INPUT_COLUMNS),
            contributions.ravel(),
        )

    exploded_df = df.select(
        "*",
        F.posexplode(contributions_udf(F.struct(*INPUT_COLUMNS))).alias(
            "_input", "contribution"
        ),
    )
    feature_values = F.array(*[F.col(name).cast("string") for name in INPUT_COLUMNS])
    return exploded_df.withColumns(
        {
            "feature_name": F.lit(INPUT_COLUMNS)[F.col("_input")],
            "feature_value": feature_values[F.col("_input")],
            "base_log_odds": F.lit(
                float(ensemble.base_margin + node_means[:, 1].sum())
            ),
        }
    ).drop("_input")


def _count_rows_per_leaf(ensemble: Ensemble, df: DataFrame) -> np.ndarray:
    """Count the rows that reach each leaf of each tree."""
    ensemble_bc = df.sparkSession.sparkContext.broadcast(ensemble)
    n_trees, n_leaves = ensemble.values.shape

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_trees, n_leaves), np.int64)
        for batch in batches:
            mask_cache = SplitMaskCache(ensemble_bc.value.slots(batch.to_pandas()))
            counts += [
                np.bincount(mask_cache.leaves(tree), minlength=n_leaves)
                for tree in ensemble_bc.value.trees
            ]
        yield pa.record_batch({"leaf": np.arange(counts.size), "n": counts.ravel()})

    totals = dict(
        df.select(*INPUT_COLUMNS)
        .mapInArrow(count_partition, "leaf bigint, n bigint")
        .groupBy("leaf")
        .sum("n")
        .collect()
    )
    return np.reshape(
        [totals.get(leaf, 0) for leaf in range(n_trees * n_leaves)], (n_trees, n_leaves)
    )


def _compute_node_means(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute each node's mean value, indexed by tree and node id. An empty node takes its false branch's mean."""
    levels = [values]
    while values.shape[1] > 1:
        true_counts = counts[:, 1::2]
        counts = counts[:, ::2] + counts[:, 1::2]
        values = values[:, ::2] + (
            values[:, 1::2] - values[:, ::2]
        ) * true_counts / np.maximum(counts, 1)
        levels.append(values)
    return np.hstack([np.zeros_like(values), *reversed(levels)])


def _compute_contributions(
    ensemble: Ensemble, node_means: np.ndarray, pdf: pd.DataFrame
) -> np.ndarray:
    mask_cache = SplitMaskCache(ensemble.slots(pdf))
    row_indices = np.arange(len(pdf))
    contributions = np.zeros((len(pdf), len(INPUT_COLUMNS)))
    for tree, means in zip(ensemble.trees, node_means, strict=True):
        nodes = mask_cache.leaves(tree) + len(tree.values)
        split_features = slots_to_columns(tree.tests)
        for _ in range(len(tree.values).bit_length() - 1):
            contributions[row_indices, split_features[nodes // 2]] += (
                means[nodes] - means[nodes // 2]
            )
            nodes = nodes // 2
    return contributions
