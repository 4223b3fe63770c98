"""Gradient-boosted trees that predict each entrant's probability of a top-five finish."""

from __future__ import annotations

import io
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.columns import NUMERIC_FEATURES
from gridform.functions.results import predicted_class
from gridform.learning.boosting import Forest, boost
from gridform.learning.training import TrainingSets
from gridform.learning.trees import (
    FIRST_CATEGORY_SLOT,
    N_BINS,
    NO_SPLIT,
    SplitMaskCache,
    Tree,
    sigmoid,
    bin_numeric_features,
)
from gridform.operators.encoding import INDICATOR_PREFIXES
from gridform.runtime import ship_package
from gridform.settings import Booster
from gridform.sources.files import read_bytes, write_bytes
from gridform.sources.versions import VersionedFolder

INPUT_COLUMNS = [*NUMERIC_FEATURES, *INDICATOR_PREFIXES]
_ARRAY_FIELDS = ("tests", "values", "gains")


@dataclass(frozen=True)
class Ensemble:
    """Model state needed for scoring.

    Its size is bounded by the trees, since `tested_names` holds only the categories used in a split.
    `tests`, `values` and `gains` have one row per tree, laid out as in `Tree` and `Forest`.
    """

    base_margin: float
    edges: list[list[float]]
    tested_names: dict[str, int]
    tests: np.ndarray
    values: np.ndarray
    gains: np.ndarray

    @property
    def trees(self) -> list[Tree]:
        """The trees in boosting order."""
        return list(map(Tree, self.tests, self.values))

    def slots(self, pdf: pd.DataFrame) -> np.ndarray:
        """Encode `INPUT_COLUMNS` as slots of shape (features, rows). Categories not in `tested_names` match no split."""
        numeric_slots = bin_numeric_features(
            pdf[NUMERIC_FEATURES].to_numpy(float).T, self.edges
        )
        category_slots = [
            (prefix + pdf[name]).map(self.tested_names).fillna(0)
            for name, prefix in INDICATOR_PREFIXES.items()
        ]
        slots = np.vstack([numeric_slots, np.array(category_slots, np.int64)])
        return np.ascontiguousarray(slots, np.min_scalar_type(slots.max(initial=0)))

    def chances(self, pdf: pd.DataFrame) -> np.ndarray:
        """Predict each row's probability of a top-five finish."""
        return self.chances_after(pdf, [len(self.tests)])[:, 0]

    def chances_after(
        self, pdf: pd.DataFrame, tree_counts: Sequence[int]
    ) -> np.ndarray:
        """Predict staged probabilities, one column per entry in `tree_counts`, in a single pass over the trees."""
        mask_cache = SplitMaskCache(self.slots(pdf))
        trees = self.trees
        n_added = 0
        margins = np.full(len(pdf), self.base_margin)
        staged_probs = {}
        for n_trees in sorted(tree_counts):
            margins = sum(map(mask_cache.predict, trees[n_added:n_trees]), margins)
            staged_probs[n_trees], n_added = sigmoid(margins), n_trees
        return np.column_stack([staged_probs[n_trees] for n_trees in tree_counts])


@dataclass(frozen=True)
class Classifier:
    """A fitted ensemble with its hyperparameters and the full vocabulary of candidate categories."""

    booster: Booster
    ensemble: Ensemble
    vocabulary: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, booster: Booster) -> Classifier:
        """Fit on all feature rows of `train_df`, which must have the `top5` label and should be cheap to rescan."""
        return fit_classifiers(
            TrainingSets.prepare(train_df, [F.lit(True)]), [booster]
        )[0][booster]

    def score(self, df: DataFrame) -> DataFrame:
        """Add the top-five `probability` and the `predicted` class to each feature row."""
        probability = probabilities(df.sparkSession, [self])[0]
        return df.withColumn("probability", probability).withColumn(
            "predicted", predicted_class(F.col("probability"))
        )

    def first_trees(self, n_trees: int) -> Classifier:
        """Return the classifier truncated to `n_trees` trees, which is equivalent to training with that many."""
        truncated = replace(
            self.ensemble,
            **{name: getattr(self.ensemble, name)[:n_trees] for name in _ARRAY_FIELDS},
        )
        return Classifier(
            replace(self.booster, n_trees=len(truncated.tests)),
            truncated,
            self.vocabulary,
        )

    def score_stages(self, df: DataFrame, tree_counts: Sequence[int]) -> DataFrame:
        """Score every row once per entry in `tree_counts`, adding the tree count as `n_trees`."""
        scored_df = _explode_probabilities(
            df, probabilities(df.sparkSession, [self], tree_counts), "_stage"
        )
        return scored_df.withColumn(
            "n_trees", F.lit(list(tree_counts))[F.col("_stage")]
        ).drop("_stage")

    def splits(self) -> DataFrame:
        """Return the `feature_name` and `gain` of every split."""
        ensemble = self.ensemble
        is_split = self.ensemble.tests != NO_SPLIT
        name_by_slot = {slot: name for name, slot in ensemble.tested_names.items()}
        features = [
            name_by_slot.get(slot) or NUMERIC_FEATURES[slot // N_BINS]
            for slot in ensemble.tests[is_split].tolist()
        ]
        columns = {
            "feature_name": pa.array(features, pa.string()),
            "gain": ensemble.gains[is_split],
        }
        return self.vocabulary.sparkSession.createDataFrame(pa.table(columns))

    def save(self, folder: VersionedFolder) -> None:
        """Write the trees, hyperparameters and vocabulary, and commit them as the folder's current version."""
        version = folder.next_version()
        fields = asdict(self.ensemble)
        buffer = io.BytesIO()
        np.savez_compressed(
            buffer, **{name: fields.pop(name) for name in _ARRAY_FIELDS}
        )
        write_bytes(
            folder.spark, f"{folder.location(version)}/trees.npz", buffer.getvalue()
        )
        self.vocabulary.write.parquet(f"{folder.location(version)}/vocabulary")
        folder.commit(
            version,
            {"version": version, "booster": asdict(self.booster), "ensemble": fields},
        )

    @classmethod
    def load(cls, folder: VersionedFolder) -> Classifier:
        """Load the latest committed classifier from the folder."""
        manifest = folder.current()
        if manifest is None:
            raise FileNotFoundError(f"No model has been saved to {folder.path}")
        location = folder.location(manifest["version"])
        tree_arrays = np.load(
            io.BytesIO(read_bytes(folder.spark, f"{location}/trees.npz"))
        )
        vocabulary = folder.spark.read.parquet(f"{location}/vocabulary")
        return cls(
            Booster(**manifest["booster"]),
            Ensemble(**manifest["ensemble"], **tree_arrays),
            vocabulary,
        )


def fit_classifiers(
    datasets: TrainingSets, boosters: Sequence[Booster]
) -> list[dict[Booster, Classifier]]:
    """Fit one classifier per training set and booster configuration. All fits share the same passes over the data."""
    set_indices = range(len(datasets.edges))
    fits = [(i, booster) for i in set_indices for booster in boosters]
    forests = boost(
        datasets.packed.sparkSession,
        datasets.blocks(boosters),
        fits,
        datasets.n_shares,
        datasets.count_shared_names(),
    )
    name_by_slot = _get_split_feature_names(datasets.vocabulary, forests.values())

    def build_classifier(set_idx: int, forest: Forest) -> Classifier:
        tests, values, gains = map(
            np.array, (*zip(*forest.trees, strict=True), forest.gains)
        )
        split_categories = {
            name_by_slot[slot]: slot
            for slot in np.unique(tests[tests >= FIRST_CATEGORY_SLOT]).tolist()
        }
        ensemble = Ensemble(
            datasets.base_margins[set_idx],
            datasets.edges[set_idx],
            split_categories,
            tests,
            values,
            gains,
        )
        return Classifier(forest.booster, ensemble, datasets.vocabulary)

    return [
        {booster: build_classifier(i, forests[i, booster]) for booster in boosters}
        for i in set_indices
    ]


def probabilities(
    spark: SparkSession,
    classifiers: Sequence[Classifier],
    tree_counts: Sequence[int] = (),
) -> Column:
    """Return an array column of each classifier's probabilities, using all trees or each of `tree_counts`."""
    ship_package(spark)
    ensembles_bc = spark.sparkContext.broadcast(
        [classifier.ensemble for classifier in classifiers]
    )

    @F.arrow_udf("array<double>")
    def predict_top5(inputs: pa.Array) -> pa.Array:
        pdf = pa.Table.from_struct_array(inputs).to_pandas()
        probs = np.column_stack(
            [
                model.chances_after(pdf, tree_counts or [len(model.tests)])
                for model in ensembles_bc.value
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(pdf) + 1) * probs.shape[1], probs.ravel()
        )

    return predict_top5(F.struct(*INPUT_COLUMNS))


def score_with_classifiers(
    df: DataFrame, classifiers: Sequence[Classifier], index_col: str
) -> DataFrame:
    """Score every row with each classifier in one pass. `index_col` holds the zero-based classifier index."""
    return _explode_probabilities(
        df, probabilities(df.sparkSession, classifiers), index_col
    )


def _explode_probabilities(df: DataFrame, probs: Column, index_col: str) -> DataFrame:
    scored_df = df.select("*", F.posexplode(probs).alias(index_col, "probability"))
    return scored_df.withColumn("predicted", predicted_class(F.col("probability")))


def _get_split_feature_names(
    vocabulary: DataFrame, forests: Iterable[Forest]
) -> dict[int, str]:
    """Map the slots used in splits to feature names. The result size is bounded by the number of tree nodes."""
    slots = np.unique(
        np.concatenate([tree.tests for forest in forests for tree in forest.trees])
    )
    slots_df = F.broadcast(
        vocabulary.sparkSession.createDataFrame(pa.table({"slot": slots}))
    )
    return dict(
        vocabulary.join(slots_df, "slot").select("slot", "feature_name").collect()
    )
