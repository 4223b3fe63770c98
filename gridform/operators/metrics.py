"""The quality of top-five predictions.

The input has the true label `top5`, the class `predicted` and a `probability`. Results have one row,
or a fixed few, per combination of the columns `by`; without any, they cover the whole table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.functions.values import safe_divide
from gridform.operators.frames import explode_records
from gridform.operators.running import with_running_total

# The cells of the confusion matrix as (true class, predicted class).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

# The log loss takes no probability for smaller than this.
MIN_PROBABILITY = 1e-15


def _confusion_counts() -> list[Column]:
    return [
        F.count_if((F.col("top5") == label) & (F.col("predicted") == guess)).alias(cell)
        for cell, (label, guess) in CONFUSION_CELLS.items()
    ]


def _class_metrics(
    hits: Column, false_alarms: Column, misses: Column
) -> dict[str, Column]:
    return {
        "precision_score": safe_divide(hits, hits + false_alarms),
        "recall_score": safe_divide(hits, hits + misses),
        "f_score": safe_divide(2 * hits, 2 * hits + false_alarms + misses),
    }


def _with_metrics(counts: DataFrame) -> DataFrame:
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    n_rows = tp + fp + fn + tn
    totals = {
        "n_rows": n_rows,
        "n_positive": tp + fn,
        "accuracy": safe_divide(tp + tn, n_rows),
    }
    return counts.withColumns(totals | _class_metrics(tp, fp, fn))


def compute_confusion_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The four confusion counts, row counts, accuracy, and precision, recall and F-score of class 1."""
    return _with_metrics(scored.groupBy(*by).agg(*_confusion_counts()))


def roll_up_confusion_metrics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """The `confusion_scores` of coarser groups, from the counts of finer ones."""
    return _with_metrics(
        counts.groupBy(*by).agg(*[F.sum(cell).alias(cell) for cell in CONFUSION_CELLS])
    )


def probability_bin(n_bands: int = 10) -> Column:
    """In which of `n_bands` equal bands, from 0, a row's probability lies; 1 belongs to the last."""
    return F.least(F.floor(F.col("probability") * n_bands), F.lit(n_bands - 1)).cast(
        "int"
    )


def compute_calibration(
    scored: DataFrame, by: Sequence[str], n_bands: int = 10
) -> DataFrame:
    """For each of `n_bands` equal bands of probability, empty ones too: the mean forecast beside the true share."""
    band_no = probability_bin(n_bands).alias("band_no")
    measures = F.struct(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("top5") == 1).alias("n_positive"),
        F.avg("probability").alias("mean_probability"),
        F.avg("top5").alias("top5_share"),
    )
    filled = scored.groupBy(*by, band_no).agg(measures.alias("measures"))
    by_band = F.map_from_entries(F.collect_list(F.struct("band_no", "measures"))).alias(
        "by_band"
    )
    bands = (
        filled.groupBy(*by)
        .agg(by_band)
        .withColumn("band_no", F.explode(F.lit(list(range(n_bands)))))
    )
    low = F.col("band_no") / n_bands
    return (
        bands.withColumn("measures", F.col("by_band")[F.col("band_no")])
        .select(
            *by,
            "band_no",
            low.alias("band_low"),
            (low + 1 / n_bands).alias("band_high"),
            "measures.*",
        )
        .fillna(0, ["n_rows", "n_positive"])
    )


def build_confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The counts of `confusion_scores` as one row per cell, empty cells included."""
    cells = [
        {"top5": label, "predicted": guess, "n_rows": F.col(cell)}
        for cell, (label, guess) in CONFUSION_CELLS.items()
    ]
    return counts.select(*by, explode_records(cells))


def build_classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """From `confusion_scores`: scores and support of both classes, then their plain and weighted means."""
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    zero = _class_metrics(tn, fn, fp)
    one = _class_metrics(tp, fp, fn)
    n_zero, n_one = tn + fp, tp + fn
    n_rows = n_zero + n_one
    macro = {name: (zero[name] + one[name]) / 2 for name in one}
    weighted = {
        name: safe_divide(zero[name] * n_zero + one[name] * n_one, n_rows)
        for name in one
    }
    lines = [
        {"report_row": "0", **zero, "support": n_zero},
        {"report_row": "1", **one, "support": n_one},
        {"report_row": "macro avg", **macro, "support": n_rows},
        {"report_row": "weighted avg", **weighted, "support": n_rows},
    ]
    return counts.select(*by, explode_records(lines))


def _roc_auc(positives: Column, negatives: Column, negatives_below: Column) -> Column:
    """Over one row per distinct score: the share of mixed pairs in the right order, ties counting half."""
    won = F.sum(positives * (negatives_below + negatives / 2))
    return F.try_divide(won, F.sum(positives).cast("double") * F.sum(negatives))


def compute_classification_metrics(
    scored: DataFrame, by: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """`confusion_scores` with the exact ROC area of `score`, which is null if a class is absent.

    The area comes from a running count over the distinct scores, so no pairs are formed.
    """
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    per_score = scored.groupBy(*by, score).agg(*_confusion_counts())
    ordered = with_running_total(
        per_score, by, [score], fp + tn, before="_negatives_below"
    )
    totals = ordered.groupBy(*by).agg(
        *[F.coalesce(F.sum(cell), F.lit(0)).alias(cell) for cell in CONFUSION_CELLS],
        _roc_auc(tp + fn, fp + tn, F.col("_negatives_below")).alias("roc_auc"),
    )
    return _with_metrics(totals)


def estimate_roc_auc(
    scored: DataFrame, by: Sequence[str], points: int = 1000
) -> DataFrame:
    """Class sizes and the ROC area, to within 1.5 / `points`, from one pass that shuffles only sketches.

    Each class is stood in for by evenly spaced quantiles. Unlike bins of fixed width, these keep the
    bound however closely the probabilities lie together.
    """
    levels = F.expr(
        f"array({', '.join(f'{(point + 0.5) / points}D' for point in range(points))})"
    )
    classes = scored.groupBy(*by, "top5").agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx("probability", levels, 10 * points).alias("quantiles"),
    )
    positive = F.col("top5") == 1
    per_score = (
        classes.select(
            *by, "top5", "n_rows", F.explode("quantiles").alias("probability")
        )
        .groupBy(*by, "probability")
        .agg(
            F.count_if(positive).alias("positives"),
            F.count_if(~positive).alias("negatives"),
            F.max(F.when(positive, F.col("n_rows")).otherwise(0)).alias("n_positive"),
            F.max(F.when(~positive, F.col("n_rows")).otherwise(0)).alias("n_negative"),
        )
    )
    up_to_here = F.sum("negatives").over(Window.partitionBy(*by).orderBy("probability"))
    return (
        per_score.withColumn("below", up_to_here - F.col("negatives"))
        .groupBy(*by)
        .agg(
            F.max("n_positive").alias("n_positive"),
            F.max("n_negative").alias("n_negative"),
            _roc_auc(F.col("positives"), F.col("negatives"), F.col("below")).alias(
                "approx_auc"
            ),
        )
    )


def log_loss() -> Column:
    """Minus the logarithm of the probability that a row gives to its true label."""
    given = F.when(F.col("top5") == 1, F.col("probability")).otherwise(
        1 - F.col("probability")
    )
    return -F.log(F.greatest(given, F.lit(MIN_PROBABILITY)))
