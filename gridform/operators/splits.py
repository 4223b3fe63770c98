"""Unshuffled train, test and cross-validation sets."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.columns import ROW_ORDER
from gridform.operators.running import with_row_number

TRAIN, TEST = "train", "test"


def split_by_time(df: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Add a chronological `row_index` and assign the last `test_fraction` of rows, rounded up, to the test set.

    The result is cheap to reuse.
    """
    indexed_df = with_row_number(df, [], ROW_ORDER, "row_index", total="_n")
    # As a double, 35 * 0.2 is just above 7 and would be rounded up to 8.
    n_test = F.ceil(F.col("_n") * F.lit(Decimal(str(test_fraction))))
    split_name = F.when(F.col("row_index") > F.col("_n") - n_test, TEST).otherwise(
        TRAIN
    )
    return indexed_df.withColumn("split_name", split_name).drop("_n")


def get_train_test_sets(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets from the output of `split_by_time`."""
    return split_df.filter(F.col("split_name") == TRAIN), split_df.filter(
        F.col("split_name") == TEST
    )


def with_folds(train_df: DataFrame, n_folds: int = 3) -> DataFrame:
    """Assign stratified folds by splitting each class chronologically into near-equal blocks, larger blocks first.

    Unlike the train/test split, the folds allow a model trained on later rows to predict earlier ones.
    """
    indexed_df = with_row_number(
        train_df, ["top5"], ["row_index"], "_place", total="_n"
    )
    fold_size = F.expr(f"_n div {n_folds}")
    remainder = F.col("_n") % n_folds
    past_boundary_flags = [
        (F.col("_place") > fold_size * fold + F.least(remainder, F.lit(fold))).cast(
            "int"
        )
        for fold in range(1, n_folds)
    ]
    return indexed_df.withColumn("fold_no", sum(past_boundary_flags, F.lit(0))).drop(
        "_place", "_n"
    )
