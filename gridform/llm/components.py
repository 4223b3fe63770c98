"""Distributed connected components using hooking and pointer jumping (Liu and Tarjan, 2019)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.operators.skew import attach
from gridform.runtime import checkpoint


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest id in its component, given edges as two id columns.

    Roots and isolated nodes are omitted. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    Each iteration redirects every edge to its endpoints' smallest neighbours, so the edge count never grows and a
    path graph converges in a logarithmic number of iterations. No step materializes a node's adjacency list.
    """
    edges_df = checkpoint(_edges(pairs_df, *map(F.col, pairs_df.columns)))
    while not _is_star_forest(edges_df):
        parents_df = edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        joined_df = attach(
            attach(edges_df, parents_df, ["node"]),
            parents_df.toDF("root", "above"),
            ["root"],
        )
        # Redirect a node's parent edge to its grandparent, and move its other edges to its parent.
        src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        edges_df = checkpoint(_edges(joined_df, src, F.coalesce("above", "root")))
    return edges_df


def replace_with_roots(
    df: DataFrame, components_df: DataFrame, column: str
) -> DataFrame:
    """Replace each id in `column` with its root from the output of `connected_components`."""
    joined_df = attach(df, components_df.withColumnRenamed("node", column), [column])
    return joined_df.withColumn(column, F.coalesce("root", column)).drop("root")


def _edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges_df = df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    return edges_df.filter("node > root").distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller id has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.count("*").alias("n_links"), F.sum("is_larger").alias("n_down")
    )
    return degrees_df.filter("n_down > 0 AND n_links > 1").isEmpty()
