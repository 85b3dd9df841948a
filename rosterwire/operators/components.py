"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with path length. Each step is an aggregation joined back to the
edges, so a node's adjacency list is never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from rosterwire.operators.skew import aggregate_for_skew_join
from rosterwire.workspace import materialize


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return aggregate_for_skew_join(edges, ["high"], F.min("low").alias("lowest")).toDF(
        node_alias, "lowest"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(
        source_node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf attached to exactly one centre."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, points_down)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("points_down").alias("n_down"), count("*").alias("n")
    )
    return degrees.filter((col("n_down") > 0) & (col("n") > 1)).isEmpty()


def component_roots(input_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component."""
    ordered = input_edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(ordered.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))
