"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Chains of any length
converge in a logarithmic number of iterations. Neighbours are only aggregated and joined, so the
edges of a high-degree node are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.joins import prepare_for_join
from quotelake.runtime import materialize


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_for_join(edges.groupBy("high").agg(F.min("low").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if it has one."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = edges.join(_find_min_neighbours(edges), "high")
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node is a leaf (a single edge, to a lower node) or a root (edges only to higher nodes)."""
    endpoints = edges.select(
        F.col("high").alias("node"), F.lit(1).alias("down")
    ).unionByName(edges.select(F.col("low").alias("node"), F.lit(0).alias("down")))
    degrees = endpoints.groupBy("node").agg(
        F.sum("down").alias("down"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("down") > 0) & (F.col("links") > 1)).isEmpty()


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` for every connected non-root node; a root is its component's smallest node."""
    oriented_edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    current_edges = materialize(
        oriented_edges.filter(F.col("high") != F.col("low")).distinct(), "links"
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)), "links")
    return current_edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
