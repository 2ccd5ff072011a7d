"""Connected components using alternating large-star and small-star iterations.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and a chain of n nodes takes about log n iterations. Neighbourhoods are only aggregated to
their minimum, so the edges of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.scratch import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [("high", "low"), ("low", "high")]
    pairs = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in directions
    ]
    return edges.select(F.inline(F.array(*pairs)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return edges.join(min_neighbours, "low", "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(min_neighbours, "high")
        .select(new_high, "smallest")
        .toDF("high", "low")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = _symmetrize_edges(edges).groupBy("node").agg(F.count("*"), F.min("other"))
    return (
        degrees.toDF("node", "links", "smallest")
        .where("links > 1 AND smallest < node")
        .isEmpty()
    )


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by the root (its smallest node).

    Left-join the result and coalesce with the node itself to cover both roots and isolated nodes.
    """
    oriented_edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    current_edges = materialize(oriented_edges.where("high <> low").distinct())
    while not _has_converged(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "component")
