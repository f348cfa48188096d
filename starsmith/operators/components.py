"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from starsmith.operators.joins import Lookup, enrich
from starsmith.storage.scratch import iterate_until, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column undirected edge list to `root`, its component's minimum.

    Root nodes, including nodes that only have self-loops, are omitted.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = edges.where("high != low").distinct()
    stars = iterate_until(
        edges, lambda df: _small_star(materialize(_large_star(df))), _is_star_forest
    )
    return stars.toDF("node", "root")


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    """Add `least`, the smallest lower neighbour of the node in `node_col`, or null if none."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    return enrich(edges, Lookup(min_neighbours, col(node_col), col("high"), ["least"]))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    new_low = coalesce("least", "low").alias("low")
    return _with_min_neighbour(edges, "low").select("high", new_low)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    new_edges = _with_min_neighbour(edges, "high").select(new_high, "least")
    return new_edges.toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a lower neighbour has a single edge, to its root."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.where("is_high = 1 AND edges > 1").isEmpty()
