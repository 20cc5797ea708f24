"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from clickledger.operators.lookup import join_skewed
from clickledger.workspace import Scratch


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    rewired = join_skewed(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )
    return rewired.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    joined = join_skewed(edges, _find_min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    violates_star = bool_or("is_high") & (count("*") > 1)
    return (
        not endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .count()
    )


def find_component_roots(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``node, root`` for each non-root node. A component's root is its smallest node.

    Edges must be distinct rows with ``high > low``. The edge count never grows, long paths shrink
    geometrically, and neighbours are only aggregated, never collected into adjacency lists.
    """
    edges = scratch.store(edges)
    while not _is_star_forest(edges):
        edges = scratch.store(_large_star(scratch.store(_small_star(edges))))
    return edges.selectExpr("high AS node", "low AS root")
