"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It
never increases the number of edges, and a chain of n nodes converges in O(log n) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.operators.skew import skew_join
from batchgate.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` and ``neighbor`` in an edge list with the minimum node in its ``component``."""
    links = materialize(
        edges.filter("node <> neighbor")
        .selectExpr(
            "greatest(node, neighbor) AS node", "least(node, neighbor) AS neighbor"
        )
        .distinct()
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    nodes = edges.selectExpr("explode(array(node, neighbor)) AS node")
    labels = links.unionByName(nodes.selectExpr("node", "node AS neighbor"))
    return labels.groupBy("node").agg(F.min("neighbor").alias("component"))


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr(
        "stack(2, node, neighbor, neighbor, node) AS (node, neighbor)"
    )


def _with_min_neighbor(links: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Add each node's minimum neighbor as ``least_neighbor``.

    Uses an aggregation and a skew join instead of a window, as one node may have most of the edges.
    """
    min_neighbors = neighborhoods.groupBy("node").agg(
        F.min("neighbor").alias("least_neighbor")
    )
    return skew_join(links, min_neighbors, ["node"], spread_by=["neighbor"])


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbors to the minimum of the node and its neighbors."""
    neighborhoods = _symmetrize_edges(links)
    larger_neighbors = _with_min_neighbor(
        neighborhoods.filter("neighbor > node"), neighborhoods
    )
    return materialize(
        larger_neighbors.selectExpr(
            "neighbor AS node", "least(node, least_neighbor) AS neighbor"
        )
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbors to its minimum neighbor."""
    return (
        _with_min_neighbor(links, links)
        .selectExpr(
            "if(neighbor = least_neighbor, node, neighbor) AS node",
            "least_neighbor AS neighbor",
        )
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    degrees = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.expr("bool_or(neighbor < node) AS has_lesser"),
        )
    )
    return degrees.filter("has_lesser AND degree > 1").isEmpty()
