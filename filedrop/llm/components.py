"""Connected components by alternating large-star and small-star passes (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.llm.frames import store
from filedrop.operators.skew import skew_join


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``(node, other)``, map each non-root ``node`` to its component's minimum node, ``root``.

    Each pass reconnects edges to the minimum neighbor of one endpoint, until the graph is a star forest.
    This takes a logarithmic number of passes and never increases the edge count. High-degree nodes
    only go through aggregations and joins, which Spark splits across tasks.
    """
    oriented_edges = input_edges.where("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    edges = store(oriented_edges)
    while not _is_star_forest(edges):
        edges = store(_large_star(store(_small_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a leaf (a single edge, to a smaller node) or has edges only to larger nodes."""
    edge_endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_leaf)"
    )
    violations = (
        edge_endpoints.groupBy("node")
        .agg(F.expr("any(is_leaf) AND count(*) > 1 AS crowded"))
        .where("crowded")
    )
    return violations.count() == 0


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("least"))
    return skew_join(edges, min_neighbors, ["node"]).selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return (
        skew_join(edges, min_neighbors, ["root"], "left")
        .selectExpr("node", "coalesce(least, root) AS root")
        .distinct()
    )
