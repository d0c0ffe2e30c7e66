"""Graph algorithms built from aggregations and joins that converge in a logarithmic number of iterations.

No iteration collects a node's neighbours in one task, so even a hub with a third of all edges is handled. Each
iteration is materialized to shared storage, which truncates the query plan and limits recomputation after an
executor failure to that iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from sheetmill.operators.joins import join_on, lookup_join
from sheetmill.scratch import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    joined = join_on(
        edges, min_neighbours.withColumnRenamed("node", "low"), "low", "left"
    )
    return joined.selectExpr("high", "nvl(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return join_on(edges, min_neighbours, "high").selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` in the undirected `input_edges` (`src`, `dst`) with the smallest node of its `component`.

    The smallest node is omitted from the result, so a node without a row is its own component ID. Implements
    Kiveris et al., "Connected Components in MapReduce and Beyond".
    """
    edges = input_edges.filter("src <> dst").selectExpr(
        "greatest(src, dst) AS high", "least(src, dst) AS low"
    )
    while True:
        edges = materialize(edges.distinct(), "edges")
        if _is_star_forest(edges):
            return edges.selectExpr("high AS node", "low AS component")
        edges = _small_star(_large_star(edges))


def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve each `node` to its root by following `parent` until the parent is null or unknown.

    Returns the `root`, the node's `depth` and the root's own `root_parent`. All three are null for a node
    whose ancestry contains a cycle. Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    known_nodes = parents.selectExpr("node AS parent", "true AS found")
    ancestors = lookup_join(parents, known_nodes, "parent", "node").selectExpr(
        "node",
        "IF(found, parent, node) AS ancestor",
        "IF(found, 1L, 0L) AS depth",
        "found IS NULL AS done",
        "IF(found, NULL, parent) AS root_parent",
    )
    pending_count = None
    while True:
        observation = Observation()
        ancestors = materialize(
            ancestors.observe(observation, expr("count_if(NOT done) AS waiting")),
            "ancestors",
        )
        pending_count, previous_count = observation.get.get("waiting", 0), pending_count
        # Depths are contiguous, so if an iteration resolves no nodes, no later iteration will.
        if pending_count in (0, previous_count):
            return ancestors.selectExpr(
                "node",
                "IF(done, ancestor, NULL) AS root",
                "IF(done, depth, NULL) AS depth",
                "root_parent",
            )
        next_hops = ancestors.selectExpr(
            "node AS ancestor",
            "ancestor AS beyond",
            "depth AS further",
            "done",
            "root_parent",
        )
        joined = join_on(
            ancestors.filter("NOT done").select("node", "ancestor", "depth"),
            next_hops,
            "ancestor",
        )
        ancestors = ancestors.filter("done").union(
            joined.selectExpr(
                "node", "beyond", "depth + further", "done", "root_parent"
            )
        )
