"""Shortest paths and connected components using iterative joins, with no depth limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from picturemill.operators.grouping import attach
from picturemill.scratch import materialize

STEPS_PER_PASS = 6


def shortest_paths(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the seeds and all nodes reachable from them, with the minimum number of ``hops``.

    ``edges`` has ``source``, ``target`` and ``phase``; the phase is non-decreasing along a path. ``seeds`` has
    ``node``, ``phase`` and ``hops``, and any other columns identify independent searches. The result has the
    same columns as ``seeds``. A node may have several rows, one of which is its shortest path for that phase.
    """
    search_keys = [
        name for name in seeds.columns if name not in ("node", "phase", "hops")
    ]
    edges = edges.withColumnRenamed("phase", "next_phase")
    join_expr = "node = source AND phase <= next_phase"
    # Most nodes have no outgoing edges, so exclude them from the loop and reach them with one final join.
    sources = edges.selectExpr("source AS target").distinct()
    internal_edges = materialize(
        attach(edges, sources, ["target"], "left_semi").distinct()
    )

    # A node needs expansion until its edges have been traversed from its shortest distance.
    needs_expansion = "NOT hops <=> expanded_at"
    expand_expr = """inline(array(
        (node, phase, hops, hops AS expanded_at),
        (target AS node, next_phase AS phase, hops + 1 AS hops, NULL AS expanded_at)))"""
    min_distances = [F.min(name).alias(name) for name in ("hops", "expanded_at")]
    visited = seeds.selectExpr("*", "int(NULL) AS expanded_at")
    while not (frontier := visited.filter(needs_expansion)).isEmpty():
        # Each pass expands only its frontier and merges in previously visited nodes on its last step.
        for step in range(1, STEPS_PER_PASS + 1):
            joined = frontier.join(
                internal_edges, expr(f"{join_expr} AND {needs_expansion}"), "left"
            )
            expanded = joined.selectExpr(*search_keys, expand_expr).filter(
                "node IS NOT NULL"
            )
            if step == STEPS_PER_PASS:
                expanded = expanded.unionByName(visited)
            frontier = expanded.groupBy(*search_keys, "node", "phase").agg(
                *min_distances
            )
        visited = materialize(frontier)
    last_hop = visited.join(edges, expr(join_expr)).selectExpr(
        *search_keys, "target", "next_phase", "hops + 1"
    )
    return visited.select(*search_keys, "node", "phase", "hops").union(last_hop)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, component`` for a two-column edge list. A component's ID is its smallest node, which has no row.

    Uses the alternating star contraction of Kiveris et al. (2014), which converges in a logarithmic number of
    iterations even on a long chain and never increases the number of edges.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_link_smaller_neighbors(_link_larger_neighbors(edges)))
    return edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = edges.selectExpr("posexplode(array(low, high)) AS (points, node)")
    return (
        nodes.groupBy("node")
        .agg(expr("max(points) = 1 AND count(*) > 1 AS is_busy"))
        .filter("is_busy")
        .isEmpty()
    )


def _link_larger_neighbors(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood (the large-star step)."""
    min_nodes = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return attach(edges, min_nodes, ["low"], "left").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _link_smaller_neighbors(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them (the small-star step)."""
    min_nodes = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    relinked = attach(edges, min_nodes, ["high"]).selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    )
    return relinked.distinct()
