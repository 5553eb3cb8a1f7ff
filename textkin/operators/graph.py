"""Connected components and shortest paths over the full graph of result pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    shiftright,
    split,
    struct,
)

from textkin.operators import skew
from textkin.operators.components import connected_components
from textkin.operators.results import compute_node_degrees
from textkin.storage import checkpoint, materialize


def build_undirected_edges(pairs: DataFrame, threshold: float) -> DataFrame:
    """Return one ``node1 < node2, similarity`` edge per matching pair, with its highest score."""
    return (
        pairs.filter((col("similarity") >= threshold) & (col("doc1") != col("doc2")))
        .groupBy(
            least("doc1", "doc2").alias("node1"),
            greatest("doc1", "doc2").alias("node2"),
        )
        .agg(F.max("similarity").alias("similarity"))
    )


def components_by_threshold(
    pairs: DataFrame, threshold_pcts: Sequence[int] = (50, 70, 90)
) -> DataFrame:
    """Return ``threshold_pct, component_id, nodes, edges`` for the graph at each threshold.

    ``component_id`` is the minimum document name. All thresholds are processed together as one
    graph, with each node ID prefixed by its threshold.
    """
    edges = checkpoint(
        build_undirected_edges(pairs, min(threshold_pcts) / 100)
        .withColumn("pct", explode(lit(sorted(set(threshold_pcts)))))
        .filter(col("similarity") >= col("pct") / 100)
        .select(
            *(
                concat_ws(":", "pct", endpoint).alias(endpoint)
                for endpoint in ("node1", "node2")
            )
        )
    )
    min_node_parts = split(F.min("node"), ":", 2)
    return (
        connected_components(edges)
        .join(compute_node_degrees(edges), "node")
        .groupBy("component")
        .agg(
            min_node_parts[0].cast("int").alias("threshold_pct"),
            min_node_parts[1].alias("component_id"),
            count("*").alias("nodes"),
            shiftright(F.sum("degree"), 1).alias("edges"),
        )
        .drop("component")
    )


def _symmetrize_edges(edges: DataFrame, *columns: str) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node1, node2, node2, node1) AS (node1, node2)", *columns
    )


def _traverse_chains(directed_edges: DataFrame) -> DataFrame:
    """Return ``node, junction, length`` from each interior node of a chain to both of its ends.

    Uses pointer jumping: each iteration extends an unfinished walk with the walk that starts at its
    last node and does not backtrack, doubling its length.
    """
    walks = directed_edges.filter("NOT is_junction1").selectExpr(
        "node1 AS node",
        "node2 AS second",
        "node1 AS last_but_one",
        "node2 AS last",
        "1 AS length",
        "is_junction2 AS has_arrived",
    )
    while not walks.filter("NOT has_arrived").isEmpty():
        next_walks = skew.suffix_columns(walks, "2").hint("merge")
        extended_walks = (
            walks.filter("NOT has_arrived")
            .join(next_walks, expr("last = node2 AND last_but_one != second2"))
            .selectExpr(
                "node",
                "second",
                "last_but_one2",
                "last2",
                "length + length2",
                "has_arrived2",
            )
        )
        walks = materialize(
            walks.filter("has_arrived").union(extended_walks).hint("rebalance")
        )
    return walks.selectExpr("node", "last AS junction", "length")


def _compute_shortest_distances(
    weighted_edges: DataFrame, centres: DataFrame
) -> DataFrame:
    """Return shortest distances ``node, centre, hops`` over directed ``node1, node2, length`` edges.

    The edges are never rewritten. Each iteration relaxes only the outgoing edges of nodes whose
    distance improved in the previous one.
    """
    distances = centres.selectExpr(
        "centre AS node", "centre", "0 AS hops", "true AS is_nearer"
    )
    while (
        frontier_size := skew.measure(frontier := distances.filter("is_nearer"))
    ).rows:
        frontier = frontier.withColumnRenamed("node", "node1")
        frontier_edges = skew.lookup(
            weighted_edges, frontier, "node1", "inner", frontier_size.is_small
        )
        distances = materialize(
            distances.withColumn("is_nearer", lit(False))
            .union(
                frontier_edges.selectExpr("node2", "centre", "hops + length", "true")
            )
            .groupBy("node", "centre")
            .agg(F.min(struct("hops", "is_nearer")).alias("best"))
            .select("node", "centre", "best.*")
        )
    return distances.drop("is_nearer")


def shortest_paths_from_centres(pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find a shortest path from each node to the highest-degree node of its component.

    Returns ``node, centre, hops, via``, where ``via`` is the minimum neighbour one hop closer to
    the centre. Each chain of degree-2 nodes is first contracted to one weighted edge between its
    junctions, in a logarithmic number of iterations. The search then takes one iteration per
    junction on the longest path, regardless of chain length.
    """
    edges = materialize(build_undirected_edges(pairs, threshold).drop("similarity"))
    nodes = materialize(
        connected_components(edges).join(compute_node_degrees(edges), "node")
    )
    is_small = skew.measure(nodes).is_small
    max_degree_node = min_by("node", struct(-col("degree"), "node")).alias("centre")
    centres = materialize(
        nodes.groupBy("component").agg(max_degree_node).select("centre")
    )
    junction_flags = nodes.join(
        centres, col("node") == col("centre"), "left"
    ).selectExpr("node", "degree != 2 OR centre IS NOT NULL AS is_junction")
    directed_edges = materialize(
        skew.lookup_both_sides(
            _symmetrize_edges(edges), junction_flags, "node", small=is_small
        )
    )

    walks = _traverse_chains(directed_edges)
    chains = walks.groupBy("node").agg(
        F.min("junction").alias("node1"),
        F.max("junction").alias("node2"),
        F.sum("length").cast("int").alias("length"),
    )
    junction_edges = directed_edges.filter("is_junction1 AND is_junction2").select(
        "node1", "node2", lit(1)
    )
    weighted_edges = materialize(
        _symmetrize_edges(chains, "length").distinct().union(junction_edges)
    )
    junction_distances = _compute_shortest_distances(weighted_edges, centres)
    interior_distances = (
        skew.lookup(
            walks,
            junction_distances.withColumnRenamed("node", "junction"),
            "junction",
            small=is_small,
        )
        .groupBy("node", "centre")
        .agg(F.min(col("hops") + col("length")))
    )
    neighbours = junction_distances.union(interior_distances).withColumnRenamed(
        "node", "node2"
    )
    return (
        skew.lookup(
            directed_edges.select("node1", "node2"), neighbours, "node2", small=is_small
        )
        .groupBy(col("node1").alias("node"), "centre")
        .agg(F.min(struct("hops", "node2")).alias("nearest"))
        .selectExpr(
            "node",
            "centre",
            "if(node = centre, 0, nearest.hops + 1) AS hops",
            "if(node = centre, NULL, nearest.node2) AS via",
        )
    )
