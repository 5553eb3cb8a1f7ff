"""Connected components by randomized contraction, for graphs of any size and diameter.

Each iteration merges every node into the node with the lowest random priority that is reachable
within its task. This shrinks the graph by a constant factor even for a single long path
(Bögeholz, Brand and Todor 2020), so the number of iterations is logarithmic in the graph size.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, xxhash64

from textkin.operators import skew
from textkin.storage import checkpoint, materialize

# Maximum number of edges a task buffers in memory at a time.
CHUNK_EDGES = 1_000_000


def min_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node, numbered from 0, with the minimum node number in its component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        src, dst = labels[src], labels[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return labels


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Contract a chunk of edges to one ``(node, root, root priority)`` row per node."""
    node1, node2, priority1, priority2 = pa.concat_batches(batches).columns
    encoded_nodes = pa.concat_arrays([node1, node2]).dictionary_encode()
    codes = encoded_nodes.indices.to_numpy()
    priority = np.empty(len(encoded_nodes.dictionary), np.int64)
    priority[codes] = pa.concat_arrays([priority1, priority2]).to_numpy()
    by_priority = np.argsort(priority)
    ranks = np.argsort(by_priority)
    roots = by_priority[
        min_component_labels(len(ranks), *np.split(ranks[codes], 2))[ranks]
    ]
    return pa.record_batch(
        [
            encoded_nodes.dictionary,
            encoded_nodes.dictionary.take(roots),
            pa.array(priority[roots]),
        ],
        ["node1", "node2", "priority"],
    )


def _contract_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Replace each partition's edges with star graphs that preserve connectivity."""
    chunk_size = CHUNK_EDGES

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, edge_count = [], 0
        for batch in batches:
            chunk.append(batch)
            edge_count += len(batch)
            if edge_count >= chunk_size:
                yield _to_star_edges(chunk)
                chunk, edge_count = [], 0
        if edge_count:
            yield _to_star_edges(chunk)

    priority1, priority2 = (
        xxhash64(lit(seed), endpoint) for endpoint in ("node1", "node2")
    )
    schema = edges.select("node1", "node2", priority1.alias("priority")).schema
    rebalanced = edges.hint("rebalance", "node1")
    return rebalanced.select("node1", "node2", priority1, priority2).mapInArrow(
        contract_batches, schema
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every endpoint of the undirected ``node1, node2`` edges.

    ``component`` is an arbitrary node of that component.
    """
    edges = edges.select("node1", "node2")
    label_history = []
    for seed in count():
        star_edges = materialize(_contract_partitions(edges, seed))
        # ``torn`` flags nodes that two tasks assigned to different roots, which still need merging.
        labels = checkpoint(
            star_edges.groupBy(col("node1").alias("node")).agg(
                min_by("node2", struct("priority", "node2")).alias("component"),
                (F.min("node2") != F.max("node2")).alias("torn"),
            )
        )
        has_converged = labels.filter("torn").isEmpty()
        labels = labels.drop("torn")
        if has_converged:
            break
        is_small = skew.measure(labels).is_small
        label_history.append((labels, is_small))
        edges = (
            skew.lookup_both_sides(
                star_edges.drop("priority"), labels, "node", "inner", is_small
            )
            .filter(col("component1") != col("component2"))
            .select(col("component1").alias("node1"), col("component2").alias("node2"))
            .distinct()
        )

    # Each iteration has fewer nodes than the previous one, so the earlier size check can be reused.
    for prev_labels, is_small in reversed(label_history):
        joined = skew.lookup(
            prev_labels, labels.toDF("component", "final"), "component", small=is_small
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels
