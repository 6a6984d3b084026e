"""Connected components for near-duplicate graphs, whose edges form dense clusters.

Each task contracts its edges into star graphs, so a cluster of n nodes yields n - 1 edges
regardless of how many pairs it had. Iterative pointer jumping and contraction then merge the
stars across tasks. Every iteration is materialized in the shared checkpoint directory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count

from faultwatch.llm.batches import iter_chunks
from faultwatch.primitives.joins import lookup_join
from faultwatch.session import materialize

# To bound memory use, a task contracts and flushes its edge buffer when it reaches this size.
_MAX_EDGES_IN_MEMORY = 1 << 20


def connected_components(adjacency: DataFrame) -> DataFrame:
    """Map each connected ``node`` to the smallest node in its ``component``, omitting that root.

    ``adjacency`` has a long ``node`` and an array of its ``neighbours``. A node may appear in any
    number of rows, and each edge only needs to be listed in one direction.
    """
    star_edges = _contract(adjacency)
    while True:
        symmetric_edges = star_edges.union(star_edges.select("component", "node"))
        parents = materialize(
            symmetric_edges.groupBy("node")
            .agg(F.min("component").alias("parent"), count("*").alias("degree"))
            .where(col("parent") < col("node"))
        )
        if parents.where(col("degree") > 1).isEmpty():
            return star_edges
        parent_lookup = parents.select(col("node").alias("component"), "parent")
        # Group edges by their larger endpoint, which has one edge per contraction that included it.
        # A star's centre has unbounded degree, so it is only ever used as a lookup key.
        star_edges = _contract(
            lookup_join(star_edges, parent_lookup, ["component"], "left")
            .groupBy("node")
            .agg(collect_set(coalesce("parent", "component")).alias("neighbours"))
        )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place; ``roots`` maps an index to its set's minimum."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract(adjacency: DataFrame) -> DataFrame:
    adjacency_lists = adjacency.select("node", "neighbours")
    return materialize(
        adjacency_lists.mapInArrow(_contract_batches, "node long, component long")
    )


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_buffer, edge_count = [], 0
    for chunk in iter_chunks(batches):
        nodes, neighbours = chunk.columns
        source_nodes = np.repeat(
            nodes.to_numpy(), neighbours.value_lengths().to_numpy()
        )
        edge_buffer.append(np.stack([source_nodes, neighbours.flatten().to_numpy()]))
        edge_count += len(source_nodes)
        if edge_count >= _MAX_EDGES_IN_MEMORY:
            yield _to_star_edges(np.hstack(edge_buffer))
            edge_buffer, edge_count = [], 0
    if edge_count:
        yield _to_star_edges(np.hstack(edge_buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, indexes = np.unique(edges.ravel(), return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, *indexes.reshape(2, -1))
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "component": nodes[roots[is_leaf]]})
