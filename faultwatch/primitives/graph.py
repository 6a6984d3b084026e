"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is written to the shared checkpoint directory, which truncates the lineage and
allows recovery from the last iteration if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from faultwatch.primitives.joins import lookup_join
from faultwatch.session import materialize, materialize_with_counts

# Pointer jumps within an iteration reuse one shuffle of the edge table, which dominates their cost.
_JUMPS_PER_PASS = 3


def find_ancestor_edges(
    nodes: DataFrame, edges: DataFrame, max_hops: int = 2
) -> DataFrame:
    """Return enough of the ``node``-to-``parent`` edges to resolve the roots of ``nodes``.

    Nearly all paths end within ``max_hops``, so these are traversed one hop at a time. Longer paths
    can only continue through nodes that are themselves parents, so all of their edges are added.
    """
    result = edges.limit(0)
    for _ in range(max_hops):
        hop, counts = materialize_with_counts(
            lookup_join(edges, nodes, ["node"], "left_semi").distinct(), links=lit(True)
        )
        if not counts["links"]:
            return result.distinct()
        result = result.union(hop)
        nodes = hop.select(col("parent").alias("node")).distinct()
    parents = edges.select(col("parent").alias("node")).distinct()
    return result.union(lookup_join(edges, parents, ["node"], "left_semi")).distinct()


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node``, given one ``parent`` per node.

    A parent that is not itself listed as a node is a root. Both columns are null for nodes that
    never reach one. Each iteration multiplies the distance covered (pointer jumping), so once an
    iteration resolves no new nodes, all remaining paths lead to cycles.
    """
    reached_root = col("arrived")
    pending = materialize(
        edges.select(
            "node",
            col("parent").alias("root"),
            lit(1).cast("long").alias("depth"),
            lit(False).alias("arrived"),
        )
    )
    resolved = pending.limit(0)
    while True:
        pointers = pending.unionByName(resolved).select(
            col("node").alias("root"),
            struct("root", "depth", "arrived").alias("onward"),
        )
        paths = pending
        for _ in range(_JUMPS_PER_PASS):
            paths = lookup_join(paths, pointers, ["root"], "left").select(
                "node",
                coalesce("onward.root", "root").alias("root"),
                (col("depth") + zeroifnull("onward.depth")).alias("depth"),
                coalesce("onward.arrived", lit(True)).alias("arrived"),
            )
        paths, counts = materialize_with_counts(
            paths, arrived=reached_root, pending=~reached_root
        )
        resolved = resolved.unionByName(paths.where(reached_root))
        pending = paths.where(~reached_root)
        if not counts["arrived"] or not counts["pending"]:
            unresolved = pending.select("node")
            return resolved.drop("arrived").unionByName(
                unresolved, allowMissingColumns=True
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its ``component``, omitting that node's own row.

    ``edges`` must have two columns. Uses the alternating large-star/small-star algorithm from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neighbours are only
    aggregated to their minimum, never collected into adjacency lists.
    """
    src, dst = map(col, edges.columns)
    oriented = edges.where(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("neighbour")
    )
    stars = materialize(oriented.distinct())
    while not _is_star_forest(stars):
        stars = materialize(_small_star(_large_star(stars)))
    return stars.toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return degrees.where(
        (col("smallest") < col("node")) & (col("degree") > 1)
    ).isEmpty()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    incoming_edges = edges.toDF("larger", "node")
    joined = lookup_join(incoming_edges, _get_min_neighbours(edges), ["node"], "left")
    return (
        joined.select("larger", coalesce("smallest", "node"))
        .toDF(*edges.columns)
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    is_smallest = col("neighbour") == col("smallest")
    src = when(is_smallest, col("node")).otherwise(col("neighbour"))
    joined = lookup_join(edges, _get_min_neighbours(edges), ["node"])
    return joined.select(src, "smallest").toDF(*edges.columns).distinct()
