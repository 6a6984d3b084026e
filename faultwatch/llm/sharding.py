"""Co-locate linked documents in equally sized shards using balanced label propagation.

Linked documents are first assigned round-robin by degree, so the hubs of large clusters start in
different shards. In each round they request a move to the shard that holds most of their
neighbours, and a quota per shard pair limits the moves so that no shard exceeds its capacity
(based on Ugander and Backstrom, "Balanced Label Propagation", 2013). Unlinked documents skip
propagation and fill the remaining capacity.

Only built-in Spark SQL operations on ids are used. Each round is materialized in the shared
checkpoint directory and collects at most two rows per shard pair to the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    least,
    lit,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from faultwatch.llm.frames import nested_literal, pack_columns, unpack_columns
from faultwatch.primitives.joins import lookup_join
from faultwatch.primitives.ordered import prepare_ordered, running_sum
from faultwatch.session import materialize

Move = tuple[int, int]


def shard_documents(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    *,
    max_rounds: int = 10,
    id_column: str = "doc_id",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Assign each document a ``shard`` and a consecutive, zero-based ``slot`` within it.

    Shard sizes differ by at most one document. Subject to that, the number of ``links`` (two id
    columns) that cross shards is minimized on a best-effort basis. A cluster larger than a shard
    fills one and overflows. The result is independent of input partitioning; ties are broken by id.

    Rows with the same id, including null, count as one document and share a slot. Links are
    deduplicated, and self-links and links to null or unknown ids are ignored.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    packed = pack_columns(docs, keep, node=col(id_column))
    nodes = packed.select("node").distinct()
    edges = materialize(_symmetrize_edges(links, nodes))
    ranked = _rank_by_degree(nodes, edges)
    total = ranked.count()
    capacity = [
        total // num_shards + (shard < total % num_shards)
        for shard in range(num_shards)
    ]

    initial_assignments = ranked.where(col("degree") > 0).select(
        "node", "degree", (col("number") % num_shards).cast("int").alias("shard")
    )
    assignments, loads = _propagate_labels(
        initial_assignments, edges, capacity, max_rounds
    )
    linked_slots = _assign_slots(assignments, loads)
    unlinked_slots = _fill_remaining_capacity(
        ranked.where(col("degree") == 0), loads, capacity
    )
    return unpack_columns(
        lookup_join(packed, linked_slots.unionByName(unlinked_slots), ["node"]),
        "shard",
        "slot",
    )


def link_exact_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Link each duplicate to the lowest id with the same non-null text (n - 1 links for n copies)."""
    digest = unhex(sha2(col(text), 256)).alias("digest")
    digests = materialize(docs.select(col(id_column).alias("copy"), digest)).dropna()
    groups = digests.groupBy("digest").agg(
        F.min("copy").alias("first"), F.count("*").alias("size")
    )
    duplicates = lookup_join(digests, groups.where(col("size") > 1), ["digest"])
    return duplicates.where(col("copy") != col("first")).select("copy", "first")


def allocate_move_quotas(
    requests: Mapping[Move, int], free_slots: Sequence[int]
) -> dict[Move, int]:
    """Return the move quota for each (source, target) shard pair, given each shard's ``free_slots``.

    Moves in opposite directions cancel out and are always granted. The remaining requests share
    the target's free slots evenly, and free up slots in the source for further moves.
    """
    quotas = {
        (a, b): min(count, requests.get((b, a), 0))
        for (a, b), count in requests.items()
    }
    free_slots = list(free_slots)
    for _ in range(len(free_slots)):
        pending = sorted(
            (requests[move] - quota, move) for move, quota in quotas.items()
        )
        sources_per_target = Counter(target for _, (_, target) in pending)
        moved = 0
        for requested, (source, target) in pending:
            granted = min(
                requested, math.ceil(free_slots[target] / sources_per_target[target])
            )
            sources_per_target[target] -= 1
            quotas[source, target] += granted
            free_slots[target] -= granted
            free_slots[source] += granted
            moved += granted
        if not moved:
            break
    return quotas


def _symmetrize_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    id_type = nodes.schema["node"].dataType
    edges = links.toDF("node", "neighbour")
    edges = edges.withColumns(
        {column: col(column).cast(id_type) for column in edges.columns}
    )
    edges = edges.where(col("node") != col("neighbour"))
    for column in edges.columns:
        edges = lookup_join(edges, nodes.toDF(column), [column], "left_semi")
    forward = struct("node", "neighbour")
    reverse = struct(col("neighbour").alias("node"), col("node").alias("neighbour"))
    return edges.select(inline(array(forward, reverse))).distinct()


def _rank_by_degree(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each node's ``degree`` and its zero-based rank (``number``) by descending degree."""
    increments = nodes.withColumn("degree", lit(0)).union(edges.select("node", lit(1)))
    sort_keys = {"lightness": -col("degree"), "draw": xxhash64("node")}
    degrees = (
        increments.groupBy("node")
        .agg(F.sum("degree").alias("degree"))
        .withColumns(sort_keys)
    )
    ranked = (
        prepare_ordered(degrees, [], [*sort_keys, "node"])
        .scan(count=running_sum(lit(1)))
        .rows()
    )
    return materialize(
        ranked.select("node", "degree", (col("count") - 1).alias("number"))
    )


def _propagate_labels(
    assignments: DataFrame, edges: DataFrame, capacity: Sequence[int], max_rounds: int
) -> tuple[DataFrame, list[int]]:
    """Return the assignments with the smallest edge cut across all rounds, and their shard loads."""
    best, best_cut, stalled_rounds = None, math.inf, 0
    for round_number in range(max_rounds + 1):
        proposals = materialize(
            _choose_targets(assignments, edges, round_number % 2 == 0)
        )
        summary = proposals.groupBy("shard", "target", "has_turn").agg(
            F.count("*"), F.sum("cut")
        )
        loads, requests, eligible_requests, cut = [0] * len(capacity), Counter(), {}, 0
        for shard, target, is_eligible, count, cut_endpoints in summary.collect():
            loads[shard] += count
            cut += cut_endpoints
            if target is not None:
                requests[shard, target] += count
            if is_eligible:
                eligible_requests[shard, target] = count
        stalled_rounds += 1
        if cut < best_cut:
            best = (proposals, loads)
            best_cut = cut
            stalled_rounds = 0

        free_slots = [limit - load for limit, load in zip(capacity, loads)]
        has_converged = not any(allocate_move_quotas(requests, free_slots).values())
        if has_converged or stalled_rounds == 2 or round_number == max_rounds:
            break
        quotas = allocate_move_quotas(eligible_requests, free_slots)
        assignments = materialize(
            _apply_moves(
                proposals, quotas, len(capacity), sum(eligible_requests.values())
            )
        )
    return best


def _choose_targets(
    assignments: DataFrame, edges: DataFrame, toward_lower_id: bool
) -> DataFrame:
    """Count each node's ``cut`` edges and pick the ``target`` with the highest ``gain``, if any.

    Two neighbours moving toward each other would just swap shards. To prevent this, rounds
    alternate between allowing moves (``has_turn``) toward lower-id and higher-id neighbours.
    """
    neighbour_stats = (
        lookup_join(
            edges, assignments.toDF("neighbour", "crowd", "target"), ["neighbour"]
        )
        .groupBy("node", "target")
        .agg(
            F.count("*").alias("pull"),
            F.min("neighbour").alias("least"),
            F.max("neighbour").alias("greatest"),
            F.min("crowd").alias("crowd"),
        )
    )
    node = col("node")
    is_cross_shard = col("target") != col("shard")
    is_eligible = col("least") < node if toward_lower_id else col("greatest") > node
    candidates_by_node = neighbour_stats.join(assignments, "node").groupBy(
        "node", "degree", "shard"
    )
    candidate = struct(
        "pull", is_eligible.alias("may_follow"), "least", "target", "crowd"
    )
    scored = candidates_by_node.agg(
        F.sum(when(is_cross_shard, col("pull")).otherwise(0)).alias("cut"),
        F.sum(when(is_cross_shard, 0).otherwise(col("pull"))).alias("at_home"),
        F.max(when(is_cross_shard, candidate)).alias("best"),
        F.min(least("least", "node")).alias("anchor"),
    )
    gain = col("best.pull") - col("at_home")
    proposal_columns = {
        "gain": gain,
        "target": when(gain > 0, col("best.target")),
        "has_turn": when(gain > 0, col("best.may_follow")).otherwise(False),
        "crowd": col("best.crowd"),
    }
    return scored.withColumns(proposal_columns).drop("best", "at_home")


def _apply_moves(
    proposals: DataFrame, quotas: Mapping[Move, int], num_shards: int, num_eligible: int
) -> DataFrame:
    """Apply the highest-gain moves, up to each shard pair's quota.

    Ties favour nodes moving toward a low-degree neighbour. This stops a cluster that will overflow
    anyway from splitting the small clusters that share its shard.
    """
    eligible = proposals.where("has_turn").withColumn("loss", -col("gain"))
    sort_keys = ["loss", "crowd", "anchor", "node"]
    ranked = prepare_ordered(
        eligible, ["shard", "target"], sort_keys, num_eligible
    ).scan(rank=running_sum(lit(1)))
    flat_quotas = [
        quotas.get(divmod(index, num_shards), 0)
        for index in range(num_shards * num_shards)
    ]
    within_quota = (
        col("rank")
        <= _long_array_literal(flat_quotas)[col("shard") * num_shards + col("target")]
    )
    new_shard = when(within_quota, col("target")).otherwise(col("shard"))
    updated = ranked.rows().select("node", "degree", new_shard)
    return (
        proposals.where(~col("has_turn"))
        .select("node", "degree", "shard")
        .union(updated)
    )


def _assign_slots(assignments: DataFrame, loads: Sequence[int]) -> DataFrame:
    """Assign neighbours adjacent slots, using a global row number computed across multiple tasks."""
    ranked = prepare_ordered(assignments, [], ["shard", "anchor", "node"]).scan(
        count=running_sum(lit(1))
    )
    slot = (
        col("count") - _long_array_literal(accumulate(loads, initial=1))[col("shard")]
    )
    return ranked.rows().select("node", "shard", slot.alias("slot"))


def _fill_remaining_capacity(
    unlinked: DataFrame, loads: Sequence[int], capacity: Sequence[int]
) -> DataFrame:
    """Fill each shard to capacity with unlinked nodes in rank order, after its occupied slots."""
    free_slots = (limit - load for limit, load in zip(capacity, loads))
    starts = _long_array_literal(accumulate(free_slots, initial=sum(loads)))
    shard = size(F.filter(starts, lambda start: start <= col("number"))) - 1
    slot = (
        _long_array_literal(loads)[col("shard")] + col("number") - starts[col("shard")]
    )
    return unlinked.withColumn("shard", shard).select(
        "node", "shard", slot.alias("slot")
    )


def _long_array_literal(values: Iterable[int]) -> Column:
    return nested_literal(list(values), "array<long>")
