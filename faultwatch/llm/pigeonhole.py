"""Exact Hamming-distance search over 64-bit fingerprints using the general pigeonhole principle.

Split the bits into m partitions and give each a threshold of at least -1, summing to d - m + 1.
For any such allocation, two fingerprints within distance d are within the threshold in at least one
partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Each query can therefore
skip a partition where it has a hot key and use a larger search radius in a more selective one.
Correlated bits are grouped together to confine skew to a few partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from faultwatch.llm.batches import broadcast_object
from faultwatch.llm.frames import broadcast_if_small
from faultwatch.primitives.columns import computed_once
from faultwatch.primitives.joins import lookup_join
from faultwatch.session import materialize

BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 8
_HISTOGRAM_BITS = 12
_QUERIES_PER_STEP = 2048


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions and the distribution of indexed fingerprints over those bits."""

    pieces: Sequence[np.ndarray]
    """Bit positions, split into subpartitions small enough to build a histogram for."""
    nearby: Sequence[np.ndarray]
    """Per subpartition, ``[d, value]`` is the fraction of fingerprints at distance d from value."""

    @property
    def positions(self) -> list[int]:
        """All bit positions in the partition."""
        return np.concatenate(self.pieces).tolist()

    @property
    def mask(self) -> int:
        """The partition's bitmask as a signed 64-bit integer."""
        return int(_build_bitmasks([self.positions])[0])

    def costs(self, bits: np.ndarray, num_points: int) -> np.ndarray:
        """Estimate the probe and verification cost, indexed by ``[threshold + 1, query]``.

        Assumes the subpartitions are independent and convolves their distance distributions.
        """
        num_radii = len(self.nearby[0])
        candidate_counts = np.zeros((num_radii, len(bits)))
        candidate_counts[0] = num_points
        for subpartition, distribution in zip(self.pieces, self.nearby):
            fractions = distribution[:, _extract_bit_values(bits, subpartition)]
            candidate_counts = np.array(
                [
                    (candidate_counts[: d + 1] * fractions[d::-1]).sum(axis=0)
                    for d in range(num_radii)
                ]
            )
        probe_counts = np.array(
            [math.comb(len(self.positions), d) for d in range(num_radii)]
        )
        cumulative_costs = np.cumsum(
            candidate_counts + _PROBE_COST * probe_counts[:, None], axis=0
        )
        return np.vstack([np.zeros(len(bits)), cumulative_costs])


def hamming_neighbours(
    points_df: DataFrame,
    max_distance: int,
    *,
    partitions: int | None = None,
    list_rows: int = 512,
) -> DataFrame:
    """For each ``node``, return arrays of lower-id ``neighbours`` within ``max_distance`` bits.

    ``points_df`` must be materialized, with a long ``node`` id and a unique ``fingerprint``. Every
    matching pair is returned, possibly more than once. The number of bit ``partitions`` only
    affects performance and is chosen from the point count by default. Points with the same key are
    split into posting lists of about ``list_rows`` entries to distribute hot keys across tasks.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    num_points = points_df.count()
    num_partitions = partitions or choose_partition_count(num_points, max_distance)
    layout = _fit_partitions(points_df, num_points, num_partitions, max_distance)
    probes_df = _generate_probes(points_df, layout, num_points, max_distance)

    keys = array(
        *(col("fingerprint").bitwiseAND(partition.mask) for partition in layout)
    )
    entries_df = points_df.select(
        "node", "fingerprint", posexplode(keys).alias("partition", "key")
    )
    join_keys = ["partition", "key"]
    list_counts_df = entries_df.groupBy(*join_keys).agg(
        ceil(count("*") / list_rows).alias("lists")
    )
    hot_keys_df = broadcast_if_small(
        materialize(list_counts_df.where(col("lists") > 1))
    )
    num_lists = coalesce("lists", lit(1))
    index_df = (
        lookup_join(entries_df, hot_keys_df, join_keys, "left")
        .groupBy(*join_keys, pmod(xxhash64("fingerprint"), num_lists).alias("list"))
        .agg(collect_list(struct("node", "fingerprint")).alias("candidates"))
    )
    salted_probes_df = lookup_join(
        probes_df, hot_keys_df, join_keys, "left"
    ).withColumn("list", explode(sequence(lit(0), num_lists - 1)))

    def is_neighbour(candidate: Column) -> Column:
        distance = bit_count(candidate["fingerprint"].bitwiseXOR(col("fingerprint")))
        return (candidate["node"] < col("node")) & (distance <= max_distance)

    matched_df = lookup_join(salted_probes_df, index_df, [*join_keys, "list"])
    verified_df = computed_once(
        matched_df, neighbours=F.filter("candidates", is_neighbour)["node"]
    )
    return verified_df.where(F.size("neighbours") > 0).select("node", "neighbours")


def choose_partition_count(num_points: int, max_distance: int) -> int:
    """Return the cheapest partition count for uniform data. More points need longer keys."""

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        thresholds = [
            (max_distance - num_partitions + 1 + i) // num_partitions
            for i in range(num_partitions)
        ]
        num_probes = sum(
            math.comb(width, d) for limit in thresholds for d in range(limit + 1)
        )
        return num_probes * (_PROBE_COST + num_points / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(correlation: np.ndarray, num_groups: int) -> list[np.ndarray]:
    """Greedily split bits into balanced groups, seeding each with the most correlated unused bit."""
    affinity = np.abs(correlation) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for size in map(len, np.array_split(unassigned, num_groups)):
        group = []
        while len(group) < size:
            scores = affinity[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(int(scores.argmax())))
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost thresholds with full recall, indexed by ``[partition, query]``.

    ``costs`` holds each partition's `BitPartition.costs`. Thresholds start at -1 and must increase
    by d + 1 steps in total. Dynamic programming tracks the cheapest allocation of each number of
    steps across the partitions processed so far.
    """
    num_levels, num_queries = costs[0].shape
    min_costs = np.full((num_levels, num_queries), np.inf)
    min_costs[0] = 0
    backpointers = []
    for cost in costs:
        options = [
            cost[: steps + 1] + min_costs[steps::-1] for steps in range(num_levels)
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining_steps = np.full(num_queries, num_levels - 1)
    thresholds = []
    for backpointer in reversed(backpointers):
        steps = backpointer[remaining_steps, np.arange(num_queries)]
        thresholds.append(steps - 1)
        remaining_steps -= steps
    return np.array(thresholds[::-1])


def _fit_partitions(
    points_df: DataFrame, num_points: int, num_partitions: int, max_distance: int
) -> list[BitPartition]:
    def count_cooccurrences(bits: np.ndarray) -> np.ndarray:
        matrix = bits.astype(np.float64)
        return (matrix.T @ matrix).astype(np.int64).ravel()

    joint_probs = _sum_bit_statistics(
        points_df, count_cooccurrences, BITS * BITS
    ).reshape(BITS, BITS) / max(num_points, 1)
    means = np.diag(joint_probs)
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = (joint_probs - np.outer(means, means)) / np.outer(stddevs, stddevs)
    groups = [
        np.array_split(group, math.ceil(len(group) / _HISTOGRAM_BITS))
        for group in group_correlated_bits(correlation, num_partitions)
    ]
    subpartitions = [subpartition for group in groups for subpartition in group]
    num_bins = 1 << _HISTOGRAM_BITS

    def compute_histograms(bits: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_extract_bit_values(bits, p), minlength=num_bins)
                for p in subpartitions
            ]
        )

    counts = _sum_bit_statistics(
        points_df, compute_histograms, len(subpartitions) * num_bins
    )
    fractions = iter(counts.reshape(len(subpartitions), num_bins) / max(num_points, 1))
    return [
        BitPartition(
            group,
            [_shares_by_distance(next(fractions), len(p), max_distance) for p in group],
        )
        for group in groups
    ]


def _sum_bit_statistics(
    points_df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of fingerprint bits and sum the length-``size`` results."""

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += count_fn(_unpack_bits(batch[0].to_numpy()))
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_indices, "n": counts[nonzero_indices]})

    partial_counts_df = points_df.select("fingerprint").mapInArrow(
        aggregate_batches, "cell long, n long"
    )
    sparse_totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(size)
    totals[sparse_totals["cell"].to_numpy()] = sparse_totals["n"].to_numpy()
    return totals


def _shares_by_distance(
    fractions: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    values = np.arange(1 << width)
    flip_masks = (
        _build_bitmasks(combinations(range(width), d)) for d in range(max_distance + 1)
    )
    return np.array(
        [fractions[values ^ masks[:, None]].sum(axis=0) for masks in flip_masks]
    )


def _generate_probes(
    points_df: DataFrame,
    layout: Sequence[BitPartition],
    num_points: int,
    max_distance: int,
) -> DataFrame:
    """For each point and bit partition, emit all keys within the allocated Hamming threshold."""
    broadcast_layout = broadcast_object(points_df.sparkSession, layout)

    def expand_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_specs = [
            (
                partition_id,
                d,
                partition.mask,
                _build_bitmasks(combinations(partition.positions, d)),
            )
            for partition_id, partition in enumerate(broadcast_layout.value)
            for d in range(max_distance + 1)
        ]
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_STEP):
                chunk = batch.slice(start, _QUERIES_PER_STEP)
                nodes, fingerprints = (column.to_numpy() for column in chunk.columns)
                bits = _unpack_bits(fingerprints)
                thresholds = allocate_thresholds(
                    [p.costs(bits, num_points) for p in broadcast_layout.value]
                )
                for partition_id, distance, mask, flip_masks in probe_specs:
                    active_queries = np.flatnonzero(
                        thresholds[partition_id] >= distance
                    )
                    keys = (
                        (fingerprints[active_queries] & mask)[:, None] ^ flip_masks
                    ).ravel()
                    query_indices = np.repeat(active_queries, len(flip_masks))
                    yield pa.record_batch(
                        {
                            "node": nodes[query_indices],
                            "fingerprint": fingerprints[query_indices],
                            "partition": np.full(len(keys), partition_id, np.int32),
                            "key": keys,
                        }
                    )

    schema = "node long, fingerprint long, partition int, key long"
    return points_df.select("node", "fingerprint").mapInArrow(expand_probes, schema)


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    raw_bytes = fingerprints.astype("<i8").view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, BITS)


def _extract_bit_values(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _build_bitmasks(position_sets: Iterable[Sequence[int]]) -> np.ndarray:
    masks = [
        sum(1 << position for position in positions) for positions in position_sets
    ]
    return np.array(masks, np.uint64).view(np.int64)
