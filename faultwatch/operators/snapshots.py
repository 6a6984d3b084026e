"""Snapshots of open occurrences and the deltas between runs.

A snapshot has one row per key with open occurrences: their ``open_count``, their total ``impact``
(null if every value is null) and how many have ``breached`` the SLA. A null regional is treated as
a valid key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from faultwatch.functions.lifecycle import SLA_MINUTES, is_open_at, service_minutes_at
from faultwatch.operators.criticality import flags_at
from faultwatch.primitives.joins import lookup_join

SNAPSHOT_KEYS = ("regional", "asset_group")
MEASURES = ("open_count", "impact", "breached")


def build_snapshot(
    active: DataFrame,
    as_of: datetime,
    keys: Sequence[str] = SNAPSHOT_KEYS,
    sla_minutes: int = SLA_MINUTES,
) -> DataFrame:
    """Aggregate the occurrences that are open at ``as_of`` into a snapshot."""
    return active.groupBy(*keys).agg(
        count("*").alias("open_count"),
        F.sum("impact").alias("impact"),
        count_if(service_minutes_at(as_of) > sla_minutes).alias("breached"),
    )


def compute_impact_breakdown(active: DataFrame) -> DataFrame:
    """Count open occurrences and customers interrupted per regional, group and scope."""
    return active.groupBy(*SNAPSHOT_KEYS, "scope").agg(
        count("*").alias("open_count"), F.sum("impact").alias("impact")
    )


def roll_up(snapshot: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS) -> DataFrame:
    """Aggregate a finer-grained snapshot, such as a per-scope one, to the grain of ``keys``."""
    measures = [name for name in MEASURES if name in snapshot.columns]
    return snapshot.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def snapshot_delta(
    current: DataFrame, previous: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS
) -> DataFrame:
    """Compare two snapshots, returning both counts, the signed ``delta`` and the ``trend`` per key.

    Missing keys count as 0, and duplicate keys are summed. The current snapshot's other measures
    are appended, and are null for keys missing from it.
    """
    other_measures = [name for name in MEASURES[1:] if name in current.columns]
    current_counts = current.select(
        *keys, col("open_count").alias("current_count"), *other_measures
    )
    previous_counts = previous.select(*keys, col("open_count").alias("previous_count"))
    return compare_counts(
        current_counts.unionByName(previous_counts, allowMissingColumns=True), keys
    )


def with_previous_and_current_counts(
    occurrences: DataFrame,
    since: datetime,
    as_of: datetime,
    sla_minutes: int = SLA_MINUTES,
) -> DataFrame:
    """Add each occurrence's contribution to the ``since`` and ``as_of`` snapshots in one scan."""
    was_open = is_open_at(since)
    is_open = is_open_at(as_of)
    return occurrences.where(was_open | is_open).withColumns(
        {
            "previous_count": was_open.cast("int"),
            "current_count": is_open.cast("int"),
            "impact": when(is_open, col("impact")),
            "breached": when(is_open, service_minutes_at(as_of) > sla_minutes).cast(
                "int"
            ),
        }
    )


def compare_counts(
    counts: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS, *aggregates: Column
) -> DataFrame:
    """Aggregate ``previous_count`` and ``current_count`` into the `snapshot_delta` output."""
    previous_count = zeroifnull(F.sum("previous_count"))
    current_count = zeroifnull(F.sum("current_count"))
    return counts.groupBy(*keys).agg(
        previous_count.alias("previous_count"),
        current_count.alias("current_count"),
        (current_count - previous_count).alias("delta"),
        _classify_trend(previous_count, current_count).alias("trend"),
        *(F.sum(name).alias(name) for name in MEASURES[1:] if name in counts.columns),
        *aggregates,
    )


def compute_delta_history(
    snapshots: DataFrame,
    runs: DataFrame,
    series: Sequence[str] = (),
    keys: Sequence[str] = SNAPSHOT_KEYS,
    baseline: DataFrame | None = None,
) -> DataFrame:
    """Apply `snapshot_delta` to every pair of consecutive runs at once.

    ``runs`` maps each ``run_id`` to its ``next_run_id`` within a ``series`` (e.g. a source), and
    must include runs with an empty snapshot. Each snapshot row is shifted to the next run, which
    avoids a cross join of keys and runs. ``baseline`` is the snapshot that the first run is
    compared with, and must be labelled with that run's ID.
    """
    run_keys = [*series, "run_id"]
    next_runs = runs.select(*run_keys, "next_run_id").dropna(subset="next_run_id")
    previous_snapshots = lookup_join(snapshots, next_runs, run_keys).withColumn(
        "run_id", col("next_run_id")
    )
    if baseline is not None:
        previous_snapshots = previous_snapshots.unionByName(
            baseline, allowMissingColumns=True
        )
    deltas = snapshot_delta(snapshots, previous_snapshots, [*run_keys, *keys])
    return deltas.where((col("previous_count") != 0) | (col("current_count") != 0))


def compute_occurrence_turnover(
    occurrences: DataFrame, since: datetime, as_of: datetime
) -> DataFrame:
    """Count occurrences carried over, opened, closed, or opened and closed between two runs."""
    was_open = is_open_at(since)
    is_open = is_open_at(as_of)
    opened_between = (col("opened_at") > since) & (col("opened_at") <= as_of)
    return (
        occurrences.where(was_open | opened_between)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            count_if(was_open & is_open).alias("carried"),
            count_if(opened_between & is_open).alias("entered"),
            count_if(was_open & ~is_open).alias("exited"),
            count_if(opened_between & ~is_open).alias("unseen"),
        )
    )


def decompose_delta(
    occurrences: DataFrame, edits: DataFrame, since: datetime, as_of: datetime
) -> DataFrame:
    """Split the change between two runs into a ``field_delta`` and a ``sheet_delta``.

    ``field_delta`` is the change that would have been reported if no criticality flag had been
    edited between the runs. ``sheet_delta`` is the remainder.
    """
    counts = (
        occurrences.where(is_open_at(since) | is_open_at(as_of))
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            count_if(is_open_at(since)).alias("open_before"),
            count_if(is_open_at(as_of)).alias("open_after"),
        )
    )
    critical_groups = flags_at(edits, was_critical=since, is_critical=as_of).where(
        col("was_critical") | col("is_critical")
    )
    was_critical = col("was_critical")
    is_critical = col("is_critical")
    previous_count = when(was_critical, col("open_before")).otherwise(0)
    current_count = when(is_critical, col("open_after")).otherwise(0)
    field_delta = when(was_critical, col("open_after") - col("open_before")).otherwise(
        0
    )
    return lookup_join(counts, critical_groups, ["asset_group"]).select(
        *SNAPSHOT_KEYS,
        previous_count.alias("previous_count"),
        current_count.alias("current_count"),
        field_delta.alias("field_delta"),
        (current_count - previous_count - field_delta).alias("sheet_delta"),
    )


def _classify_trend(previous_count: Column, current_count: Column) -> Column:
    return (
        when(current_count == previous_count, "same")
        .when(previous_count == 0, "new")
        .when(current_count == 0, "cleared")
        .when(current_count > previous_count, "up")
        .otherwise("down")
    )
