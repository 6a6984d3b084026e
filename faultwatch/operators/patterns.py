"""Detect patterns in a group's history: outage episodes, repeat failures and daily spikes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from faultwatch.functions.instants import shift_timestamp, utc_date, elapsed_minutes
from faultwatch.functions.lifecycle import is_ever_open
from faultwatch.primitives.joins import as_of_join
from faultwatch.primitives.spans import sessionize_intervals
from faultwatch.session import checkpoint


def outage_episodes(occurrences: DataFrame) -> DataFrame:
    """Merge each group's overlapping or adjacent occurrences into continuous outage episodes."""
    intervals = occurrences.where(is_ever_open()).select(
        "asset_group",
        col("opened_at").alias("started_at"),
        col("closed_at").alias("ended_at"),
        lit(1).alias("occurrence_count"),
        "impact",
    )
    aggregations = [
        when(F.count("ended_at") == F.count("*"), F.max("ended_at")).alias("ended_at"),
        F.sum("occurrence_count").alias("occurrence_count"),
        F.sum("impact").alias("impact"),
    ]
    sessionized = sessionize_intervals(
        intervals.groupBy("asset_group", "started_at").agg(*aggregations),
        ["asset_group"],
    )
    return sessionized.groupBy(
        "asset_group", col("chain_start").alias("started_at")
    ).agg(*aggregations)


def find_repeat_occurrences(
    occurrences: DataFrame, max_gap: timedelta = timedelta(days=1)
) -> DataFrame:
    """Match occurrences to the latest prior repair in their group and scope, within ``max_gap``."""
    join_keys = ["asset_group", "scope"]
    keyed_occurrences = checkpoint(occurrences.dropna(subset=join_keys))
    repairs = keyed_occurrences.where(col("closed_at") > col("opened_at")).select(
        *join_keys,
        col("closed_at").alias("repaired_at"),
        col("occurrence_id").alias("previous_id"),
    )
    matched = as_of_join(
        keyed_occurrences.select(*join_keys, "opened_at", "occurrence_id"),
        repairs,
        join_keys,
        row_order=("opened_at", "occurrence_id"),
        event_order=("repaired_at", "previous_id"),
    )
    return matched.where(
        col("opened_at") <= shift_timestamp("repaired_at", max_gap)
    ).select(
        "occurrence_id",
        *join_keys,
        "previous_id",
        elapsed_minutes("repaired_at", "opened_at").alias("gap_minutes"),
    )


def summarize_open_incidents(
    active_occurrences: DataFrame, roots: DataFrame
) -> DataFrame:
    """Aggregate open occurrences by incident, using the roots from `resolve_incident_roots`.

    An occurrence whose parent chain leads into a cycle is treated as its own incident.
    """
    return (
        active_occurrences.join(roots, "occurrence_id")
        .groupBy(coalesce("root_id", "occurrence_id").alias("incident_id"))
        .agg(
            F.count("*").alias("open_count"),
            count_distinct("asset_group").alias("group_count"),
            F.sum("impact").alias("impact"),
            F.min("opened_at").alias("first_opened_at"),
        )
    )


def detect_occurrence_spikes(
    occurrences: DataFrame, baseline_days: int = 14, factor: int = 3, min_count: int = 5
) -> DataFrame:
    """Find days when a group's new occurrences exceed ``factor`` times its trailing daily average.

    Days without occurrences count as 0, and a day is evaluated only once a full baseline period
    exists. The window runs over one row per day, so high-volume groups do not skew its partitions.
    """
    daily = checkpoint(
        occurrences.groupBy(
            "asset_group", utc_date("opened_at").alias("opened_date")
        ).agg(F.count("*").alias("opened_count"))
    )
    first_eligible_date = daily.agg(
        date_add(F.min("opened_date"), baseline_days)
    ).scalar()
    window = Window.partitionBy("asset_group").orderBy(unix_date("opened_date"))
    baseline_sum = zeroifnull(
        F.sum("opened_count").over(window.rangeBetween(-baseline_days, -1))
    )
    count = col("opened_count")
    return (
        daily.withColumn("earlier", baseline_sum)
        .where(col("opened_date") >= first_eligible_date)
        .where((count >= min_count) & (count * baseline_days > col("earlier") * factor))
        .select(*daily.columns, (col("earlier") / baseline_days).alias("baseline"))
    )
