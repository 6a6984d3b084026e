"""Service time and SLA metrics per occurrence, per day, per group and for the open backlog."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc_nulls_last,
    row_number,
    when,
    zeroifnull,
)

from faultwatch.functions.instants import utc_date
from faultwatch.functions.lifecycle import (
    SLA_MINUTES,
    sla_deadline,
    is_properly_closed,
    minutes_to_close,
    service_minutes_at,
)
from faultwatch.primitives.ordered import checkpoint_ordered, remaining_sum, running_sum


def with_service_time(occurrences: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``service_minutes``, measured from opening to the earlier of closing and ``as_of``."""
    return occurrences.withColumn("service_minutes", service_minutes_at(as_of))


def with_sla_status(
    occurrences: DataFrame, sla_minutes: int | Column = SLA_MINUTES
) -> DataFrame:
    """Add ``deadline``, ``minutes_left`` and ``breached`` to the output of `with_service_time`.

    ``sla_minutes`` can be a column, for example to apply a different SLA to each scope.
    """
    return occurrences.withColumns(
        {
            "deadline": sla_deadline(sla_minutes),
            "minutes_left": sla_minutes - col("service_minutes"),
            "breached": col("service_minutes") > sla_minutes,
        }
    )


def compute_daily_sla_compliance(
    occurrences: DataFrame, sla_minutes: int = SLA_MINUTES
) -> DataFrame:
    """Compute the closed count and SLA compliance rate per closing date and regional."""
    breached_count = count_if(minutes_to_close() > sla_minutes)
    return (
        occurrences.where(is_properly_closed())
        .groupBy(utc_date("closed_at").alias("closed_date"), "regional")
        .agg(
            count("*").alias("closed_count"),
            breached_count.alias("breached"),
            ((count("*") - breached_count) / count("*")).alias("compliance"),
            avg(minutes_to_close()).alias("mean_service_minutes"),
        )
    )


def compute_service_time_percentiles(occurrences: DataFrame) -> DataFrame:
    """Compute the exact mean, p50, p90 and maximum service time per group.

    Percentiles use the nearest-rank method on a histogram of whole minutes. This allows map-side
    aggregation, so a group's occurrences are never shuffled to a single partition.
    """
    histogram = (
        occurrences.where(is_properly_closed())
        .groupBy("asset_group", minutes_to_close().alias("minutes"))
        .count()
    )
    cumulative = checkpoint_ordered(histogram, ["asset_group"], ["minutes"]).scan(
        at_most=running_sum("count"), above=remaining_sum("count")
    )
    total = col("at_most") + zeroifnull("above")

    def percentile(percent: int) -> Column:
        return F.min(when(col("at_most") * 100 >= total * percent, col("minutes")))

    return (
        cumulative.rows()
        .groupBy("asset_group")
        .agg(
            F.sum("count").alias("closed_count"),
            (F.sum(col("minutes") * col("count")) / F.sum("count")).alias(
                "mean_minutes"
            ),
            percentile(50).alias("p50_minutes"),
            percentile(90).alias("p90_minutes"),
            F.max("minutes").alias("max_minutes"),
        )
    )


def compute_backlog_ageing(
    active: DataFrame,
    as_of: datetime,
    sla_minutes: int = SLA_MINUTES,
    warning_minutes: int = 120,
    stale_minutes: int = 1440,
) -> DataFrame:
    """Count each regional's open occurrences by age bucket: on time, due soon, overdue or stale."""
    age = service_minutes_at(as_of)
    warning_threshold = sla_minutes - warning_minutes
    return active.groupBy("regional").agg(
        count_if(age <= warning_threshold).alias("on_time"),
        count_if(age.between(warning_threshold + 1, sla_minutes)).alias("due_soon"),
        count_if(age.between(sla_minutes + 1, stale_minutes)).alias("overdue"),
        count_if(age > stale_minutes).alias("stale"),
        F.max(age).alias("oldest_minutes"),
    )


def dispatch_priority(
    active: DataFrame, as_of: datetime, top_n: int = 10, sla_minutes: int = SLA_MINUTES
) -> DataFrame:
    """Return each regional's ``top_n`` open occurrences by impact, then age, with SLA time left.

    Spark applies the limit in each task before the shuffle, which avoids a full sort per regional.
    """
    priority_window = Window.partitionBy("regional").orderBy(
        desc_nulls_last("impact"), "opened_at", "occurrence_id"
    )
    ranked = active.withColumn("priority", row_number().over(priority_window))
    return ranked.where(col("priority") <= top_n).select(
        "regional",
        "priority",
        "occurrence_id",
        "asset_group",
        "impact",
        (sla_minutes - service_minutes_at(as_of)).alias("minutes_left"),
    )
