"""Customer impact metrics for occurrences: monthly, daily and at peak concurrency."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    grouping,
    inline,
    last,
    least,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from faultwatch.functions.instants import DAY, HOUR, period_index, utc_date
from faultwatch.functions.lifecycle import is_ever_open
from faultwatch.primitives.ordered import checkpoint_ordered, running_sum


def monthly_impact_rollup(occurrences: DataFrame) -> DataFrame:
    """Roll up monthly occurrences, groups and impact by ``level``: group, regional and month."""
    month, regional, group = keys = ["month_start", "regional", "asset_group"]
    per_group = (
        occurrences.withColumn(month, _utc_month("opened_at"))
        .groupBy(*keys)
        .agg(count("*").alias("occurrence_count"), F.sum("impact").alias("impact"))
        .withColumn("member", col(group))
    )
    level = (
        when(grouping(regional) == 1, "month")
        .when(grouping(group) == 1, "regional")
        .otherwise("group")
    )
    totals = per_group.groupingSets([keys, [month, regional], [month]], *keys).agg(
        level.alias("level"),
        F.sum("occurrence_count").alias("occurrence_count"),
        count_distinct("member").alias("group_count"),
        F.sum("impact").alias("impact"),
    )
    return totals.select("level", *keys, "occurrence_count", "group_count", "impact")


def customer_hours_daily(occurrences: DataFrame, until: datetime) -> DataFrame:
    """Compute customer-hours of interruption per group and UTC day, up to ``until``.

    Occurrences with the same first and last day are pre-aggregated before being exploded into
    daily rows. Each day counts in full, minus the time before opening and after closing.
    """
    start = unix_micros("opened_at")
    end = unix_micros(least("closed_at", lit(until)))
    customers = col("impact").cast("decimal(19,0)")
    first_day = col("first_day")
    last_day = col("last_day")
    day = col("day")
    day_ranges = (
        occurrences.where(
            (col("impact") > 0) & (col("opened_at") < until) & is_ever_open()
        )
        .withColumn("first_day", period_index("opened_at", DAY))
        .withColumn("last_day", period_index(timestamp_micros(end - 1), DAY))
        .groupBy("asset_group", first_day, last_day)
        .agg(
            count("*").alias("occurrence_count"),
            F.sum("impact").alias("impact"),
            F.sum(customers * (start - first_day * DAY)).alias("before_opening"),
            F.sum(customers * ((last_day + 1) * DAY - end)).alias("after_closing"),
        )
    )
    customer_micros = (
        customers * DAY
        - when(day == first_day, col("before_opening")).otherwise(0)
        - when(day == last_day, col("after_closing")).otherwise(0)
    )
    return (
        day_ranges.withColumn("day", explode(sequence(first_day, last_day)))
        .groupBy(
            "asset_group", date_from_unix_date(day.cast("int")).alias("outage_date")
        )
        .agg(
            F.sum("occurrence_count").alias("occurrence_count"),
            (F.sum(customer_micros).cast("double") / HOUR).alias("customer_hours"),
        )
    )


def continuity_indices(
    occurrences: DataFrame, customer_counts: DataFrame, until: datetime
) -> DataFrame:
    """Compute interruption hours (SAIDI) and frequency (SAIFI) per customer by group and UTC month.

    ``customer_counts`` holds the cleaned counts of ``customers`` served by each group. Each month
    uses the latest count before its end. An interruption is counted in the month it opened, and its
    hours, up to ``until``, are allocated to the months in which they fall. Each group's window
    partition has one row per month.
    """
    valid_counts = customer_counts.where(col("customers") > 0).select(
        "asset_group",
        _utc_month("counted_at").alias("month_start"),
        struct("counted_at", "count_id", "customers").alias("count"),
    )
    monthly = (
        _interruptions_by_month(occurrences, until)
        .unionByName(valid_counts, allowMissingColumns=True)
        .dropna(subset="asset_group")
        .groupBy("asset_group", "month_start")
        .agg(
            F.max("count")["customers"].alias("customers"),
            zeroifnull(F.sum("interrupted")).alias("customers_interrupted"),
            (zeroifnull(F.sum("customer_micros")).cast("double") / HOUR).alias(
                "customer_hours"
            ),
        )
    )
    window = Window.partitionBy("asset_group").orderBy("month_start")
    forward_filled = monthly.withColumn(
        "customers", last("customers", ignorenulls=True).over(window)
    )
    return forward_filled.withColumns(
        {
            "hours_per_customer": col("customer_hours") / col("customers"),
            "interruptions_per_customer": col("customers_interrupted")
            / col("customers"),
        }
    )


def _interruptions_by_month(occurrences: DataFrame, until: datetime) -> DataFrame:
    start = unix_micros("opened_at")
    end = unix_micros(least("closed_at", lit(until)))
    month = col("month_start")
    first_month = _utc_month("opened_at")

    def date_to_micros(date: Column) -> Column:
        return unix_date(date).cast("long") * DAY

    overlap = least(end, date_to_micros(add_months(month, 1))) - greatest(
        start, date_to_micros(month)
    )
    last_month = _utc_month(timestamp_micros(end - 1))
    months = sequence(first_month, last_month, expr("INTERVAL 1 MONTH"))
    return (
        occurrences.where(
            (col("impact") > 0) & (col("opened_at") < until) & is_ever_open()
        )
        .withColumn("month_start", explode(months))
        .select(
            "asset_group",
            month,
            when(month == first_month, col("impact")).alias("interrupted"),
            (col("impact").cast("decimal(19,0)") * overlap).alias("customer_micros"),
        )
    )


def _utc_month(timestamp: Column | str) -> Column:
    return trunc(utc_date(timestamp), "month")


def peak_open_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return each regional's peak number of open occurrences and when it was first reached."""

    def build_event(timestamp_col: str, sign: int) -> Column:
        return struct(col(timestamp_col).alias("instant"), lit(sign).alias("sign"))

    sign = col("sign")
    net_changes = (
        occurrences.where(is_ever_open())
        .select(
            "*",
            inline(array(build_event("opened_at", 1), build_event("closed_at", -1))),
        )
        .dropna(subset="instant")
        .groupBy("regional", "instant")
        .agg(
            F.sum(sign).alias("opened"),
            F.sum(sign * col("impact")).alias("interrupted"),
            F.sum(when(col("impact").isNotNull(), sign)).alias("measured"),
        )
    )
    running_totals = checkpoint_ordered(net_changes, ["regional"], ["instant"]).scan(
        open_count=running_sum("opened"),
        impact=running_sum("interrupted"),
        known_impacts=running_sum("measured"),
    )
    peak_candidate = struct(
        col("open_count").alias("peak_count"),
        col("instant").alias("peak_at"),
        when(col("known_impacts") > 0, col("impact")).alias("impact_at_peak"),
    )
    peak = min_by(peak_candidate, struct(-col("open_count"), "instant"))
    return (
        running_totals.rows()
        .groupBy("regional")
        .agg(peak.alias("peak"))
        .select("regional", "peak.*")
    )
