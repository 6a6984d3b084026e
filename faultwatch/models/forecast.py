"""Forecast each regional's hourly workload from its daily and weekly seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    median,
    pmod,
    sequence,
    sqrt,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from faultwatch.functions.instants import HOUR, elapsed_micros
from faultwatch.primitives.joins import lookup_join
from faultwatch.session import checkpoint

WEEK_HOURS = 7 * 24

# Cap daily totals at this multiple of the weekday median so storms do not distort the seasonality.
STORM_FACTOR = 1.25
# A regional's seasonal factor outweighs the global one once a slot has about this many occurrences.
PRIOR_OCCURRENCES = 200.0
# More consecutive days than this with no occurrences are treated as missing data, not zero counts.
MAX_QUIET_DAYS = 6


def forecast_occurrences(
    occurrences: DataFrame, start: datetime, horizon_hours: int = WEEK_HOURS
) -> DataFrame:
    """Forecast openings per regional and hour from ``start``, alongside the actual counts.

    The forecast is the regional's mean rate over all recorded days, multiplied by hour-of-day and
    day-of-week factors. History is aggregated by hour of the week, so each regional's window
    partition has 168 rows regardless of history length or volume.
    """
    hour = col("hour")
    hourly_counts = checkpoint(
        occurrences.dropna(subset="regional")
        .withColumn("hour", floor(elapsed_micros(lit(start), "opened_at") / HOUR))
        .groupBy("regional", "hour")
        .agg(count("*").alias("actual_count"))
    )
    history = hourly_counts.where(hour < 0).withColumn("day", floor(hour / 24))
    baseline = checkpoint(
        _weekly_baseline(history, checkpoint(_recorded_days(history)))
    )

    regional_window = Window.partitionBy("regional")
    rate = F.sum("usual").over(regional_window) / F.sum("hours").over(regional_window)
    factors = baseline.withColumn("rate", rate)
    for slot in ("hour_of_day", "weekday"):
        factors = lookup_join(
            factors, _global_seasonal_factors(baseline, slot), [slot], "left"
        )
        factors = factors.withColumn(
            f"{slot}_factor", _regional_seasonal_factor(slot)
        ).drop("common")

    weeks_ahead = explode(sequence(lit(0), lit(horizon_hours // WEEK_HOURS)))
    hour_start = timestamp_micros(unix_micros(lit(start)) + hour.cast("long") * HOUR)
    forecast_count = col("rate") * col("hour_of_day_factor") * col("weekday_factor")
    return (
        factors.withColumn("weeks_ahead", weeks_ahead)
        .withColumn("hour", col("weeks_ahead") * WEEK_HOURS + col("hour_of_week"))
        .where(hour < horizon_hours)
        .join(hourly_counts.where(hour >= 0), ["regional", "hour"], "left")
        .select(
            "regional",
            hour_start.alias("hour_start"),
            zeroifnull("actual_count").alias("actual_count"),
            forecast_count.alias("forecast_count"),
        )
    )


def _recorded_days(history: DataFrame) -> DataFrame:
    """Return the days outside data gaps, with a ``weight`` that downweights storm days."""
    offset, max_gap = col("offset"), MAX_QUIET_DAYS
    days_until_next = least(F.min(when(offset <= 0, -offset)), -col("day"))
    days = (
        history.groupBy("day")
        .agg(F.sum("actual_count").alias("total"))
        .withColumn("offset", explode(sequence(lit(-max_gap), lit(max_gap))))
        .withColumn("day", col("day") + offset)
        .groupBy("day", pmod("day", lit(7)).alias("weekday"))
        .agg(
            F.sum(when(offset == 0, col("total")).otherwise(0)).alias("total"),
            (F.min(when(offset >= 0, offset)) + days_until_next - 1).alias(
                "quiet_days"
            ),
        )
        .where((col("day") < 0) & (col("quiet_days") <= max_gap))
    )
    medians = days.groupBy("weekday").agg(median("total").alias("median"))
    # The square-root term allows for random variation in small counts.
    daily_cap = col("median") * STORM_FACTOR + 3 * sqrt(col("median") + 1)
    weight = least(try_divide(daily_cap, col("total")), lit(1.0))
    return days.join(medians, "weekday").select(
        "day", "weekday", weight.alias("weight")
    )


def _weekly_baseline(history: DataFrame, days: DataFrame) -> DataFrame:
    """Return the weighted count (``usual``) and recorded ``hours`` per regional and hour of week."""
    hour_of_week = col("hour_of_week")
    weighted_counts = (
        lookup_join(history, days, ["day"])
        .groupBy("regional", pmod("hour", lit(WEEK_HOURS)).alias("hour_of_week"))
        .agg(F.sum(col("actual_count") * col("weight")).alias("usual"))
    )
    return (
        weighted_counts.select("regional")
        .distinct()
        .withColumn("hour_of_week", explode(sequence(lit(0), lit(WEEK_HOURS - 1))))
        .withColumns(
            {"weekday": floor(hour_of_week / 24), "hour_of_day": hour_of_week % 24}
        )
        .join(weighted_counts, ["regional", "hour_of_week"], "left")
        .join(days.groupBy("weekday").agg(count("*").alias("hours")), "weekday", "left")
        .fillna({"usual": 0, "hours": 0})
    )


def _global_seasonal_factors(baseline: DataFrame, slot: str) -> DataFrame:
    rate = try_divide(F.sum("usual"), F.sum("hours"))
    means = baseline.groupBy(slot).agg(rate.alias("mean"))
    return means.select(
        slot, try_divide(col("mean"), baseline.agg(rate).scalar()).alias("common")
    )


def _regional_seasonal_factor(slot: str) -> Column:
    slot_window = Window.partitionBy("regional", slot)
    observed = F.sum("usual").over(slot_window)
    expected = F.sum("hours").over(slot_window) * col("rate")
    prior = PRIOR_OCCURRENCES * coalesce("common", lit(1.0))
    return (observed + prior) / (expected + PRIOR_OCCURRENCES)
