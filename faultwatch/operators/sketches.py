"""Approximate aggregations over the full history, using fixed-size mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
)

from faultwatch.functions.instants import utc_date
from faultwatch.functions.lifecycle import is_properly_closed, minutes_to_close


def approx_service_percentiles(
    occurrences: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 service time per regional and scope.

    Each estimate is an observed value with a relative rank error of at most ``rank_error``.
    """
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        minutes_to_close(),
        [percent / 100 for percent in percentiles],
        math.ceil(1 / rank_error),
    )
    return (
        occurrences.where(is_properly_closed())
        .groupBy("regional", "scope")
        .agg(
            count("*").alias("closed_count"),
            *(
                estimates[i].alias(f"p{percent}_minutes")
                for i, percent in enumerate(percentiles)
            ),
        )
    )


def approx_affected_groups(
    occurrences: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate daily and rolling 7-day distinct counts of groups with new occurrences per regional.

    Each daily HyperLogLog sketch is merged into the seven windows that contain it. The standard
    error is about 1 / sqrt(2 ** precision_bits), under 1% by default. Duplicate rows do not affect
    the result.
    """
    daily_sketches = (
        occurrences.dropna(subset="asset_group")
        .groupBy("regional", utc_date("opened_at").alias("day"))
        .agg(hll_sketch_agg("asset_group", precision_bits).alias("sketch"))
    )
    daily_estimate = when(
        col("day") == col("opened_date"), hll_sketch_estimate("sketch")
    )
    return (
        daily_sketches.withColumn(
            "opened_date", explode(sequence("day", date_add("day", 6)))
        )
        .groupBy("regional", "opened_date")
        .agg(
            F.max(daily_estimate).alias("groups_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("groups_week"),
        )
        .dropna(subset="groups_day")
        .withColumn("groups_week", greatest("groups_day", "groups_week"))
    )


def approx_frequent_groups(
    occurrences: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: groups with at least ``min_share`` of the occurrences that have a group.

    All such groups are returned, and none below half that share. A frequent-items sketch with m
    counters has an error of at most 3.5 / m of the total. It is sized to keep the error under a
    tenth of ``min_share``, and the filter threshold is midway between the two guaranteed bounds.
    """
    top_k = call_function(
        "approx_top_k",
        col("asset_group"),
        lit(math.ceil(2 / min_share)),
        lit(math.ceil(40 / min_share)),
    )
    return (
        occurrences.dropna(subset="asset_group")
        .agg(top_k.alias("frequent"), count("*").alias("total_count"))
        .select(
            inline("frequent").alias("asset_group", "estimated_count"), "total_count"
        )
        .where(col("estimated_count") >= col("total_count") * (0.75 * min_share))
    )
