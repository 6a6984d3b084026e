"""Throttle timestamps so that the retained ones are a minimum gap apart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_set,
    concat,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    try_element_at,
    when,
)

from faultwatch.functions.instants import shift_timestamp
from faultwatch.primitives.columns import computed_once
from faultwatch.primitives.joins import lookup_join
from faultwatch.primitives.ordered import prepare_ordered, next_value, split_skewed_keys
from faultwatch.session import materialize

# array_append copies the array, so process timestamps in blocks and concatenate the results.
_BLOCK_SIZE = 256


def throttle_timestamps(
    df: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Keep each key's first ``instant``, then repeatedly the next one at least ``gap`` later.

    Each selection depends on the previous one, which a window function cannot express. Non-skewed
    keys are processed in one sequential pass. Skewed keys are resolved with joins, so they are
    never collected into an array.
    """
    if gap <= timedelta(0):
        raise ValueError("gap must be positive")
    non_skewed, skewed = split_skewed_keys(df.select(*keys, "instant"), keys)
    selected = _throttle_sequentially(non_skewed, keys, gap)
    return (
        selected
        if skewed is None
        else selected.unionByName(
            _throttle_by_pointer_jumping(skewed.distinct(), keys, gap)
        )
    )


def _throttle_sequentially(
    df: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    def append_if_gap_elapsed(acc: Column, timestamp: Column) -> Column:
        within_gap = timestamp < shift_timestamp(try_element_at(acc, lit(-1)), gap)
        return when(within_gap, acc).otherwise(array_append(acc, timestamp))

    def throttle_block(acc: Column, start: Column) -> Column:
        last = array(try_element_at(acc, lit(-1)))
        block_result = aggregate(
            F.slice("instants", start, _BLOCK_SIZE), last, append_if_gap_elapsed
        )
        return concat(acc, F.slice(block_result, 2, _BLOCK_SIZE))

    grouped = df.groupBy(*keys).agg(collect_set("instant").alias("instants"))
    ordered = computed_once(grouped, instants=sort_array("instants"))
    block_starts = sequence(lit(1), size("instants") + 1, lit(_BLOCK_SIZE))
    selected = aggregate(block_starts, array().cast("array<timestamp>"), throttle_block)
    return ordered.select(*keys, explode(selected).alias("instant"))


def _throttle_by_pointer_jumping(
    df: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Link each timestamp to the next eligible one, then follow the links by pointer jumping."""
    arrivals = df.withColumns({"time": col("instant"), "is_arrival": lit(True)})
    gap_ends = df.withColumns(
        {"time": shift_timestamp("instant", gap), "is_arrival": lit(False)}
    )
    timeline = prepare_ordered(
        arrivals.unionByName(gap_ends), keys, ["time", "is_arrival"]
    ).scan(target=next_value(when(col("is_arrival"), col("instant"))))
    node_keys = [*keys, "instant"]
    pointers = timeline.rows().where(~col("is_arrival")).select(*node_keys, "target")
    selected = materialize(df.groupBy(*keys).agg(F.min("instant").alias("instant")))
    while True:
        pointers = materialize(pointers.dropna(subset="target"))
        targets = (
            lookup_join(pointers, selected, node_keys, "left_semi")
            .select(*keys, "target")
            .toDF(*node_keys)
        )
        newly_selected = materialize(targets)
        if newly_selected.isEmpty():
            return selected
        selected = selected.unionByName(newly_selected)
        next_pointers = pointers.toDF(*keys, "target", "beyond")
        doubled = lookup_join(pointers, next_pointers, [*keys, "target"])
        pointers = doubled.select(*node_keys, col("beyond").alias("target"))
