"""Skew-resistant window operations: running totals and lag/lead values per key.

A standard window sorts all rows of a key in a single task. `prepare_ordered` first counts the rows
per key. Non-skewed keys use a standard window. Skewed keys are range-partitioned into consecutive
slices: each slice is scanned independently, and one partial aggregate per slice is used to carry
over the contribution of the preceding slices. Both paths produce the same result::

    entries = prepare_ordered(lines, ["source"], ["line_id"]).scan(
        number=running_sum(F.lit(1)),
        line_before=previous_value("line"),
    ).rows()
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from faultwatch.session import checkpoint, materialize, get_parallelism

# Session config: a key with more rows than this threshold is treated as skewed.
SKEW_THRESHOLD_CONF = "spark.faultwatch.heavyKeyRows"
DEFAULT_SKEW_THRESHOLD = 100_000

# Slices are hashed to tasks, so several small slices per task balance better than one large one.
_PARTITIONS_PER_TASK = 4


@dataclass(frozen=True)
class Scan:
    """A cumulative aggregate over the preceding rows (or the following rows if ``backward``)."""

    value: Column
    fold: Callable[[Column], Column]
    """Aggregates ordered values over a window."""
    summarise: Callable[[Column, Column], Column]
    """Aggregates a whole slice from unordered values and their sort keys."""
    combine: Callable[[Column, Column], Column]
    """Merges a slice's local result with the carry-over from other slices."""
    includes_own_row: bool = True
    backward: bool = False

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the scan as a standard window expression."""
        direction = desc if self.backward else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        frame_end = Window.currentRow if self.includes_own_row else -1
        return self.fold(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_sum(value: Column | str) -> Scan:
    """Sum the non-null values up to and including the current row."""
    return Scan(
        _to_column(value),
        fold=F.sum,
        summarise=lambda values, _: F.sum(values),
        combine=lambda local, carry: coalesce(local + carry, local, carry),
    )


def remaining_sum(value: Column | str) -> Scan:
    """Sum the non-null values after the current row."""
    return replace(running_sum(value), includes_own_row=False, backward=True)


def previous_max(value: Column | str) -> Scan:
    """Find the maximum value before the current row."""
    return Scan(
        _to_column(value),
        fold=F.max,
        summarise=lambda values, _: F.max(values),
        combine=greatest,
        includes_own_row=False,
    )


def latest_value(value: Column | str) -> Scan:
    """Find the last non-null value up to and including the current row (forward fill)."""
    return Scan(
        _to_column(value),
        fold=lambda values: last(values, ignorenulls=True),
        summarise=lambda values, sort_key: max_by(
            values, when(values.isNotNull(), sort_key)
        ),
        combine=coalesce,
    )


def previous_value(value: Column | str) -> Scan:
    """Find the last non-null value before the current row. Wrap it in a struct to keep nulls."""
    return replace(latest_value(value), includes_own_row=False)


def next_value(value: Column | str) -> Scan:
    """Find the first non-null value after the current row."""
    return replace(
        previous_value(value),
        summarise=lambda values, sort_key: min_by(
            values, when(values.isNotNull(), sort_key)
        ),
        backward=True,
    )


@dataclass(frozen=True)
class OrderedFrame:
    """Rows prepared for scans in ``order`` within ``keys``. Created by `prepare_ordered`."""

    keys: Sequence[str]
    order: Sequence[str]
    light: DataFrame | None
    sliced: DataFrame | None

    def scan(self, **scans: Scan) -> OrderedFrame:
        """Add one column per scan, named after its keyword argument."""
        unskewed_df, sliced_df = self.light, self.sliced
        if unskewed_df is not None:
            unskewed_df = unskewed_df.withColumns(
                {name: scan.over(self.keys, self.order) for name, scan in scans.items()}
            )
        if sliced_df is not None:
            sliced_df = _scan_partitions(sliced_df, self.keys, self.order, scans)
        return replace(self, light=unskewed_df, sliced=sliced_df)

    def map(self, func: Callable[[DataFrame], DataFrame]) -> OrderedFrame:
        """Apply a row-wise transformation between scans. It must preserve its input columns."""
        unskewed_df, sliced_df = (
            None if df is None else func(df) for df in (self.light, self.sliced)
        )
        return replace(self, light=unskewed_df, sliced=sliced_df)

    def where(self, condition: Column) -> OrderedFrame:
        """Filter the rows used by subsequent scans."""
        return self.map(lambda df: df.where(condition))

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added by scans."""
        if self.sliced is None:
            return self.light
        skewed_df = self.sliced.drop("_slice")
        return skewed_df if self.light is None else self.light.unionByName(skewed_df)


def prepare_ordered(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
) -> OrderedFrame:
    """Prepare ``df`` for scans in ascending ``order``, which must be non-null and unique per key.

    The input is read more than once, so use `checkpoint_ordered` if it is expensive to compute.
    Skew detection is skipped if ``row_count`` is given and does not exceed the skew threshold.
    Without keys, all rows form one sequence, which is always range-partitioned.
    """
    if not keys:
        return OrderedFrame(keys, order, None, _slice(df, keys, order))
    if row_count is not None and row_count <= _get_skew_threshold(df):
        return OrderedFrame(keys, order, df, None)
    unskewed_df, skewed_df = split_skewed_keys(df, keys)
    return OrderedFrame(
        keys,
        order,
        unskewed_df,
        None if skewed_df is None else _slice(skewed_df, keys, order),
    )


def checkpoint_ordered(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedFrame:
    """Checkpoint ``df`` before calling `prepare_ordered` to avoid recomputing expensive input."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, count("*").alias("rows")))
    return prepare_ordered(checkpointed_df, keys, order, observation.get["rows"])


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with non-skewed keys and rows with skewed keys (None if no skew).

    Up to one skewed key per task is collected and used in a filter; beyond that, a join is used.
    """
    key_hash = xxhash64(*keys)
    key_counts = df.groupBy(key_hash.alias("_key_hash")).count()
    skewed_keys = key_counts.where(col("count") > _get_skew_threshold(df)).select(
        "_key_hash"
    )
    collect_limit = get_parallelism(df.sparkSession)
    collected_keys = skewed_keys.orderBy("_key_hash").limit(collect_limit + 1).collect()
    if not collected_keys:
        return df, None
    if len(collected_keys) <= collect_limit:
        is_skewed = key_hash.isin([value for (value,) in collected_keys])
        return df.where(~is_skewed), df.where(is_skewed)
    skewed_keys = materialize(skewed_keys)
    is_skewed = key_hash == col("_key_hash")
    return df.join(skewed_keys, is_skewed, "left_anti"), df.join(
        skewed_keys, is_skewed, "left_semi"
    )


def with_trailing_values(
    ordered: OrderedFrame,
    value_col: str,
    lookback: int,
    output_col: str,
    block_rows: int = 4096,
) -> DataFrame:
    """Add an array column of up to ``lookback`` values preceding each row, oldest first.

    Rows are numbered and processed in blocks; each block's last rows are replicated into the next.
    """
    block_rows = max(block_rows, lookback)
    numbered_df = ordered.scan(_number=running_sum(lit(1))).rows()
    primary_block = floor(col("_number") / block_rows)
    blocks = sequence(primary_block, floor((col("_number") + lookback) / block_rows))
    window = Window.partitionBy(*ordered.keys, "_block").orderBy("_number")
    return (
        numbered_df.withColumn("_block", explode(blocks))
        .withColumn(
            output_col, collect_list(value_col).over(window.rowsBetween(-lookback, -1))
        )
        .where(col("_block") == primary_block)
        .drop("_number", "_block")
    )


def _get_skew_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(SKEW_THRESHOLD_CONF, str(DEFAULT_SKEW_THRESHOLD))
    )


def _slice(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    if keys:
        num_partitions = _PARTITIONS_PER_TASK * get_parallelism(df.sparkSession)
        partitioned_df = df.repartitionByRange(num_partitions, *keys, *order)
    else:
        # The input may be small, so omit the partition count to let AQE coalesce partitions.
        partitioned_df = df.repartitionByRange(*order)
    # Range bounds are sampled, so checkpoint to keep each row's slice assignment stable across
    # readers and task retries.
    return checkpoint(partitioned_df.withColumn("_slice", spark_partition_id()))


def _scan_partitions(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: dict[str, Scan],
) -> DataFrame:
    slice_keys = ["_slice", *keys]
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    partial_aggs = sliced_df.groupBy(*slice_keys).agg(
        *(
            scan.summarise(scan.value, sort_key).alias(name)
            for name, scan in scans.items()
        )
    )
    carry_scans = {
        f"_carried_{name}": replace(scan, value=col(name), includes_own_row=False)
        for name, scan in scans.items()
    }
    carry_df = partial_aggs.select(
        struct(*slice_keys).alias("_into"),
        *(
            scan.over(keys, ["_slice"]).alias(name)
            for name, scan in carry_scans.items()
        ),
    ).dropna(how="all", subset=list(carry_scans))
    local_cols = {name: scan.over(slice_keys, order) for name, scan in scans.items()}
    combined_cols = {
        name: scan.combine(col(name), col(f"_carried_{name}"))
        for name, scan in scans.items()
    }
    # Safe to broadcast: only a slice's first and last keys have a carry-over (a few rows per task).
    return (
        sliced_df.withColumns(local_cols)
        .join(broadcast(carry_df), struct(*slice_keys) == col("_into"), "left")
        .withColumns(combined_cols)
        .drop("_into", *carry_scans)
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
