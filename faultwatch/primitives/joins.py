"""Lookup, as-of and range joins that avoid a per-key Cartesian product."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    explode,
    get,
    lit,
    max_by,
    percentile_approx,
    sequence,
    split,
    struct,
    when,
)

from faultwatch.primitives.ordered import checkpoint_ordered, latest_value

# Grid bounds are embedded in the query plan, so beyond this limit multiple points share a cell.
MAX_GRID_CELLS = 2048


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``df`` (many rows per key) to ``lookup_df`` (few rows per key).

    No broadcast hint is used, so Spark broadcasts the lookup table only if it is small enough.
    Otherwise, adaptive query execution (AQE) splits skewed partitions, provided no aggregation
    reuses the join's shuffles. Packing the join keys into a struct guarantees that none does.
    """
    keyed_df = lookup_df.withColumn("_lookup_key", struct(*keys)).drop(*keys)
    return df.join(keyed_df, struct(*keys) == col("_lookup_key"), how).drop(
        "_lookup_key"
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order)).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*df.columns)


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_order: tuple[str, str],
    event_order: tuple[str, str],
) -> DataFrame:
    """Left join each row to the latest event for its key at or before the row's time.

    Each ordering is a (time column, id column) pair. Ties between events go to the highest id;
    row ids allow many rows with the same time to be distributed across tasks. Both sides are
    unioned into one timeline, so the cost is that of a sort regardless of the events per key.
    """

    def to_timeline(
        side_df: DataFrame, struct_name: str, order: tuple[str, str]
    ) -> DataFrame:
        time_col, id_col = order
        return side_df.select(
            *keys,
            col(time_col).alias("_time"),
            lit(struct_name == "_row").alias("_is_row"),
            col(id_col).alias("_id"),
            struct(*(name for name in side_df.columns if name not in keys)).alias(
                struct_name
            ),
        )

    timeline = to_timeline(df, "_row", row_order).unionByName(
        to_timeline(events, "_event", event_order), allowMissingColumns=True
    )
    ordered = checkpoint_ordered(timeline, keys, ["_time", "_is_row", "_id"])
    matched = ordered.scan(_match=latest_value("_event")).rows()
    return matched.where("_is_row").select(*keys, "_row.*", "_match.*")


@dataclass(frozen=True)
class RangeJoinGrid:
    """Integer bins (cells) that turn a point-in-interval join into an equi-join.

    Bin points with `cell` and intervals with `cells`, join on the cell, and then apply the exact
    range predicate. The bounds are quantiles of the points, so the cells stay roughly balanced
    even when the points are unevenly distributed.
    """

    bounds: Sequence[int]
    """Inclusive upper bounds in ascending order. An overflow cell follows the last bound."""

    @staticmethod
    def bounds_of(point: Column) -> Column:
        """Return an aggregate expression that computes the cell bounds for ``point``."""
        quantiles = _array_literal(
            [i / MAX_GRID_CELLS for i in range(MAX_GRID_CELLS + 1)], "double"
        )
        return coalesce(
            array_distinct(percentile_approx(point, quantiles)),
            _array_literal([0], "long"),
        )

    @classmethod
    def spanning(cls, df: DataFrame, point: Column) -> RangeJoinGrid:
        """Build a grid with roughly one point from ``df`` per cell."""
        return cls(df.agg(cls.bounds_of(point)).first()[0])

    def cell(self, point: Column) -> Column:
        """Find a point's cell index by binary search. Null maps to the first cell."""
        bounds = _array_literal(self.bounds, "long")
        strides = [
            1 << power for power in reversed(range(len(self.bounds).bit_length()))
        ]

        def advance(cell: Column, stride: Column) -> Column:
            return when(
                get(bounds, cell + stride - 1) < point, cell + stride
            ).otherwise(cell)

        return aggregate(_array_literal(strides, "int"), lit(0), advance)

    def cells(self, start: Column, end: Column) -> Column:
        """Explode an interval into one row per overlapping cell. A null endpoint is unbounded."""
        last_cell = when(end.isNull(), len(self.bounds)).otherwise(self.cell(end))
        return explode(sequence(self.cell(start), last_cell))


def _array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal, passing it to Spark as one string rather than element by element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
