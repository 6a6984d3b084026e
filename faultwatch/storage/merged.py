"""A merge-on-read table whose upsert cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64
from pyspark.sql.types import StructType

from faultwatch import schemas
from faultwatch.primitives.joins import get_latest_per_key, lookup_join
from faultwatch.storage.parts import Part, PartTable

# Below this row count, a full scan is faster than computing a pruning filter.
MIN_ROWS_TO_PRUNE = 500_000

# Reads that request more cells than this gain little from pruning and fall back to a full scan.
_MAX_CELLS = 100_000
_MAX_RANGES = 64


def by_id_range(column: str) -> Column:
    """Bucket increasing ids into cells by range, so a batch of recent ids touches few cells."""
    return shiftright(column, 10)


def by_hash(column: str) -> Column:
    """Bucket unordered keys into cells by hash."""
    return pmod(xxhash64(column), lit(1 << 20))


class MergeTable:
    """A table with one row per key: the highest by ``order``, then by batch number.

    Batches are numbered from 0, stored separately and merged on read. Every ``compact_every``
    batches they are compacted into a layer, along with any earlier layers that are not much
    larger, so each row is rewritten only a logarithmic number of times. Merging a batch again
    replaces it, and partial merges are never visible. Without keys, every row is kept.

    ``cell`` is a bucket number derived from the key. Files are sorted by it, so readers can use
    Parquet statistics to skip the cells they do not need.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str] = (),
        compact_every: int = 16,
        cell: Column | None = None,
    ):
        schema = schemas.struct(*schema, is_removed=schemas.BOOLEAN, cell=schemas.LONG)
        # A layer's tag is the number of its parent, the layer directly below it.
        self._folded = PartTable(spark, f"{path}/base", schema, key="batch")
        self._batches = PartTable(spark, f"{path}/batches", schema, key="batch")
        self._keys = list(keys)
        self._order = list(order)
        self._compact_every = compact_every
        self._cell = cell

    def seed(self, rows: DataFrame) -> None:
        """Write the initial rows, one per key, unless the table already has a base layer."""
        if self._folded.latest() is None:
            self._folded.write(self._sorted(rows), -1)

    def next_batch(self) -> int:
        """Return the batch number after the highest one merged so far."""
        layers, pending = self._layers()
        return max((part.number for part in (*layers, *pending)), default=-1) + 1

    def merge(
        self, rows: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> DataFrame:
        """Upsert a batch, delete the keys of the ``removed`` rows, and return the stored upserts.

        Without an ``order``, keys must be unique within a batch. With an ``order``, deletes are
        not supported, since an older row could then reappear.
        """
        if self._order and removed is not None:
            raise ValueError("a table with an order cannot remove keys")
        layers, pending = self._layers()
        if layers and batch_id <= layers[-1].number:
            raise ValueError(f"batch {batch_id} is already folded into a layer")
        prior_batches = [part for part in pending if part.number < batch_id]
        if len(prior_batches) >= self._compact_every:
            self._fold(
                layers,
                prior_batches,
                _count_layers_to_keep(layers, _total_row_count(prior_batches)),
            )
        changes_df = (
            get_latest_per_key(rows, self._keys, self._order) if self._order else rows
        )
        if removed is not None:
            tombstones_df = removed.select(*self._keys, lit(True).alias("is_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        return _drop_tombstones(
            self._batches.read(
                [self._batches.write(self._sorted(changes_df), batch_id)]
            )
        )

    def compact(self) -> None:
        """Compact all layers and batches into one layer, so reads need only a plain scan."""
        layers, pending = self._layers()
        if pending or len(layers) > 1:
            self._fold(layers, pending, keep=0)

    def read(
        self, only: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as they were ``before`` a batch.

        ``only`` holds values of some key columns, with few duplicates, and filters the table
        before row versions are merged. It must include the columns the cell is derived from.
        """
        layers, pending = self._layers(before)
        base_df, changes_df = self._scan(layers, pending)
        if only is not None:
            if (
                self._cell is not None
                and _total_row_count([*layers, *pending]) >= MIN_ROWS_TO_PRUNE
            ):
                cell_filter = _build_cell_range_filter(
                    only.select(self._cell).distinct()
                )
                base_df = base_df.where(cell_filter)
                changes_df = changes_df.where(cell_filter)
            base_df = lookup_join(base_df, only, only.columns, "left_semi")
            changes_df = lookup_join(changes_df, only, only.columns, "left_semi")
        return _drop_tombstones(self._resolve(base_df, changes_df, [*layers, *pending]))

    def read_cells(self, lowest: int, highest: int) -> DataFrame:
        """Read the current rows in an inclusive range of cells."""
        layers, pending = self._layers()
        cell_filter = col("cell").between(lowest, highest)
        base_df, changes_df = (
            df.where(cell_filter) for df in self._scan(layers, pending)
        )
        return _drop_tombstones(self._resolve(base_df, changes_df, [*layers, *pending]))

    def _layers(self, before: int | None = None) -> tuple[list[Part], list[Part]]:
        """Return the layers, oldest first, and the batches not yet compacted into them."""
        layers, layer = [], self._folded.latest(before)
        while layer:
            layers.insert(0, layer)
            layer = None if layer.tag is None else self._folded.part(layer.tag)
        return layers, self._batches.parts(
            layers[-1].number if layers else None, before
        )

    def _scan(
        self, layers: list[Part], pending: list[Part]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the base layer's rows and the changes from all later layers and batches."""
        changes_df = self._batches.read(pending, numbered=True)
        if layers[1:]:
            changes_df = changes_df.union(self._folded.read(layers[1:], numbered=True))
        return self._folded.read(layers[:1], numbered=True), changes_df

    def _resolve(
        self, base_df: DataFrame, changes_df: DataFrame, parts: list[Part]
    ) -> DataFrame:
        if self._keys and sum(1 for part in parts if part.row_count) > 1:
            # Only base rows whose keys appear in the changes are shuffled for deduplication.
            changed_keys_df = changes_df.select(*self._keys)
            candidates_df = changes_df.unionByName(
                lookup_join(base_df, changed_keys_df, self._keys, "left_semi")
            )
            base_df = lookup_join(base_df, changed_keys_df, self._keys, "left_anti")
            changes_df = get_latest_per_key(
                candidates_df, self._keys, [*self._order, "batch"]
            )
        return base_df.unionByName(changes_df).drop("batch")

    def _fold(self, layers: list[Part], pending: list[Part], keep: int) -> None:
        """Compact the ``pending`` batches and all but the oldest ``keep`` layers into one layer."""
        parts = [*layers[keep:], *pending]
        merged_df = self._resolve(*self._scan(layers[keep:], pending), parts)
        if not keep:
            merged_df = merged_df.where(col("is_removed").isNull())
        if self._cell is not None:
            # The hash lets a skewed cell be split across several files.
            merged_df = merged_df.repartitionByRange(
                "cell", xxhash64(*merged_df.columns)
            )
        parent_number = layers[keep - 1].number if keep else None
        self._folded.write(self._sorted(merged_df), parts[-1].number, tag=parent_number)

    def _sorted(self, rows: DataFrame) -> DataFrame:
        if self._cell is None:
            return rows
        return rows.withColumn("cell", self._cell).sortWithinPartitions("cell")


def _count_layers_to_keep(layers: list[Part], compacted_row_count: int) -> int:
    keep = len(layers)
    while keep and layers[keep - 1].row_count <= 2 * compacted_row_count:
        keep -= 1
        compacted_row_count += layers[keep].row_count
    return keep


def _build_cell_range_filter(cells: DataFrame) -> Column:
    """Build a filter that covers the given cells with a few ranges, split at the widest gaps."""
    cell_ids = [cell for (cell,) in cells.take(_MAX_CELLS + 1)]
    if not cell_ids or len(cell_ids) > _MAX_CELLS or None in cell_ids:
        return lit(bool(cell_ids))
    cell_ids.sort()
    indices_by_gap = sorted(
        range(1, len(cell_ids)), key=lambda i: cell_ids[i - 1] - cell_ids[i]
    )
    boundaries = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(cell_ids)]
    ranges = (
        (cell_ids[start], cell_ids[end - 1])
        for start, end in zip(boundaries, boundaries[1:])
    )
    return reduce(or_, (col("cell").between(low, high) for low, high in ranges))


def _total_row_count(parts: list[Part]) -> int:
    return sum(part.row_count for part in parts)


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.where(col("is_removed").isNull()).drop("is_removed", "cell")
