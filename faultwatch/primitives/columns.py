"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but prevent downstream filters from recomputing them.

    Predicate pushdown through a projection inlines a column's full expression once per reference,
    which can repeat expensive parsing many times. Wrapping the columns in a generator prevents
    this. Filters on the other columns are still pushed down.
    """
    if not columns:
        return rows
    unchanged_columns = [name for name in rows.columns if name not in columns]
    values = struct(*(column.alias(name) for name, column in columns.items()))
    output_columns = dict.fromkeys([*rows.columns, *columns])
    return rows.select(*unchanged_columns, inline(array(values))).select(
        *output_columns
    )
