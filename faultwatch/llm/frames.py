"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    lit,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)

CARRIED = "carried"

# One or more characters other than ASCII whitespace (space, tab, LF, VT, FF and CR).
WORD = r"\S+"

MAX_BROADCAST_BYTES = 32 << 20

# Approximate per-row overhead in a broadcast hash table.
_ROW_OVERHEAD_BYTES = 64


def pack_columns(
    rows: DataFrame, keep: Sequence[str] | None, **inputs: Column
) -> DataFrame:
    """Select the ``keep`` columns, nested in a struct to avoid name collisions, and ``inputs``."""
    passthrough = struct("*") if keep is None else struct(*keep)
    return rows.select(
        passthrough.alias(CARRIED), *(value.alias(n) for n, value in inputs.items())
    )


def unpack_columns(rows: DataFrame, *results: str) -> DataFrame:
    """Expand the `pack_columns` struct and append ``results``, replacing same-named columns."""
    replaced = {name.lower() for name in results}
    names = [
        name
        for name in rows.schema[CARRIED].dataType.names
        if name.lower() not in replaced
    ]
    return rows.select(*(col(CARRIED)[name].alias(name) for name in names), *results)


def text_or_empty(text: str | Column) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(text, lit(""))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from JSON, avoiding a separate Spark call for each element."""
    return from_json(lit(json.dumps(value)), data_type)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits within `MAX_BROADCAST_BYTES`.

    The size is measured from the data. Larger DataFrames are left to be shuffled in joins.
    """
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    total_bytes = df.agg(zeroifnull(F.sum(row_bytes))).first()[0]
    return broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df
