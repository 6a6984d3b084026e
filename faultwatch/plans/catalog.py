"""Registry for looking up built-in queries and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from faultwatch.plans import (
    alerting,
    cycle,
    deltas,
    estimates,
    health,
    ingestion,
    outages,
    service,
    sheet,
    streams,
)

_MODULES = (
    cycle,
    deltas,
    alerting,
    service,
    outages,
    sheet,
    ingestion,
    health,
    streams,
    estimates,
)

# Register every public function defined in these modules as a query.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: value
    for module in _MODULES
    for name, value in vars(module).items()
    if inspect.isfunction(value)
    and value.__module__ == module.__name__
    and name[0] != "_"
}


def get_sql_statement(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
