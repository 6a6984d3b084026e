"""Helpers for building test tables and comparing results."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from faultwatch import schemas
from faultwatch.session import create_local_df


def utc_time(time: str, day: int = 15) -> datetime:
    """Return a UTC datetime for the given time and day in January 2024."""
    return datetime.fromisoformat(f"2024-01-{day:02d} {time}").replace(
        tzinfo=timezone.utc
    )


def as_records(rows, schema) -> list[dict]:
    """Convert rows to dicts. Tuples map to the schema's leading columns; dicts pass through."""
    return [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]


def create_df(spark, schema, rows):
    return create_local_df(spark, as_records(rows, schema), schema)


def write_parquet(path: Path, schema, rows) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(as_records(rows, schema), to_arrow_schema(schema)), path
    )
    return str(path)


def write_tables(data_dir: Path, **tables) -> str:
    """Write all standard tables as Parquet. Tables not provided are written empty."""
    for name, schema in schemas.TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def sort_rows(rows) -> list[tuple]:
    """Sort tuples in ascending order, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_rows(result, *columns: str) -> list[tuple]:
    """Return the sorted rows of a DataFrame or an Arrow table, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    projected = table.select(columns) if columns else table
    return sort_rows(zip(*(column.to_pylist() for column in projected.columns)))


def run_sql(data_dir, statement: str, **dataframes) -> pa.Table:
    """Run a DuckDB query over the standard tables in ``data_dir`` and any named DataFrames."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not all(map(_values_match, actual_row, expected_row)):
            assert actual_row == expected_row
    assert len(actual_rows) == len(expected_rows)


def get_executed_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def count_scanned_rows(df) -> int:
    """Execute a DataFrame and count the rows read by its Parquet scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    scans = (node for node in nodes if node.nodeName().startswith("Scan parquet"))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
