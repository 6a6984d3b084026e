"""Schema definitions for all input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from the given fields, followed by one nullable field per keyword."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def pick(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema, filling missing columns with nulls."""
    existing_columns = {name.lower() for name in df.columns}

    def build_cast_expr(field: StructField) -> str:
        value = f"`{field.name}`" if field.name.lower() in existing_columns else "NULL"
        return f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"

    return df.selectExpr(*map(build_cast_expr, schema))


# Outage attributes common to all source systems; impact is the number of customers interrupted.
OCCURRENCE_VALUES = struct(
    asset_group=STRING,
    regional=STRING,
    scope=STRING,
    impact=LONG,
    opened_at=TIMESTAMP,
    closed_at=TIMESTAMP,
)
OCCURRENCE = struct(*struct(occurrence_id=LONG), *OCCURRENCE_VALUES)

OCCURRENCES = struct(*OCCURRENCE, loaded_at=TIMESTAMP, parent_id=LONG, note=STRING)
OCCURRENCE_CHANGES = struct(
    *OCCURRENCE, change_id=LONG, changed_at=TIMESTAMP, is_deleted=BOOLEAN
)
CRITICALITY = struct(conjunto=STRING, critico=STRING)
CRITICALITY_EDITS = struct(*CRITICALITY, edit_id=LONG, edited_at=TIMESTAMP)
WORKBOOKS = struct(workbook_id=LONG, source=STRING, saved_at=TIMESTAMP, content=BINARY)
EXTRACT_LINES = struct(line_id=LONG, source=STRING, as_of=TIMESTAMP, line=STRING)
MONITOR_RUNS = struct(run_id=LONG, as_of=TIMESTAMP, reachable=BOOLEAN)
SNAPSHOT = struct(
    regional=STRING, asset_group=STRING, open_count=LONG, impact=LONG, breached=LONG
)
STATE_FILES = struct(
    file_id=LONG,
    source=STRING,
    run_id=LONG,
    as_of=TIMESTAMP,
    is_committed=BOOLEAN,
    body=STRING,
)
RUN_AUDIT = struct(
    run_id=LONG,
    as_of=TIMESTAMP,
    source=STRING,
    stage=STRING,
    status=STRING,
    row_count=LONG,
    error=STRING,
)
LOG_LINES = struct(line_id=LONG, source=STRING, line=STRING)
OUTBOX = struct(
    alert_id=STRING,
    run_id=LONG,
    kind=STRING,
    regional=STRING,
    asset_group=STRING,
    text=STRING,
    created_at=TIMESTAMP,
)
SEND_ATTEMPTS = struct(
    attempt_id=LONG, alert_id=STRING, attempted_at=TIMESTAMP, http_status=INT
)
GROUP_CUSTOMERS = struct(
    count_id=LONG, asset_group=STRING, counted_at=TIMESTAMP, customers=LONG
)

TABLES = {
    "occurrences": OCCURRENCES,
    "occurrence_changes": OCCURRENCE_CHANGES,
    "criticality": CRITICALITY,
    "criticality_edits": CRITICALITY_EDITS,
    "workbooks": WORKBOOKS,
    "extract_lines": EXTRACT_LINES,
    "monitor_runs": MONITOR_RUNS,
    "state_files": STATE_FILES,
    "run_audit": RUN_AUDIT,
    "log_lines": LOG_LINES,
    "outbox": OUTBOX,
    "send_attempts": SEND_ATTEMPTS,
    "group_customers": GROUP_CUSTOMERS,
    "debug_lines": LOG_LINES,
}
