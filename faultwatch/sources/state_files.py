"""Parse the JSON snapshots that standalone monitors persist between runs, one file per row.

A ``body`` is an array of objects with the snapshot schema. Missing fields are null and extra
fields are ignored. Anything else is marked corrupt and is never treated as an empty snapshot.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    exists,
    forall,
    format_string,
    from_json,
    json_array_length,
    lit,
    max_by,
    posexplode_outer,
    schema_of_variant,
    struct,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructField, VariantType

from faultwatch import schemas
from faultwatch.primitives.columns import computed_once

ABSENT = "absent"
CORRUPT = "corrupt"
EMPTY = "empty"
LOADED = "loaded"

# Parse fields as variants first to preserve their JSON types: a typed read would coerce 7 to "7".
_VARIANT_ENTRIES_SCHEMA = ArrayType(
    schemas.struct(**{name: VariantType() for name in schemas.SNAPSHOT.names})
)
# An invalid variant, such as an object with a duplicate key, is parsed as null. Also parsing the
# fields as strings distinguishes that case from a missing field.
_STRING_ENTRIES_SCHEMA = ArrayType(
    schemas.struct(**dict.fromkeys(schemas.SNAPSHOT.names, schemas.STRING))
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def get_latest_state(files: DataFrame, before: datetime) -> DataFrame:
    """Parse each source's latest committed file before a cutoff; status is ``absent`` if none."""
    is_eligible = col("is_committed") & (col("as_of") < before)
    latest_ids = files.groupBy("source").agg(
        max_by("file_id", when(is_eligible, struct("as_of", "file_id"))).alias(
            "file_id"
        )
    )
    parsed = parse_state(
        files.where(is_eligible).join(latest_ids, "file_id", "left_semi")
    )
    absent = latest_ids.where(col("file_id").isNull()).withColumn("status", lit(ABSENT))
    return parsed.unionByName(absent, allowMissingColumns=True)


def get_state_per_run(files: DataFrame) -> DataFrame:
    """Parse the latest committed file for each source and run."""
    committed = files.where("is_committed")
    latest_ids = committed.groupBy("source", "run_id").agg(
        F.max("file_id").alias("file_id")
    )
    return parse_state(committed.join(latest_ids, "file_id", "left_semi"))


def parse_state(files: DataFrame) -> DataFrame:
    """Parse each ``body`` into a ``status`` and typed ``entries`` (null if corrupt)."""
    body = col("body")
    variant_entries = col("_unchecked")
    string_entries = from_json(
        when(exists(variant_entries, _has_missing_field), body).otherwise("[]"),
        _STRING_ENTRIES_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    validity_flags = zip_with(variant_entries, string_entries, _is_valid_entry)
    is_valid = _is_single_json_array(body) & forall(validity_flags, lambda flag: flag)
    entries = when(is_valid, variant_entries.cast(ArrayType(schemas.SNAPSHOT)))
    entry_count = array_size("entries")
    return (
        files.withColumn(
            "_unchecked", from_json(body, _VARIANT_ENTRIES_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .transform(computed_once, entries=entries)
        .withColumn(
            "status",
            when(entry_count > 0, LOADED)
            .when(entry_count == 0, EMPTY)
            .otherwise(CORRUPT),
        )
        .drop("body", "_unchecked", "is_committed")
    )


def explode_state_entries(parsed: DataFrame) -> DataFrame:
    """Explode entries into rows numbered from 1; a state with none yields one row numbered 0."""
    exploded = parsed.select(
        "source",
        "run_id",
        "status",
        posexplode_outer("entries").alias("position", "entry"),
    )
    entry_no = zeroifnull(col("position") + 1).alias("entry_no")
    return exploded.select("source", "run_id", "status", entry_no, "entry.*")


def format_corruption_error() -> Column:
    """Format the error message for a corrupt file."""
    return format_string("state file %d is corrupt", "file_id")


def build_corruption_audit_rows(parsed: DataFrame) -> DataFrame:
    """Build an audit row with status ``failed`` for each corrupt file."""
    return parsed.where(col("status") == CORRUPT).select(
        "run_id",
        "as_of",
        "source",
        lit("snapshot").alias("stage"),
        lit("failed").alias("status"),
        format_corruption_error().alias("error"),
    )


def _is_single_json_array(body: Column) -> Column:
    """Check that the body is a single JSON array with no trailing content.

    Spark's parsers stop after the first value, so the body is wrapped in an outer array.
    """

    def get_wrapped_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), body, lit(suffix)))

    return (
        body.rlike(r"\A\s*\[")
        & (get_wrapped_length("]") == 1)
        & (get_wrapped_length(",0]") == 2)
    )


def _has_missing_field(entry: Column) -> Column:
    return reduce(or_, (entry[name].isNull() for name in schemas.SNAPSHOT.names))


def _is_valid_entry(entry: Column, texts: Column) -> Column:
    def has_expected_type(field: StructField) -> Column:
        fallback_type = when(texts[field.name].isNull(), "VOID").otherwise("MALFORMED")
        actual_type = coalesce(schema_of_variant(entry[field.name]), fallback_type)
        expected_type = field.dataType.simpleString().upper()
        return (
            actual_type == expected_type
            if field.name == "open_count"
            else actual_type.isin(expected_type, "VOID")
        )

    return reduce(and_, map(has_expected_type, schemas.SNAPSHOT))
