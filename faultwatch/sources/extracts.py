"""Parse text extracts stored as rows of ``line_id``, ``source``, ``as_of`` and ``line``.

An extract is keyed by ``source`` and ``as_of``. It consists of a header, data lines, and a trailer
with the record count::

    occurrence_id;asset_group;regional;scope;impact;opened_at;closed_at
    17;"VILA A;B";NORTE;local;6;14/01/2024 17:00:00;
    END;1
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    get,
    length,
    lit,
    max_by,
    nullif,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    substring,
    when,
)

from faultwatch import schemas
from faultwatch.functions.instants import parse_utc
from faultwatch.primitives.columns import computed_once

EXTRACT_KEYS = ("source", "as_of")
COMPLETE = "complete"
QUARANTINE = schemas.struct(*schemas.EXTRACT_LINES, problem=schemas.STRING)

_HEADER = "occurrence_id;"
_TRAILER = "END;"
_REQUIRED_FIELDS = ("occurrence_id", "opened_at")

# Matches a delimiter and the next field. Quoted delimiters are literal, and an unclosed quote
# extends to the end of the line.
_FIELD_PATTERN = r';((?:[^;"]++|"[^"]*+"?)*+)'


def check_extract_completeness(lines: DataFrame) -> DataFrame:
    """Reconcile each extract's data line count with its trailer to detect truncated files."""
    line = col("line")
    digits = regexp_extract(line, rf"\A{_TRAILER}(\d{{1,18}})\z", 1)
    declared_count = when(line.startswith(_TRAILER), digits.try_cast("long"))
    line_counts = lines.groupBy(*EXTRACT_KEYS).agg(
        count_if(_is_data(line)).alias("data_lines"),
        max_by(declared_count, when(line != "", col("line_id"))).alias(
            "declared_lines"
        ),
    )
    status = (
        when(col("declared_lines").isNull(), "no_trailer")
        .when(col("declared_lines") == col("data_lines"), COMPLETE)
        .otherwise("count_mismatch")
    )
    return line_counts.withColumn("status", status)


def parse_extract_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into typed occurrence columns; malformed lines get nulls and a ``problem``.

    The problem is ``field_count`` or the name of the first invalid field. Spark's CSV parser is
    unsuitable here: it parses numbers and dates leniently and does not report which field failed.
    """
    fields = schemas.OCCURRENCE
    line = col("line")
    tokens = when(
        line.contains('"'),
        regexp_extract_all(concat(lit(";"), line), lit(_FIELD_PATTERN), 1),
    ).otherwise(split(line, ";"))
    raw_values = {
        f"_{f.name}": _unquote(get("_fields", index)) for index, f in enumerate(fields)
    }
    parsed_values = {f.name: _PARSERS[f.dataType](col(f"_{f.name}")) for f in fields}
    parse_error = when(size("_fields") != len(fields), "field_count")
    for name in fields.names:
        expects_value = (
            lit(True) if name in _REQUIRED_FIELDS else col(f"_{name}").isNotNull()
        )
        parse_error = parse_error.when(expects_value & col(name).isNull(), name)
    validated_columns = (
        when(col("problem").isNull(), col(name)).alias(name) for name in fields.names
    )
    return (
        lines.where(_is_data(line))
        .withColumn("_fields", tokens)
        .withColumns(raw_values)
        .withColumns(parsed_values)
        .transform(computed_once, problem=parse_error)
        .select(*lines.columns, *validated_columns, "problem")
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the occurrence records that parsed successfully."""
    return parsed.where(col("problem").isNull()).drop("line", "problem")


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines to quarantine, with their raw text and ``problem``."""
    return parsed.where(col("problem").isNotNull()).drop(*schemas.OCCURRENCE.names)


def _is_data(line: Column) -> Column:
    return (line != "") & ~line.startswith(_HEADER) & ~line.startswith(_TRAILER)


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = when(is_quoted, substring(field, 2, length(field) - 2)).otherwise(field)
    return nullif(unquoted, lit(""))


def _parse_integer(text: Column) -> Column:
    return when(text.rlike(r"\A-?\d+\z"), text.try_cast("long"))


def _parse_timestamp(text: Column) -> Column:
    day = text.substr(1, 2)
    month = text.substr(4, 2)
    year = text.substr(7, 4)
    iso_text = concat(concat_ws("-", year, month, day), text.substr(11, 9))
    return when(text.rlike(r"\A\d\d/\d\d/\d{4} \d\d:\d\d:\d\d\z"), parse_utc(iso_text))


_PARSERS = {
    schemas.LONG: _parse_integer,
    schemas.TIMESTAMP: _parse_timestamp,
    schemas.STRING: lambda text: text,
}
