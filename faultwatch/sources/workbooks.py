"""Parse criticality workbooks: xlsx files whose first sheet flags the critical asset groups."""

from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    inline,
    lit,
    max_by,
    pandas_udf,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from faultwatch import schemas
from faultwatch.session import checkpoint, get_parallelism
from faultwatch.sources import xlsx
from faultwatch.sources.tables import SchemaError

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

# Required column headers: the asset group name and its criticality flag.
HEADERS = ("CONJUNTO", "CRITICO?")
VALID = "valid"
MISSING_HEADER = "missing_header"
UNREADABLE = "unreadable"

# Excludes the lock file (~$name.xlsx) that exists while a workbook is open for editing.
FILE_PATTERN = "[^~]*.xlsx"

_SHEET_ROW_SCHEMA = schemas.struct(
    *schemas.struct(sheet_row=schemas.INT), *schemas.CRITICALITY
)
_DECODED_SCHEMA = schemas.struct(
    read_error=schemas.STRING,
    missing_headers=schemas.STRING,
    rows=ArrayType(_SHEET_ROW_SCHEMA),
)


def parse_workbooks(workbooks: DataFrame) -> DataFrame:
    """Parse each ``content`` into a ``status``, the sheet's ``rows``, and an ``error`` if invalid.

    An invalid file does not prevent the others from being parsed.
    """
    metadata_columns = [name for name in workbooks.columns if name != "content"]
    # Repartition for more parallelism, because decoding costs far more per byte than scanning.
    repartitioned = workbooks.repartition(
        get_parallelism(workbooks.sparkSession), *metadata_columns
    )
    read_error = col("decoded.read_error")
    missing_headers = col("decoded.missing_headers")
    status = when(read_error.isNotNull(), UNREADABLE).when(
        missing_headers.isNotNull(), MISSING_HEADER
    )
    return repartitioned.withColumn("decoded", _decode(col("content"))).select(
        *metadata_columns,
        status.otherwise(VALID).alias("status"),
        missing_headers,
        coalesce(read_error, concat(lit("missing header "), missing_headers)).alias(
            "error"
        ),
        "decoded.rows",
    )


def explode_sheet_rows(parsed: DataFrame, *columns: str) -> DataFrame:
    """Explode valid workbooks into one row per sheet row, retaining the given ``columns``."""
    return parsed.select(*columns, inline("rows"))


def get_latest_workbook_ids(workbooks: DataFrame) -> DataFrame:
    """Return each source's most recently saved ``workbook_id``, even if that file is invalid."""
    latest_id = max_by("workbook_id", struct("saved_at", "workbook_id"))
    return (
        workbooks.groupBy("source").agg(latest_id.alias("workbook_id")).drop("source")
    )


def parse_latest_workbooks(workbooks: DataFrame) -> DataFrame:
    """Apply `parse_workbooks` to each source's latest workbook. Older ones are never decoded."""
    return parse_workbooks(
        workbooks.join(get_latest_workbook_ids(workbooks), "workbook_id", "left_semi")
    )


def validate_workbooks(workbooks: DataFrame) -> DataFrame:
    """Return each workbook's ``status``, ``missing_headers`` and per-source ``is_latest`` flag."""
    latest_ids = get_latest_workbook_ids(workbooks).withColumn("is_latest", lit(True))
    return (
        parse_workbooks(workbooks)
        .join(latest_ids, "workbook_id", "left")
        .select("workbook_id", "source", "status", "missing_headers", "is_latest")
        .fillna({"is_latest": False})
    )


@dataclass(frozen=True)
class WorkbookSource:
    """A source that reads the criticality sheet from an xlsx file or a directory of them."""

    path: str

    def read(
        self, spark: SparkSession, schema: StructType = schemas.CRITICALITY
    ) -> DataFrame:
        """Read all sheet rows. Fail on any invalid file, since its groups would go unmonitored."""
        files = spark.read.load(self.path, "binaryFile", pathGlobFilter=FILE_PATTERN)
        parsed = checkpoint(parse_workbooks(files.select("path", "content")))
        first_invalid = (
            parsed.where(col("status") != VALID).select("path", "error").first()
        )
        if first_invalid:
            raise SchemaError(f"workbook {first_invalid.path}: {first_invalid.error}")
        # Spark lists zero-byte files but returns no rows for them.
        if not 0 < parsed.count() == len(files.inputFiles()):
            raise FileNotFoundError(f"a workbook at {self.path} is missing or empty")
        return explode_sheet_rows(parsed).select(*schema.names)


def _decode(content: Column) -> Column:
    fields = _DECODED_SCHEMA.names
    row_fields = _SHEET_ROW_SCHEMA.names

    def decode_workbook(data: bytes) -> tuple:
        try:
            missing_headers, rows = xlsx.read_columns(data, HEADERS)
        except Exception as exc:
            # Catch broadly, because each zip compression codec raises its own exception types.
            return f"{type(exc).__name__}: {exc}", None, []
        return (
            None,
            ",".join(missing_headers) or None,
            [dict(zip(row_fields, row)) for row in rows],
        )

    @pandas_udf(_DECODED_SCHEMA)
    def decode(contents: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(decode_workbook, contents), columns=fields)

    # Marked non-deterministic only to stop the optimizer from duplicating the UDF call in filters.
    return decode.asNondeterministic()(content)
