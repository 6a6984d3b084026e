"""Ingest source files into the standard raw tables.

Directories use Hive-style partitioning to identify each file's source::

    workbooks/source=east/sheet.xlsx
    extracts/source=east/as_of=2024-01-15T12%3A00%3A00Z/extract.txt
    logs/source=east/2024-01-15.log
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from faultwatch import schemas
from faultwatch.functions.instants import from_micros
from faultwatch.primitives.ordered import prepare_ordered, running_sum
from faultwatch.session import checkpoint, create_local_df
from faultwatch.sources.workbooks import FILE_PATTERN
from faultwatch.storage.folders import get_mtime_millis


def read_workbook_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read files, including empty ones, as ``workbooks``; ``saved_at`` is the modification time."""
    schema = "path string, modificationTime timestamp, length long, content binary, source string"
    files = spark.read.load(
        input_dir, "binaryFile", schema, pathGlobFilter=FILE_PATTERN
    )
    all_files = files.unionByName(_find_empty_files(files))
    metadata_columns = {
        "workbook_id": xxhash64("path"),
        "saved_at": col("modificationTime"),
    }
    return schemas.conform_to_schema(
        all_files.withColumns(metadata_columns), schemas.WORKBOOKS
    )


def read_extract_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read extract files as the ``extract_lines`` table."""
    return assign_line_ids(_read_lines(spark.read, input_dir, schemas.EXTRACT_LINES))


def stream_extract_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream extract file lines. `assign_line_ids` converts a micro-batch to ``extract_lines``."""
    return _read_lines(spark.readStream, input_dir, schemas.EXTRACT_LINES)


def read_log_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read log files as the ``log_lines`` table, ordering each source's files by name."""
    return assign_line_ids(_read_lines(spark.read, input_dir, schemas.LOG_LINES))


def assign_line_ids(lines: DataFrame) -> DataFrame:
    """Replace ``file`` and ``split`` with a sequential ``line_id``. Lines must be in read order.

    Many tasks may read one large file, so lines are ordered by split and then within it.
    """
    sort_keys = ["file", "split", "in_split"]
    indexed = checkpoint(lines.withColumn("in_split", monotonically_increasing_id()))
    numbered = prepare_ordered(indexed, [], sort_keys).scan(line_id=running_sum(lit(1)))
    return numbered.rows().select("line_id", *lines.drop(*sort_keys).columns)


def _read_lines(
    reader: DataFrameReader | DataStreamReader, input_dir: str, schema: StructType
) -> DataFrame:
    partition_columns = [
        name for name in schema.names if name not in ("line_id", "line")
    ]
    lines = reader.schema(schemas.pick(schema, "line", *partition_columns)).text(
        input_dir
    )
    return lines.select(
        *partition_columns,
        "line",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
    )


def _find_empty_files(files: DataFrame) -> DataFrame:
    """Return a row for each zero-byte file, which Spark lists but silently skips when reading."""
    spark = files.sparkSession

    def strip_scheme(uri_column: str) -> Column:
        return regexp_replace(uri_column, r"\A[^:]*:/+", "").alias("location")

    uri_records = [{"uri": uri} for uri in files.inputFiles()]
    listed_files = create_local_df(
        spark, uri_records, schemas.struct(uri=schemas.STRING)
    )
    loaded_files = files.select(strip_scheme("_metadata.file_path"))
    skipped_files = listed_files.select("uri", strip_scheme("uri")).join(
        loaded_files, "location", "left_anti"
    )

    def build_empty_file_record(path: str) -> dict:
        source_match = re.search(r".*/source=([^/]*)/", path)
        return {
            "path": path,
            "modificationTime": from_micros(1000 * get_mtime_millis(spark, path)),
            "length": 0,
            "content": b"",
            "source": source_match and unquote(source_match[1]),
        }

    records = [
        build_empty_file_record(unquote(row.uri)) for row in skipped_files.collect()
    ]
    return create_local_df(spark, records, files.schema)
