"""Read tables from any Spark data source and validate them against a declared schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, trim
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NullType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from faultwatch import schemas


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


# Exceptions that Spark raises when a source cannot be opened or fails during a read.
READ_ERRORS = (PySparkException, Py4JJavaError, OSError)

_TEXT_FORMATS = ("csv", "json")
_COMPATIBLE_TYPES = (
    (IntegralType, DecimalType),
    (TimestampType, TimestampNTZType),
)


class Source(Protocol):
    """Interface for sources that produce a table with a given schema."""

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read exactly the schema's columns, raising `SchemaError` if any is missing."""


@dataclass(frozen=True)
class TableSource:
    """A Spark data source format and its options, such as a directory or a warehouse query."""

    format: str
    options: Mapping[str, str] = field(repr=False)
    renames: Mapping[str, str] = field(default_factory=dict)
    """Maps source column names to the declared names, where they differ."""
    time_zone: str = "UTC"
    """The time zone used to interpret naive timestamps in the source."""

    @classmethod
    def parquet(cls, path: str) -> TableSource:
        """Create a source for a Parquet file or directory."""
        return cls("parquet", {"path": path})

    @classmethod
    def warehouse(
        cls,
        url: str,
        query: str,
        partition_column: str,
        bounds: tuple[int, int],
        num_partitions: int,
        **options: str,
    ) -> TableSource:
        """Create a JDBC source that reads a query over ``num_partitions`` parallel connections.

        The bounds only set the ranges of ``partition_column``; rows outside them are still read.
        """
        jdbc_options = {
            "url": url,
            "dbtable": f"({query}) extracted",
            "partitionColumn": partition_column,
            "lowerBound": str(bounds[0]),
            "upperBound": str(bounds[1]),
            "numPartitions": str(num_partitions),
            "fetchsize": "10000",
        }
        return cls("jdbc", {**jdbc_options, **options})

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the source and return exactly the schema's columns.

        The schema is used for validation rather than passed to the reader, because Spark would
        fill a missing column with nulls, and a null ``closed_at`` looks like an open outage.
        JSON is the exception: it omits null fields, so a missing column is read as all nulls.
        """
        df = self._load(spark, schema)
        if self.renames:
            df = df.withColumnsRenamed(dict(self.renames))
        actual_types = {column.name.lower(): column.dataType for column in df.schema}
        for column in schema:
            if column.name not in actual_types:
                raise SchemaError(f"{self.format} source lacks column {column.name}")
            if not self._can_read(actual_types[column.name], column.dataType):
                raise SchemaError(
                    f"column {column.name} is {actual_types[column.name].simpleString()}, "
                    f"not {column.dataType.simpleString()}"
                )
        localized_columns = {
            column.name: self._in_own_zone(col(column.name).cast("string"))
            for column in schema
            if column.dataType == schemas.TIMESTAMP != actual_types[column.name]
        }
        return schemas.conform_to_schema(
            df.withColumns(localized_columns) if localized_columns else df, schema
        )

    def _load(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.read.format(self.format)
        if self.format in _TEXT_FORMATS:
            reader = reader.option("timeZone", self.time_zone)
        if self.format == "json":
            source_names = {target: source for source, target in self.renames.items()}
            names = (source_names.get(name, name) for name in schema.names)
            string_schema = schemas.struct(**dict.fromkeys(names, schemas.STRING))
            reader = reader.schema(string_schema).option("mode", "FAILFAST")
        return reader.options(**self.options).load()

    def _in_own_zone(self, text: Column) -> Column:
        """Parse naive timestamps and dates in the source's time zone; cast other values as is."""
        suffixes = (f" {self.time_zone}", f" 00:00:00 {self.time_zone}")
        parse_attempts = (
            concat(trim(text), lit(suffix)).try_cast("timestamp") for suffix in suffixes
        )
        return coalesce(*parse_attempts, text.cast("timestamp"))

    def _can_read(self, actual_type: DataType, expected_type: DataType) -> bool:
        if actual_type in (expected_type, NullType()):
            return True
        if self.format in _TEXT_FORMATS and actual_type == schemas.STRING:
            return True
        return any(
            isinstance(actual_type, type_family)
            and isinstance(expected_type, type_family)
            for type_family in _COMPATIBLE_TYPES
        )


def get_table_source(data_dir: str, name: str) -> TableSource:
    """Return the source for a standard table stored at ``<data_dir>/<name>.parquet``."""
    return TableSource.parquet(f"{data_dir}/{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a standard table, optionally selecting only the given columns."""
    schema = schemas.TABLES[name]
    read_schema = schemas.pick(schema, *columns) if columns else schema
    return get_table_source(data_dir, name).read(spark, read_schema)
