"""Job progress markers and watermarks that persist across restarts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from faultwatch.functions.instants import from_micros
from faultwatch.storage import folders


class MarkerStore:
    """An integer key-value store backed by empty ``<key>_<value>`` files, so writes are atomic."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def read(self, before: int | None = None) -> dict[int, int]:
        """Return the markers sorted by key, optionally only those with a key below ``before``."""
        pairs = (
            name.split("_")
            for name in folders.list_child_names(self._spark, self._path)
        )
        markers = sorted((int(key), int(value)) for key, value in pairs)
        return {key: value for key, value in markers if before is None or key < before}

    def put(self, key: int, value: int) -> None:
        """Write a marker. If a key has several values, reads return the highest."""
        if f"{key}_{value}" not in folders.list_child_names(self._spark, self._path):
            folders.touch(self._spark, f"{self._path}/{key}_{value}")


class WatermarkStore:
    """Tracks the latest timestamp seen as of each numbered step."""

    def __init__(self, spark: SparkSession, path: str):
        self._marks = MarkerStore(spark, path)

    def advance(self, df: DataFrame, timestamp_col: str, step: int) -> None:
        """Advance the watermark to the column's maximum value; it never moves backward."""
        max_micros = df.agg(unix_micros(F.max(timestamp_col))).first()[0]
        if max_micros is not None:
            self._marks.put(
                step, max([max_micros, *self._marks.read(before=step).values()])
            )

    def read(self, before: int | None = None) -> datetime | None:
        """Return the current watermark, or the one before a given step; None if not yet set."""
        return max(self.readings(before).values(), default=None)

    def readings(self, before: int | None = None) -> dict[int, datetime]:
        """Return the watermark after each step that processed a timestamp."""
        return {
            step: from_micros(micros)
            for step, micros in self._marks.read(before).items()
        }
