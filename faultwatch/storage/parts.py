"""Tables made of numbered parts, each committed atomically.

Each write goes to a new folder and is then committed by an empty marker file::

    snapshots/run_id=7/attempt=1/part-00000.json      incomplete write, never read
    snapshots/run_id=7/attempt=2/part-00000.json
    snapshots/run_id=7/attempt=2/_COMMITTED-412       commit marker for 412 rows

Readers use a part's latest committed attempt, so they see the old rows until the new ones are
committed. Rewriting a part replaces it without deleting any files. A table supports only one
writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from faultwatch import schemas
from faultwatch.session import create_local_df
from faultwatch.storage import folders

_COMMIT_MARKER_PREFIX = "_COMMITTED-"
_PARTS_PER_LOOKUP = 256


@dataclass(frozen=True)
class Part:
    """Metadata for a committed part."""

    number: int
    folder: str
    row_count: int
    tag: int | None = None
    """An optional integer committed with the rows; its meaning is defined by the caller."""


@dataclass(frozen=True)
class PartTable:
    """A folder of parts that share a schema and are numbered by ``key``."""

    spark: SparkSession
    path: str
    schema: StructType
    key: str = "part"
    format: str = "parquet"
    partition_by: Sequence[str] = ()

    def part(self, number: int) -> Part | None:
        """Return the part with the given number, or None if it is not committed."""
        return next(self._committed([number]), None)

    def parts(self, after: int | None = None, before: int | None = None) -> list[Part]:
        """Return the committed parts numbered strictly between the bounds, in ascending order."""
        return list(self._committed(self._between(after, before)))

    def newest_first(self, before: int | None = None) -> Iterator[Part]:
        """Lazily yield committed parts, newest first, optionally only those below ``before``."""
        numbers = self._between(None, before)[::-1]
        yield from self._committed(numbers[:1])
        yield from self._committed(numbers[1:])

    def latest(self, before: int | None = None) -> Part | None:
        """Return the highest-numbered committed part, optionally below ``before``."""
        return next(self.newest_first(before), None)

    def next_number(self) -> int:
        """Return the latest committed part number plus one, or 1 for an empty table."""
        latest_part = self.latest()
        return latest_part.number + 1 if latest_part else 1

    def write(self, df: DataFrame, number: int, tag: int | None = None) -> Part:
        """Write ``df`` as the given part, replacing any previous rows. Missing columns are null."""
        part_dir = f"{self.path}/{self.key}={number}"
        attempt_dir = f"{part_dir}/attempt={max(self._numbers(part_dir, 'attempt='), default=0) + 1}"
        observation = Observation()
        observed_df = schemas.conform_to_schema(df, self.schema).observe(
            observation, count("*").alias("rows")
        )
        observed_df.write.save(
            attempt_dir, self.format, partitionBy=list(self.partition_by) or None
        )
        part = Part(number, attempt_dir, observation.get["rows"], tag)
        suffix = "" if tag is None else f"_{tag}"
        folders.touch(
            self.spark, f"{attempt_dir}/{_COMMIT_MARKER_PREFIX}{part.row_count}{suffix}"
        )
        return part

    def append(self, df: DataFrame) -> Part:
        """Write ``df`` as the next part."""
        return self.write(df, self.next_number())

    def write_once(self, compute: Callable[[], DataFrame], number: int) -> Part:
        """Return the given part, first writing it from ``compute()`` if it is not yet committed."""
        return self.part(number) or self.write(compute(), number)

    def read(
        self, parts: Iterable[Part | None] | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read all parts or only the given ones; ``numbered`` adds the ``key`` column."""
        selected_parts = self.parts() if parts is None else parts
        paths = [part.folder for part in selected_parts if part and part.row_count]
        schema = schemas.struct(
            *schemas.struct(**{self.key: schemas.LONG}), *self.schema
        )
        if paths:
            reader = self.spark.read.options(basePath=self.path, mode="FAILFAST")
            df = reader.load(paths, self.format, schema)
        else:
            df = create_local_df(self.spark, [], schema)
        return df.select(*(schema if numbered else self.schema).names)

    def _committed(self, numbers: Sequence[int]) -> Iterator[Part]:
        """Yield the requested parts that have a commit marker, using one glob per chunk."""
        for start in range(0, len(numbers), _PARTS_PER_LOOKUP):
            number_by_dir = {
                f"{self.key}={n}": n for n in numbers[start : start + _PARTS_PER_LOOKUP]
            }
            # A single name needs no wildcard, which avoids listing the whole table.
            dir_pattern = ("{%s}" if len(number_by_dir) > 1 else "%s") % ",".join(
                number_by_dir
            )
            markers = folders.matching(
                self.spark,
                self.path,
                dir_pattern,
                "attempt=*",
                f"{_COMMIT_MARKER_PREFIX}*",
            )
            markers.sort(
                key=lambda components: int(components[1].removeprefix("attempt="))
            )
            latest_commits = {
                part_dir: (attempt, marker) for part_dir, attempt, marker in markers
            }
            for part_dir in filter(latest_commits.get, number_by_dir):
                attempt, marker = latest_commits[part_dir]
                marker_fields = map(
                    int, marker.removeprefix(_COMMIT_MARKER_PREFIX).split("_")
                )
                yield Part(
                    number_by_dir[part_dir],
                    f"{self.path}/{part_dir}/{attempt}",
                    *marker_fields,
                )

    def _between(self, after: int | None, before: int | None) -> list[int]:
        return [
            number
            for number in self._numbers(self.path, f"{self.key}=")
            if (after is None or number > after) and (before is None or number < before)
        ]

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        names = folders.list_child_names(self.spark, folder)
        return sorted(
            int(name[len(prefix) :]) for name in names if name.startswith(prefix)
        )


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the next version of a full-refresh table, and read it back."""
    table = PartTable(
        df.sparkSession, path, df.schema, "version", partition_by=partition_by
    )
    return table.read([table.append(df)])


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by `publish`."""
    latest_part = PartTable(spark, path, StructType(), key="version").latest()
    if latest_part is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return spark.read.parquet(latest_part.folder)
