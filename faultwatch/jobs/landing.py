"""Local copies of the warehouse table, maintained by incremental loads or change data capture."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    pmod,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from faultwatch import schemas
from faultwatch.functions.instants import from_micros, to_micros, utc_date
from faultwatch.primitives.joins import lookup_join
from faultwatch.session import get_parallelism
from faultwatch.sources.tables import Source
from faultwatch.storage.audit import FAILED, AuditLog
from faultwatch.storage.marks import MarkerStore
from faultwatch.storage.merged import MergeTable
from faultwatch.storage.parts import Part, PartTable

_LANDING_SCHEMA = schemas.struct(*schemas.OCCURRENCES, opened_date=schemas.DATE)
_MIRROR_SCHEMA = schemas.struct(
    *schemas.OCCURRENCE, change_id=schemas.LONG, is_deleted=schemas.BOOLEAN
)


class OccurrenceLanding:
    """Ingests each warehouse occurrence once, unchanged, partitioned by opening date.

    Each load reads from the watermark (the highest ``loaded_at`` seen so far) minus an ``overlap``
    for late-arriving rows, and drops rows that were already ingested. If a load stops before
    saving its watermark, the next one simply rereads some rows.

    Rows with a future ``loaded_at`` are ingested and audited, but do not advance the watermark.
    Otherwise, later loads would skip every row loaded before that timestamp.
    """

    def __init__(
        self, spark: SparkSession, path: str, overlap: timedelta = timedelta(0)
    ):
        self._spark = spark
        self._overlap = overlap
        self._loads = PartTable(
            spark, f"{path}/rows", _LANDING_SCHEMA, "load", partition_by=["opened_date"]
        )
        self._progress = MarkerStore(spark, f"{path}/progress")
        self._latest_stamps = MarkerStore(spark, f"{path}/latest_stamps")
        self.audit = AuditLog(spark, f"{path}/audit")

    def load(self, source: Source, before: datetime | None = None) -> int:
        """Ingest new rows, optionally only those loaded ``before`` a time, and return the count.

        If the read fails, nothing is written and the error is audited and re-raised.
        """
        load_id = self._loads.next_number()
        now = datetime.now(timezone.utc)
        as_of = before or now
        with self.audit.run(load_id, as_of, "warehouse") as run, run.stage(
            "extract"
        ) as stage:
            df = source.read(self._spark, schemas.OCCURRENCES)
            if before is not None:
                df = df.where(col("loaded_at") < before)
            if watermarks := self._progress.read():
                df = self._not_landed(
                    df, from_micros(max(watermarks.values())) - self._overlap
                )
            part = self._loads.write(deduplicate_and_partition_by_date(df), load_id)
            stage.row_count = part.row_count
            if n_future := self._record_progress(part, now):
                run.record(
                    "stamps",
                    FAILED,
                    n_future,
                    f"{n_future} rows are stamped later than the load",
                )
        return part.row_count

    def read(self) -> DataFrame:
        """Return all ingested occurrences."""
        return self._loads.read()

    def _not_landed(self, df: DataFrame, cutoff: datetime) -> DataFrame:
        """Return rows loaded at or after ``cutoff`` that have not been ingested yet.

        Loads whose maximum ``loaded_at`` is known to precede the cutoff are pruned from the lookup.
        """
        max_timestamps = self._latest_stamps.read()
        pruned_loads = {
            load for load, ts in max_timestamps.items() if ts < to_micros(cutoff)
        }
        recent_loads = (
            load
            for load in range(1, self._loads.next_number())
            if load not in pruned_loads
        )
        is_recent = col("loaded_at") >= cutoff
        existing_df = self._loads.read(map(self._loads.part, recent_loads)).where(
            is_recent
        )
        return lookup_join(
            df.where(is_recent), existing_df, ["occurrence_id"], "left_anti"
        )

    def _record_progress(self, part: Part, now: datetime) -> int:
        """Save a load's watermark and maximum timestamp, and return its future-dated row count."""
        ts = unix_micros("loaded_at")
        is_past = col("loaded_at") <= now
        aggregates = F.max(when(is_past, ts)), zeroifnull(F.max(ts)), count_if(~is_past)
        watermark, max_timestamp, n_future = (
            self._loads.read([part]).agg(*aggregates).first()
        )
        self._latest_stamps.put(part.number, max_timestamp)
        if watermark is not None:
            self._progress.put(part.number, watermark)
        return n_future


def deduplicate_and_partition_by_date(df: DataFrame) -> DataFrame:
    """Deduplicate and repartition by date in a single shuffle, producing few files per date.

    Each date is salted across a quarter of the tasks so that a spike does not skew a single task.
    """
    salt_buckets = max(get_parallelism(df.sparkSession) // 4, 1)
    partition_columns = {
        "opened_date": utc_date("opened_at"),
        "share": pmod(xxhash64("occurrence_id"), lit(salt_buckets)),
    }
    return df.withColumns(partition_columns).repartition(*partition_columns).distinct()


class OccurrenceMirror:
    """A replica of the occurrence table, updated from the warehouse's change feed.

    The highest ``change_id`` takes precedence and deletes are kept as tombstones, so batches can be
    replayed or arrive out of order, and a stale change never restores a deleted occurrence.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(
            spark, path, _MIRROR_SCHEMA, ["occurrence_id"], order=["change_id"]
        )

    def seed(self, occurrences: DataFrame) -> None:
        """Write the initial snapshot unless the table has already been seeded."""
        self._table.seed(occurrences.select(*schemas.OCCURRENCE.names).distinct())

    def merge(self, changes: DataFrame) -> None:
        """Merge a batch of changes atomically, so readers never see a partial batch."""
        self._table.merge(changes, self._table.next_batch())

    def compact(self) -> None:
        """Compact the merged batches into the table without waiting for periodic compaction."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the non-deleted occurrences, each with the ``last_change_id`` applied to it."""
        current_df = self._table.read().where(~col("is_deleted").eqNullSafe(True))
        return current_df.select(
            *schemas.OCCURRENCE.names, col("change_id").alias("last_change_id")
        )
