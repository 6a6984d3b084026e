"""Snapshot storage for run-to-run comparison, run history and multiple sources."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from faultwatch import schemas
from faultwatch.functions.instants import from_micros, integer_divide, to_micros
from faultwatch.primitives.joins import get_latest_per_key, lookup_join
from faultwatch.sources.tables import READ_ERRORS
from faultwatch.storage.marks import MarkerStore
from faultwatch.storage.parts import Part, PartTable

_RUNS_PER_BLOCK = 32


class CorruptSnapshotError(RuntimeError):
    """Raised when a committed snapshot is unreadable or no longer matches what was written."""


class SnapshotStore:
    """Stores one monitor's snapshots as JSON Lines, a folder per run. Empty snapshots are valid."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartTable(
            spark, path, schemas.SNAPSHOT, key="run_id", format="json"
        )
        self._instants = MarkerStore(spark, f"{path}/_instants")

    def save(self, snapshot_df: DataFrame, run_id: int, as_of: datetime) -> int:
        """Commit a run's snapshot, replacing any existing one, and return its row count."""
        self._instants.put(run_id, to_micros(as_of))
        return self._table.write(snapshot_df, run_id).row_count

    def row_count(self, run_id: int) -> int | None:
        """Return the row count of a run's snapshot, or None if it has no committed snapshot."""
        part = self._table.part(run_id)
        return part.row_count if part else None

    def last_run_id(self, before: int | None = None) -> int | None:
        """Return the latest run id with a committed snapshot, optionally before a given run."""
        part = self._table.latest(before)
        return part.number if part else None

    def last_good_run(self, before: int) -> dict[str, int | datetime | None]:
        """Return the run id and timestamp of the preceding snapshot, for a contingency alert."""
        run_id = self.last_run_id(before)
        as_of = None if run_id is None else from_micros(self._instants.read()[run_id])
        return {"last_good_run_id": run_id, "last_good_at": as_of}

    def load(self, before: int | None = None) -> DataFrame:
        """Load the snapshot for `last_run_id`, with a ``run_id`` column; empty if there is none.

        Raises `CorruptSnapshotError` instead of returning partial data or an older snapshot.
        """
        part = self._table.latest(before)
        snapshot_df = self._table.read([part], numbered=True)
        if part and part.row_count:
            _verify_snapshot(snapshot_df, part)
        return snapshot_df


class SnapshotHistory:
    """Stores the snapshots of many runs, written by one job.

    Each write also records which runs it covers. This distinguishes empty snapshots from missing
    ones and lets a later write replace only its own runs. Rows are partitioned by blocks of runs
    and sorted by run, which keeps single-run reads cheap without creating a tiny partition per run.
    """

    def __init__(self, spark: SparkSession, path: str):
        run_schema = schemas.struct(run_id=schemas.LONG)
        row_schema = schemas.struct(
            *run_schema, *schemas.SNAPSHOT, run_block=schemas.LONG
        )
        self._rows = PartTable(
            spark, f"{path}/rows", row_schema, "version", partition_by=["run_block"]
        )
        self._runs = PartTable(spark, f"{path}/runs", run_schema, "version")

    def replace(self, runs_df: DataFrame, snapshots_df: DataFrame) -> None:
        """Replace the snapshots of the runs in ``runs_df``, leaving other runs unchanged."""
        clustered_df = (
            snapshots_df.withColumn("run_block", _get_run_block(col("run_id")))
            .hint("rebalance", "run_block")
            .sortWithinPartitions("run_block", "run_id")
        )
        self._runs.write(runs_df, self._rows.append(clustered_df).number)

    def runs(self) -> DataFrame:
        """Return the ``run_id`` of every stored snapshot, including empty ones."""
        return self._runs.read().distinct()

    def read(self, run_id: int | None = None) -> DataFrame:
        """Read the snapshot rows of all runs, or only those of ``run_id``."""
        versions = self._runs.parts()
        snapshots_df = self._rows.read(
            [self._rows.part(v.number) for v in versions], numbered=True
        )
        if run_id is not None:
            partition_filter = col("run_block") == _get_run_block(lit(run_id))
            snapshots_df = snapshots_df.where(
                partition_filter & (col("run_id") == run_id)
            )
        if len(versions) > 1:
            latest_versions_df = get_latest_per_key(
                self._runs.read(versions, numbered=True), ["run_id"], ["version"]
            )
            snapshots_df = lookup_join(
                snapshots_df, latest_versions_df, ["run_id", "version"], "left_semi"
            )
        return snapshots_df.drop("version", "run_block")


class FleetSnapshots:
    """Stores snapshots of many sources as JSON Lines. A failed source keeps its previous one."""

    def __init__(self, spark: SparkSession, path: str):
        row_schema = schemas.struct(
            *schemas.struct(source=schemas.STRING), *schemas.SNAPSHOT
        )
        index_schema = schemas.pick(schemas.STATE_FILES, "source", "run_id", "as_of")
        self._rows = PartTable(
            spark, f"{path}/rows", row_schema, key="run_id", format="json"
        )
        self._index = PartTable(spark, f"{path}/index", index_schema, key="after_run")

    def last_runs(self, before: int | None = None) -> DataFrame:
        """Return each source's last saved ``run_id`` and ``as_of``, optionally before a run."""
        return self._index.read([self._index.latest(before)])

    def load(self, before: int | None = None) -> DataFrame:
        """Load the rows of the snapshots listed by `last_runs`."""
        last_runs_df = self.last_runs(before)
        # Collect just the distinct run ids still in use, so only their folders are listed.
        referenced_runs = last_runs_df.select("run_id").distinct().collect()
        snapshots_df = self._rows.read(
            [self._rows.part(run.run_id) for run in referenced_runs], numbered=True
        )
        return lookup_join(
            snapshots_df, last_runs_df, ["source", "run_id"], "left_semi"
        )

    def save(self, sources_df: DataFrame, snapshots_df: DataFrame, run_id: int) -> None:
        """Commit a run's snapshots. ``sources_df`` holds the successful sources, with ``as_of``."""
        self._rows.write(snapshots_df, run_id)
        updates_df = schemas.conform_to_schema(
            sources_df.withColumn("run_id", lit(run_id)), self._index.schema
        )
        combined_df = self.last_runs(before=run_id).unionByName(updates_df)
        self._index.write(
            get_latest_per_key(combined_df, ["source"], ["run_id"]), run_id
        )


def _get_run_block(run_id: Column) -> Column:
    return integer_divide(run_id, _RUNS_PER_BLOCK)


def _verify_snapshot(snapshot_df: DataFrame, part: Part) -> None:
    # Count every column to force Spark to parse and type-check all of them.
    count_exprs = (count(name).alias(name) for name in schemas.SNAPSHOT.names)
    try:
        counts = snapshot_df.agg(count("*").alias("rows"), *count_exprs).first()
    except READ_ERRORS as error:
        raise CorruptSnapshotError(
            f"the snapshot of run {part.number} is unreadable"
        ) from error
    if not counts.rows == counts.open_count == part.row_count:
        raise CorruptSnapshotError(
            f"the snapshot of run {part.number} has {counts.open_count} whole rows among "
            f"{counts.rows}, but {part.row_count} were committed"
        )
