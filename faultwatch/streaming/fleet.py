"""Continuous monitoring of a fleet of sources, from extract ingestion to alert delivery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros, when, zeroifnull

from faultwatch.functions.instants import from_micros
from faultwatch.jobs.delivery import DeliverySummary
from faultwatch.jobs.fleet import FleetMonitor
from faultwatch.operators.alerts import CHANGE
from faultwatch.operators.snapshots import SNAPSHOT_KEYS
from faultwatch.session import checkpoint
from faultwatch.sources.extracts import QUARANTINE
from faultwatch.sources.files import assign_line_ids
from faultwatch.storage.marks import MarkerStore
from faultwatch.storage.parts import PartTable
from faultwatch.streaming.job import StreamJob


class FleetWatch(StreamJob):
    """Runs one `FleetMonitor` cycle per ``as_of`` timestamp in a stream of extract lines.

    The stream is ``extract_lines`` or comes from `stream_extract_files`. ``read_workbooks`` reloads
    the ``workbooks`` table for each batch, and ``settings`` are passed to the monitor. Every source
    with a workbook is expected at every timestamp, so a missing extract raises a contingency alert.
    Extracts that arrive after their timestamp has been processed are written to ``late_lines``.
    ``drained`` accumulates this instance's delivery results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        read_workbooks: Callable[[], DataFrame],
        **settings,
    ):
        super().__init__(spark, path)
        self._read_workbooks = read_workbooks
        self._instant_of_run = MarkerStore(spark, f"{path}/state/instants")
        self._last_run_of_batch = MarkerStore(spark, f"{path}/state/batches")
        self.fleet = FleetMonitor(spark, f"{path}/state", f"{path}/output", **settings)
        self.late_lines = PartTable(
            spark, f"{path}/output/late_lines", QUARANTINE, "batch"
        )
        self.drained = DeliverySummary()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        lines = checkpoint(
            batch if "line_id" in batch.columns else assign_line_ids(batch)
        )
        # Only one row per run in the batch is collected to the driver.
        timestamp_rows = (
            lines.select(unix_micros("as_of")).dropna().distinct().collect()
        )
        pending_micros = sorted(micros for (micros,) in timestamp_rows)

        last_run_id = max(
            self._last_run_of_batch.read(before=batch_id).values(), default=0
        )
        watermark = self._instant_of_run.read().get(last_run_id)
        if pending_micros and watermark is not None and pending_micros[0] <= watermark:
            late = lines.where(col("as_of") <= from_micros(watermark))
            self.late_lines.write(late.withColumn("problem", lit("late")), batch_id)
            pending_micros = [micros for micros in pending_micros if micros > watermark]

        workbooks = self._read_workbooks()
        for run_id, micros in enumerate(pending_micros, start=last_run_id + 1):
            as_of = from_micros(micros)
            result = self.fleet.run(
                run_id, as_of, lines.where(col("as_of") == as_of), workbooks
            )
            self.drained = self.drained.then(result.drained)
            self._instant_of_run.put(run_id, micros)
        self._last_run_of_batch.put(batch_id, last_run_id + len(pending_micros))

    def deliver(self) -> None:
        """Retry pending alerts without starting a run. Every run also retries them."""
        if self.fleet.delivery is not None:
            self.drained = self.drained.then(
                self.fleet.delivery.drain(self.fleet.outbox)
            )

    def read(self) -> DataFrame:
        """Return the metrics for every alert so far. A failed run has only its ``problem``."""
        stage = col("stage")
        return self.fleet.outbox.read().select(
            "source",
            col("created_at").alias("as_of"),
            when(stage == "matrix", "workbook").otherwise(stage).alias("problem"),
            *SNAPSHOT_KEYS,
            "current_count",
            "delta",
            when(col("kind") == CHANGE, zeroifnull("breached")).alias("breached"),
        )
