"""Continuous monitoring driven by a stream of run events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from faultwatch import schemas
from faultwatch.functions.lifecycle import SLA_MINUTES
from faultwatch.functions.text import CRITICAL_FLAGS
from faultwatch.jobs.delivery import Delivery, DeliverySummary
from faultwatch.jobs.history import to_audit_rows
from faultwatch.operators.alerts import CHANGE, change_alerts, contingency_alerts
from faultwatch.operators.calendar import RunCalendar
from faultwatch.operators.criticality import critical_names
from faultwatch.operators.occurrences import get_critical_occurrences
from faultwatch.operators.run_health import with_last_successful_run
from faultwatch.operators.run_history import RunAlerts, build_alerts_per_run
from faultwatch.operators.snapshots import SNAPSHOT_KEYS
from faultwatch.sources.tables import READ_ERRORS, Source
from faultwatch.storage.audit import FAILED, OK, SKIPPED, format_redacted_error
from faultwatch.storage.outbox import Outbox
from faultwatch.storage.parts import Part, PartTable
from faultwatch.storage.snapshots import SnapshotStore
from faultwatch.streaming.job import StreamJob

_RUN_KEYS = ("run_id", *SNAPSHOT_KEYS)


class MonitorStream(StreamJob):
    """Enqueues alerts for every run in a stream of ``run_id``, ``as_of`` and ``reachable``.

    Each batch reloads the sources once, however many runs it contains, and saves the snapshot of its
    last reachable run as the next batch's baseline. A backlog of runs therefore takes a single job.

    A run that is flagged as unreachable, or whose sources cannot be read, raises a contingency
    alert and leaves the snapshot unchanged. A run that arrives after a later one has saved its
    snapshot is audited as skipped. ``drained`` accumulates this instance's delivery results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        occurrences: Source,
        sheet: Source,
        delivery: Delivery | None = None,
        name: str = "warehouse",
        sla_minutes: int = SLA_MINUTES,
        critical_flags: Sequence[str] = CRITICAL_FLAGS,
    ):
        super().__init__(spark, path)
        self._occurrences = occurrences
        self._sheet = sheet
        self._delivery = delivery
        self._name = name
        self._sla_minutes = sla_minutes
        self._critical_flags = tuple(critical_flags)
        self.drained = DeliverySummary()
        self.snapshots = SnapshotStore(spark, f"{path}/snapshots")
        self.audit = PartTable(spark, f"{path}/audit", schemas.RUN_AUDIT, "batch")
        self.outbox = Outbox(spark, f"{path}/outbox")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        audit_part = self.audit.write_once(lambda: self._triage(batch), batch_id)
        calendar = RunCalendar(self._accepted_runs(audit_part))
        changes = None
        if calendar.last_run_id is not None:
            try:
                changes = self._work_out_changes(calendar)
            except READ_ERRORS as error:
                audit_part = self._fail_runs(audit_part, error)
        self._queue_alerts(audit_part, changes)
        if changes is not None:
            self.snapshots.save(
                changes.snapshot, calendar.last_run_id, calendar.last_as_of
            )
        self.deliver()

    def deliver(self) -> None:
        """Send the pending alerts in the outbox. Called at the end of every batch."""
        if self._delivery is not None:
            self.drained = self.drained.then(self._delivery.drain(self.outbox))

    def read(self) -> DataFrame:
        """Return the metrics for every change alert so far."""
        changes = self.outbox.read().where(col("kind") == CHANGE)
        return changes.select(*_RUN_KEYS, "current_count", "delta", "impact")

    def _triage(self, batch: DataFrame) -> DataFrame:
        is_stale = col("run_id") <= lit(self.snapshots.last_run_id())
        status = when(is_stale, SKIPPED).otherwise(col("status"))
        return to_audit_rows(batch.distinct(), self._name).withColumn("status", status)

    def _accepted_runs(self, audit_part: Part) -> DataFrame:
        runs = self.audit.read([audit_part])
        return runs.where(col("status") != SKIPPED).withColumn("reachable", _is_ok())

    def _fail_runs(self, audit_part: Part, error: Exception) -> Part:
        failure_columns = {
            "status": when(_is_ok(), FAILED).otherwise(col("status")),
            "error": when(_is_ok(), format_redacted_error(error)).otherwise(
                col("error")
            ),
        }
        return self.audit.write(
            self.audit.read([audit_part]).withColumns(failure_columns),
            audit_part.number,
        )

    def _work_out_changes(self, calendar: RunCalendar) -> RunAlerts:
        occurrences = self._occurrences.read(self.spark, schemas.OCCURRENCE)
        sheet = self._sheet.read(self.spark, schemas.CRITICALITY)
        critical = get_critical_occurrences(
            occurrences, critical_names(sheet, self._critical_flags)
        )
        baseline = self.snapshots.load(before=calendar.first_run_id)
        return build_alerts_per_run(critical, calendar, baseline, self._sla_minutes)

    def _queue_alerts(self, audit_part: Part, changes: RunAlerts | None) -> None:
        runs = self._accepted_runs(audit_part)
        first_run_id, last_run_id = runs.agg(F.min("run_id"), F.max("run_id")).first()
        if first_run_id is None:
            return
        last_success_columns = {
            name: coalesce(name, lit(stored_value))
            for name, stored_value in self.snapshots.last_good_run(
                before=first_run_id
            ).items()
        }
        failed_runs = with_last_successful_run(runs, audit_part.row_count).where(
            ~_is_ok()
        )
        alerts = contingency_alerts(failed_runs.withColumns(last_success_columns))
        if changes is not None:
            messages = changes.messages.withColumn("source", lit(self._name))
            alerts = alerts.unionByName(
                change_alerts(messages), allowMissingColumns=True
            )
        self.outbox.enqueue(alerts, span=(first_run_id, last_run_id))


def _is_ok() -> Column:
    return col("status") == OK
