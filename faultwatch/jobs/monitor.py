"""The monitoring cycle: extract, filter to critical groups, compare, alert and save a snapshot."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from faultwatch import schemas
from faultwatch.functions.instants import from_micros, to_micros
from faultwatch.functions.lifecycle import SLA_MINUTES
from faultwatch.functions.text import CRITICAL_FLAGS
from faultwatch.jobs.delivery import Delivery, DeliverySummary, Sender
from faultwatch.operators.alerts import (
    CHANGE,
    change_alerts,
    contingency_alerts,
    format_alerts,
)
from faultwatch.operators.criticality import critical_names
from faultwatch.operators.messaging import MESSAGE_LIMIT
from faultwatch.operators.occurrences import (
    filter_active_occurrences,
    get_critical_occurrences,
)
from faultwatch.operators.snapshots import (
    SNAPSHOT_KEYS,
    build_snapshot,
    roll_up,
    snapshot_delta,
)
from faultwatch.session import create_local_df
from faultwatch.sources.tables import READ_ERRORS, SchemaError, Source
from faultwatch.storage.audit import (
    FAILED,
    OK,
    SKIPPED,
    AuditLog,
    RunRecorder,
    format_redacted_error,
)
from faultwatch.storage.outbox import ALERT_SCHEMA, Outbox
from faultwatch.storage.parts import Part, PartTable
from faultwatch.storage.snapshots import CorruptSnapshotError, SnapshotStore

_BREAKDOWN_SCHEMA = schemas.struct(*schemas.SNAPSHOT, scope=schemas.STRING)


@dataclass(frozen=True)
class RunResult:
    """A run's outcome: ``ok`` with its comparison, or ``failed`` or ``skipped`` with the reason."""

    status: str
    comparison: DataFrame | None = None
    error: str | None = None
    drained: DeliverySummary = DeliverySummary()
    """Delivery results for the alerts the run tried to send, including any backlog."""

    @property
    def needs_attention(self) -> bool:
        """Whether the run failed or an alert could not be delivered."""
        return self.status == FAILED or self.drained.refused > 0

    def require_comparison(self) -> DataFrame:
        """Return the comparison, or raise `RuntimeError` if the run did not succeed."""
        if self.comparison is None:
            raise RuntimeError(f"run {self.status}: {self.error}")
        return self.comparison


class Monitor:
    """Monitors one occurrence source, storing all state in ``state_dir`` and ``output_dir``.

    A run persists its extract, enqueues its alerts, and only then commits its snapshot. Runs are
    idempotent: rerunning a complete or partial run reuses its stored data and compares against the
    same previous snapshot, producing the same alerts, which the outbox deduplicates. A retry with
    a different ``as_of`` starts over if the run has not reported anything yet, and fails otherwise.

    Without ``send``, alerts stay queued in the outbox. See `Delivery` for ``send`` and
    ``max_senders``. ``name`` identifies the source in alerts and audit rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        occurrences: Source,
        sheet: Source,
        state_dir: str,
        output_dir: str,
        send: Sender | None = None,
        max_senders: int | None = None,
        name: str = "warehouse",
        sla_minutes: int = SLA_MINUTES,
        critical_flags: Sequence[str] = CRITICAL_FLAGS,
    ):
        self._spark = spark
        self._occurrences = occurrences
        self._sheet = sheet
        self._name = name
        self._sla_minutes = sla_minutes
        self._critical_flags = tuple(critical_flags)
        self._extracts = PartTable(
            spark, f"{state_dir}/extracts", schemas.OCCURRENCE, "run_id"
        )
        self._breakdowns = PartTable(
            spark, f"{state_dir}/breakdowns", _BREAKDOWN_SCHEMA, "run_id"
        )
        self.snapshots = SnapshotStore(spark, f"{state_dir}/snapshots")
        self.outbox = Outbox(spark, f"{output_dir}/outbox")
        self.audit = AuditLog(spark, f"{output_dir}/audit")
        self.delivery = None
        if send is not None:
            self.delivery = Delivery(
                spark, f"{output_dir}/attempts", send, max_senders, MESSAGE_LIMIT
            )

    def run(self, run_id: int, as_of: datetime) -> RunResult:
        """Run a full monitoring cycle for the ``as_of`` timestamp.

        If the inputs cannot be read, a contingency alert is enqueued and the snapshot is unchanged.
        An outage returns the status ``failed``. A missing column or a corrupt snapshot is not
        transient, so the error is re-raised. A run superseded by a later one is skipped.
        """
        with self.audit.run(run_id, as_of, self._name) as run:
            if reason := self._overtaken(run_id):
                run.record("extract", SKIPPED, error=reason)
                return RunResult(SKIPPED, error=reason)
            if reason := self._conflict(run):
                run.record("extract", FAILED, error=reason)
                return RunResult(FAILED, error=reason)
            try:
                comparison = self._queue_alerts(run)
            except (SchemaError, CorruptSnapshotError) as error:
                self._raise_contingency(run, error)
                raise
            except READ_ERRORS as error:
                summary = self._raise_contingency(run, error)
                return RunResult(
                    FAILED, error=format_redacted_error(error), drained=summary
                )
            self._commit(run)
            return RunResult(
                OK, comparison, drained=deliver(self.delivery, self.outbox, run)
            )

    def queue_alerts(self, run_id: int, as_of: datetime) -> DataFrame:
        """Enqueue a run's alerts and return its comparison; `run` can commit and deliver later."""
        with self.audit.run(run_id, as_of, self._name) as run:
            if reason := self._conflict(run):
                raise ValueError(reason)
            return self._queue_alerts(run)

    def _overtaken(self, run_id: int) -> str | None:
        last_run_id = self.snapshots.last_run_id()
        if (
            last_run_id is not None
            and last_run_id > run_id
            and self.snapshots.row_count(run_id) is None
        ):
            return f"run {last_run_id} has already been committed"
        return None

    def _conflict(self, run: RunRecorder) -> str | None:
        existing = self._breakdowns.part(run.run_id)
        if existing is None or existing.tag in (None, to_micros(run.as_of)):
            return None
        queued_df = self.outbox.read(self.outbox.parts(after=run.run_id - 1))
        changes = queued_df.where(
            (col("run_id") == run.run_id) & (col("kind") == CHANGE)
        )
        if self.snapshots.row_count(run.run_id) is None and changes.isEmpty():
            return None
        return f"run {run.run_id} has already reported on {from_micros(existing.tag).isoformat()}"

    def _queue_alerts(self, run: RunRecorder) -> DataFrame:
        with run.stage("extract") as stage:
            extract = _load_or_compute(
                self._extracts, run, lambda: self._extract(run.as_of)
            )
            stage.row_count = extract.row_count
        with run.stage("matrix") as stage:
            active_df = self._extracts.read([extract])
            part = _load_or_compute(
                self._breakdowns, run, lambda: self._summarise(active_df, run.as_of)
            )
            stage.row_count = part.row_count
        with run.stage("alert") as stage:
            breakdown = self._breakdowns.read([part])
            comparison = snapshot_delta(
                breakdown, self.snapshots.load(before=run.run_id)
            )
            messages = format_alerts(comparison, breakdown).withColumns(run.columns())
            stage.row_count = self._enqueue(change_alerts(messages), run)
        return comparison

    def _extract(self, as_of: datetime) -> DataFrame:
        return filter_active_occurrences(
            self._occurrences.read(self._spark, schemas.OCCURRENCE), as_of
        )

    def _summarise(self, active_df: DataFrame, as_of: datetime) -> DataFrame:
        sheet = self._sheet.read(self._spark, schemas.CRITICALITY)
        groups = critical_names(sheet, self._critical_flags)
        keys = [*SNAPSHOT_KEYS, "scope"]
        return build_snapshot(
            get_critical_occurrences(active_df, groups), as_of, keys, self._sla_minutes
        )

    def _commit(self, run: RunRecorder) -> None:
        with run.stage("snapshot") as stage:
            stage.row_count = self.snapshots.row_count(run.run_id)
            if stage.row_count is None:
                breakdown = self._breakdowns.read([self._breakdowns.part(run.run_id)])
                stage.row_count = self.snapshots.save(
                    roll_up(breakdown), run.run_id, run.as_of
                )

    def _raise_contingency(self, run: RunRecorder, error: Exception) -> DeliverySummary:
        fields = {
            **self.snapshots.last_good_run(run.run_id),
            "error": format_redacted_error(error),
        }
        failure_df = create_local_df(
            self._spark, [fields], schemas.pick(ALERT_SCHEMA, *fields)
        )
        self._enqueue(contingency_alerts(failure_df.withColumns(run.columns())), run)
        return deliver(self.delivery, self.outbox, run)

    def _enqueue(self, alerts: DataFrame, run: RunRecorder) -> int:
        return self.outbox.enqueue(alerts, span=(run.run_id, run.run_id))


def deliver(
    delivery: Delivery | None, outbox: Outbox, run: RunRecorder
) -> DeliverySummary:
    """Drain the outbox as the last stage of a run, or do nothing if ``delivery`` is None."""
    if delivery is None:
        return DeliverySummary()
    with run.stage("deliver") as stage:
        summary = delivery.drain(outbox)
        stage.row_count = summary.sent
        if summary.refused:
            stage.error = f"{summary.waiting} alerts stay queued, {summary.rejected} were rejected"
    return summary


def _load_or_compute(
    table: PartTable, run: RunRecorder, compute: Callable[[], DataFrame]
) -> Part:
    """Return the stored part for this run and ``as_of``, computing and writing it if missing."""
    part = table.part(run.run_id)
    as_of_micros = to_micros(run.as_of)
    return (
        part
        if part and part.tag == as_of_micros
        else table.write(compute(), run.run_id, as_of_micros)
    )
