"""Backfill and replay a calendar of historical runs in one batch rather than sequentially."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from faultwatch.operators.alerts import contingency_alerts
from faultwatch.operators.calendar import RunCalendar
from faultwatch.operators.run_health import with_last_successful_run
from faultwatch.operators.run_history import (
    compute_count_deltas,
    build_snapshots_per_run,
)
from faultwatch.session import checkpoint
from faultwatch.storage.audit import FAILED, OK, AuditLog
from faultwatch.storage.outbox import Outbox
from faultwatch.storage.snapshots import SnapshotHistory


def backfill(
    occurrences: DataFrame, calendar: RunCalendar, history: SnapshotHistory
) -> None:
    """Rebuild the snapshot of every reachable run from the critical ``occurrences``."""
    history.replace(calendar.runs, build_snapshots_per_run(occurrences, calendar))


def to_audit_rows(runs: DataFrame, source_name: str) -> DataFrame:
    """Convert run calendar rows to audit rows for the extract stage."""
    is_reachable = col("reachable")
    return runs.withColumns(
        {
            "source": lit(source_name),
            "stage": lit("extract"),
            "status": when(is_reachable, OK).otherwise(FAILED),
            "error": when(~is_reachable, "source unreachable"),
        }
    )


def replay_calendar(
    occurrences: DataFrame,
    runs: DataFrame,
    history: SnapshotHistory,
    outbox: Outbox,
    audit: AuditLog,
    source_name: str = "warehouse",
) -> DataFrame:
    """Replay ``runs`` from empty state, including source outages, and return a summary per run.

    A reachable run stores its snapshot, and ``alerts`` counts the keys that changed since its
    baseline, the previous reachable run. An unreachable run stores no snapshot, is audited as
    failed and enqueues one contingency alert. ``stored_open`` is the total open count in the
    latest stored snapshot after the run.
    """
    occurrences = checkpoint(occurrences)
    calendar = RunCalendar(runs)
    audit_rows = with_last_successful_run(to_audit_rows(runs, source_name))
    is_reachable = col("reachable")
    backfill(occurrences, calendar, history)
    outbox.enqueue(contingency_alerts(audit_rows.where(~is_reachable)))
    audit.append(audit_rows)

    change_counts = (
        compute_count_deltas(occurrences, calendar).groupBy("run_id").count()
    )
    open_totals = (
        history.read()
        .groupBy(col("run_id").alias("stored_by"))
        .agg(F.sum("open_count").alias("stored_open"))
    )
    snapshot_run_id = when(is_reachable, col("run_id")).otherwise(
        col("last_good_run_id")
    )
    return (
        audit_rows.withColumn("stored_by", snapshot_run_id)
        .join(change_counts, "run_id", "left")
        .join(open_totals, "stored_by", "left")
        .select(
            "run_id",
            "status",
            col("last_good_run_id").alias("baseline_run_id"),
            when(is_reachable, zeroifnull("count")).otherwise(1).alias("alerts"),
            zeroifnull("stored_open").alias("stored_open"),
        )
    )
