"""End-to-end monitoring cycle queries, including persisted state and audit records."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from faultwatch.jobs.delivery import Sender
from faultwatch.jobs.fleet import FleetMonitor
from faultwatch.jobs.funnel import audit_funnel
from faultwatch.jobs.history import backfill, replay_calendar
from faultwatch.jobs.monitor import Monitor
from faultwatch.jobs.senders import DryRunSender
from faultwatch.operators.messaging import MESSAGE_LIMIT
from faultwatch.plans import sql_parts as sql
from faultwatch.plans.deltas import (
    BUILD_SNAPSHOT_SQL,
    SNAPSHOT_DELTA_SQL,
    build_snapshot,
)
from faultwatch.plans.inputs import (
    ARCHIVE_CUTOFF,
    CURRENT_RUN,
    LIFETIME_COLUMNS,
    PREVIOUS_RUN,
    read_calendar,
    read_critical_occurrences,
)
from faultwatch.session import new_temp_path
from faultwatch.sources.tables import read_table, get_table_source
from faultwatch.storage.audit import AuditLog
from faultwatch.storage.outbox import Outbox
from faultwatch.storage.snapshots import SnapshotHistory, SnapshotStore


def monitor_run(
    spark: SparkSession,
    data_dir: str,
    since: datetime = PREVIOUS_RUN,
    as_of: datetime = CURRENT_RUN,
) -> DataFrame:
    """Run two cycles from empty state with a dry-run sender and return the second comparison."""
    monitor = _build_monitor(
        spark, data_dir, new_temp_path(spark, "monitor"), DryRunSender(MESSAGE_LIMIT)
    )
    monitor.run(1, since).require_comparison()
    return monitor.run(2, as_of).require_comparison()


MONITOR_RUN_SQL = SNAPSHOT_DELTA_SQL


def monitor_restart(
    spark: SparkSession,
    data_dir: str,
    since: datetime = PREVIOUS_RUN,
    as_of: datetime = CURRENT_RUN,
) -> DataFrame:
    """Simulate crash recovery over three runs and return the alerts in the outbox.

    The second run is interrupted and retried, and the third is executed twice. Each step uses a
    new `Monitor`, so only persisted state carries over.
    """
    folder = new_temp_path(spark, "restart")
    midpoint = since + (as_of - since) / 2
    new_monitor = partial(_build_monitor, spark, data_dir, folder)
    new_monitor().run(1, since).require_comparison()
    new_monitor().queue_alerts(2, midpoint)
    for run_id, run_time in ((2, midpoint), (3, as_of), (3, as_of)):
        new_monitor().run(run_id, run_time).require_comparison()
    alerts = new_monitor().outbox.read().withColumnRenamed("created_at", "as_of")
    return alerts.select(
        "alert_id", "as_of", "regional", "asset_group", "current_count", "delta"
    )


MONITOR_RESTART_SQL = f"""
WITH {sql.CRITICAL},
runs(run_id, as_of) AS (VALUES (1, {sql.THEN}), (2, {sql.THEN} + INTERVAL 12 HOUR), (3, {sql.NOW})),
{sql.PER_RUN_CTES}
SELECT sha256(to_json(['change', 'warehouse', run_id::VARCHAR, regional, asset_group])::VARCHAR)
           AS alert_id,
       as_of, regional, asset_group, current_count, delta
FROM run_changes JOIN runs USING (run_id)
"""


def monitor_run_from_files(
    spark: SparkSession, data_dir: str, as_of: datetime = CURRENT_RUN
) -> DataFrame:
    """Run one monitoring cycle per source, using its extract, workbook and state file."""
    folder = new_temp_path(spark, "fleet")
    result = FleetMonitor(spark, f"{folder}/state", f"{folder}/output").run(
        run_id=int(as_of.timestamp()),
        as_of=as_of,
        lines=read_table(spark, data_dir, "extract_lines"),
        saves=read_table(spark, data_dir, "workbooks"),
        files=read_table(spark, data_dir, "state_files"),
    )
    return result.require_comparison().select(
        "source", "regional", "asset_group", "previous_count", "current_count", "delta"
    )


def monitor_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the run calendar, including warehouse outages, and summarize each run."""
    folder = new_temp_path(spark, "contingency")
    return replay_calendar(
        read_critical_occurrences(
            spark, data_dir, "regional", "impact", *LIFETIME_COLUMNS
        ),
        read_table(spark, data_dir, "monitor_runs"),
        SnapshotHistory(spark, f"{folder}/snapshots"),
        Outbox(spark, f"{folder}/outbox"),
        AuditLog(spark, f"{folder}/audit"),
    )


MONITOR_CONTINGENCY_SQL = f"""
WITH {sql.CRITICAL}, {sql.REACHABLE_RUNS}, {sql.PER_RUN_CTES},
linked AS (
    SELECT *, (SELECT max(run_id) FROM runs WHERE run_id < m.run_id) AS baseline_run_id
    FROM monitor_runs m)
SELECT run_id, if(reachable, 'ok', 'failed') AS status, baseline_run_id,
       if(reachable, (SELECT count(*) FROM run_changes WHERE run_id = l.run_id), 1) AS alerts,
       (SELECT coalesce(sum(open_count), 0)::BIGINT FROM snapshots
        WHERE run_id = if(l.reachable, l.run_id, l.baseline_run_id)) AS stored_open
FROM linked l
"""


def monitor_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill snapshots for all reachable runs, e.g. after the criticality sheet changes."""
    history = SnapshotHistory(spark, new_temp_path(spark, "backfill"))
    occurrences = read_critical_occurrences(
        spark, data_dir, "regional", "impact", *LIFETIME_COLUMNS
    )
    backfill(occurrences, read_calendar(spark, data_dir), history)
    return history.read()


MONITOR_BACKFILL_SQL = f"""
WITH {sql.CRITICAL}, {sql.REACHABLE_RUNS}, {sql.PER_RUN_CTES} SELECT * FROM snapshots
"""


def save_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = CURRENT_RUN
) -> DataFrame:
    """Write the first run's snapshot as JSON and read it back as the next run would."""
    store = SnapshotStore(spark, new_temp_path(spark, "snapshots"))
    store.save(build_snapshot(spark, data_dir, as_of), run_id=1, as_of=as_of)
    return store.load()


SAVE_SNAPSHOT_SQL = f"SELECT 1::BIGINT AS run_id, * FROM ({BUILD_SNAPSHOT_SQL})"


def audit_run(
    spark: SparkSession, data_dir: str, as_of: datetime = CURRENT_RUN
) -> DataFrame:
    """Audit the row count at each stage of a run, from warehouse extract to snapshot."""
    audit = AuditLog(spark, new_temp_path(spark, "audit"))
    inputs = get_table_source(data_dir, "occurrences"), get_table_source(
        data_dir, "criticality"
    )
    audit_funnel(spark, *inputs, audit, run_id=1, as_of=as_of)
    return audit.read().select("as_of", "stage", "status", "row_count", "error")


AUDIT_RUN_SQL = f"""
WITH {sql.ACTIVE}
SELECT {sql.NOW} AS as_of, stage, 'ok' AS status, row_count, NULL::VARCHAR AS error
FROM (SELECT 'extract' AS stage, count(*) AS row_count FROM occurrences
      UNION ALL SELECT 'clean', count(*) FROM cleaned
      UNION ALL SELECT 'active', count(*) FROM cleaned WHERE {sql.is_open_at(sql.NOW)}
      UNION ALL SELECT 'matrix', count(DISTINCT asset_group) FROM sheet WHERE is_critical
      UNION ALL SELECT 'join', count(*) FROM active
      UNION ALL SELECT 'snapshot', count(DISTINCT (regional, asset_group)) FROM active)
"""


def audit_archive(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive runs before `as_of` and return all audit rows, tagged with their store.

    Archiving runs twice to exercise idempotency.
    """
    audit = AuditLog(spark, new_temp_path(spark, "audit"))
    audit.append(read_table(spark, data_dir, "run_audit"))
    audit.archive(cutoff=as_of)
    audit.archive(cutoff=as_of)
    archived = (
        audit.read_archive().drop("audit_date").withColumn("store", lit("archive"))
    )
    return audit.read().withColumn("store", lit("live")).unionByName(archived)


AUDIT_ARCHIVE_SQL = f"""
SELECT *, if(max(as_of) OVER (PARTITION BY source, run_id) < {sql.instant(ARCHIVE_CUTOFF)}
             AND run_id IS DISTINCT FROM max(run_id) FILTER (stage = 'extract' AND status = 'ok')
                                         OVER (PARTITION BY source), 'archive', 'live') AS store
FROM (SELECT DISTINCT * FROM run_audit)
"""


def _build_monitor(
    spark: SparkSession, data_dir: str, folder: str, send: Sender | None = None
) -> Monitor:
    inputs = get_table_source(data_dir, "occurrences"), get_table_source(
        data_dir, "criticality"
    )
    return Monitor(spark, *inputs, f"{folder}/state", f"{folder}/output", send)
