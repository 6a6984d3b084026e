import pytest
from pyspark.sql.functions import col

from faultwatch import schemas
from faultwatch.jobs.funnel import audit_funnel
from faultwatch.jobs.monitor import Monitor
from faultwatch.jobs.senders import DryRunSender
from faultwatch.sources.tables import READ_ERRORS, SchemaError, TableSource
from faultwatch.storage.audit import AuditLog
from faultwatch.storage.snapshots import CorruptSnapshotError
from tests import example
from tests.support import utc_time, collect_sorted_rows, write_parquet


@pytest.fixture
def source(tmp_path):
    def create_source(name, schema, rows):
        return TableSource.parquet(
            write_parquet(tmp_path / f"{name}.parquet", schema, rows)
        )

    return create_source


@pytest.fixture
def monitor(spark, tmp_path, source):
    """Return a factory for monitors that share directories, to simulate process restarts."""
    defaults = {
        "occurrences": source("occurrences", schemas.OCCURRENCE, example.OCCURRENCES),
        "sheet": source("sheet", schemas.CRITICALITY, example.SHEET),
        "state_dir": str(tmp_path / "state"),
        "output_dir": str(tmp_path / "output"),
        "sla_minutes": example.SLA_MINUTES,
    }
    return lambda **overrides: Monitor(spark, **(defaults | overrides))


def collect_run_rows(df, run_id, *columns):
    return collect_sorted_rows(df.where(col("run_id") == run_id), *columns)


def test_consecutive_runs_compare_alert_deliver_and_audit(monitor):
    job = monitor(send=DryRunSender(4096))
    first_result = job.run(1, utc_time("10:00"))
    assert set(collect_sorted_rows(first_result.comparison, "trend")) == {("new",)}
    assert (
        collect_sorted_rows(job.run(2, utc_time("12:00")).comparison)
        == example.EXPECTED_COMPARISON
    )

    assert dict(collect_run_rows(job.outbox.read(), 2, "asset_group", "text")) == {
        "ALFA": "🔺 *+1* ALFA (2 open)\n📍 NORTE\n"
        "⚡ FEEDER: 1 open, impact 100, ⏰ 1 past SLA\n⚡ LOCAL: 1 open, impact 5",
        "BETA": "🔻 *-1* BETA (1 open)\n📍 NORTE\n⚡ FEEDER: 1 open, impact 40",
        "DELTA": "🔺 *+1* DELTA (1 open)\n📍 SUL\n⚡ FEEDER: 1 open, impact unknown",
        "GAMA": "🔻 *-1* GAMA (0 open)\n📍 SUL",
    }
    assert collect_sorted_rows(job.delivery.attempts(), "outcome") == [("sent",)] * 8
    assert collect_run_rows(job.audit.read(), 2, "stage", "status", "row_count") == [
        ("alert", "ok", 4),
        ("deliver", "ok", 4),
        ("extract", "ok", 10),
        ("matrix", "ok", 5),
        ("snapshot", "ok", 4),
    ]


def test_retry_is_idempotent_when_source_data_changes(monitor, source):
    monitor().run(1, utc_time("10:00"))
    monitor().queue_alerts(2, utc_time("12:00"))
    queued_alerts = collect_sorted_rows(monitor().outbox.read())
    assert monitor().snapshots.last_run_id() == 1

    empty_source = source("emptied", schemas.OCCURRENCE, [])
    for _ in range(2):
        retry_result = monitor(occurrences=empty_source).run(2, utc_time("12:00"))
        assert (
            collect_sorted_rows(retry_result.comparison) == example.EXPECTED_COMPARISON
        )
    assert collect_sorted_rows(monitor().outbox.read()) == queued_alerts
    assert monitor().snapshots.row_count(2) == 4


def test_retry_with_new_timestamp_does_not_commit_stale_counts(monitor, tmp_path):
    missing_sheet = TableSource.parquet(str(tmp_path / "gone"))
    assert monitor(sheet=missing_sheet).run(1, utc_time("10:00")).status == "failed"
    assert monitor().run(1, utc_time("12:00")).status == "ok"
    noon_counts = [("ALFA", 2), ("BETA", 1), ("DELTA", 1), ("SÃO JOÃO", 1)]
    assert (
        collect_sorted_rows(monitor().snapshots.load(), "asset_group", "open_count")
        == noon_counts
    )

    monitor().queue_alerts(2, utc_time("14:00"))
    for run_id in (1, 2):
        result = monitor().run(run_id, utc_time("15:00"))
        assert result.needs_attention and "has already reported" in result.error
    assert (
        collect_sorted_rows(monitor().snapshots.load(), "asset_group", "open_count")
        == noon_counts
    )


def test_outages_raise_contingency_alerts_and_preserve_snapshot(monitor, tmp_path):
    # The JDBC URL is a dummy value. The malformed second CSV row only fails at scan time.
    unreachable_source = TableSource.warehouse(
        "jdbc:none://dw.invalid", "SELECT 1", "id", (0, 9), 2
    )
    malformed_path = tmp_path / "garbled.csv"
    malformed_path.write_text(
        ",".join(schemas.OCCURRENCE.names) + "\n1,A,,,,2024-01-01,\n2,A,,,,soon,"
    )
    malformed_source = TableSource(
        "csv", {"path": str(malformed_path), "header": "true"}
    )
    missing_sheet = TableSource.parquet(str(tmp_path / "gone"))

    monitor().run(1, utc_time("10:00"))
    assert (
        monitor(occurrences=unreachable_source).run(2, utc_time("10:30")).status
        == "failed"
    )
    assert (
        monitor(occurrences=malformed_source).run(2, utc_time("10:30")).status
        == "failed"
    )
    failing_job = monitor(sheet=missing_sheet, send=DryRunSender(4096))
    assert failing_job.run(3, utc_time("12:00")).status == "failed"

    alerts = failing_job.outbox.read().where("kind = 'contingency'")
    assert collect_sorted_rows(alerts, "run_id", "last_good_run_id") == [(2, 1), (3, 1)]
    assert all(
        text.endswith("1 at 2024-01-15 10:00 UTC")
        for (text,) in collect_sorted_rows(alerts, "text")
    )
    assert alerts.join(failing_job.delivery.attempts(), "alert_id").count() == 2
    failures_df = failing_job.audit.read().where(
        "status = 'failed' AND error IS NOT NULL"
    )
    assert collect_sorted_rows(failures_df, "run_id", "stage") == [
        (2, "extract"),
        (2, "extract"),
        (3, "matrix"),
    ]
    assert failing_job.snapshots.last_run_id() == 1
    assert (
        collect_sorted_rows(monitor().run(3, utc_time("12:00")).comparison)
        == example.EXPECTED_COMPARISON
    )


def test_empty_extract_clears_all_groups_and_becomes_baseline(monitor, source):
    monitor().run(1, utc_time("10:00"))
    result = monitor(occurrences=source("quiet", schemas.OCCURRENCE, [])).run(
        2, utc_time("11:00")
    )
    assert collect_sorted_rows(result.comparison, "trend") == [("cleared",)] * 4
    assert (
        collect_sorted_rows(monitor().run(3, utc_time("12:00")).comparison, "trend")
        == [("new",)] * 4
    )


def test_critical_flags_are_configurable(monitor):
    result = monitor(critical_flags=["NÃO"]).run(1, utc_time("10:00"))
    assert collect_sorted_rows(result.comparison, "asset_group") == [
        ("BETA",),
        ("ZETA",),
    ]


def test_missing_column_raises_schema_error_and_queues_alert(monitor, source):
    incomplete_schema = schemas.pick(schemas.OCCURRENCE, *schemas.OCCURRENCE.names[:-1])
    job = monitor(occurrences=source("narrow", incomplete_schema, example.OCCURRENCES))
    with pytest.raises(SchemaError, match="closed_at"):
        job.run(1, utc_time("10:00"))
    [(text,)] = collect_sorted_rows(job.outbox.read(), "text")
    assert text.endswith("Last good run: none")
    assert job.snapshots.last_run_id() is None


def test_corrupt_snapshot_aborts_run_before_change_alerts(monitor, tmp_path):
    job = monitor()
    job.run(1, utc_time("10:00"))
    for file in (tmp_path / "state").rglob("part-*.json"):
        file.write_text('{"regional": "cut off on purpose')
    with pytest.raises(CorruptSnapshotError):
        job.run(2, utc_time("12:00"))
    assert collect_run_rows(job.outbox.read(), 2, "kind") == [("contingency",)]
    assert job.snapshots.last_run_id() == 1


def test_superseded_run_is_skipped_and_rejected_deliveries_are_audited(monitor):
    job = monitor(send=DryRunSender(limit=5))
    result = job.run(2, utc_time("12:00"))
    assert (result.status, result.drained, result.needs_attention) == (
        "ok",
        (0, 4, 0),
        True,
    )
    assert job.run(1, utc_time("10:00")).status == "skipped"
    assert collect_run_rows(job.outbox.read(), 1) == []
    assert collect_sorted_rows(
        job.audit.read().where("status <> 'ok'"), "run_id", "stage", "status"
    ) == [
        (1, "extract", "skipped"),
        (2, "deliver", "failed"),
    ]


def test_funnel_audit_records_failed_stage(spark, tmp_path, source):
    audit = AuditLog(spark, str(tmp_path / "audit"))
    occurrences = source("occurrences", schemas.OCCURRENCE, example.OCCURRENCES)
    missing_sheet = TableSource.parquet(str(tmp_path / "gone"))
    with pytest.raises(READ_ERRORS):
        audit_funnel(spark, occurrences, missing_sheet, audit, 1, utc_time("12:00"))
    assert collect_sorted_rows(audit.read(), "stage", "status", "row_count") == [
        ("active", "ok", 9),
        ("clean", "ok", 13),
        ("extract", "ok", 14),
        ("matrix", "failed", None),
    ]
