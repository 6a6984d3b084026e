"""Check that each streaming job matches its batch result despite out-of-order rows and crashes."""

import pytest
from pyspark.errors import StreamingQueryException

from faultwatch import schemas
from faultwatch.jobs.delivery import Delivery
from faultwatch.jobs.monitor import Monitor
from faultwatch.jobs.senders import DryRunSender
from faultwatch.operators.calendar import RunCalendar
from faultwatch.operators.run_history import build_alerts_per_run
from faultwatch.plans.catalog import get_sql_statement
from faultwatch.plans.inputs import (
    LIFETIME_COLUMNS,
    read_critical_occurrences,
    read_critical_groups,
)
from faultwatch.schemas import STRING, struct
from faultwatch.sources.tables import read_table, get_table_source
from faultwatch.storage import folders, merged
from faultwatch.streaming.change_feed import ImpactEscalations, OpenCounts, SlaBreaches
from faultwatch.streaming.extracts import ExtractMerge
from faultwatch.streaming.job import read_parquet_stream
from faultwatch.streaming.monitor import MonitorStream
from faultwatch.streaming.openings import Bursts, HighImpactAlerts, SurgeWindows
from faultwatch.streaming.watchdogs import DeliveryMatcher, SourceInactivityDetector
from tests import example
from tests.awkward_tables import EdgeCaseTables
from tests.support import (
    assert_same_table,
    utc_time,
    create_df,
    run_sql,
    collect_sorted_rows,
    write_parquet,
    write_tables,
)

TABLES = EdgeCaseTables(seed=2).all()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), **TABLES)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def check(spark, folder, tmp_path, monkeypatch):
    """Return a helper that runs a job on three micro-batches and checks it against reference SQL.

    The last batch crashes twice before succeeding: once early, and once just before its commit.
    """
    monkeypatch.setattr(merged, "MIN_ROWS_TO_PRUNE", 0)

    def crash_after(func):
        def wrapper(*args):
            func(*args)
            raise RuntimeError("power cut")

        return wrapper

    def run_and_verify(query_name, job, **batches_by_table):
        for batch_id in range(3):
            streams = []
            for table, batches in batches_by_table.items():
                schema = schemas.TABLES[table]
                write_parquet(
                    tmp_path / table / f"{batch_id}.parquet", schema, batches[batch_id]
                )
                streams.append(
                    read_parquet_stream(spark, str(tmp_path / table), schema)
                )
            for target, attr_name in (
                ((folders, "touch"), (job, "apply")) if batch_id == 2 else ()
            ):
                with monkeypatch.context() as patch:
                    patch.setattr(
                        target, attr_name, crash_after(getattr(target, attr_name))
                    )
                    with pytest.raises(StreamingQueryException, match="power cut"):
                        job.start(*streams).awaitTermination()
            job.start(*streams).awaitTermination()
        expected = run_sql(folder, get_sql_statement(query_name))
        assert expected.num_rows > 0
        assert_same_table(job.read().toArrow(), expected)

    return run_and_verify


def split_into_interleaved_batches(table):
    return [TABLES[table][offset::3] for offset in range(3)]


@pytest.mark.parametrize(
    ("query_name", "job_type", "table"),
    [
        ("stream_high_impact_alerts", HighImpactAlerts, "occurrences"),
        ("stream_bursts", Bursts, "occurrences"),
        ("stream_sla_breaches", SlaBreaches, "occurrence_changes"),
        ("stream_impact_escalations", ImpactEscalations, "occurrence_changes"),
    ],
)
def test_jobs_on_critical_groups(
    spark, folder, path, check, query_name, job_type, table
):
    job = job_type(spark, path, read_critical_groups(spark, folder))
    check(query_name, job, **{table: split_into_interleaved_batches(table)})


def test_surge_windows_with_auto_broadcast_disabled(
    spark, folder, path, check, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    job = SurgeWindows(spark, path, read_critical_groups(spark, folder))
    check(
        "stream_surge_windows",
        job,
        occurrences=split_into_interleaved_batches("occurrences"),
    )


def test_open_counts(spark, folder, path, check):
    job = OpenCounts(spark, path, read_critical_groups(spark, folder))
    for _ in range(2):
        job.seed(read_table(spark, folder, "occurrences"))
    check(
        "stream_open_counts",
        job,
        occurrence_changes=split_into_interleaved_batches("occurrence_changes"),
    )


def test_delivery_match(spark, path, check):
    batches_by_table = {
        table: split_into_interleaved_batches(table)
        for table in ("outbox", "send_attempts")
    }
    check("stream_delivery_match", DeliveryMatcher(spark, path), **batches_by_table)


def test_source_inactivity(spark, path, check):
    check(
        "stream_source_silence",
        SourceInactivityDetector(spark, path),
        run_audit=split_into_interleaved_batches("run_audit"),
    )


def test_extract_merge_when_latest_extract_arrives_first(spark, folder, path, check):
    extract_times = utc_time("00:00", day=16), utc_time("00:00"), utc_time("12:00")
    batches = [
        [row for row in TABLES["extract_lines"] if row[2] == as_of]
        for as_of in extract_times
    ]
    job = ExtractMerge(spark, path)
    check("stream_extract_merge", job, extract_lines=batches)
    quarantined = collect_sorted_rows(job.quarantine.read(), "line_id", "problem")
    assert len(dict(quarantined)) == len(quarantined)
    assert {"no_trailer", "field_count", "opened_at"} <= {
        problem for _, problem in quarantined
    }


def test_monitor_stream_handles_batch_with_no_reachable_runs(
    spark, folder, path, check
):
    runs = sorted(TABLES["monitor_runs"])
    outage_index = next(
        index
        for index, (_, _, reachable) in enumerate(runs)
        if index > 9 and not reachable
    )
    sources = get_table_source(folder, "occurrences"), get_table_source(
        folder, "criticality"
    )
    job = MonitorStream(spark, path, *sources)
    check(
        "monitor_stream",
        job,
        monitor_runs=[
            runs[:outage_index],
            [runs[outage_index]],
            runs[outage_index + 1 :],
        ],
    )

    reachable_run_ids = [run_id for run_id, _, reachable in runs if reachable]
    contingencies_df = job.outbox.read().where("kind = 'contingency'")
    assert collect_sorted_rows(contingencies_df, "run_id", "last_good_run_id") == [
        (
            run_id,
            max(
                (prior_id for prior_id in reachable_run_ids if prior_id < run_id),
                default=None,
            ),
        )
        for run_id, _, reachable in runs
        if not reachable
    ]


def test_incremental_alerts_match_full_snapshot_alerts(spark, folder, monkeypatch):
    run_times = sorted(as_of for _, as_of, _ in TABLES["monitor_runs"])
    runs = [(run_id, as_of, True) for run_id, as_of in enumerate(run_times)]
    calendar = RunCalendar(create_df(spark, schemas.MONITOR_RUNS, runs))
    critical_df = read_critical_occurrences(
        spark, folder, "regional", "scope", "impact", *LIFETIME_COLUMNS
    )
    baseline_df = create_df(
        spark, schemas.SNAPSHOT, [("NORTE", "PORTO AZUL", 2), (None, "GONE", 3)]
    )
    with monkeypatch.context() as patch:
        patch.delattr(RunCalendar, "at_every_run")
        sparse = build_alerts_per_run(critical_df, calendar, baseline_df)
    monkeypatch.setattr(calendar, "is_chronological", lambda: False)
    dense = build_alerts_per_run(critical_df, calendar, baseline_df)

    columns = sparse.messages.columns
    assert (
        collect_sorted_rows(sparse.messages)
        == collect_sorted_rows(dense.messages, *columns)
        and "text" in columns
    )
    assert collect_sorted_rows(sparse.snapshot) == collect_sorted_rows(dense.snapshot)


def test_monitor_stream_applies_same_settings_as_batch_monitor(spark, tmp_path, path):
    tables_dir = write_tables(
        tmp_path, occurrences=example.OCCURRENCES, criticality=example.SHEET
    )
    sources = get_table_source(tables_dir, "occurrences"), get_table_source(
        tables_dir, "criticality"
    )
    settings = {"sla_minutes": 30, "critical_flags": ["não"]}
    batch_monitor = Monitor(
        spark, *sources, f"{path}/state", f"{path}/output", **settings
    )
    batch_monitor.run(1, utc_time("10:00"))
    stream = MonitorStream(spark, path, *sources, **settings)
    stream.apply(
        create_df(spark, schemas.MONITOR_RUNS, [(1, utc_time("10:00"), True)]), 0
    )
    assert collect_sorted_rows(stream.outbox.read()) == collect_sorted_rows(
        batch_monitor.outbox.read()
    )
    assert collect_sorted_rows(stream.outbox.read(), "asset_group", "breached") == [
        ("BETA", 1),
        ("ZETA", 1),
    ]


def test_monitor_stream_delivers_alerts_and_skips_late_or_duplicate_runs(
    spark, tmp_path, path
):
    tables_dir = write_tables(
        tmp_path, occurrences=example.OCCURRENCES, criticality=example.SHEET
    )
    sources = get_table_source(tables_dir, "occurrences"), get_table_source(
        tables_dir, "criticality"
    )
    delivery = Delivery(spark, f"{path}/attempts", DryRunSender(4096))
    job = MonitorStream(spark, path, *sources, delivery)
    late_run = (1, utc_time("08:00"), True)
    first_run = (2, utc_time("10:00"), True)
    second_run = (3, utc_time("12:00"), True)
    for batch_id, runs in enumerate(
        [[first_run, first_run], [late_run, first_run, second_run]]
    ):
        job.apply(create_df(spark, schemas.MONITOR_RUNS, runs), batch_id)

    expected_changes = [
        (row[1], row[4]) for row in example.EXPECTED_COMPARISON if row[4]
    ]
    assert (
        collect_sorted_rows(job.read().where("run_id = 3"), "asset_group", "delta")
        == expected_changes
    )
    assert delivery.attempts().count() == job.read().count() == 8
    expected_statuses = [(1, "skipped"), (2, "ok"), (2, "skipped"), (3, "ok")]
    assert (
        collect_sorted_rows(job.audit.read(), "run_id", "status") == expected_statuses
    )


def test_monitor_stream_emits_contingency_alert_for_unreadable_source(
    spark, tmp_path, path
):
    tables_dir = write_tables(
        tmp_path, occurrences=example.OCCURRENCES, criticality=example.SHEET
    )
    for batch_id, (table_name, time) in enumerate(
        [("occurrences", "10:00"), ("gone", "11:00")]
    ):
        job = MonitorStream(
            spark,
            path,
            get_table_source(tables_dir, table_name),
            get_table_source(tables_dir, "criticality"),
        )
        job.apply(
            create_df(
                spark, schemas.MONITOR_RUNS, [(batch_id + 1, utc_time(time), True)]
            ),
            batch_id,
        )

    alerts_df = job.outbox.read().where("run_id = 2")
    assert collect_sorted_rows(alerts_df, "kind", "last_good_at") == [
        ("contingency", utc_time("10:00"))
    ]
    assert collect_sorted_rows(job.audit.read(), "run_id", "status") == [
        (1, "ok"),
        (2, "failed"),
    ]
    assert job.snapshots.last_run_id() == 1


def test_watermark_advance_triggers_sla_breach_and_late_close_retracts_it(spark, path):
    job = SlaBreaches(
        spark, path, create_df(spark, struct(asset_group=STRING), [("A",)])
    )

    def apply_change(batch_id, occurrence_id, group, time, closed_at=None):
        row = (
            occurrence_id,
            group,
            None,
            None,
            None,
            utc_time("00:00"),
            closed_at,
            batch_id,
            utc_time(time),
            False,
        )
        job.apply(create_df(spark, schemas.OCCURRENCE_CHANGES, [row]), batch_id)
        return collect_sorted_rows(
            job.read(), "occurrence_id", "service_minutes", "still_open"
        )

    assert apply_change(0, 1, "a", "08:00:59") == []
    assert apply_change(1, 2, "unwatched", "08:01") == [(1, 481, True)]
    assert apply_change(2, 1, "a", "07:00", closed_at=utc_time("07:00")) == []
