from pyspark.sql.functions import lit

from faultwatch import schemas
from faultwatch.operators.alerts import (
    change_alerts,
    contingency_alerts,
    format_alerts,
    sla_alerts,
)
from faultwatch.operators.calendar import RunCalendar
from faultwatch.operators.run_history import find_sla_alert_runs
from faultwatch.operators.snapshots import snapshot_delta
from faultwatch.schemas import STRING, struct
from faultwatch.storage.outbox import ALERT_SCHEMA, Outbox
from tests.support import utc_time, create_df, collect_sorted_rows

BREAKDOWN_SCHEMA = struct(*schemas.SNAPSHOT, scope=STRING)


def test_unchanged_groups_are_reported_only_on_request(spark):
    snapshot = create_df(spark, BREAKDOWN_SCHEMA, [(None, "A_[B]*", 2, -1, 0, None)])
    delta = snapshot_delta(snapshot, snapshot)
    assert collect_sorted_rows(format_alerts(delta, snapshot)) == []
    assert collect_sorted_rows(
        format_alerts(delta, snapshot, only_changes=False), "text"
    ) == [("➖ *+0* A\\_\\[B]\\* (2 open)\n⚡ no scope: 2 open, impact -1",)]


def test_alert_ids_are_unique_for_keys_that_collide_when_concatenated(spark):
    keys = [
        (None, "A"),
        ("A", None),
        ("null", "A"),
        ("", "A"),
        ('A","B', "C"),
        ("A", 'B","C'),
    ]
    run_columns = {
        "source": lit("east"),
        "run_id": lit(1),
        "as_of": lit(utc_time("10:00")),
    }
    alerts = change_alerts(
        create_df(spark, schemas.SNAPSHOT, keys).withColumns(run_columns)
    )
    assert len(set(collect_sorted_rows(alerts, "alert_id"))) == len(keys)


def test_backticks_in_source_name_are_sanitized(spark):
    failure = create_df(spark, ALERT_SCHEMA, [{"source": "a`*b", "run_id": 1}])
    [(text,)] = collect_sorted_rows(
        contingency_alerts(failure.withColumn("as_of", lit(utc_time("10:00")))), "text"
    )
    assert text.startswith("🚨 *Contingency* `a'*b` could")


def test_sla_alert_rerun_enqueues_only_alerts_for_new_runs(spark, tmp_path):
    row = (1, "A_1", "N", "LOCAL", 7, utc_time("00:00"), None, utc_time("00:00"))
    occurrences = create_df(spark, schemas.OCCURRENCES, [row])
    outbox = Outbox(spark, str(tmp_path))
    runs = [(1, utc_time("07:00"), True), (2, utc_time("09:00"), True)]
    for known_runs in (runs[:1], runs):
        calendar = RunCalendar(create_df(spark, schemas.MONITOR_RUNS, known_runs))
        assert (
            outbox.enqueue(sla_alerts(find_sla_alert_runs(occurrences, calendar))) == 1
        )
    details = (
        "A\\_1\n📍 N\n⚡ LOCAL: 1 open, impact 7\nFirst deadline: 2024-01-15 08:00 UTC"
    )
    assert collect_sorted_rows(outbox.read(), "run_id", "text") == [
        (1, f"⏳ *SLA* `due_soon` {details}"),
        (2, f"⏰ *SLA* `breached` {details}"),
    ]
