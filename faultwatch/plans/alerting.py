"""Queries for alert formatting, batching, splitting, delivery and reconciliation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from faultwatch.jobs.delivery import Delivery
from faultwatch.jobs.redelivery import Redelivery
from faultwatch.jobs.senders import DryRunSender
from faultwatch.operators import alerts, messaging
from faultwatch.operators.run_health import find_unreachable_runs
from faultwatch.operators.run_history import find_sla_alert_runs
from faultwatch.operators.snapshots import with_previous_and_current_counts
from faultwatch.plans import sql_parts as sql
from faultwatch.plans.deltas import SNAPSHOT_DELTA_SQL
from faultwatch.plans.inputs import (
    CURRENT_RUN,
    LIFETIME_COLUMNS,
    PREVIOUS_RUN,
    read_calendar,
    read_critical_occurrences,
)
from faultwatch.session import new_temp_path
from faultwatch.sources.tables import read_table
from faultwatch.storage.outbox import Outbox


def format_alerts(
    spark: SparkSession,
    data_dir: str,
    since: datetime = PREVIOUS_RUN,
    as_of: datetime = CURRENT_RUN,
) -> DataFrame:
    """Format a Markdown alert for each critical group whose count changed between two timestamps."""
    critical = read_critical_occurrences(
        spark, data_dir, "regional", "scope", "impact", *LIFETIME_COLUMNS
    )
    return alerts.format_changes(
        with_previous_and_current_counts(critical, since, as_of)
    ).select(
        "regional",
        "asset_group",
        "signed_delta",
        "group_markdown",
        "scope_lines",
        "impact",
        "text",
    )


FORMAT_ALERTS_SQL = f"""
WITH breakdown AS (
    WITH {sql.ACTIVE}
    SELECT regional, asset_group, scope, count(*) AS open_count, sum(impact) AS impact,
           nullif(count(*) FILTER ({sql.AGE_MINUTES} > 480), 0) AS breached
    FROM active GROUP BY ALL),
scopes AS (
    SELECT regional AS place, asset_group AS name, count(*) AS scope_lines,
           string_agg(concat_ws(', ', {sql.SCOPE_LINE}, '⏰ ' || breached || ' past SLA'),
                      chr(10) ORDER BY scope NULLS FIRST) AS lines
    FROM breakdown GROUP BY ALL)
SELECT regional, asset_group, printf('%+d', delta) AS signed_delta,
       {sql.escape_markdown("asset_group")} AS group_markdown, coalesce(scope_lines, 0) AS scope_lines,
       impact,
       concat_ws(chr(10),
                 format('{{}} *{{}}* {{}} ({{}} open)', if(delta > 0, '🔺', '🔻'), signed_delta,
                        group_markdown, current_count),
                 '📍 ' || {sql.escape_markdown("regional")}, lines) AS text
FROM ({SNAPSHOT_DELTA_SQL})
LEFT JOIN scopes ON regional IS NOT DISTINCT FROM place AND asset_group = name
WHERE delta <> 0
"""


def sla_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once when critical occurrences approach their SLA limit, and once on breach."""
    critical = read_critical_occurrences(
        spark, data_dir, "regional", "scope", "impact", "loaded_at", *LIFETIME_COLUMNS
    )
    outbox = Outbox(spark, new_temp_path(spark, "outbox"))
    outbox.enqueue(
        alerts.sla_alerts(find_sla_alert_runs(critical, read_calendar(spark, data_dir)))
    )
    return outbox.read().select(
        "run_id",
        "regional",
        "asset_group",
        "stage",
        col("current_count").alias("occurrence_count"),
        "impact",
        col("deadline").alias("first_deadline"),
        "text",
    )


SLA_ALERTS_SQL = f"""
WITH {sql.CRITICAL}, {sql.REACHABLE_RUNS},
announced AS (
    SELECT *, if({sql.minutes_between("opened_at", "as_of")} > 480, 'breached', 'due_soon') AS stage
    FROM critical JOIN runs ON {sql.is_open_at("as_of")} AND loaded_at <= as_of
    WHERE {sql.minutes_between("opened_at", "as_of")} > 360
    QUALIFY run_id = min(run_id) OVER (PARTITION BY occurrence_id, stage)),
scopes AS (
    SELECT run_id, regional, asset_group, stage, scope, count(*) AS open_count,
           sum(impact) AS impact, min(opened_at) + INTERVAL 480 MINUTE AS deadline
    FROM announced GROUP BY ALL)
SELECT run_id, regional, asset_group, stage, sum(open_count)::BIGINT AS occurrence_count,
       sum(impact)::BIGINT AS impact, min(deadline) AS first_deadline,
       concat_ws(chr(10),
                 format('{{}} *SLA* `{{}}` {{}}', if(stage = 'breached', '⏰', '⏳'), stage,
                        {sql.escape_markdown("asset_group")}),
                 '📍 ' || {sql.escape_markdown("regional")},
                 string_agg({sql.SCOPE_LINE}, chr(10) ORDER BY scope NULLS FIRST),
                 strftime(timezone('UTC', min(deadline)), 'First deadline: %Y-%m-%d %H:%M UTC'))
           AS text
FROM scopes GROUP BY run_id, regional, asset_group, stage
"""


def contingency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue an alert, with the last successful run, for each run whose source was unreachable."""
    outbox = Outbox(spark, new_temp_path(spark, "outbox"))
    failed_runs = find_unreachable_runs(read_table(spark, data_dir, "run_audit"))
    outbox.enqueue(alerts.contingency_alerts(failed_runs))
    as_of = col("created_at").alias("as_of")
    return outbox.read().select(
        "source", "run_id", as_of, "last_good_run_id", "last_good_at", "error", "text"
    )


CONTINGENCY_ALERTS_SQL = f"""
WITH {sql.EXTRACT_RUNS},
labelled AS (
    SELECT *, run_id || strftime(timezone('UTC', as_of), ' at %Y-%m-%d %H:%M UTC') AS label
    FROM extract_runs)
SELECT f.source, f.run_id, f.as_of, g.run_id AS last_good_run_id, g.as_of AS last_good_at, f.error,
       concat_ws(chr(10),
                 '🚨 *Contingency* `' || replace(f.source, '`', '''') || '` could not be monitored',
                 'Run ' || f.label || ' failed', 'Cause: ' || {sql.escape_markdown("f.error")},
                 'Last good run: ' || coalesce(g.label, 'none')) AS text
FROM (SELECT * FROM labelled WHERE NOT good) f
ASOF LEFT JOIN (SELECT * FROM labelled WHERE good) g ON f.source = g.source AND f.run_id > g.run_id
"""


def deliver_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run outbox delivery twice and report each alert's outcome in both passes."""
    outbox = read_table(spark, data_dir, "outbox")
    receipts = read_table(spark, data_dir, "send_attempts").where(
        messaging.is_receipt()
    )
    sender = DryRunSender(messaging.MESSAGE_LIMIT)
    delivery = Delivery(spark, new_temp_path(spark, "attempts"), sender)
    report = outbox.select("alert_id", "run_id").distinct()
    for pass_name in ("first_pass", "second_pass"):
        attempts = delivery.deliver(outbox, other_receipts=receipts)
        outcomes = attempts.select("alert_id", col("outcome").alias(pass_name))
        report = report.join(outcomes, "alert_id", "left").fillna(
            {pass_name: "skipped"}
        )
    return report


DELIVER_ALERTS_SQL = """
SELECT alert_id, run_id, first_pass, if(first_pass = 'failed', 'failed', 'skipped') AS second_pass
FROM (SELECT DISTINCT alert_id, run_id,
             CASE WHEN alert_id IN (SELECT alert_id FROM send_attempts WHERE http_status = 200)
                  THEN 'skipped'
                  WHEN length(text) <= 4096 THEN 'sent' ELSE 'failed' END AS first_pass
      FROM outbox)
"""


def alert_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run redelivery: dead-letter non-retryable alerts and schedule other undelivered ones."""
    sender = DryRunSender(messaging.MESSAGE_LIMIT)
    schedule = Redelivery(spark, new_temp_path(spark, "redelivery"), sender).run(
        read_table(spark, data_dir, "outbox"),
        read_table(spark, data_dir, "send_attempts"),
    )
    return schedule.drop("reason")


ALERT_REDELIVERY_SQL = f"""
WITH RECURSIVE {sql.MESSAGE_CHUNKS},
undelivered AS MATERIALIZED (
    SELECT alert_id, count(attempt_id) AS failures,
           CASE WHEN bool_or(http_status BETWEEN 400 AND 499 AND http_status <> 429) THEN 'rejected'
                WHEN failures >= 5 THEN 'exhausted' ELSE 'scheduled' END AS status,
           created_at, max(attempted_at) AS last_tried_at
    FROM (SELECT DISTINCT * FROM outbox)
    LEFT JOIN (SELECT DISTINCT * FROM send_attempts) USING (alert_id)
    GROUP BY alert_id, created_at HAVING count(*) FILTER (http_status = 200) = 0),
queue AS MATERIALIZED (
    SELECT alert_id, piece_count,
           greatest(created_at, last_tried_at + to_minutes(1 << failures)) AS due_at,
           row_number() OVER (ORDER BY due_at, alert_id) AS turn
    FROM undelivered
    JOIN (SELECT alert_id, max(piece_no) AS piece_count FROM pieces GROUP BY ALL) USING (alert_id)
    WHERE status = 'scheduled'),
walk(turn, send_at, seconds) AS (
    SELECT turn, due_at, 3 * piece_count FROM queue WHERE turn = 1
    UNION ALL
    SELECT queue.turn, greatest(due_at, send_at + to_seconds(seconds)), 3 * piece_count
    FROM walk JOIN queue ON queue.turn = walk.turn + 1)
SELECT alert_id, failures, status, piece_count, due_at, send_at
FROM undelivered LEFT JOIN (queue JOIN walk USING (turn)) USING (alert_id)
"""


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the outbox with the send attempts, per run and kind of alert."""
    outbox = read_table(spark, data_dir, "outbox")
    return messaging.build_delivery_report(
        outbox, read_table(spark, data_dir, "send_attempts")
    )


DELIVERY_REPORT_SQL = """
WITH alerts AS (
    SELECT alert_id, run_id, kind, count(attempt_id) AS attempts,
           count(*) FILTER (http_status = 200) AS receipts,
           count(*) FILTER (http_status = 429) AS throttled,
           min(epoch_us(attempted_at) - epoch_us(created_at)) FILTER (http_status = 200) AS latency
    FROM (SELECT DISTINCT * FROM outbox)
    LEFT JOIN (SELECT DISTINCT * FROM send_attempts) USING (alert_id) GROUP BY ALL)
SELECT run_id, kind, count(*) AS alerts, count(*) FILTER (receipts > 0) AS delivered,
       count(*) FILTER (receipts > 1) AS duplicated,
       count(*) FILTER (attempts > 0 AND receipts = 0) AS undelivered,
       count(*) FILTER (attempts = 0) AS untried, sum(throttled)::BIGINT AS rate_limited,
       avg(latency) / 1e6 AS mean_latency_seconds
FROM alerts GROUP BY ALL
"""


def alert_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch change alerts into paginated digests per run and regional to limit alert storms."""
    return messaging.build_alert_digests(read_table(spark, data_dir, "outbox"))


ALERT_DIGESTS_SQL = """
SELECT run_id, regional, ((place - 1) // 20 + 1)::INT AS page_no, count(*) AS alerts,
       string_agg(text, chr(10) || chr(10) ORDER BY place) AS text
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, regional
                                   ORDER BY asset_group NULLS LAST, alert_id) AS place
      FROM (SELECT DISTINCT * FROM outbox WHERE kind = 'change'))
GROUP BY ALL
"""


def alert_message_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split alerts over the channel's length limit into chunks, at line breaks where possible."""
    return messaging.split_messages(read_table(spark, data_dir, "outbox"))


ALERT_MESSAGE_SPLIT_SQL = f"""
WITH RECURSIVE {sql.MESSAGE_CHUNKS}
SELECT alert_id, piece_no, max(piece_no) OVER (PARTITION BY alert_id) AS piece_count, text
FROM pieces WHERE piece_no > 0
"""


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppress further alerts for a group for six hours after one is released."""
    return messaging.alert_cooldown(read_table(spark, data_dir, "outbox"))


ALERT_COOLDOWN_SQL = """
WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT alert_id, created_at,
           lag(alert_id) OVER (PARTITION BY regional, asset_group
                               ORDER BY created_at, alert_id) AS follows
    FROM (SELECT DISTINCT * FROM outbox WHERE kind = 'change')),
walk(alert_id, released_id, released_at) AS (
    SELECT alert_id, alert_id, created_at FROM alerts WHERE follows IS NULL
    UNION ALL
    SELECT id, if(due, id, released_id), if(due, created_at, released_at)
    FROM (SELECT a.alert_id AS id, created_at, released_id, released_at,
                 created_at >= released_at + INTERVAL 6 HOUR AS due
          FROM walk JOIN alerts a ON follows = walk.alert_id))
SELECT alert_id, alert_id = released_id AS released, nullif(released_id, alert_id) AS covered_by
FROM walk
"""
