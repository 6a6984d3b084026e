"""Streaming jobs replayed over historical data, stopping after each micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from faultwatch.jobs.senders import DryRunSender
from faultwatch.operators.messaging import MESSAGE_LIMIT
from faultwatch.plans import sql_parts as sql
from faultwatch.plans.ingestion import OCCURRENCE_UPSERT_SQL
from faultwatch.plans.inputs import read_critical_groups
from faultwatch.session import materialize, new_temp_path
from faultwatch.sources.tables import read_table, get_table_source
from faultwatch.streaming.change_feed import ImpactEscalations, OpenCounts, SlaBreaches
from faultwatch.streaming.extracts import ExtractMerge
from faultwatch.streaming.fleet import FleetWatch
from faultwatch.streaming.monitor import MonitorStream
from faultwatch.streaming.openings import Bursts, HighImpactAlerts, SurgeWindows
from faultwatch.streaming.replay import Feed, replay
from faultwatch.streaming.watchdogs import DeliveryMatcher, SourceInactivityDetector


def monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor as a stream, queueing alerts for each incoming run."""
    inputs = get_table_source(data_dir, "occurrences"), get_table_source(
        data_dir, "criticality"
    )
    job = MonitorStream(spark, new_temp_path(spark, "monitor"), *inputs)
    return replay(job, Feed(read_table(spark, data_dir, "monitor_runs"), "run_id"))


MONITOR_STREAM_SQL = f"""
WITH {sql.CRITICAL}, {sql.REACHABLE_RUNS}, {sql.PER_RUN_CTES} SELECT * FROM run_changes
"""


def fleet_watch(
    spark: SparkSession,
    data_dir: str,
    critical_flags: Sequence[str] = ("SIM", "S", "X"),
    sla_minutes: int = 240,
) -> DataFrame:
    """Monitor incoming extracts from all sources and return each change and failed run."""
    job = FleetWatch(
        spark,
        new_temp_path(spark, "fleet"),
        lambda: read_table(spark, data_dir, "workbooks"),
        send=DryRunSender(MESSAGE_LIMIT),
        sla_minutes=sla_minutes,
        critical_flags=critical_flags,
    )
    return replay(job, Feed(read_table(spark, data_dir, "extract_lines"), "as_of"))


def stream_high_impact_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each high-impact critical occurrence as it arrives."""
    job = HighImpactAlerts(
        spark, new_temp_path(spark, "impact"), _groups(spark, data_dir)
    )
    return replay(job, _build_openings_feed(spark, data_dir, "regional", "scope"))


STREAM_HIGH_IMPACT_ALERTS_SQL = f"""
WITH {sql.CRITICAL}
SELECT occurrence_id, asset_group, regional, scope, impact, opened_at
FROM critical WHERE impact >= 1000
"""


def stream_surge_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect surges by counting critical openings per regional in one-hour sliding windows."""
    job = SurgeWindows(spark, new_temp_path(spark, "surges"), _groups(spark, data_dir))
    return replay(job, _build_openings_feed(spark, data_dir, "regional"))


STREAM_SURGE_WINDOWS_SQL = f"""
WITH {sql.CRITICAL}
SELECT regional,
       timezone('UTC', time_bucket(INTERVAL 15 MINUTE, timezone('UTC', opened_at)))
           - to_minutes(back) AS window_start,
       count(*) AS opened_count, sum(impact)::BIGINT AS impact
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM critical)
GROUP BY ALL HAVING opened_count >= 3
"""


def stream_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each critical group's occurrences into bursts by opening time."""
    job = Bursts(spark, new_temp_path(spark, "bursts"), _groups(spark, data_dir))
    return replay(job, _build_openings_feed(spark, data_dir))


STREAM_BURSTS_SQL = f"""
WITH {sql.CRITICAL},
starts AS (
    SELECT asset_group, opened_at AS first_opened_at FROM critical
    QUALIFY coalesce(lag(opened_at) OVER (PARTITION BY asset_group ORDER BY opened_at)
                     < opened_at - INTERVAL 30 MINUTE, true))
SELECT c.asset_group, first_opened_at, max(opened_at) AS last_opened_at,
       count(*) AS occurrence_count, sum(impact)::BIGINT AS impact
FROM critical c ASOF JOIN starts s ON c.asset_group = s.asset_group AND opened_at >= first_opened_at
GROUP BY ALL HAVING occurrence_count >= 2
"""


def stream_open_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the snapshot of open critical occurrences from the change feed."""
    job = OpenCounts(spark, new_temp_path(spark, "counts"), _groups(spark, data_dir))
    job.seed(read_table(spark, data_dir, "occurrences"))
    return replay(job, _build_change_feed(spark, data_dir))


STREAM_OPEN_COUNTS_SQL = f"""
WITH {sql.SHEET}
SELECT regional, asset_group, count(*) AS open_count, sum(impact)::BIGINT AS impact
FROM (SELECT {sql.NORMALIZED_KEYS} FROM ({OCCURRENCE_UPSERT_SQL}))
WHERE closed_at IS NULL AND {sql.IS_CRITICAL} GROUP BY ALL
"""


def stream_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track critical occurrences that breach their SLA, even if they receive no further updates."""
    job = SlaBreaches(spark, new_temp_path(spark, "breaches"), _groups(spark, data_dir))
    return replay(job, _build_change_feed(spark, data_dir))


STREAM_SLA_BREACHES_SQL = f"""
WITH {sql.CHANGES},
latest AS (
    SELECT *, max(changed_at) OVER () AS clock FROM changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY occurrence_id))
SELECT occurrence_id, asset_group, opened_at + INTERVAL 480 MINUTE AS deadline,
       {sql.minutes_between("opened_at", "least(closed_at, clock)")} AS service_minutes,
       coalesce(closed_at > clock, true) AS still_open
FROM latest WHERE NOT is_deleted AND {sql.IS_CRITICAL} AND service_minutes > 480
"""


def stream_impact_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report impact increases on open critical occurrences, which counts alone do not capture."""
    job = ImpactEscalations(
        spark, new_temp_path(spark, "growth"), _groups(spark, data_dir)
    )
    return replay(job, _build_change_feed(spark, data_dir))


STREAM_IMPACT_ESCALATIONS_SQL = f"""
WITH {sql.CHANGES},
paired AS (
    SELECT *, lag(impact) OVER w AS previous_impact, lag(is_deleted) OVER w AS was_deleted
    FROM changes WINDOW w AS (PARTITION BY occurrence_id ORDER BY change_id))
SELECT change_id, occurrence_id, asset_group, previous_impact, impact FROM paired
WHERE impact > previous_impact AND NOT is_deleted AND NOT was_deleted AND closed_at IS NULL
  AND {sql.IS_CRITICAL}
"""


def stream_extract_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming text extracts and upsert the latest values for each occurrence."""
    job = ExtractMerge(spark, new_temp_path(spark, "extracts"))
    return replay(job, Feed(read_table(spark, data_dir, "extract_lines"), "as_of"))


STREAM_EXTRACT_MERGE_SQL = f"""
WITH {sql.EXTRACTS}, {sql.DATA_LINES}
SELECT source, occurrence_id, as_of, asset_group, regional, scope, impact, opened_at, closed_at
FROM data_lines JOIN extracts USING (source, as_of) WHERE status = 'complete' AND problem IS NULL
QUALIFY row_number() OVER (PARTITION BY source, occurrence_id ORDER BY as_of DESC, line_id DESC) = 1
"""


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match queued alerts to delivery receipts and flag those not delivered within 15 minutes."""
    alerts = read_table(spark, data_dir, "outbox", "alert_id", "created_at")
    attempts = read_table(spark, data_dir, "send_attempts")
    job = DeliveryMatcher(spark, new_temp_path(spark, "deliveries"))
    return replay(job, Feed(alerts, "created_at"), Feed(attempts, "attempted_at"))


STREAM_DELIVERY_MATCH_SQL = """
SELECT o.alert_id, created_at, min(attempted_at) AS delivered_at, count(attempted_at) > 0 AS on_time
FROM outbox o LEFT JOIN (SELECT * FROM send_attempts WHERE http_status = 200) r
    ON o.alert_id = r.alert_id
    AND attempted_at BETWEEN created_at AND created_at + INTERVAL 15 MINUTE
GROUP BY ALL
"""


def stream_source_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources that are inactive in the audit stream for more than three hours."""
    job = SourceInactivityDetector(spark, new_temp_path(spark, "silence"))
    return replay(
        job, Feed(read_table(spark, data_dir, "run_audit", "source", "as_of"), "as_of")
    )


STREAM_SOURCE_SILENCE_SQL = f"""
WITH beats AS (
    SELECT source, as_of, lead(as_of) OVER (PARTITION BY source ORDER BY as_of) AS resumed_at,
           coalesce(resumed_at, max(as_of) OVER ()) AS until
    FROM (SELECT DISTINCT source, as_of FROM run_audit))
SELECT source, as_of AS last_seen_at, resumed_at, {sql.minutes_between("as_of", "until")} AS silent_minutes
FROM beats WHERE until > as_of + INTERVAL 3 HOUR
"""


def _groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the critical groups to avoid recomputing them in every micro-batch."""
    return materialize(read_critical_groups(spark, data_dir))


def _build_openings_feed(spark: SparkSession, data_dir: str, *columns: str) -> Feed:
    base_columns = ("occurrence_id", "asset_group", "impact", "opened_at", "loaded_at")
    return Feed(
        read_table(spark, data_dir, "occurrences", *base_columns, *columns), "loaded_at"
    )


def _build_change_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed(read_table(spark, data_dir, "occurrence_changes"), "changed_at")
