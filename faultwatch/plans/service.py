"""Service time and SLA reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from faultwatch.operators import sla
from faultwatch.plans import sql_parts as sql
from faultwatch.plans.inputs import (
    CURRENT_RUN,
    LIFETIME_COLUMNS,
    read_active_occurrences,
    read_clean_occurrences,
    read_critical_occurrences,
)


def service_time(
    spark: SparkSession, data_dir: str, as_of: datetime = CURRENT_RUN
) -> DataFrame:
    """Compute each occurrence's service time at `as_of`."""
    return sla.with_service_time(
        read_clean_occurrences(spark, data_dir, *LIFETIME_COLUMNS), as_of
    )


SERVICE_TIME_SQL = f"""
SELECT DISTINCT occurrence_id, opened_at, closed_at,
       CASE WHEN opened_at <= {sql.NOW}
            THEN {sql.minutes_between("opened_at", f"least(closed_at, {sql.NOW})")} END AS service_minutes
FROM occurrences
"""


def sla_status(
    spark: SparkSession, data_dir: str, as_of: datetime = CURRENT_RUN
) -> DataFrame:
    """Return each occurrence's service time, SLA deadline, remaining minutes and breach flag."""
    return sla.with_sla_status(service_time(spark, data_dir, as_of)).drop(
        *LIFETIME_COLUMNS
    )


SLA_STATUS_SQL = f"""
SELECT occurrence_id, service_minutes, opened_at + INTERVAL 480 MINUTE AS deadline,
       480 - service_minutes AS minutes_left, service_minutes > 480 AS breached
FROM ({SERVICE_TIME_SQL})
"""


def sla_compliance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily SLA compliance per regional for closed critical occurrences."""
    return sla.compute_daily_sla_compliance(
        read_critical_occurrences(spark, data_dir, "regional", *LIFETIME_COLUMNS)
    )


SLA_COMPLIANCE_DAILY_SQL = f"""
WITH {sql.CRITICAL}
SELECT {sql.day("closed_at")} AS closed_date, regional, count(*) AS closed_count,
       count(*) FILTER ({sql.SERVICE_MINUTES} > 480) AS breached,
       avg(({sql.SERVICE_MINUTES} <= 480)::INT) AS compliance, avg({sql.SERVICE_MINUTES}) AS mean_service_minutes
FROM critical WHERE closed_at >= opened_at GROUP BY ALL
"""


def service_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact service-time percentiles and summary statistics per critical group."""
    return sla.compute_service_time_percentiles(
        read_critical_occurrences(spark, data_dir, *LIFETIME_COLUMNS)
    )


SERVICE_TIME_PERCENTILES_SQL = f"""
WITH {sql.CRITICAL}
SELECT asset_group, len(times) AS closed_count, list_avg(times) AS mean_minutes,
       times[(len(times) + 1) // 2] AS p50_minutes,
       times[(9 * len(times) + 9) // 10] AS p90_minutes, times[-1] AS max_minutes
FROM (SELECT asset_group, list_sort(list({sql.SERVICE_MINUTES})) AS times
      FROM critical WHERE closed_at >= opened_at GROUP BY ALL)
"""


def open_backlog_ageing(
    spark: SparkSession, data_dir: str, as_of: datetime = CURRENT_RUN
) -> DataFrame:
    """Count each regional's open critical occurrences in age buckets relative to the SLA."""
    return sla.compute_backlog_ageing(
        read_active_occurrences(spark, data_dir, as_of), as_of
    )


OPEN_BACKLOG_AGEING_SQL = f"""
WITH {sql.ACTIVE}
SELECT regional, count(*) FILTER (age <= 360) AS on_time,
       count(*) FILTER (age BETWEEN 361 AND 480) AS due_soon,
       count(*) FILTER (age BETWEEN 481 AND 1440) AS overdue,
       count(*) FILTER (age > 1440) AS stale, max(age) AS oldest_minutes
FROM (SELECT regional, {sql.AGE_MINUTES} AS age FROM active) GROUP BY ALL
"""


def dispatch_priority(
    spark: SparkSession, data_dir: str, as_of: datetime = CURRENT_RUN
) -> DataFrame:
    """Return the top ten open critical occurrences per regional, ranked by impact."""
    return sla.dispatch_priority(
        read_active_occurrences(spark, data_dir, as_of, "impact"), as_of
    )


DISPATCH_PRIORITY_SQL = f"""
WITH {sql.ACTIVE}
SELECT regional, (row_number() OVER w)::INT AS priority, occurrence_id, asset_group, impact,
       480 - {sql.AGE_MINUTES} AS minutes_left
FROM active
WINDOW w AS (PARTITION BY regional ORDER BY impact DESC NULLS LAST, opened_at, occurrence_id)
QUALIFY priority <= 10
"""
