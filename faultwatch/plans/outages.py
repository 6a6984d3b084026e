"""Outage history queries covering impact, peaks and relationships between occurrences."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from faultwatch.operators import impact, occurrences, patterns
from faultwatch.plans import sql_parts as sql
from faultwatch.plans.inputs import (
    CURRENT_RUN,
    HISTORY_END,
    LIFETIME_COLUMNS,
    read_active_occurrences,
    read_clean_occurrences,
    read_critical_occurrences,
)
from faultwatch.session import materialize
from faultwatch.sources.tables import read_table


def monthly_impact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate critical occurrences by month and group, with regional and monthly totals."""
    critical_df = read_critical_occurrences(
        spark, data_dir, "regional", "impact", "opened_at"
    )
    return impact.monthly_impact_rollup(critical_df)


MONTHLY_IMPACT_ROLLUP_SQL = f"""
WITH {sql.CRITICAL}
SELECT CASE grouping(regional, asset_group) WHEN 0 THEN 'group' WHEN 1 THEN 'regional'
            ELSE 'month' END AS level,
       date_trunc('month', {sql.day("opened_at")})::DATE AS month_start, regional, asset_group,
       count(*) AS occurrence_count, count(DISTINCT asset_group) AS group_count,
       sum(impact)::BIGINT AS impact
FROM critical GROUP BY month_start, ROLLUP (regional, asset_group)
"""


def customer_hours_daily(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Sum customer-hours of interruption per critical group and day, up to `as_of`."""
    return impact.customer_hours_daily(
        read_critical_occurrences(spark, data_dir, "impact", *LIFETIME_COLUMNS), as_of
    )


CUSTOMER_HOURS_DAILY_SQL = f"""
WITH {sql.CRITICAL},
spans AS (
    SELECT asset_group, impact, timezone('UTC', opened_at) AS since,
           timezone('UTC', least(closed_at, {sql.instant(HISTORY_END)})) AS until
    FROM critical WHERE impact > 0 AND until > since),
days AS (
    SELECT *, unnest(range(since::DATE::TIMESTAMP, until, INTERVAL 1 DAY)) AS midnight FROM spans)
SELECT asset_group, midnight::DATE AS outage_date, count(*) AS occurrence_count,
       sum(impact::DOUBLE / 3600e6 * (epoch_us(least(until, midnight + INTERVAL 1 DAY))
                                      - epoch_us(greatest(since, midnight)))) AS customer_hours
FROM days GROUP BY ALL
"""


def continuity_indices(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Compute interruption duration (hours) and frequency per customer, by group and month."""
    outages = read_clean_occurrences(
        spark, data_dir, "asset_group", "impact", *LIFETIME_COLUMNS
    )
    customer_counts = occurrences.normalize_keys(
        read_table(spark, data_dir, "group_customers")
    )
    return impact.continuity_indices(outages, customer_counts, as_of)


CONTINUITY_INDICES_SQL = f"""
WITH {sql.CLEANED},
spans AS (
    SELECT asset_group, impact, timezone('UTC', opened_at) AS since,
           timezone('UTC', least(closed_at, {sql.instant(HISTORY_END)})) AS until
    FROM cleaned WHERE impact > 0 AND until > since),
outages AS (
    SELECT asset_group, month, sum(impact) FILTER (since >= month) AS interrupted,
           sum(impact::DOUBLE / 3600e6 * (epoch_us(least(until, month + INTERVAL 1 MONTH))
                                          - epoch_us(greatest(since, month)))) AS hours
    FROM (SELECT *, unnest(range(date_trunc('month', since), until, INTERVAL 1 MONTH)) AS month
          FROM spans)
    GROUP BY ALL),
counts AS (
    SELECT {sql.normalize_text("asset_group")} AS name, timezone('UTC', counted_at) AS counted, count_id,
           customers
    FROM group_customers WHERE customers > 0),
months AS (
    SELECT asset_group, month FROM outages
    UNION SELECT name, date_trunc('month', counted) FROM counts),
served AS (
    SELECT *, (SELECT customers FROM counts
               WHERE name = asset_group AND counted < month + INTERVAL 1 MONTH
               ORDER BY counted DESC, count_id DESC LIMIT 1) AS customers
    FROM months WHERE asset_group IS NOT NULL)
SELECT asset_group, month::DATE AS month_start, customers,
       coalesce(interrupted, 0)::BIGINT AS customers_interrupted,
       coalesce(hours, 0) AS customer_hours, customer_hours / customers AS hours_per_customer,
       customers_interrupted / customers AS interruptions_per_customer
FROM served LEFT JOIN outages USING (asset_group, month)
"""


def peak_open_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when the number of concurrently open critical occurrences peaked in each regional."""
    critical_df = read_critical_occurrences(
        spark, data_dir, "regional", "impact", *LIFETIME_COLUMNS
    )
    return impact.peak_open_occurrences(critical_df)


PEAK_OPEN_OCCURRENCES_SQL = f"""
WITH {sql.CRITICAL},
openings AS (SELECT DISTINCT regional AS place, opened_at AS peak_at FROM critical)
SELECT regional, count(*) AS peak_count, peak_at, sum(impact)::BIGINT AS impact_at_peak
FROM critical JOIN openings ON regional IS NOT DISTINCT FROM place AND {sql.is_open_at("peak_at")}
GROUP BY regional, peak_at
QUALIFY row_number() OVER (PARTITION BY regional ORDER BY peak_count DESC, peak_at) = 1
"""


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each critical group's overlapping occurrences into continuous outage episodes."""
    return patterns.outage_episodes(
        read_critical_occurrences(spark, data_dir, "impact", *LIFETIME_COLUMNS)
    )


OUTAGE_EPISODES_SQL = f"""
WITH {sql.CRITICAL},
spans AS (SELECT *, coalesce(closed_at, 'infinity') AS until FROM critical WHERE until > opened_at),
starts AS (
    SELECT DISTINCT asset_group, opened_at AS started_at FROM spans s
    WHERE NOT EXISTS (SELECT 1 FROM spans WHERE asset_group = s.asset_group
                      AND opened_at < s.opened_at AND until >= s.opened_at))
SELECT spans.asset_group, started_at, nullif(max(until), 'infinity') AS ended_at,
       count(*) AS occurrence_count, sum(impact)::BIGINT AS impact
FROM spans ASOF JOIN starts ON spans.asset_group = starts.asset_group AND opened_at >= started_at
GROUP BY ALL
"""


def repeat_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find critical occurrences opened within 24 hours of a repair in the same group and scope."""
    return patterns.find_repeat_occurrences(
        read_critical_occurrences(spark, data_dir, "scope", *LIFETIME_COLUMNS)
    )


REPEAT_OCCURRENCES_SQL = f"""
WITH {sql.CRITICAL}
SELECT o.occurrence_id, o.asset_group, o.scope, r.occurrence_id AS previous_id,
       {sql.minutes_between("r.closed_at", "o.opened_at")} AS gap_minutes
FROM critical o JOIN critical r USING (asset_group, scope)
WHERE r.closed_at > r.opened_at
  AND r.closed_at BETWEEN o.opened_at - INTERVAL 24 HOUR AND o.opened_at
QUALIFY row_number() OVER (PARTITION BY o.occurrence_id
                           ORDER BY r.closed_at DESC, r.occurrence_id DESC) = 1
"""


def occurrence_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily spikes in new occurrences per critical group against a trailing 14-day average."""
    return patterns.detect_occurrence_spikes(
        read_critical_occurrences(spark, data_dir, "opened_at")
    )


OCCURRENCE_SPIKES_SQL = f"""
WITH {sql.CRITICAL},
daily AS (
    SELECT asset_group, {sql.day("opened_at")} AS opened_date, count(*) AS opened_count
    FROM critical GROUP BY ALL)
SELECT *, (SELECT coalesce(sum(opened_count), 0) / 14 FROM daily WHERE asset_group = d.asset_group
           AND opened_date BETWEEN d.opened_date - 14 AND d.opened_date - 1) AS baseline
FROM daily d
WHERE opened_date >= (SELECT min(opened_date) + 14 FROM daily)
  AND opened_count >= 5 AND opened_count > 3 * baseline
"""


def incident_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each occurrence's root incident by traversing its parent hierarchy."""
    return occurrences.resolve_incident_roots(
        read_table(spark, data_dir, "occurrences")
    )


INCIDENT_ROOTS_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT occurrence_id, parent_id FROM occurrences),
trees(occurrence_id, root_id, depth) AS (
    SELECT occurrence_id, occurrence_id, 0::BIGINT FROM nodes
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT occurrence_id FROM nodes)
    UNION ALL
    SELECT nodes.occurrence_id, root_id, depth + 1
    FROM nodes JOIN trees ON parent_id = trees.occurrence_id)
SELECT occurrence_id, root_id, depth,
       nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS incident_size
FROM nodes LEFT JOIN trees USING (occurrence_id)
"""


def open_incidents(
    spark: SparkSession, data_dir: str, as_of: datetime = CURRENT_RUN
) -> DataFrame:
    """Summarize open critical occurrences and affected groups by root incident."""
    active_df = materialize(read_active_occurrences(spark, data_dir, as_of, "impact"))
    roots = occurrences.resolve_roots_for_subset(
        active_df, read_table(spark, data_dir, "occurrences")
    )
    return patterns.summarize_open_incidents(active_df, roots)


OPEN_INCIDENTS_SQL = f"""
WITH {sql.ACTIVE}
SELECT coalesce(root_id, occurrence_id) AS incident_id, count(*) AS open_count,
       count(DISTINCT asset_group) AS group_count, sum(impact)::BIGINT AS impact,
       min(opened_at) AS first_opened_at
FROM active JOIN ({INCIDENT_ROOTS_SQL}) USING (occurrence_id) GROUP BY ALL
"""
