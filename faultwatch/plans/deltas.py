"""Queries for open occurrence snapshots, deltas between runs and delta attribution."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from faultwatch import schemas
from faultwatch.jobs.stored_state import compare_states
from faultwatch.operators import occurrences, run_history, snapshots
from faultwatch.plans import sql_parts as sql
from faultwatch.plans.inputs import (
    CURRENT_RUN,
    LIFETIME_COLUMNS,
    PREVIOUS_RUN,
    read_active_occurrences,
    read_calendar,
    read_clean_occurrences,
    read_critical_occurrences,
)
from faultwatch.session import new_temp_path
from faultwatch.sources.tables import read_table
from faultwatch.storage.audit import AuditLog


def active_occurrences(
    spark: SparkSession, data_dir: str, as_of: datetime = CURRENT_RUN
) -> DataFrame:
    """Return all occurrences open at `as_of`, regardless of criticality."""
    clean_df = read_clean_occurrences(spark, data_dir, *schemas.OCCURRENCE_VALUES.names)
    return occurrences.filter_active_occurrences(clean_df, as_of)


ACTIVE_OCCURRENCES_SQL = f"""
WITH {sql.CLEANED}
SELECT occurrence_id, asset_group, regional, scope, impact, opened_at, closed_at
FROM cleaned WHERE {sql.is_open_at(sql.NOW)}
"""


def critical_occurrences(
    spark: SparkSession, data_dir: str, as_of: datetime = CURRENT_RUN
) -> DataFrame:
    """Return the occurrences in critical groups that are open at `as_of`."""
    return read_active_occurrences(spark, data_dir, as_of, "scope", "impact").select(
        "occurrence_id", "asset_group", "regional", "scope", "impact", "opened_at"
    )


CRITICAL_OCCURRENCES_SQL = f"""
WITH {sql.ACTIVE} SELECT occurrence_id, asset_group, regional, scope, impact, opened_at FROM active
"""


def build_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = CURRENT_RUN
) -> DataFrame:
    """Aggregate open critical occurrence counts, impact and SLA breaches by regional and group."""
    return snapshots.build_snapshot(
        read_active_occurrences(spark, data_dir, as_of, "impact"), as_of
    )


BUILD_SNAPSHOT_SQL = f"""
WITH {sql.ACTIVE}
SELECT regional, asset_group, count(*) AS open_count, sum(impact)::BIGINT AS impact,
       count(*) FILTER ({sql.AGE_MINUTES} > 480) AS breached
FROM active GROUP BY ALL
"""


def impact_breakdown(
    spark: SparkSession, data_dir: str, as_of: datetime = CURRENT_RUN
) -> DataFrame:
    """Aggregate open critical occurrence counts and impact by regional, group and scope."""
    return snapshots.compute_impact_breakdown(
        read_active_occurrences(spark, data_dir, as_of, "scope", "impact")
    )


IMPACT_BREAKDOWN_SQL = f"""
WITH {sql.ACTIVE}
SELECT regional, asset_group, scope, count(*) AS open_count, sum(impact)::BIGINT AS impact
FROM active GROUP BY ALL
"""


def snapshot_delta(
    spark: SparkSession,
    data_dir: str,
    since: datetime = PREVIOUS_RUN,
    as_of: datetime = CURRENT_RUN,
) -> DataFrame:
    """Compute the change in open occurrences per critical group between `since` and `as_of`."""
    critical_df = read_critical_occurrences(
        spark, data_dir, "regional", "impact", *LIFETIME_COLUMNS
    )
    return snapshots.compare_counts(
        snapshots.with_previous_and_current_counts(critical_df, since, as_of)
    )


SNAPSHOT_DELTA_SQL = f"""
WITH {sql.CRITICAL},
seen AS (SELECT *, {sql.is_open_at(sql.THEN)} AS before, {sql.is_open_at(sql.NOW)} AS now FROM critical)
SELECT regional, asset_group,
       count(*) FILTER (before) AS previous_count, count(*) FILTER (now) AS current_count,
       current_count - previous_count AS delta, {sql.TREND} AS trend,
       (sum(impact) FILTER (now))::BIGINT AS impact,
       (sum(({sql.AGE_MINUTES} > 480)::INT) FILTER (now))::BIGINT AS breached
FROM seen WHERE before OR now GROUP BY regional, asset_group
"""


def delta_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consecutive stored snapshots for every source."""
    audit = AuditLog(spark, new_temp_path(spark, "audit"))
    return compare_states(read_table(spark, data_dir, "state_files"), audit)


DELTA_HISTORY_SQL = f"""
WITH {sql.STATES},
chosen AS (SELECT * FROM states QUALIFY file_id = max(file_id) OVER (PARTITION BY source, run_id)),
runs AS (
    SELECT *, lag(run_id) OVER w AS previous_run_id, lag(file_id) OVER w AS previous_file_id
    FROM chosen WHERE status <> 'corrupt' WINDOW w AS (PARTITION BY source ORDER BY run_id))
SELECT source, run_id, regional, asset_group, previous_run_id,
       sum(if(e.file_id = r.file_id, 0, open_count))::BIGINT AS previous_count,
       sum(if(e.file_id = r.file_id, open_count, 0))::BIGINT AS current_count,
       current_count - previous_count AS delta, {sql.TREND} AS trend
FROM runs r JOIN entries e ON e.file_id IN (r.file_id, r.previous_file_id)
GROUP BY source, run_id, regional, asset_group, previous_run_id
HAVING previous_count <> 0 OR current_count <> 0
"""


def occurrence_turnover(
    spark: SparkSession,
    data_dir: str,
    since: datetime = PREVIOUS_RUN,
    as_of: datetime = CURRENT_RUN,
) -> DataFrame:
    """Count occurrences that stayed open, opened, closed, or opened and closed between two runs."""
    critical_df = read_critical_occurrences(
        spark, data_dir, "regional", *LIFETIME_COLUMNS
    )
    return snapshots.compute_occurrence_turnover(critical_df, since, as_of)


OCCURRENCE_TURNOVER_SQL = f"""
WITH {sql.CRITICAL},
seen AS (SELECT *, {sql.is_open_at(sql.THEN)} AS before, {sql.is_open_at(sql.NOW)} AS now FROM critical)
SELECT regional, asset_group,
       count(*) FILTER (before AND now) AS carried,
       count(*) FILTER (now AND NOT before) AS entered,
       count(*) FILTER (before AND NOT now) AS exited,
       count(*) FILTER (opened_at > {sql.THEN} AND opened_at <= {sql.NOW} AND NOT now) AS unseen
FROM seen GROUP BY ALL HAVING carried + entered + exited + unseen > 0
"""


def delta_sheet_effect(
    spark: SparkSession,
    data_dir: str,
    since: datetime = PREVIOUS_RUN,
    as_of: datetime = CURRENT_RUN,
) -> DataFrame:
    """Decompose the delta between two runs into field activity and criticality sheet edits."""
    clean_df = read_clean_occurrences(
        spark, data_dir, "asset_group", "regional", *LIFETIME_COLUMNS
    )
    edits = read_table(spark, data_dir, "criticality_edits")
    return snapshots.decompose_delta(clean_df, edits, since, as_of)


DELTA_SHEET_EFFECT_SQL = f"""
WITH {sql.CLEANED}, {sql.EDITS},
flags AS (
    SELECT asset_group,
           last(is_critical ORDER BY edited_at, edit_id) FILTER (edited_at <= {sql.THEN}) AS was_on,
           last(is_critical ORDER BY edited_at, edit_id) FILTER (edited_at <= {sql.NOW}) AS is_on
    FROM edits GROUP BY ALL),
counts AS (
    SELECT regional, asset_group, count(*) FILTER ({sql.is_open_at(sql.THEN)}) AS before,
           count(*) FILTER ({sql.is_open_at(sql.NOW)}) AS now
    FROM cleaned GROUP BY ALL)
SELECT regional, asset_group, if(was_on, before, 0) AS previous_count,
       if(is_on, now, 0) AS current_count, if(was_on, now - before, 0) AS field_delta,
       current_count - previous_count - field_delta AS sheet_delta
FROM counts JOIN flags USING (asset_group) WHERE (was_on OR is_on) AND before + now > 0
"""


def flapping_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each group's open count flaps between runs, causing alert noise."""
    critical_df = read_critical_occurrences(
        spark, data_dir, "regional", *LIFETIME_COLUMNS
    )
    return run_history.flapping_groups(critical_df, read_calendar(spark, data_dir))


FLAPPING_GROUPS_SQL = f"""
WITH {sql.CRITICAL}, {sql.REACHABLE_RUNS}, {sql.PER_RUN_CTES}
SELECT regional, asset_group, count(*) AS change_count,
       count(*) FILTER (sign(delta) = -sign(before)) AS reversals,
       count(*) FILTER (current_count = 0) AS clearings
FROM (SELECT *, lag(delta) OVER (PARTITION BY regional, asset_group ORDER BY run_id) AS before
      FROM run_changes)
GROUP BY ALL
"""


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first run, if any, that could detect each critical occurrence, and its delay."""
    critical_df = read_critical_occurrences(
        spark, data_dir, *LIFETIME_COLUMNS, "loaded_at"
    )
    return run_history.detection_delay(critical_df, read_calendar(spark, data_dir))


DETECTION_DELAY_SQL = f"""
WITH {sql.CRITICAL}, {sql.REACHABLE_RUNS}
SELECT occurrence_id, asset_group, run_id AS first_run_id,
       {sql.minutes_between("opened_at", "as_of")} AS delay_minutes
FROM critical LEFT JOIN runs ON {sql.is_open_at("as_of")} AND loaded_at <= as_of
QUALIFY row_number() OVER (PARTITION BY occurrence_id ORDER BY as_of, run_id) = 1
"""


def late_row_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the counts of past runs that missed late-arriving occurrences."""
    critical_df = read_critical_occurrences(
        spark, data_dir, "regional", "impact", *LIFETIME_COLUMNS, "loaded_at"
    )
    return run_history.late_row_restatement(critical_df, read_calendar(spark, data_dir))


LATE_ROW_RESTATEMENT_SQL = f"""
WITH {sql.CRITICAL}, {sql.REACHABLE_RUNS}
SELECT run_id, regional, asset_group, count(*) FILTER (loaded_at <= as_of) AS seen_count,
       count(*) AS true_count, (sum(impact) FILTER (loaded_at > as_of))::BIGINT AS missed_impact
FROM critical JOIN runs ON {sql.is_open_at("as_of")}
GROUP BY ALL HAVING seen_count <> true_count
"""
