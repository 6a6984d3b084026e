"""Criticality sheet maintenance queries: contents, history, coverage and name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from faultwatch.operators import criticality, group_names
from faultwatch.operators.occurrences import normalize_keys
from faultwatch.plans import sql_parts as sql
from faultwatch.plans.inputs import read_clean_occurrences
from faultwatch.session import materialize, new_temp_path
from faultwatch.sources import workbooks
from faultwatch.sources.extracts import parse_extract_lines
from faultwatch.sources.tables import read_table
from faultwatch.storage.parts import publish


def critical_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet's distinct critical groups, flagging those with conflicting rows."""
    return criticality.critical_groups(read_table(spark, data_dir, "criticality"))


CRITICAL_GROUPS_SQL = f"""
WITH {sql.SHEET}
SELECT asset_group, count(*) AS sheet_rows, NOT bool_and(is_critical) AS conflicting
FROM sheet GROUP BY ALL HAVING bool_or(is_critical)
"""


def matrix_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sheet with the warehouse to find unmonitored groups and unused entries."""
    occurrences = read_clean_occurrences(spark, data_dir, "asset_group", "impact")
    return criticality.matrix_coverage(
        occurrences, read_table(spark, data_dir, "criticality")
    )


MATRIX_COVERAGE_SQL = f"""
WITH {sql.SHEET}, {sql.CLEANED}
SELECT asset_group,
       CASE WHEN asset_group IS NULL THEN 'unnamed' WHEN bool_or(is_critical) THEN 'critical'
            WHEN count(is_critical) > 0 THEN 'not_critical' ELSE 'unlisted' END AS status,
       count(occurrence_id) AS occurrence_count, sum(impact)::BIGINT AS impact
FROM (SELECT * FROM cleaned UNION ALL BY NAME SELECT * FROM sheet) GROUP BY asset_group
"""


def criticality_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the groups accounting for 80% of interrupted customers with those marked critical."""
    occurrences = read_clean_occurrences(spark, data_dir, "asset_group", "impact")
    return criticality.criticality_review(
        occurrences, read_table(spark, data_dir, "criticality")
    )


CRITICALITY_REVIEW_SQL = f"""
WITH {sql.SHEET}, {sql.CLEANED},
totals AS (
    SELECT asset_group, coalesce(sum(impact) FILTER (impact > 0), 0)::BIGINT AS impact
    FROM cleaned WHERE asset_group IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER w AS impact_rank, (sum(impact) OVER w)::BIGINT AS cumulative_impact,
           {sql.IS_CRITICAL} AS is_critical,
           (sum(impact) OVER w - impact) * 5 < sum(impact) OVER () * 4 AS major
    FROM totals WINDOW w AS (ORDER BY impact DESC, asset_group))
SELECT * EXCLUDE (major),
       CASE WHEN major AND NOT is_critical THEN 'add'
            WHEN is_critical AND NOT major THEN 'review' ELSE 'keep' END AS advice
FROM ranked
"""


def criticality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish each group's criticality history (SCD Type 2) from the flag edits."""
    periods = criticality.criticality_periods(
        read_table(spark, data_dir, "criticality_edits")
    )
    return publish(periods, new_temp_path(spark, "criticality"))


CRITICALITY_HISTORY_SQL = f"""
WITH {sql.EDITS},
decisions AS (
    SELECT * FROM edits QUALIFY edit_id = max(edit_id) OVER (PARTITION BY asset_group, edited_at)),
starts AS (
    SELECT * FROM decisions
    QUALIFY is_critical
        IS DISTINCT FROM lag(is_critical) OVER (PARTITION BY asset_group ORDER BY edited_at))
SELECT asset_group, edited_at AS valid_from,
       lead(edited_at) OVER (PARTITION BY asset_group ORDER BY edited_at) AS valid_to, is_critical
FROM starts
"""


def criticality_at_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up whether each occurrence's group was critical as of its opening time."""
    occurrences = read_clean_occurrences(spark, data_dir, "asset_group", "opened_at")
    edits = read_table(spark, data_dir, "criticality_edits")
    return criticality.criticality_at_opening(occurrences, edits)


CRITICALITY_AT_OPENING_SQL = f"""
WITH {sql.CLEANED}, {sql.EDITS}
SELECT occurrence_id, c.asset_group, edit_id, coalesce(is_critical, false) AS was_critical
FROM cleaned c LEFT JOIN edits e ON c.asset_group = e.asset_group AND edited_at <= opened_at
QUALIFY row_number() OVER (PARTITION BY occurrence_id ORDER BY edited_at DESC, edit_id DESC) = 1
"""


def workbook_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups added to or removed from monitoring in each source's workbook versions."""
    parsed = workbooks.parse_workbooks(read_table(spark, data_dir, "workbooks"))
    valid = materialize(parsed.where(col("status") == workbooks.VALID))
    return criticality.workbook_changes(
        valid, workbooks.explode_sheet_rows(valid, "workbook_id")
    )


def sheet_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups where a source's latest workbook differs from the central sheet.

    A source is expected to list every group that appears in its extracts or earlier workbooks.
    """
    versions = read_table(spark, data_dir, "workbooks")
    parsed = materialize(workbooks.parse_workbooks(versions))
    latest = parsed.join(
        workbooks.get_latest_workbook_ids(versions), "workbook_id", "left_semi"
    )
    listed_groups = workbooks.explode_sheet_rows(parsed, "source").select(
        "source", "conjunto"
    )
    extracted = parse_extract_lines(read_table(spark, data_dir, "extract_lines"))
    return criticality.sheet_drift(
        in_use=latest.select(
            "source", (col("status") == workbooks.VALID).alias("is_valid")
        ),
        copies=workbooks.explode_sheet_rows(latest, "source"),
        served=normalize_keys(
            extracted.select("source", "asset_group").union(listed_groups)
        ),
        sheet=read_table(spark, data_dir, "criticality"),
    )


# DuckDB computes edit distance in bytes, so these queries assume ASCII names after accent removal.
_NAMES = f"""
{sql.SHEET}, {sql.CLEANED},
names AS (
    SELECT asset_group, strip_accents(asset_group) AS plain, count(is_critical) > 0 AS listed,
           count(occurrence_id) AS occurrence_count
    FROM (SELECT * FROM cleaned UNION ALL BY NAME SELECT * FROM sheet)
    WHERE asset_group IS NOT NULL GROUP BY asset_group)"""


def group_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each group name missing from the sheet to the closest listed name."""
    occurrences = read_clean_occurrences(spark, data_dir, "asset_group")
    sheet = read_table(spark, data_dir, "criticality")
    return group_names.group_name_suggestions(occurrences, sheet)


GROUP_NAME_SUGGESTIONS_SQL = f"""
WITH {_NAMES}
SELECT a.asset_group, b.asset_group AS suggestion, levenshtein(a.plain, b.plain)::INT AS distance,
       a.occurrence_count
FROM names a JOIN names b ON NOT a.listed AND b.listed AND levenshtein(a.plain, b.plain) <= 2
QUALIFY row_number() OVER (PARTITION BY a.asset_group ORDER BY distance, suggestion) = 1
"""


def group_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of group names and suggest a canonical name for each cluster."""
    occurrences = read_clean_occurrences(spark, data_dir, "asset_group")
    return group_names.group_name_clusters(
        occurrences, read_table(spark, data_dir, "criticality")
    )


GROUP_NAME_CLUSTERS_SQL = f"""
WITH RECURSIVE {_NAMES},
links AS MATERIALIZED (
    SELECT a.asset_group AS one, b.asset_group AS other
    FROM names a JOIN names b ON levenshtein(a.plain, b.plain) <= 1),
reach(name, member) AS (
    SELECT asset_group, asset_group FROM names
    UNION SELECT name, other FROM reach JOIN links ON member = one)
SELECT name AS asset_group, first(member ORDER BY occurrence_count DESC, member) AS canonical_name,
       count(*) AS cluster_size
FROM reach JOIN names ON member = names.asset_group GROUP BY name
"""
