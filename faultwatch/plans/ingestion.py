"""Ingestion of warehouse data, extracts, workbooks, state files and logs into validated tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from faultwatch.jobs import ingest
from faultwatch.jobs.landing import OccurrenceLanding, OccurrenceMirror
from faultwatch.jobs.stored_state import load_states
from faultwatch.operators import changes
from faultwatch.operators.occurrences import build_normalization_report
from faultwatch.plans import sql_parts as sql
from faultwatch.plans.inputs import CURRENT_RUN, PREVIOUS_RUN
from faultwatch.session import new_temp_path
from faultwatch.sources import extracts, workbooks
from faultwatch.sources.tables import read_table, get_table_source
from faultwatch.storage.audit import AuditLog
from faultwatch.storage.parts import publish
from faultwatch.streaming.replay import Feed


def scan_occurrences(
    spark: SparkSession, data_dir: str, since: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Load warehouse occurrences into the landing table in two increments, split at `since`.

    A third load exercises idempotency and should be a no-op.
    """
    warehouse = get_table_source(data_dir, "occurrences")
    landing = OccurrenceLanding(spark, new_temp_path(spark, "landing"))
    landing.load(warehouse, before=since)
    landing.load(warehouse)
    landing.load(warehouse)
    return landing.read().drop("parent_id", "note")


SCAN_OCCURRENCES_SQL = f"""
SELECT DISTINCT occurrence_id, asset_group, regional, scope, impact, opened_at, closed_at,
       loaded_at, {sql.day("opened_at")} AS opened_date
FROM occurrences
"""


def occurrence_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a mirror of the occurrence table and merge the change feed into it in batches."""
    mirror = OccurrenceMirror(spark, new_temp_path(spark, "mirror"))
    mirror.seed(read_table(spark, data_dir, "occurrences"))
    feed = Feed(read_table(spark, data_dir, "occurrence_changes"), "changed_at")
    for batch in feed.instalments():
        mirror.merge(batch)
    return mirror.read()


OCCURRENCE_UPSERT_SQL = """
SELECT DISTINCT occurrence_id, asset_group, regional, scope, impact, opened_at, closed_at,
       change_id AS last_change_id
FROM occurrence_changes
QUALIFY change_id = max(change_id) OVER (PARTITION BY occurrence_id) AND NOT is_deleted
UNION ALL
SELECT DISTINCT occurrence_id, asset_group, regional, scope, impact, opened_at, closed_at, NULL
FROM occurrences ANTI JOIN occurrence_changes USING (occurrence_id)
"""


def occurrence_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the change feed as an SCD Type 2 version history for verifying past alerts."""
    versions = changes.occurrence_versions(
        read_table(spark, data_dir, "occurrence_changes")
    )
    history = publish(versions, new_temp_path(spark, "versions"))
    return history.drop("asset_group", "regional", "scope", "opened_at")


OCCURRENCE_VERSIONS_SQL = """
WITH changes AS (
    SELECT DISTINCT *, (is_deleted, asset_group, regional, scope, impact, opened_at, closed_at) AS v
    FROM occurrence_changes),
starts AS (
    SELECT * FROM changes
    QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY occurrence_id ORDER BY change_id))
SELECT occurrence_id, (row_number() OVER w)::INT AS version_no, change_id, is_deleted, impact,
       closed_at, changed_at AS valid_from, lead(changed_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY occurrence_id ORDER BY change_id)
"""


def occurrence_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine occurrences that fail data quality checks and return one row per violation."""
    occurrences = read_table(spark, data_dir, "occurrences")
    result = ingest.ingest_occurrences(occurrences, new_temp_path(spark, "validation"))
    return result.quarantine.select(
        "occurrence_id", explode("problems").alias("problem")
    )


OCCURRENCE_VALIDATION_SQL = f"""
WITH {sql.CLEANED},
checked AS (
    SELECT occurrence_id, unnest([
        CASE WHEN asset_group IS NULL THEN 'missing_group' END,
        CASE WHEN regional IS NULL THEN 'missing_regional' END,
        CASE WHEN scope IS NULL THEN 'missing_scope' END,
        CASE WHEN impact IS NULL THEN 'missing_impact' END,
        CASE WHEN impact < 0 THEN 'negative_impact' END,
        CASE WHEN closed_at < opened_at THEN 'closed_before_opened' END,
        CASE WHEN parent_id NOT IN (SELECT occurrence_id FROM cleaned) THEN 'unknown_parent' END
    ]) AS problem
    FROM cleaned)
SELECT * FROM checked WHERE problem IS NOT NULL
"""


def clean_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize occurrence text keys for the criticality sheet join and flag changed rows."""
    return build_normalization_report(read_table(spark, data_dir, "occurrences"))


CLEAN_KEYS_SQL = f"""
WITH {sql.CLEANED}
SELECT DISTINCT occurrence_id, c.asset_group, c.regional, c.scope,
       (c.asset_group, c.regional, c.scope)
           IS DISTINCT FROM (o.asset_group, o.regional, o.scope) AS changed
FROM cleaned c JOIN occurrences o USING (occurrence_id)
"""


def extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse text extracts into a typed table and return both accepted and quarantined rows."""
    lines = read_table(spark, data_dir, "extract_lines")
    accepted, quarantine = ingest.ingest_extracts(
        lines, new_temp_path(spark, "extracts")
    )
    return accepted.unionByName(quarantine.drop("line"), allowMissingColumns=True)


EXTRACT_INGEST_SQL = f"""
WITH {sql.DATA_LINES}
SELECT * FROM data_lines WHERE problem IS NULL
UNION ALL BY NAME
SELECT line_id, source, as_of, problem FROM data_lines WHERE problem IS NOT NULL
"""


def extract_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each extract against its trailer so truncation is not mistaken for recovery."""
    return extracts.check_extract_completeness(
        read_table(spark, data_dir, "extract_lines")
    )


EXTRACT_COMPLETENESS_SQL = f"WITH {sql.EXTRACTS} SELECT * FROM extracts"


def scan_criticality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load criticality rows from all valid workbooks into one table and report invalid workbooks."""
    workbooks_df = read_table(spark, data_dir, "workbooks")
    return ingest.ingest_workbooks(
        workbooks_df, new_temp_path(spark, "workbooks")
    ).accepted


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which workbooks are unreadable, missing a header or currently in use."""
    return workbooks.validate_workbooks(read_table(spark, data_dir, "workbooks"))


def load_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = CURRENT_RUN
) -> DataFrame:
    """Load each source's latest committed snapshot, flagging absent, empty or corrupt state."""
    audit = AuditLog(spark, new_temp_path(spark, "audit"))
    return load_states(read_table(spark, data_dir, "state_files"), as_of, audit)


LOAD_SNAPSHOT_SQL = f"""
WITH {sql.STATES},
chosen AS (
    SELECT * FROM states WHERE as_of < {sql.NOW}
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY as_of DESC, file_id DESC) = 1),
loaded AS (
    SELECT * FROM entries WHERE file_id IN (SELECT file_id FROM chosen WHERE status = 'loaded'))
SELECT source, run_id, coalesce(status, 'absent') AS status, coalesce(entry_no, 0) AS entry_no,
       regional, asset_group, open_count, impact, breached
FROM (SELECT DISTINCT source FROM state_files)
LEFT JOIN chosen USING (source) LEFT JOIN loaded USING (file_id)
"""


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse text logs, including multiline tracebacks, into a table of log entries."""
    lines = read_table(spark, data_dir, "log_lines")
    return ingest.ingest_logs(lines, new_temp_path(spark, "logs")).accepted


LOG_INGEST_SQL = f"""
WITH {sql.LOG_HEADERS}
SELECT h.line_id, h.source, logged_at, level,
       string_agg(if(l.line_id = h.line_id, message, line), chr(10) ORDER BY l.line_id) AS message,
       count(*) AS line_count
FROM log_lines l ASOF JOIN heads h ON l.source = h.source AND l.line_id >= h.line_id
GROUP BY h.line_id, h.source, logged_at, level
"""
