"""Monitor health checks based on audit records and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultwatch.operators import log_analysis, run_health
from faultwatch.operators.log_templates import log_templates
from faultwatch.plans import sql_parts as sql
from faultwatch.sources.logs import parse_log_headers, parse_log_entries
from faultwatch.sources.tables import read_table


def source_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive runs where a source was unreachable into outages, with recovery times."""
    return run_health.source_outages(read_table(spark, data_dir, "run_audit"))


SOURCE_OUTAGES_SQL = f"""
WITH {sql.EXTRACT_RUNS}
SELECT f.source, min(f.run_id) AS first_run_id, count(*) AS failed_runs,
       arg_min(f.as_of, f.run_id) AS started_at, g.as_of AS recovered_at,
       {sql.minutes_between("started_at", "g.as_of")} AS outage_minutes
FROM (SELECT * FROM extract_runs WHERE NOT good) f
ASOF LEFT JOIN (SELECT * FROM extract_runs WHERE good) g
    ON f.source = g.source AND f.run_id < g.run_id
GROUP BY f.source, g.run_id, g.as_of
"""


def silent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that have no audit rows or stopped early without recording a failure."""
    audit_df = read_table(spark, data_dir, "run_audit")
    return run_health.silent_runs(audit_df, read_table(spark, data_dir, "monitor_runs"))


SILENT_RUNS_SQL = """
WITH expected AS (
    SELECT source, run_id, as_of
    FROM (SELECT source, min(run_id) AS low, max(run_id) AS high FROM run_audit GROUP BY ALL)
    JOIN monitor_runs ON run_id BETWEEN low AND high)
SELECT source, run_id, e.as_of, if(count(stage) = 0, 'missing', 'unfinished') AS problem,
       count(DISTINCT stage) FILTER (status = 'ok') AS stages_ok
FROM expected e LEFT JOIN run_audit USING (source, run_id)
GROUP BY source, run_id, e.as_of
HAVING count(*) FILTER (status = 'failed' OR (stage = 'deliver' AND status = 'ok')) = 0
"""


def extract_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag successful extracts whose unusually low row counts could falsely suggest recovery."""
    return run_health.detect_extract_volume_drops(
        read_table(spark, data_dir, "run_audit")
    )


EXTRACT_VOLUME_DROPS_SQL = """
SELECT *, quantile_disc(row_count, 0.5) OVER w AS usual_count
FROM (SELECT source, run_id, max(row_count) AS row_count FROM run_audit
      WHERE stage = 'extract' AND status = 'ok' AND row_count IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY source ORDER BY run_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 5 AND row_count * 2 < usual_count
"""


def log_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct runs from the text logs and summarize their duration and outcome."""
    return log_analysis.log_run_summary(_read_log_headers(spark, data_dir))


LOG_RUN_SUMMARY_SQL = f"""
WITH {sql.LOG_HEADERS}
SELECT s.source, s.line_id, s.logged_at AS started_at, count(*) AS entries,
       count(*) FILTER (h.level IN ('ERROR', 'CRITICAL')) AS errors,
       epoch_ms(arg_max(h.logged_at, h.line_id)) - epoch_ms(s.logged_at) AS duration_ms,
       CASE WHEN errors > 0 THEN 'failed' WHEN bool_or(h.message = 'run finished') THEN 'ok'
            ELSE 'unfinished' END AS outcome
FROM heads h ASOF JOIN (SELECT * FROM heads WHERE message = 'run started') s
    ON h.source = s.source AND h.line_id >= s.line_id
GROUP BY s.source, s.line_id, s.logged_at
"""


def log_error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warnings and errors across sources by signature (the message with values masked)."""
    return log_analysis.log_error_signatures(_read_log_headers(spark, data_dir))


LOG_ERROR_SIGNATURES_SQL = f"""
WITH {sql.LOG_HEADERS}
SELECT level,
       regexp_replace(regexp_replace(message, $$'[^']*'$$, '<s>', 'g'), '[0-9]+', '<n>', 'g')
           AS signature,
       count(*) AS entries, count(DISTINCT source) AS sources,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM heads WHERE level IN ('WARNING', 'ERROR', 'CRITICAL') GROUP BY ALL
"""


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine recurring log message templates to help identify new failure modes."""
    return log_templates(parse_log_entries(read_table(spark, data_dir, "log_lines")))


def debug_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine message templates from debug logs, which contain unquoted logins, hosts and paths."""
    return log_templates(parse_log_entries(read_table(spark, data_dir, "debug_lines")))


def _read_log_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_log_headers(read_table(spark, data_dir, "log_lines"))
