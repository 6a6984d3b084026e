"""SQL expressions and common table expressions (CTEs) shared across queries."""

from __future__ import annotations

from datetime import datetime

from faultwatch.plans.inputs import CURRENT_RUN, PREVIOUS_RUN


def instant(value: datetime) -> str:
    return f"TIMESTAMPTZ '{value.isoformat()}'"


def normalize_text(text: str) -> str:
    collapsed = rf"regexp_replace({text}, '[\s\x{{0B}}\x{{85}}\p{{Z}}]+', ' ', 'g')"
    return f"nullif(upper(trim({collapsed})), '')"


def parse_flag(flag: str) -> str:
    return (
        f"coalesce({normalize_text(flag)} IN ('SIM', 'S', 'YES', 'TRUE', '1'), false)"
    )


def is_open_at(timestamp: str) -> str:
    return (
        f"(opened_at <= {timestamp} AND coalesce(closed_at, 'infinity') > {timestamp})"
    )


def minutes_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) // 60000000)"


def day(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def escape_markdown(text: str) -> str:
    return rf"regexp_replace({text}, '([_*`\[])', '\\\1', 'g')"


THEN = instant(PREVIOUS_RUN)
NOW = instant(CURRENT_RUN)
SERVICE_MINUTES = minutes_between("opened_at", "closed_at")
AGE_MINUTES = minutes_between("opened_at", NOW)

TREND = """
    CASE WHEN previous_count = 0 THEN 'new' WHEN current_count = 0 THEN 'cleared'
         WHEN current_count > previous_count THEN 'up'
         WHEN current_count < previous_count THEN 'down' ELSE 'same' END"""

SCOPE_LINE = f"""
    format('⚡ {{}}: {{}} open, impact {{}}', coalesce({escape_markdown("scope")}, 'no scope'), open_count,
           coalesce(impact::VARCHAR, 'unknown'))"""

SHEET = f"""
sheet AS (
    SELECT {normalize_text("conjunto")} AS asset_group, {parse_flag("critico")} AS is_critical
    FROM criticality WHERE asset_group IS NOT NULL)"""

EDITS = f"""
edits AS (
    SELECT edit_id, edited_at, {normalize_text("conjunto")} AS asset_group,
           {parse_flag("critico")} AS is_critical
    FROM criticality_edits WHERE asset_group IS NOT NULL)"""

NORMALIZED_KEYS = f"""
    * REPLACE ({normalize_text("asset_group")} AS asset_group, {normalize_text("regional")} AS regional,
               {normalize_text("scope")} AS scope)"""

IS_CRITICAL = "asset_group IN (SELECT asset_group FROM sheet WHERE is_critical)"

CLEANED = f"cleaned AS (SELECT DISTINCT {NORMALIZED_KEYS} FROM occurrences)"

CRITICAL = (
    f"{SHEET}, {CLEANED}, critical AS (SELECT * FROM cleaned WHERE {IS_CRITICAL})"
)

ACTIVE = f"{CRITICAL}, active AS (SELECT * FROM critical WHERE {is_open_at(NOW)})"

CHANGES = (
    f"{SHEET}, changes AS (SELECT DISTINCT {NORMALIZED_KEYS} FROM occurrence_changes)"
)

REACHABLE_RUNS = "runs AS (SELECT run_id, as_of FROM monitor_runs WHERE reachable)"

# Per-run snapshots and deltas between consecutive runs. Requires the `critical` and `runs` CTEs.
PER_RUN_CTES = f"""
snapshots AS (
    SELECT run_id, regional, asset_group, count(*) AS open_count, sum(impact)::BIGINT AS impact,
           count(*) FILTER ({minutes_between("opened_at", "as_of")} > 480) AS breached
    FROM critical JOIN runs ON {is_open_at("as_of")}
    GROUP BY ALL),
successors AS (SELECT run_id, lead(run_id) OVER (ORDER BY run_id) AS next_id FROM runs),
run_changes AS (
    SELECT run_id, regional, asset_group, sum(now)::BIGINT AS current_count,
           sum(now - before)::BIGINT AS delta, max(impact) AS impact
    FROM (SELECT run_id, regional, asset_group, open_count AS now, 0 AS before, impact
          FROM snapshots
          UNION ALL
          SELECT next_id, regional, asset_group, 0, open_count, NULL
          FROM snapshots JOIN successors USING (run_id) WHERE next_id IS NOT NULL)
    GROUP BY ALL HAVING delta <> 0)"""

# Recursive CTE that splits each alert into chunks numbered from 1. Row 0 is the anchor row.
MESSAGE_CHUNKS = r"""
pieces(alert_id, piece_no, text, rest) AS (
    SELECT DISTINCT alert_id, 0, '', text FROM outbox
    UNION ALL
    SELECT alert_id, piece_no + 1, piece, substr(rest, length(piece) + 1)
    FROM (SELECT *, CASE WHEN length(rest) > 4096 AND contains(left(rest, 4096), chr(10))
                         THEN regexp_extract(left(rest, 4096), '(?s).*\n')
                         ELSE left(rest, 4096) END AS piece
          FROM pieces WHERE piece_no = 0 OR rest <> ''))"""

EXTRACT_RUNS = """
extract_runs AS (
    SELECT source, run_id, min(as_of) AS as_of, bool_or(status = 'ok') AS good,
           min(error) AS error
    FROM run_audit WHERE stage = 'extract' GROUP BY ALL)"""


def _parse_integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def _parse_timestamp(text: str) -> str:
    pattern = r"\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text}[7:10] <> '0000'
                    THEN timezone('UTC', try_strptime({text}, '%d/%m/%Y %H:%M:%S')) END"""


_IS_DATA = "line <> '' AND NOT regexp_matches(line, '^(occurrence_id|END);')"

EXTRACTS = f"""
extracts AS (
    SELECT source, as_of, count(*) FILTER ({_IS_DATA}) AS data_lines,
           TRY_CAST(regexp_extract(arg_max(line, line_id) FILTER (line <> ''),
                                   '^END;([0-9]{{1,18}})$', 1) AS BIGINT) AS declared_lines,
           CASE WHEN declared_lines IS NULL THEN 'no_trailer'
                WHEN declared_lines = data_lines THEN 'complete'
                ELSE 'count_mismatch' END AS status
    FROM extract_lines GROUP BY source, as_of)"""

DATA_LINES = rf"""
fields AS (
    SELECT *, [nullif(regexp_replace(field, '(?s)^"(.*)"$', '\1'), '')
               FOR field IN regexp_extract_all(';' || line, ';((?:[^;"]|"[^"]*"?)*)', 1)] AS f
    FROM extract_lines WHERE {_IS_DATA}),
data_lines AS (
    SELECT line_id, source, as_of, {_parse_integer("f[1]")} AS occurrence_id,
           f[2] AS asset_group, f[3] AS regional, f[4] AS scope, {_parse_integer("f[5]")} AS impact,
           {_parse_timestamp("f[6]")} AS opened_at, {_parse_timestamp("f[7]")} AS closed_at,
           CASE WHEN len(f) <> 7 THEN 'field_count'
                WHEN occurrence_id IS NULL THEN 'occurrence_id'
                WHEN f[5] IS NOT NULL AND impact IS NULL THEN 'impact'
                WHEN opened_at IS NULL THEN 'opened_at'
                WHEN f[7] IS NOT NULL AND closed_at IS NULL THEN 'closed_at' END AS problem
    FROM fields)"""

STATES = """
bodies AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
                   THEN json_extract(TRY_CAST(body AS JSON), '$[*]') END AS items
    FROM state_files WHERE is_committed),
items AS (
    SELECT file_id, unnest(items) AS item, generate_subscripts(items, 1)::INT AS entry_no
    FROM bodies),
entries AS (
    SELECT file_id, entry_no, item->>'regional' AS regional, item->>'asset_group' AS asset_group,
           TRY_CAST(item->>'open_count' AS BIGINT) AS open_count,
           TRY_CAST(item->>'impact' AS BIGINT) AS impact,
           TRY_CAST(item->>'breached' AS BIGINT) AS breached,
           coalesce(json_type(item, 'open_count'), 'NULL') IN ('BIGINT', 'UBIGINT')
           AND coalesce(json_type(item, 'impact'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
           AND coalesce(json_type(item, 'breached'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
           AND coalesce(json_type(item, 'regional'), 'NULL') IN ('VARCHAR', 'NULL')
           AND coalesce(json_type(item, 'asset_group'), 'NULL') IN ('VARCHAR', 'NULL') AS sound
    FROM items),
states AS (
    SELECT file_id, source, run_id, as_of,
           CASE WHEN items IS NULL OR file_id IN (SELECT file_id FROM entries WHERE NOT sound)
                THEN 'corrupt' WHEN len(items) = 0 THEN 'empty' ELSE 'loaded' END AS status
    FROM bodies)"""

LOG_HEADERS = r"""
matches AS (
    SELECT *, regexp_extract(line,
        '(?s)^(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d,\d{3})'
        || ' - (DEBUG|INFO|WARNING|ERROR|CRITICAL) - (.*)$', ['time', 'level', 'message']) AS m
    FROM log_lines WHERE NOT starts_with(line, '0000')),
heads AS (
    SELECT line_id, source, m.level AS level, m.message AS message,
           timezone('UTC', try_strptime(m.time, '%Y-%m-%d %H:%M:%S,%g')) AS logged_at
    FROM matches WHERE logged_at IS NOT NULL)"""
