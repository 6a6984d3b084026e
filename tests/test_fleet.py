import json

import pytest

from faultwatch import schemas
from faultwatch.jobs.fleet import FleetMonitor
from faultwatch.plans import sql_parts as sql
from faultwatch.plans.cycle import monitor_run_from_files
from faultwatch.plans.ingestion import scan_criticality, workbook_validation
from faultwatch.plans.streams import fleet_watch
from faultwatch.streaming.fleet import FleetWatch
from tests.support import (
    assert_same_table,
    utc_time,
    create_df,
    run_sql,
    collect_sorted_rows,
)
from tests.workbook_files import HEADER, build_workbook

SHEET = build_workbook([HEADER, ("alfa", "SIM"), ("beta", "NÃO")])
OPEN_OCCURRENCE_LINE = "1;Alfa;norte;local;5;15/01/2024 08:00:00;"


def with_trailer(*lines):
    return [*lines, f"END;{len(lines)}"]


def state(*entries):
    return json.dumps([dict(zip(schemas.SNAPSHOT.names, entry)) for entry in entries])


@pytest.fixture
def inputs(spark):
    """Build synthetic sources named after their scenarios, with some deliberately invalid files."""
    reopened_then_closed = [
        "2;alfa;norte;;;15/01/2024 08:00:00;" + end
        for end in ("", "15/01/2024 09:00:00")
    ]
    extracts = {
        ("good", "10:00"): with_trailer(
            OPEN_OCCURRENCE_LINE,
            *reopened_then_closed,
            OPEN_OCCURRENCE_LINE.replace("1;Alfa", "3;beta"),
            "junk",
        ),
        ("good", "12:00"): with_trailer(),
        ("good", "14:00"): with_trailer(OPEN_OCCURRENCE_LINE),
        ("first", "10:00"): with_trailer(OPEN_OCCURRENCE_LINE),
        ("first", "14:00"): with_trailer(OPEN_OCCURRENCE_LINE),
        ("cut", "10:00"): [OPEN_OCCURRENCE_LINE],
        ("cut", "12:00"): with_trailer(OPEN_OCCURRENCE_LINE),
        ("bad sheet", "10:00"): with_trailer(OPEN_OCCURRENCE_LINE),
        ("no sheet", "10:00"): with_trailer(OPEN_OCCURRENCE_LINE),
        ("corrupt", "10:00"): with_trailer(OPEN_OCCURRENCE_LINE),
    }
    lines = [
        (source, utc_time(time), line)
        for (source, time), texts in extracts.items()
        for line in texts
    ]
    workbooks = [
        (name, utc_time("01:00"), SHEET)
        for name in ("good", "first", "cut", "bad sheet", "corrupt", "silent")
    ]
    workbooks += [
        ("bad sheet", utc_time("10:00"), b""),
        ("no sheet", utc_time("23:00"), SHEET),
    ]
    state_files = [
        (
            "good",
            0,
            utc_time("08:00"),
            True,
            state((" norte", "alfa", 2), ("NORTE", "ALFA", 1), (None, None, 4)),
        ),
        ("good", 0, utc_time("09:00"), False, "[]"),
        ("cut", 0, utc_time("08:00"), True, state(("NORTE", "ALFA", 7))),
        ("corrupt", 0, utc_time("07:00"), True, "[]"),
        (
            "corrupt",
            0,
            utc_time("08:00"),
            True,
            '[{"open_count":1,"regional":{"a":1,"a":2}}]',
        ),
    ]
    tables = (
        (schemas.EXTRACT_LINES, lines),
        (schemas.WORKBOOKS, workbooks),
        (schemas.STATE_FILES, state_files),
    )
    return [
        create_df(spark, schema, [(n, *row) for n, row in enumerate(rows)])
        for schema, rows in tables
    ]


def test_failures_and_baselines_are_isolated_per_source(spark, tmp_path, inputs):
    fleet = FleetMonitor(spark, str(tmp_path / "state"), str(tmp_path / "output"))

    def run(run_id, time):
        comparison = fleet.run(run_id, utc_time(time), *inputs).comparison
        return collect_sorted_rows(
            comparison, "source", "asset_group", "previous_count", "current_count"
        )

    expected = [("first", "ALFA", 0, 1), ("good", None, 4, 0), ("good", "ALFA", 3, 1)]
    assert run(1, "10:00") == expected
    failures = [
        ("bad sheet", "matrix"),
        ("corrupt", "snapshot"),
        ("cut", "extract"),
        ("no sheet", "matrix"),
        ("silent", "extract"),
    ]
    assert (
        collect_sorted_rows(
            fleet.audit.read().where("status = 'failed'"), "source", "stage"
        )
        == failures
    )

    assert run(1, "10:00") == expected
    assert collect_sorted_rows(fleet.quarantine.read(), "line", "problem") == [
        ("junk", "field_count")
    ]
    assert collect_sorted_rows(fleet.outbox.read(), "kind", "source") == [
        *(("change", source) for source, *_ in expected),
        *(("contingency", source) for source, _ in failures),
    ]

    assert run(2, "12:00") == [("cut", "ALFA", 7, 1), ("good", "ALFA", 1, 0)]
    assert run(3, "14:00") == [("first", "ALFA", 1, 1), ("good", "ALFA", 0, 1)]


def test_fleet_run_matches_reference_sql_on_decoded_workbooks(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    query = f"""
    WITH {sql.EXTRACTS}, {sql.DATA_LINES}, {sql.STATES},
    books AS (
        SELECT * FROM workbooks JOIN verdicts USING (workbook_id, source)
        WHERE saved_at <= {sql.NOW}
        QUALIFY row_number() OVER (PARTITION BY source
                                   ORDER BY saved_at DESC, workbook_id DESC) = 1),
    last_states AS (
        SELECT * FROM states WHERE as_of < {sql.NOW}
        QUALIFY row_number() OVER (PARTITION BY source ORDER BY as_of DESC, file_id DESC) = 1),
    healthy AS (
        SELECT source, workbook_id, file_id
        FROM extracts e JOIN books b USING (source) LEFT JOIN last_states s USING (source)
        WHERE e.as_of = {sql.NOW} AND e.status = 'complete' AND b.status = 'valid'
          AND s.status IS DISTINCT FROM 'corrupt'),
    listed AS (
        SELECT {sql.NORMALIZED_KEYS} FROM data_lines WHERE as_of = {sql.NOW} AND problem IS NULL
        QUALIFY line_id = max(line_id) OVER (PARTITION BY source, occurrence_id))
    SELECT source, regional, asset_group, sum(before)::BIGINT AS previous_count,
           sum(now)::BIGINT AS current_count, sum(now - before)::BIGINT AS delta
    FROM (SELECT source, regional, asset_group, 0 AS before, 1 AS now
          FROM listed JOIN healthy h USING (source)
          WHERE {sql.is_open_at(sql.NOW)} AND asset_group IN (
              SELECT {sql.normalize_text("conjunto")} FROM cells
              WHERE workbook_id = h.workbook_id AND {sql.parse_flag("critico")})
          UNION ALL
          SELECT source, {sql.normalize_text("regional")}, {sql.normalize_text("asset_group")}, open_count, 0
          FROM entries JOIN healthy USING (file_id))
    GROUP BY ALL
    """
    decoded_tables = {
        "cells": scan_criticality(spark, data_dir),
        "verdicts": workbook_validation(spark, data_dir),
    }
    expected = run_sql(data_dir, query, **decoded_tables)
    assert expected.num_rows > 0
    assert_same_table(monitor_run_from_files(spark, data_dir).toArrow(), expected)


def test_fleet_watch_matches_reference_sql_on_decoded_workbooks(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    query = f"""
    WITH {sql.EXTRACTS}, {sql.DATA_LINES},
    expected AS (
        SELECT source, as_of FROM extracts
        UNION SELECT source, as_of FROM workbooks, (SELECT DISTINCT as_of FROM extracts)),
    runs AS (
        SELECT r.source, r.as_of, workbook_id,
               CASE WHEN e.status IS DISTINCT FROM 'complete' THEN 'extract'
                    WHEN b.status IS DISTINCT FROM 'valid' THEN 'workbook' END AS problem
        FROM expected r LEFT JOIN extracts e USING (source, as_of)
        LEFT JOIN (SELECT * FROM workbooks JOIN verdicts USING (workbook_id, source)) b
            ON b.source = r.source AND saved_at <= r.as_of
        QUALIFY row_number() OVER (PARTITION BY r.source, r.as_of
                                   ORDER BY saved_at DESC, workbook_id DESC) = 1),
    good AS (
        SELECT *, lead(as_of) OVER (PARTITION BY source ORDER BY as_of) AS next_as_of
        FROM runs WHERE problem IS NULL),
    listed AS (
        SELECT {sql.NORMALIZED_KEYS} FROM data_lines WHERE problem IS NULL
        QUALIFY line_id = max(line_id) OVER (PARTITION BY source, as_of, occurrence_id)),
    counted AS (
        SELECT * FROM listed JOIN good g USING (source, as_of)
        WHERE {sql.is_open_at("as_of")} AND asset_group IN (
            SELECT {sql.normalize_text("conjunto")} FROM cells
            WHERE workbook_id = g.workbook_id AND {sql.normalize_text("critico")} IN ('SIM', 'S', 'X')))
    SELECT source, as_of, NULL::VARCHAR AS problem, regional, asset_group,
           sum(now)::BIGINT AS current_count, sum(2 * now - 1)::BIGINT AS delta,
           count(*) FILTER (late) AS breached
    FROM (SELECT source, as_of, regional, asset_group, 1 AS now,
                 {sql.minutes_between("opened_at", "as_of")} > 240 AS late FROM counted
          UNION ALL
          SELECT source, next_as_of, regional, asset_group, 0, false
          FROM counted WHERE next_as_of IS NOT NULL)
    GROUP BY ALL HAVING delta <> 0
    UNION ALL BY NAME SELECT source, as_of, problem FROM runs WHERE problem IS NOT NULL
    """
    decoded_tables = {
        "cells": scan_criticality(spark, data_dir),
        "verdicts": workbook_validation(spark, data_dir),
    }
    expected = run_sql(data_dir, query, **decoded_tables)
    assert set(expected["problem"].to_pylist()) == {None, "extract", "workbook"}
    assert_same_table(fleet_watch(spark, data_dir).toArrow(), expected)


def test_batch_replay_is_idempotent_and_late_extracts_are_quarantined(
    spark, tmp_path, inputs
):
    lines, workbooks = (df.where("source = 'good'") for df in inputs[:2])
    job = FleetWatch(spark, str(tmp_path), lambda: workbooks)
    job.apply(lines.where(lines.as_of == utc_time("12:00")), 0)
    for _ in range(2):
        job.apply(lines.where(lines.as_of != utc_time("12:00")), 1)
    assert collect_sorted_rows(job.read()) == [
        ("good", utc_time("14:00"), None, "NORTE", "ALFA", 1, 1, 0)
    ]
    assert set(collect_sorted_rows(job.late_lines.read(), "as_of", "problem")) == {
        (utc_time("10:00"), "late")
    }
