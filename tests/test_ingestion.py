from datetime import timedelta
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.sql.types import DecimalType

from faultwatch import schemas
from faultwatch.jobs import ingest
from faultwatch.jobs.landing import OccurrenceLanding, OccurrenceMirror
from faultwatch.jobs.stored_state import compare_states, load_states
from faultwatch.schemas import LONG, STRING, struct
from faultwatch.sources.tables import READ_ERRORS, SchemaError, TableSource
from faultwatch.storage.audit import AuditLog
from faultwatch.storage.marks import MarkerStore
from tests.support import utc_time, create_df, collect_sorted_rows, write_parquet


def test_source_renames_and_casts_columns_but_rejects_incompatible_types(
    spark, tmp_path
):
    source_schema = struct(ID=DecimalType(38, 0), CLIENTES=STRING)
    path = write_parquet(
        tmp_path / "table.parquet", source_schema, [(Decimal(7), "many")]
    )
    source = TableSource("parquet", {"path": path}, renames={"CLIENTES": "impact"})
    assert collect_sorted_rows(source.read(spark, struct(id=LONG, impact=STRING))) == [
        (7, "many")
    ]
    with pytest.raises(SchemaError, match="impact is string, not bigint"):
        source.read(spark, struct(impact=LONG))


def test_csv_sheet_export_conforms_to_criticality_schema(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text('CRITICO?;CONJUNTO\nSIM;"A;B"\n')
    options = {"path": str(tmp_path), "header": "true", "sep": ";"}
    source = TableSource("csv", options, renames={"CRITICO?": "critico"})
    assert collect_sorted_rows(source.read(spark, schemas.CRITICALITY)) == [
        ("A;B", "SIM")
    ]


@pytest.mark.parametrize("inferred", ["false", "true"])
def test_timestamp_strings_use_source_not_session_time_zone(spark, tmp_path, inferred):
    timestamps = [
        f"2024-01-15{time}"
        for time in (" 08:00:00", "T09:00:00Z", "", "T12:00:00+02:00")
    ]
    (tmp_path / "times.csv").write_text("\n".join(["opened_at", *timestamps]))
    options = {"path": str(tmp_path), "header": "true", "inferSchema": inferred}

    def read_hours(**kwargs):
        df = TableSource("csv", options, **kwargs).read(
            spark, struct(opened_at=schemas.TIMESTAMP)
        )
        return [ts.hour for (ts,) in collect_sorted_rows(df)]

    assert read_hours() == [0, 8, 9, 10]
    assert read_hours(time_zone="America/Sao_Paulo") == [3, 9, 10, 11]


def test_json_extract_with_all_null_closed_at_keeps_full_schema(spark, tmp_path):
    row = (1, "A", "N", "local", 3, utc_time("08:00"), None)
    extract_df = create_df(spark, schemas.OCCURRENCE, [row]).withColumnRenamed(
        "impact", "CI"
    )
    extract_df.write.json(str(tmp_path / "extract"))
    source = TableSource(
        "json", {"path": str(tmp_path / "extract")}, renames={"CI": "impact"}
    )
    assert collect_sorted_rows(source.read(spark, schemas.OCCURRENCE)) == [row]


def test_warehouse_query_is_partitioned_and_repr_hides_password():
    # The JDBC URL and password are dummy values.
    source = TableSource.warehouse(
        "jdbc:none:x", "SELECT * FROM t", "id", (1, 99), 4, password="made-up"
    )
    assert source.options["dbtable"] == "(SELECT * FROM t) extracted"
    assert (source.options["partitionColumn"], source.options["numPartitions"]) == (
        "id",
        "4",
    )
    assert "made-up" not in repr(source)


@pytest.fixture
def warehouse(tmp_path):
    def create_source(name, *rows):
        records = [
            dict(zip(("occurrence_id", "opened_at", "loaded_at"), row)) for row in rows
        ]
        return TableSource.parquet(
            write_parquet(tmp_path / name, schemas.OCCURRENCES, records)
        )

    return create_source


@pytest.fixture
def landing(spark, tmp_path):
    """Return a factory for landing jobs that share a directory, to simulate process restarts."""
    return lambda: OccurrenceLanding(
        spark, str(tmp_path / "landing"), timedelta(minutes=5)
    )


def test_failure_before_saving_progress_marker_does_not_duplicate_rows(
    warehouse, landing, monkeypatch
):
    rows = [
        (n, utc_time("08:00"), utc_time(time))
        for n, time in enumerate(["09:00", "10:00", "10:02"])
    ]
    assert landing().load(warehouse("one", *rows[:1])) == 1
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(MarkerStore, "put", Mock(side_effect=OSError))
        landing().load(warehouse("two", *rows[:2]))
    sources = (
        warehouse("two", *rows[:2]),
        warehouse("three", *rows),
        warehouse("again", *rows),
    )
    assert [landing().load(source) for source in sources] == [0, 1, 0]
    assert collect_sorted_rows(landing().read(), "occurrence_id") == [(0,), (1,), (2,)]


def test_landing_loads_late_rows_once_and_writes_nothing_on_read_failure(
    tmp_path, warehouse, landing
):
    initial_rows = [
        (1, utc_time("23:00", 14), utc_time("09:00")),
        (2, utc_time("08:00"), utc_time("10:00")),
    ] * 2
    same_timestamp = (3, utc_time("08:00"), utc_time("10:00"))
    out_of_order = (4, utc_time("08:00"), utc_time("09:56"))
    updated_source = warehouse(
        "grown",
        *initial_rows,
        same_timestamp,
        out_of_order,
        (5, utc_time("01:00", 14), utc_time("11:00")),
    )

    assert landing().load(warehouse("early", *initial_rows)) == 2
    with pytest.raises(READ_ERRORS):
        landing().load(TableSource.parquet(str(tmp_path / "gone")))
    assert [landing().load(updated_source), landing().load(updated_source)] == [3, 0]

    days = [
        (n, day.day)
        for n, day in collect_sorted_rows(
            landing().read(), "occurrence_id", "opened_date"
        )
    ]
    assert days == [(1, 14), (2, 15), (3, 15), (4, 15), (5, 14)]
    assert any(tmp_path.rglob("opened_date=2024-01-14"))
    assert collect_sorted_rows(landing().audit.read(), "status") == [
        ("failed",),
        ("ok",),
        ("ok",),
        ("ok",),
    ]


def test_future_dated_row_loads_once_without_skipping_other_rows(warehouse, landing):
    timestamps = [
        utc_time("09:00").replace(year=2999),
        utc_time("09:00"),
        utc_time("10:00"),
        utc_time("11:00"),
        utc_time("12:00"),
    ]
    rows = [(n, utc_time("08:00"), loaded_at) for n, loaded_at in enumerate(timestamps)]
    assert [landing().load(warehouse(str(n), *rows[:n])) for n in (2, 3, 4, 5)] == [
        2,
        1,
        1,
        1,
    ]
    assert collect_sorted_rows(landing().read(), "occurrence_id") == [
        (n,) for n in range(5)
    ]
    failures_df = landing().audit.read().where("status = 'failed'")
    assert collect_sorted_rows(failures_df, "run_id", "stage", "row_count") == [
        (1, "stamps", 1)
    ]


def test_stale_change_does_not_restore_deleted_occurrence(spark, tmp_path):
    def create_changes(*rows):
        columns = "change_id", "occurrence_id", "is_deleted", "impact"
        return create_df(
            spark, schemas.OCCURRENCE_CHANGES, [dict(zip(columns, row)) for row in rows]
        )

    mirror = OccurrenceMirror(spark, str(tmp_path))
    mirror.seed(
        create_df(
            spark, schemas.OCCURRENCE, [(n, "A", "N", "local", 5) for n in (1, 2, 3, 3)]
        )
    )
    mirror.merge(create_changes((20, 1, True, None), (21, 2, False, None)))
    mirror.compact()
    for _ in range(2):
        mirror.merge(
            create_changes((10, 1, False, 7), (11, 2, False, 7), (12, 4, False, 7))
        )
    assert collect_sorted_rows(
        mirror.read(), "occurrence_id", "impact", "last_change_id"
    ) == [
        (2, None, 21),
        (3, 5, None),
        (4, 7, 12),
    ]


def test_each_occurrence_is_either_accepted_or_quarantined_once(spark, tmp_path):
    valid_row = (
        1,
        "A",
        "N",
        "local",
        0,
        utc_time("08:00"),
        utc_time("08:00"),
        utc_time("08:00"),
        2,
    )
    invalid_row = (
        2,
        "\xa0",
        "N",
        "local",
        -1,
        utc_time("08:00"),
        utc_time("07:00"),
        utc_time("08:00"),
        99,
    )
    df = create_df(
        spark, schemas.OCCURRENCES, [valid_row, valid_row, invalid_row, invalid_row]
    )
    accepted, quarantine = ingest.ingest_occurrences(df, str(tmp_path))
    assert collect_sorted_rows(accepted) == [(*valid_row, None)]
    problems = [
        "missing_group",
        "negative_impact",
        "closed_before_opened",
        "unknown_parent",
    ]
    assert collect_sorted_rows(quarantine) == [(*invalid_row, None, problems)]


def test_malformed_extract_lines_are_quarantined_with_first_error(spark, tmp_path):
    # Synthetic lines; all but the first are deliberately malformed.
    error_by_line = {
        '1;"A;B"; n ;"";-3;15/01/2024 08:00:00;': None,
        '1;"A;B;N;local;3;15/01/2024 08:00:00;': "field_count",
        "1,02E+10;A;N;local;n/d;;": "occurrence_id",
        "1;A;N;local;9223372036854775808;15/01/2024 08:00:00;": "impact",
        "1;A;N;local;3;29/02/2023 08:00:00;": "opened_at",
        "1;A;N;local;3;15/01/2024 08:00:00;later": "closed_at",
    }
    lines = [
        (n, "east", utc_time("10:00"), line) for n, line in enumerate(error_by_line)
    ]
    accepted, quarantine = ingest.ingest_extracts(
        create_df(spark, schemas.EXTRACT_LINES, lines), str(tmp_path)
    )
    assert collect_sorted_rows(accepted, *schemas.OCCURRENCE.names) == [
        (1, "A;B", " n ", None, -3, utc_time("08:00"), None)
    ]
    assert dict(collect_sorted_rows(quarantine, "line", "problem")) == {
        k: v for k, v in error_by_line.items() if v
    }


def test_multiline_log_entries_are_merged_and_orphan_lines_are_quarantined(
    spark, tmp_path
):
    # Synthetic log data.
    lines = [
        (1, "east", "  rest of an earlier trace"),
        (2, "east", "2024-01-15 08:00:06,716 - ERROR - link - dropped"),
        (3, "west", "not east's line"),
        (4, "east", ""),
        (5, "east", "2024-01-15 25:00:00,000 - INFO - no such hour"),
    ]
    entries, orphans = ingest.ingest_logs(
        create_df(spark, schemas.LOG_LINES, lines), str(tmp_path)
    )
    message = f"link - dropped\n\n{lines[4][2]}"
    assert collect_sorted_rows(entries) == [
        (2, "east", utc_time("08:00:06.716"), "ERROR", message, 3)
    ]
    assert collect_sorted_rows(orphans) == [lines[0], lines[2]]


# These JSON bodies are deliberately corrupt.
@pytest.mark.parametrize(
    "body", ['[{"asset_gr', '[{"open_count":1,"regional":{"a":1,"a":2}}]']
)
def test_corrupt_state_is_reported_and_not_treated_as_empty(spark, tmp_path, body):
    bodies = ['[{"asset_group": "A", "open_count": 2}]', body, "[]"]
    rows = [
        (n, "east", n, utc_time(f"0{n}:00"), True, body)
        for n, body in enumerate(bodies, start=1)
    ]
    state_files = create_df(spark, schemas.STATE_FILES, rows)
    audit = AuditLog(spark, str(tmp_path))

    assert collect_sorted_rows(
        load_states(state_files, utc_time("03:00"), audit), "run_id", "status"
    ) == [(2, "corrupt")]
    deltas = collect_sorted_rows(
        compare_states(state_files, audit), "run_id", "previous_run_id", "delta"
    )
    assert deltas == [(1, None, 2), (3, 1, -2)]
    audit_row = ("east", 2, "failed", "state file 2 is corrupt")
    assert collect_sorted_rows(audit.read(), "source", "run_id", "status", "error") == [
        audit_row,
        audit_row,
    ]
