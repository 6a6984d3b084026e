import zipfile

import pytest

from faultwatch import schemas
from faultwatch.jobs.ingest import ingest_workbooks
from faultwatch.plans.ingestion import scan_criticality, workbook_validation
from faultwatch.plans.sheet import sheet_drift, workbook_changes
from faultwatch.sources import xlsx
from faultwatch.sources.tables import SchemaError
from faultwatch.sources.workbooks import WorkbookSource, parse_workbooks
from tests.support import utc_time, create_df, collect_sorted_rows, write_tables
from tests.workbook_files import HEADER, build_xlsx_package, build_workbook

SHEET = [
    ("notes", "CRITICO?", None, "CONJUNTO", "CRITICO?", "CONJUNTO"),
    ("x", " sim ", None, "São\tJoão & <B>", "ignored", "ignored"),
    ("only a note",),
    (),
    (None, True, None, 17),
    (None, False, None, ""),
    (None, None, None, " "),
    (None, 1.0),
]
EXPECTED_SHEET_ROWS = [
    (2, "São\tJoão & <B>", " sim "),
    (5, "17", "TRUE"),
    (6, None, "FALSE"),
    (7, " ", None),
    (8, None, "1.0"),
]

# The unreadable files are deliberately corrupt.
WORKBOOK_VERSIONS = [
    (
        1,
        "east",
        utc_time("01:00"),
        build_workbook([HEADER, ("a", "SIM"), ("A ", "s"), ("b", "SIM"), ("c", "N")]),
    ),
    (2, "east", utc_time("02:00"), build_workbook([HEADER, ("z", "SIM")])[:-30]),
    (4, "east", utc_time("03:00"), build_workbook([HEADER])),
    (
        3,
        "east",
        utc_time("03:00"),
        build_workbook([HEADER, ("A", True), ("b", "NÃO"), ("c", 1), (None, "S")]),
    ),
    (
        5,
        "west",
        utc_time("01:00"),
        build_workbook([("Conjunto", "CRÍTICO?"), ("a", "SIM")]),
    ),
    (6, "west", utc_time("00:00"), build_workbook([HEADER, ("a", "SIM")], "inline")),
    (
        7,
        "north",
        utc_time("01:00"),
        build_workbook([("CONJUNTO", "CRITICO? "), HEADER]),
    ),
    (8, "north", utc_time("02:00"), b""),
    (9, "north", utc_time("03:00"), b"not a workbook"),
]


@pytest.fixture(scope="module")
def saves_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("saves"), workbooks=WORKBOOK_VERSIONS)


@pytest.mark.parametrize("strings", ["shared", "inline", "rich"])
def test_cell_values_round_trip(strings):
    assert xlsx.read_columns(build_workbook(SHEET, strings), HEADER) == (
        [],
        EXPECTED_SHEET_ROWS,
    )


def test_reads_all_rows_of_large_sheet():
    rows = [(f"GROUP {i}", "SIM") for i in range(20_000)]
    _, parsed_rows = xlsx.read_columns(build_workbook([HEADER, *rows]), HEADER)
    assert parsed_rows == [
        (row_number, *row) for row_number, row in enumerate(rows, start=2)
    ]


def test_cell_references_are_optional_and_formulas_return_cached_values():
    header_cells = '<c t="s"><v>0</v></c><c t="s"><v>1</v></c>'
    data_cells = '<c t="s"><v>2</v></c><c t="str"><f>UPPER("s")</f><v>S</v></c>'
    content = build_xlsx_package(
        f"<row>{header_cells}</row><row>{data_cells}</row>",
        [f"<t>{t}</t>" for t in (*HEADER, "A_x0009_B")],
    )
    assert xlsx.read_columns(content, HEADER) == ([], [(2, "A\tB", "S")])


@pytest.mark.parametrize(
    "codec", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_corruption_at_any_offset_is_isolated_and_yields_no_incorrect_rows(
    spark, codec
):
    content = build_workbook(SHEET, codec=codec)
    corrupted_files = [
        content[:offset] + bytes([content[offset] ^ 0x0F]) + content[offset + 1 :]
        for offset in range(len(content))
    ]
    versions = [
        (n, "east", utc_time("01:00"), data)
        for n, data in enumerate([content, *corrupted_files])
    ]
    parsed = (
        parse_workbooks(create_df(spark, schemas.WORKBOOKS, versions))
        .orderBy("workbook_id")
        .collect()
    )
    assert parsed[0].status == "valid"
    assert {workbook.status for workbook in parsed} == {"valid", "unreadable"}
    assert all(
        workbook.rows == (EXPECTED_SHEET_ROWS if workbook.status == "valid" else [])
        for workbook in parsed
    )


def test_validation_reports_errors_and_flags_current_workbook(spark, saves_dir):
    assert collect_sorted_rows(workbook_validation(spark, saves_dir)) == [
        (1, "east", "valid", None, False),
        (2, "east", "unreadable", None, False),
        (3, "east", "valid", None, False),
        (4, "east", "valid", None, True),
        (5, "west", "missing_header", "CONJUNTO,CRITICO?", True),
        (6, "west", "valid", None, False),
        (7, "north", "missing_header", "CRITICO?", False),
        (8, "north", "unreadable", None, False),
        (9, "north", "unreadable", None, True),
    ]


def test_scan_returns_raw_rows_from_valid_workbooks(spark, saves_dir):
    assert collect_sorted_rows(
        scan_criticality(spark, saves_dir).where("workbook_id > 1")
    ) == [
        (3, "east", 2, "A", "TRUE"),
        (3, "east", 3, "b", "NÃO"),
        (3, "east", 4, "c", "1"),
        (3, "east", 5, None, "S"),
        (6, "west", 2, "a", "SIM"),
    ]


def test_invalid_workbooks_are_quarantined_with_reason(spark, tmp_path):
    result = ingest_workbooks(
        create_df(spark, schemas.WORKBOOKS, WORKBOOK_VERSIONS), str(tmp_path)
    )
    reasons = dict(collect_sorted_rows(result.quarantine, "workbook_id", "error"))
    assert reasons.keys() == {2, 5, 7, 8, 9}
    assert reasons[7] == "missing header CRITICO?"
    assert reasons[9].startswith("BadZipFile")


def test_changes_skip_invalid_versions_and_empty_sheet_removes_all_groups(
    spark, saves_dir
):
    assert collect_sorted_rows(workbook_changes(spark, saves_dir)) == [
        ("east", 1, None, "A", "added"),
        ("east", 1, None, "B", "added"),
        ("east", 3, 1, "B", "removed"),
        ("east", 3, 1, "C", "added"),
        ("east", 4, 3, "A", "removed"),
        ("east", 4, 3, "C", "removed"),
        ("west", 6, None, "A", "added"),
    ]


def test_drift_detects_flag_mismatches_missing_groups_and_sources_without_valid_workbook(
    spark, tmp_path
):
    central_rows = [
        (name, "SIM") for name in ("a", "b", "dropped", "new", "elsewhere")
    ] + [("c", "NÃO")]
    local_rows = [
        ("A", "N"),
        ("a", "s"),
        ("b", "X"),
        ("c", "SIM"),
        ("d", "SIM"),
        ("e", "NÃO"),
    ]
    versions = [
        (
            1,
            "east",
            utc_time("01:00"),
            build_workbook([HEADER, ("old", "SIM"), ("dropped", "SIM")]),
        ),
        (2, "east", utc_time("02:00"), build_workbook([HEADER, *local_rows])),
        (3, "west", utc_time("02:00"), b""),
    ]
    lines = [
        (line_id, source, utc_time("03:00"), f"1;{group};;;;15/01/2024 01:00:00;")
        for line_id, (source, group) in enumerate(
            [("east", " New"), ("east", "z"), ("south", "a")]
        )
    ]
    tables_dir = write_tables(
        tmp_path, workbooks=versions, criticality=central_rows, extract_lines=lines
    )
    assert collect_sorted_rows(sheet_drift(spark, tables_dir)) == [
        ("east", "B", "unwatched"),
        ("east", "C", "overwatched"),
        ("east", "D", "unlisted"),
        ("east", "DROPPED", "absent"),
        ("east", "NEW", "absent"),
        ("south", None, "no_workbook"),
        ("west", None, "invalid_workbook"),
    ]


def test_workbook_source_unions_files_and_raises_on_invalid_file(spark, tmp_path):
    source = WorkbookSource(str(tmp_path))
    with pytest.raises(FileNotFoundError):
        source.read(spark)
    (tmp_path / "east sheet.xlsx").write_bytes(build_workbook([HEADER, ("a", "SIM")]))
    (tmp_path / "west.xlsx").write_bytes(build_workbook([HEADER, ("b", "N")]))
    (tmp_path / "~$west.xlsx").write_bytes(b"lock")
    assert collect_sorted_rows(source.read(spark)) == [("a", "SIM"), ("b", "N")]

    (tmp_path / "north.xlsx").touch()
    with pytest.raises(FileNotFoundError):
        source.read(spark)
    (tmp_path / "north.xlsx").write_bytes(build_workbook([("CONJUNTO",)]))
    with pytest.raises(SchemaError, match=r"north\.xlsx: missing header CRITICO\?"):
        source.read(spark)
