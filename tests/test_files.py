import os

from faultwatch.sources import files
from faultwatch.sources.extracts import check_extract_completeness
from faultwatch.sources.workbooks import validate_workbooks
from tests.support import utc_time, collect_sorted_rows
from tests.workbook_files import HEADER, build_workbook


def write(path, content: bytes):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_line_order_is_preserved_across_input_partitions(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    lines = [f"linha {i} ã" if i % 7 else "" for i in range(900)]
    write(tmp_path / "source=007" / "1.log", "\r\n".join(lines[:600]).encode())
    write(tmp_path / "source=007" / "2.log", "\n".join(lines[600:]).encode())
    expected = [(line_id, "007", line) for line_id, line in enumerate(lines, start=1)]
    assert collect_sorted_rows(files.read_log_files(spark, str(tmp_path))) == expected


def test_extract_timestamp_is_parsed_from_partition_path(spark, tmp_path):
    write(
        tmp_path / "source=east" / "as_of=2024-01-15T12%3A00%3A00Z" / "a.txt",
        b"x\nEND;1\n",
    )
    completeness = check_extract_completeness(
        files.read_extract_files(spark, str(tmp_path))
    )
    assert collect_sorted_rows(completeness) == [
        ("east", utc_time("12:00"), 1, 1, "complete")
    ]


def test_workbook_saved_at_is_file_modification_time(spark, tmp_path):
    path = tmp_path / "source=007" / "sheet.xlsx"
    content = build_workbook([HEADER])
    write(path, content)
    os.utime(path, (0, utc_time("09:00").timestamp()))
    workbooks = files.read_workbook_files(spark, str(tmp_path))
    assert collect_sorted_rows(workbooks, "source", "saved_at", "content") == [
        ("007", utc_time("09:00"), content)
    ]


def test_newest_workbook_is_marked_latest_even_when_empty(spark, tmp_path):
    for name, content, time in (
        ("old", build_workbook([HEADER]), "08:00"),
        ("new 100%", b"", "09:00"),
    ):
        path = tmp_path / "source=east side%3A1" / f"{name}.xlsx"
        write(path, content)
        os.utime(path, (0, utc_time(time).timestamp()))
    validation_results = validate_workbooks(
        files.read_workbook_files(spark, str(tmp_path))
    )
    assert collect_sorted_rows(validation_results, "source", "status", "is_latest") == [
        ("east side:1", "unreadable", True),
        ("east side:1", "valid", False),
    ]
