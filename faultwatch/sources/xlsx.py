"""Read named columns from the first sheet of an xlsx file. This runs inside Spark tasks."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree.ElementTree import Element, fromstring, iterparse

# Parts up to this size are parsed in memory for speed; larger ones are streamed to save memory.
_SMALL_PART_BYTES = 1 << 20

# OOXML escape for a control character, or for an underscore that would be mistaken for an escape.
_ESCAPE = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


def read_columns(
    content: bytes, headers: Sequence[str]
) -> tuple[list[str], list[tuple]]:
    """Return the headers missing from row 1 and, if none are missing, the data rows.

    Each row is a tuple of its row number and the text under each header. For duplicate headers,
    the leftmost column is used. Rows that are empty in all requested columns are skipped.
    A malformed file may raise any exception.
    """
    column_by_header: dict[str, int] = {}
    rows = []
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        for row_number, cells in _iter_first_sheet_rows(package):
            if row_number == 1:
                column_by_header = {
                    text: column for column, text in sorted(cells.items(), reverse=True)
                }
            elif any(
                values := [
                    cells.get(column_by_header.get(header)) for header in headers
                ]
            ):
                rows.append((row_number, *values))
    missing = [header for header in headers if header not in column_by_header]
    return missing, [] if missing else rows


def _iter_first_sheet_rows(
    package: zipfile.ZipFile,
) -> Iterator[tuple[int, dict[int, str]]]:
    workbook_path = _read_relationships(package, "")["officeDocument"]
    part_paths = _read_relationships(package, workbook_path)
    sheet_ids = [
        value
        for sheet in _iter_elements(package, workbook_path, "sheet")
        for name, value in sheet.attrib.items()
        if name.endswith("}id")
    ]
    shared_strings = []
    if "sharedStrings" in part_paths:
        shared_strings = [
            _get_rich_text(item)
            for item in _iter_elements(package, part_paths["sharedStrings"], "si")
        ]
    row_number = 0
    for row in _iter_elements(package, part_paths[sheet_ids[0]], "row"):
        row_number = int(row.get("r", row_number + 1))
        if not 0 < row_number < 2**31:
            raise ValueError(f"row number {row_number} is out of range")
        cells, column = {}, 0
        for cell in row.iterfind("{*}c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            if text := _get_cell_text(cell, shared_strings):
                cells[column] = text
        yield row_number, cells


def _read_relationships(package: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both id and type."""
    folder, name = posixpath.split(part_path)
    paths = {}
    for rel in _iter_elements(
        package, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.attrib["Type"])] = path
    return paths


def _iter_elements(
    package: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[Element]:
    if package.getinfo(part_path).file_size <= _SMALL_PART_BYTES:
        yield from fromstring(package.read(part_path)).iterfind(f".//{{*}}{tag}")
        return
    with package.open(part_path) as stream:
        for _, element in iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _get_cell_text(cell: Element, shared_strings: Sequence[str]) -> str | None:
    cell_type = cell.get("t")
    value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(map(_get_rich_text, cell.iterfind("{*}is")))
    if value and cell_type == "s":
        return shared_strings[int(value)]
    if value and cell_type == "b":
        return "TRUE" if value.strip() in ("1", "true") else "FALSE"
    return value


def _get_rich_text(item: Element) -> str:
    """Concatenate plain text and rich text runs, excluding phonetic hints."""
    text_nodes = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    text = "".join(node.text or "" for node in text_nodes)
    return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
