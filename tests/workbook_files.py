"""Helpers for building minimal xlsx files."""

import io
import zipfile
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
HEADER = ("CONJUNTO", "CRITICO?")


def build_workbook(
    rows, string_mode: str = "shared", codec: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an xlsx workbook from ``rows``, omitting cells whose value is None.

    ``string_mode`` sets how strings are stored: "shared", "inline" or "rich".
    """
    shared_strings = []

    def build_cell_xml(cell_ref: str, value) -> str:
        if isinstance(value, bool):
            return f'<c r="{cell_ref}" t="b"><v>{value:d}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        if string_mode == "inline":
            return f'<c r="{cell_ref}" t="inlineStr"><is>{_text_xml(value)}</is></c>'
        rich_text_runs = f"<r>{_text_xml(value[:2])}</r><r>{_text_xml(value[2:])}</r><rPh>{_text_xml('hint')}</rPh>"
        shared_strings.append(
            rich_text_runs if string_mode == "rich" else _text_xml(value)
        )
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    sheet_data = ""
    for row_number, row in enumerate(rows, start=1):
        cells = [
            build_cell_xml(f"{column}{row_number}", value)
            for column, value in zip("ABCDEF", row)
            if value is not None
        ]
        if cells:
            sheet_data += f'<row r="{row_number}">{"".join(cells)}</row>'
    return build_xlsx_package(sheet_data, shared_strings, codec)


def build_xlsx_package(
    sheet_data: str, shared_strings=(), codec: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an xlsx archive whose first sheet is stored as ``sheet2.xml``.

    ``sheet1.xml`` holds an empty draft sheet that readers must ignore.
    """
    sheets = '<sheet name="Main" sheetId="2" r:id="b"/><sheet name="Draft" sheetId="1" r:id="a"/>'
    parts = {
        "_rels/.rels": _relationships_xml(("w", "officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            ("a", "worksheet", "worksheets/sheet1.xml"),
            ("b", "worksheet", "/xl/worksheets/sheet2.xml"),
            ("s", "sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": _worksheet_xml(""),
        "xl/worksheets/sheet2.xml": _worksheet_xml(sheet_data),
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(f'<si>{s}</si>' for s in shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", codec) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _worksheet_xml(sheet_data: str) -> str:
    return f"<worksheet {_MAIN_XMLNS}><sheetData>{sheet_data}</sheetData></worksheet>"


def _text_xml(value: str) -> str:
    return f'<t xml:space="preserve">{escape(value)}</t>'


def _relationships_xml(*relationships) -> str:
    elements = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f"<Relationships>{elements}</Relationships>"
