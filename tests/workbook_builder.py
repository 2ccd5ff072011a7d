"""Build minimal XLSX files for the tests."""

import io
import zipfile
from collections.abc import Sequence
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _build_relationships_xml(*targets: tuple[str, str]) -> str:
    relationships = (
        f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets)
    )
    return f"<Relationships>{''.join(relationships)}</Relationships>"


def build_row_xml(row_number: int, values: Sequence[object]) -> str:
    """Serialize a row of up to 26 cells as inline strings, numbers and Excel serial dates, omitting nulls."""
    cells = []
    for column_letter, value in zip("ABCDEFGHIJKLMNOPQRSTUVWXYZ", values):
        if isinstance(value, datetime):
            value = (value - datetime(1899, 12, 30)) / timedelta(days=1)
        if isinstance(value, str):
            text = escape(value, {"\r": "&#13;"})
            cells.append(
                f'<c r="{column_letter}{row_number}" t="inlineStr"><is><t>{text}</t></is></c>'
            )
        elif value is not None:
            cells.append(f'<c r="{column_letter}{row_number}"><v>{value!r}</v></c>')
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def build_workbook_from_xml(rows_xml: str, shared_strings: str = "") -> bytes:
    """Build a workbook with ``rows_xml`` in its first sheet, which the archive stores after the empty second sheet."""
    sheets = '<sheet name="Orders" r:id="r1"/><sheet name="Draft" r:id="r0"/>'
    members = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_workbook(rows: Sequence[Sequence[object]]) -> bytes:
    return build_workbook_from_xml(
        "".join(
            build_row_xml(row_number, values)
            for row_number, values in enumerate(rows, start=1)
        )
    )
