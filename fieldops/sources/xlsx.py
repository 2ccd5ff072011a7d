"""Parse raw cell values from a single XLSX file. Runs on the executors; type casting is left to Spark."""

import io
import posixpath
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# (raw text, is_numeric)
Cell = tuple[str | None, bool]

_BLANK = (None, False)


def _linked_parts(archive: zipfile.ZipFile, part: str, kind: str) -> dict[str, str]:
    """Map relationship IDs to archive paths for the relationships of ``part`` with type ``kind``."""
    directory, filename = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{filename}.rels"))
    )
    return {
        rel.attrib["Id"]: posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        for rel in relationships
        if rel.attrib["Type"].endswith(f"/{kind}")
    }


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream the XML elements matching ``tag`` from an archive member, clearing each after use to free memory."""
    with archive.open(part) as member:
        for _, element in ElementTree.iterparse(member):
            if element.tag == tag:
                yield element
                element.clear()


def _parse_string(item: Element, ns: str) -> str:
    """Return a string item's plain text or concatenated rich-text runs, excluding phonetic hints."""
    return "".join(
        [run.findtext(ns + "t", "") for run in (item, *item.findall(ns + "r"))]
    )


def _parse_cell(element: Element, ns: str, shared_strings: Sequence[str]) -> Cell:
    cell_type = element.get("t", "n")
    text = element.findtext(ns + "v")
    if cell_type == "inlineStr":
        text = "".join([_parse_string(item, ns) for item in element.findall(ns + "is")])
    elif cell_type == "s" and text:
        text = shared_strings[int(text)]
    return (text, cell_type == "n") if text and cell_type != "e" else _BLANK


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield (row number, cells by column number). Unnumbered rows and cells take the previous number plus one."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        (workbook,) = _linked_parts(archive, "", "officeDocument").values()
        first_sheet = ElementTree.fromstring(archive.read(workbook)).findall(
            "{*}sheets/{*}sheet"
        )[0]
        (rel_id,) = (
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        # Strict and Transitional OOXML use different namespaces. An explicit one is much faster than a wildcard.
        ns = first_sheet.tag.removesuffix("sheet")
        shared_strings = [
            _parse_string(item, ns)
            for part in _linked_parts(archive, workbook, "sharedStrings").values()
            for item in _iter_elements(archive, part, ns + "si")
        ]
        row_number = 0
        for row in _iter_elements(
            archive, _linked_parts(archive, workbook, "worksheet")[rel_id], ns + "row"
        ):
            row_number = int(row.get("r", row_number + 1))
            cells, column = {}, 0
            for element in row.findall(ns + "c"):
                column = _column_number(element.get("r", "")) or column + 1
                cells[column] = _parse_cell(element, ns, shared_strings)
            yield row_number, cells


def read_columns(
    content: bytes, headers: Sequence[str]
) -> tuple[list[str], list[tuple[int, list[Cell]]]]:
    """Return the ``headers`` missing from row 1 and, if none are missing, the non-blank rows of those columns.

    Memory use is bounded by the XLSX limit of 1,048,576 rows per sheet.
    """
    column_by_header: dict[str | None, int] = {}
    rows = []
    for row_number, cells in _iter_first_sheet_rows(content):
        if row_number == 1:
            column_by_header = {
                cells[column][0]: column for column in sorted(cells, reverse=True)
            }
            continue
        selected_cells = [
            cells.get(column_by_header.get(header), _BLANK) for header in headers
        ]
        if any(text for text, _ in selected_cells):
            rows.append((row_number, selected_cells))
    missing_headers = [header for header in headers if header not in column_by_header]
    return missing_headers, [] if missing_headers else rows
