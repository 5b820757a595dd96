"""Test helpers for building xlsx files and parsing them independently of the library's reader."""

from __future__ import annotations

import io
import re
import zipfile
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa

from ebbline.schemas import SHEET_ROWS
from tests.support import create_arrow_table, read_input_rows

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build an xlsx file from each sheet's row XML. Parts are numbered in reverse sheet order."""

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        entries = [
            f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        ]
        return f"<Relationships>{''.join(entries)}</Relationships>"

    parts = [f"worksheets/sheet{len(sheets) - n}.xml" for n in range(len(sheets))]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    members = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            *[("worksheet", part) for part in parts],
            ("sharedStrings", "/xl/sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for part, rows_xml in zip(parts, sheets.values(), strict=True):
        xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        members[f"xl/{part}"] = xml
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in members.items():
            archive.writestr(zipfile.ZipInfo(name), xml)
    return buffer.getvalue()


def build_workbooks(sheet_rows: list[tuple]) -> dict[str, bytes]:
    """Build one workbook per source from (source, sheet, row_idx, cells), using inline strings."""
    sheets_by_source = defaultdict(lambda: defaultdict(str))
    for source, sheet, row_idx, cells in sheet_rows:
        cells_xml = "".join(
            f'<c t="inlineStr"><is><t>{escape(c or "")}</t></is></c>' for c in cells
        )
        sheets_by_source[source][sheet] += f'<row r="{row_idx + 1}">{cells_xml}</row>'
    return {source: workbook(sheets) for source, sheets in sheets_by_source.items()}


def decode_uploads(data_dir: str) -> pa.Table:
    """Decode all workbook files in a data directory into a table of sheet rows."""
    uploads = read_input_rows(data_dir, "workbook_files")
    rows = [
        row
        for source, _, content in uploads
        for row in _decode_workbook(source, content)
    ]
    return create_arrow_table(rows, SHEET_ROWS)


def _decode_workbook(source: str, content: bytes) -> list[tuple]:
    """Decode a workbook into sheet rows with a DOM parser. Assumes standard part names."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return [(source, None, None, None)]
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        exists = f"xl/{part}" in archive.namelist()
        return (
            minidom.parse(archive.open(f"xl/{part}")).getElementsByTagName(tag)
            if exists
            else []
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            c.data for e in node.getElementsByTagName(tag) for c in e.childNodes
        )

    def decode_cell(cell) -> str:
        cell_type = cell.getAttribute("t")
        raw = get_text(cell, "v")
        if cell_type == "s":
            return shared_strings[int(raw)]
        return {"b": str(raw == "1").upper(), "inlineStr": get_text(cell, "t")}.get(
            cell_type, raw
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    result = []
    for sheet in find_elements("workbook.xml", "sheet"):
        rows = []
        for row_number, row in enumerate(
            find_elements(parts[sheet.getAttribute("r:id")], "row"), 1
        ):
            cells = []
            for cell in row.getElementsByTagName("c"):
                if column_match := re.match("[A-Z]", cell.getAttribute("r")):
                    cells += [None] * (ord(column_match[0]) - ord("A") - len(cells))
                cells.append(decode_cell(cell) or None)
            while cells and cells[-1] is None:
                cells.pop()
            rows += (
                [(int(row.getAttribute("r") or row_number) - 1, cells)] if cells else []
            )
        result += [
            (source, sheet.getAttribute("name"), *row) for row in rows or [(0, [])]
        ]
    return result


def build_revenue_workbook(
    amounts: dict[str, int], heading: str = "Name of Customer"
) -> bytes:
    """Build a workbook with each customer's revenue for January 2020."""
    rows = [
        [heading, "Jan"],
        *([name, str(amount)] for name, amount in amounts.items()),
    ]
    return build_workbooks([("", "2020", *row) for row in enumerate(rows)])[""]


def edit_master_target(path: Path, name: str, old: str, new: str) -> None:
    """Replace target ``old`` with ``new`` in the rows for ``name`` in an exported master file."""
    with zipfile.ZipFile(path) as archive:
        members = {
            member: archive.read(member).decode() for member in archive.namelist()
        }
    format_cell = '<c t="inlineStr"><is><t xml:space="preserve">{}</t></is></c>'.format
    with zipfile.ZipFile(path, "w") as archive:
        for member, xml in members.items():
            archive.writestr(
                member,
                xml.replace(
                    format_cell(name) + format_cell(old),
                    format_cell(name) + format_cell(new),
                ),
            )


def resave_workbook(
    path: Path, edit: Callable[[dict[str, list[list]]], object] = len
) -> None:
    """Apply ``edit`` in place to the rows keyed by sheet, then save as a spreadsheet app would.

    Text moves to the shared strings table, digit strings become numbers, and parts are renamed.
    """
    sheets, shared_strings = defaultdict(list), {}
    for _, sheet_name, _, cells in _decode_workbook("", path.read_bytes()):
        sheets[sheet_name].append(cells)
    edit(sheets)

    def format_cell(text: str | None) -> str:
        if text and text.isdigit():
            return f"<c><v>{float(text)}</v></c>"
        return (
            f'<c t="s"><v>{shared_strings.setdefault(text, len(shared_strings))}</v></c>'
            if text
            else "<c/>"
        )

    xml_by_sheet = {
        sheet_name: "".join(
            f"<row>{''.join(map(format_cell, cells))}</row>" for cells in rows
        )
        for sheet_name, rows in sheets.items()
    }
    path.write_bytes(
        workbook(
            xml_by_sheet,
            "".join(f"<si><t>{escape(t)}</t></si>" for t in shared_strings),
        )
    )
