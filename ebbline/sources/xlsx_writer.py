"""Write pre-rendered rows to a single xlsx file. Runs on the executors."""

from __future__ import annotations

import zipfile
from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter
from typing import IO
from xml.sax.saxutils import escape, quoteattr

from ebbline.functions.volumes import LABEL_HEADERS, LABEL_SHEET, VolumeLabel

# Number formats by value type. Cells reference a format by its 1-based position in this mapping.
NUMBER_FORMATS = {
    "date": "yyyy-mm-dd",
    "money": "$#,##0",
    "percent": "0.0%",
    "number": "0.0",
}

# Compress in fixed-size blocks, so the output bytes don't depend on how the rows were chunked.
_BLOCK_BYTES = 2**18

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# The XML that precedes the column widths and follows the rows in every sheet.
SHEET_XML_PREFIX = (
    f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetViews><sheetView workbookViewId="0">'
    '<pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/>'
    "</sheetView></sheetViews><cols>"
)
SHEET_XML_SUFFIX = b"</sheetData></worksheet>"


def write_archive(
    file: IO[bytes],
    chunks: Iterable[tuple[int, int, bytes]],
    sheet_specs: list[tuple[str, list[str]]],
    label: VolumeLabel,
) -> int:
    """Stream ``chunks`` (sheet index, row count, XML) to ``file`` and return the total row count.

    ``sheet_specs`` holds each sheet's title and headers. A final hidden sheet stores the volume
    ``label``, with one row per data sheet.
    """
    titles, total_rows = [], 0

    def write_sheet(
        title: str, headers: list[str], chunks: Iterable[tuple[int, bytes]]
    ) -> int:
        titles.append(title)
        buffer = bytearray(_build_sheet_header(headers).encode())
        rows_written = 0
        with archive.open(f"xl/worksheets/sheet{len(titles)}.xml", "w") as part:
            for row_count, xml in chunks:
                rows_written += row_count
                buffer += xml
                while len(buffer) >= _BLOCK_BYTES:
                    part.write(buffer[:_BLOCK_BYTES])
                    del buffer[:_BLOCK_BYTES]
            part.write(buffer + SHEET_XML_SUFFIX)
        return rows_written

    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
        for sheet_idx, sheet_chunks in groupby(chunks, itemgetter(0)):
            total_rows += write_sheet(
                *sheet_specs[sheet_idx], map(itemgetter(1, 2), sheet_chunks)
            )
        label_chunks = [
            (1, _build_text_row([*label, title]).encode()) for title in titles
        ]
        write_sheet(LABEL_SHEET, LABEL_HEADERS, label_chunks)
        for name, xml in _build_metadata_parts(titles).items():
            with archive.open(name, "w") as part:
                part.write(xml.encode())
    return total_rows


def _build_text_row(values: Iterable[object]) -> str:
    cells = (
        f'<c t="inlineStr"><is><t>{escape(str(value))}</t></is></c>' for value in values
    )
    return f"<row>{''.join(cells)}</row>"


def _build_sheet_header(headers: list[str]) -> str:
    """Build the sheet XML before the first data row: column widths and a frozen header row."""
    widths_xml = "".join(
        f'<col min="{n}" max="{n}" width="{max(len(header) + 2, 14)}" customWidth="1"/>'
        for n, header in enumerate(headers, 1)
    )
    return f"{SHEET_XML_PREFIX}{widths_xml}</cols><sheetData>{_build_text_row(headers)}"


def _build_metadata_parts(titles: list[str]) -> dict[str, str]:
    """Build the content types, relationships, workbook and styles parts, keyed by archive path."""
    part_types = {
        f"worksheets/sheet{n}.xml": "worksheet" for n in range(1, len(titles) + 1)
    }
    part_types["styles.xml"] = "styles"

    def build_relationships(targets: dict[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (target, rel_type) in enumerate(targets.items(), 1)
        )
        return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{entries}</Relationships>'

    overrides_xml = "".join(
        f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
        for part, part_type in {**part_types, "workbook.xml": "sheet.main"}.items()
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(title)} sheetId="{n}" r:id="rId{n}" '
        f'state="{"hidden" if title == LABEL_SHEET else "visible"}"/>'
        for n, title in enumerate(titles, 1)
    )
    # IDs below 164 are reserved for built-in formats.
    formats = dict(enumerate(NUMBER_FORMATS.values(), 164))
    formats_xml = "".join(
        f'<numFmt numFmtId="{n}" formatCode="{code}"/>' for n, code in formats.items()
    )
    styles_xml = "".join(
        f'<xf numFmtId="{n}" applyNumberFormat="1"/>' for n in [0, *formats]
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="rels" ContentType='
            f'"application/vnd.openxmlformats-package.relationships+xml"/>{overrides_xml}</Types>'
        ),
        "_rels/.rels": build_relationships({"xl/workbook.xml": "officeDocument"}),
        "xl/_rels/workbook.xml.rels": build_relationships(part_types),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
            f"<bookViews><workbookView/></bookViews><sheets>{sheets_xml}</sheets></workbook>"
        ),
        "xl/styles.xml": (
            f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts>{formats_xml}</numFmts>'
            '<fonts><font><sz val="11"/><name val="Calibri"/></font></fonts>'
            '<fills><fill><patternFill patternType="none"/></fill></fills>'
            "<borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>"
            f"<cellXfs>{styles_xml}</cellXfs></styleSheet>"
        ),
    }
