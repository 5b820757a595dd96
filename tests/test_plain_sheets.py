"""Sheets written by this library are decoded in bulk, yielding the same rows as the XML parser."""

import io
import random
import zipfile

import pytest

from ebbline.sources import workbooks, xlsx_reader, xlsx_writer
from ebbline.sources.xlsx_plain import parse_plain_rows

TEXTS = [
    "",
    " ",
    "É🙂\t\n",
    "&amp;lt; &lt;c/&gt;",
    "_x001C_",
    "_x005F_x0041_",
    "1",
    "row",
]
CELLS = [
    *(
        f'<c t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
        for text in TEXTS
    ),
    *[
        "<c/>",
        "<c/>",
        "<c><v>1</v></c>",
        '<c s="2"><v>-1.5E-7</v></c>',
        '<c s="4"><v>NaN</v></c>',
    ],
    *['<c t="b"><v>0</v></c>', '<c t="b"><v>1</v></c>', "<c><v></v></c>"],
]


def sheet(rows_xml: str) -> bytes:
    return (
        xlsx_writer._build_sheet_header(["a", "b"]) + rows_xml
    ).encode() + xlsx_writer.SHEET_XML_SUFFIX


def workbook(xml: bytes) -> bytes:
    with zipfile.ZipFile(file := io.BytesIO(), "w") as archive:
        archive.writestr("xl/worksheets/sheet1.xml", xml)
        for name, part in xlsx_writer._build_metadata_parts(["Data"]).items():
            archive.writestr(name, part)
    return file.getvalue()


def decoded(content: bytes) -> list[tuple]:
    batches = workbooks._decode_to_batches("file", content)
    return [tuple(row.values())[1:] for batch in batches for row in batch.to_pylist()]


def test_plain_sheet_bypasses_xml_parser(monkeypatch):
    rng = random.Random(0)
    row_contents = (
        "".join(rng.choices(CELLS, k=rng.randrange(6))) for _ in range(2000)
    )
    xml = sheet("".join(f"<row>{cells}</row>" for cells in row_contents))
    expected = xlsx_reader.read_rows(workbook(xml))
    monkeypatch.delattr(xlsx_reader, "_filled_rows")
    assert decoded(workbook(xml)) == expected
    blocks = parse_plain_rows(io.BufferedReader(io.BytesIO(xml)), block_bytes=500)
    rows = [
        row
        for row_indices, cells in blocks
        for row in zip(row_indices, cells.to_pylist(), strict=True)
    ]
    assert rows == [row[1:] for row in expected]


def test_handles_arbitrary_block_boundaries():
    xml = sheet("<row><c><v>1</v></c></row>" * 30)
    for block_bytes in range(200, 260):
        blocks = parse_plain_rows(io.BufferedReader(io.BytesIO(xml)), block_bytes)
        assert [index for row_indices, _ in blocks for index in row_indices] == list(
            range(31)
        )


def test_reads_edited_sheet():
    content = workbook(sheet('<row r="5"><c r="B5"><v>7</v></c></row>'))
    assert decoded(content) == [("Data", 0, ["a", "b"]), ("Data", 4, [None, "7"])]


def test_rejects_corrupt_sheet():
    # These corruption cases are synthetic.
    valid_xml = sheet("<row><c><v>7</v></c></row>")
    corrupted = [
        valid_xml.replace(b">a<", text) for text in (b">&<", b">\xff<", b">\x01<")
    ]
    for xml in [
        valid_xml[:-5],
        valid_xml[:-24],
        valid_xml + b"<",
        valid_xml.replace(b"</v>", b""),
        *corrupted,
    ]:
        assert decoded(workbook(xml)) == [(None, None, None)]
