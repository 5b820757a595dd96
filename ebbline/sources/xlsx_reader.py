"""Read an xlsx file's cells as strings. Runs on the executors; interpretation is left to Spark."""

from __future__ import annotations

import datetime
import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Container, Iterator
from functools import lru_cache, partial
from itertools import chain
from typing import IO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

SheetRow = tuple[str, int, list[str | None]]

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384
# Date cells store the number of days since this epoch.
EXCEL_EPOCH = datetime.date(1899, 12, 30)

# XML below this size is parsed in a single call, which is much faster than incremental parsing.
_WHOLE_PART_BYTES = 2**18
_ESCAPED_CHAR_PATTERN = re.compile(r"_x(?!D[89A-F])([0-9A-F]{4})_")


def read_rows(content: bytes, sheets: Container[str] | None = None) -> list[SheetRow]:
    """Return the output of `iterate_rows` as a list."""
    return list(iterate_rows(content, sheets))


def iterate_rows(
    content: bytes, sheets: Container[str] | None = None
) -> Iterator[SheetRow]:
    """Yield (sheet, row_idx, cells) for each non-empty row. An empty sheet yields one empty row.

    If ``sheets`` is given, all other sheets are skipped without being decompressed.
    """
    for _, _, rows in iterate_sheets(content, sheets):
        yield from rows


def iterate_sheets(
    content: bytes, sheets: Container[str] | None = None
) -> Iterator[tuple[str, Callable[[], IO[bytes]], Iterator[SheetRow]]]:
    """Yield each sheet's title, a function that opens its XML, and a lazy iterator of its rows."""

    def iterate_sheet_rows(title: str, part: str) -> Iterator[SheetRow]:
        non_empty_rows = _filled_rows(archive.open(part), shared_strings)
        for row in chain([next(non_empty_rows, (0, []))], non_empty_rows):
            yield title, *row

    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        (workbook_part,) = _read_relationships(archive, "", "officeDocument").values()
        shared_strings = [
            _parse_string_item(item)
            for part in _read_relationships(
                archive, workbook_part, "sharedStrings"
            ).values()
            for item in _iterate_elements(archive.open(part), "si")
        ]
        for title, part in _iterate_sheet_parts(archive):
            if sheets is None or title in sheets:
                yield title, partial(archive.open, part), iterate_sheet_rows(
                    title, part
                )


def read_sheet_titles(content: bytes) -> list[str]:
    """Return all sheet titles in workbook order."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        return [title for title, _ in _iterate_sheet_parts(archive)]


def _iterate_sheet_parts(archive: zipfile.ZipFile) -> Iterator[tuple[str, str]]:
    """Yield each sheet's title and the path of its part in the archive."""
    (workbook_part,) = _read_relationships(archive, "", "officeDocument").values()
    parts_by_id = _read_relationships(archive, workbook_part)
    for sheet in ElementTree.fromstring(archive.read(workbook_part)).iterfind(
        "{*}sheets/{*}sheet"
    ):
        (rel_id,) = [
            value for key, value in sheet.attrib.items() if key.endswith("}id")
        ]
        yield sheet.attrib["name"], parts_by_id[rel_id]


def _read_relationships(
    archive: zipfile.ZipFile, part: str, kind: str = ""
) -> dict[str, str]:
    """Map relationship IDs to target paths for the relationships of ``part`` of type ``kind``."""
    directory, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
    )
    return {
        rel.get("Id"): posixpath.normpath(
            posixpath.join(directory, rel.get("Target"))
        ).lstrip("/")
        for rel in relationships
        if rel.get("Type").endswith(kind)
    }


def _iterate_elements(xml: IO[bytes], name: str) -> Iterator[Element]:
    """Yield each ``name`` element. In large XML, elements are cleared after use to save memory."""
    tag_suffix = "}" + name
    head = xml.read(_WHOLE_PART_BYTES)
    if len(head) < _WHOLE_PART_BYTES:
        yield from [
            e for e in ElementTree.fromstring(head).iter() if e.tag.endswith(tag_suffix)
        ]
        return
    xml.seek(0)
    for _, element in ElementTree.iterparse(xml):
        if element.tag.endswith(tag_suffix):
            yield element
            element.clear()


def _filled_rows(
    xml: IO[bytes], shared_strings: list[str]
) -> Iterator[tuple[int, list[str | None]]]:
    row_number = 0
    for row in _iterate_elements(xml, "row"):
        namespace = row.tag.removesuffix("row")
        row_number = int(row.get("r", row_number + 1))
        values, col_idx = {}, -1
        for cell in row.findall(namespace + "c"):
            cell_ref = cell.get("r")
            col_idx = (
                col_idx + 1
                if cell_ref is None
                else _column_index(cell_ref.rstrip("0123456789"))
            )
            if text := _parse_cell_text(cell, namespace, shared_strings):
                values[col_idx] = text
        if values:
            last_col_idx = max(values)
            if not (
                0 < row_number <= MAX_ROWS
                and 0 <= min(values) <= last_col_idx < MAX_COLUMNS
            ):
                raise ValueError(f"Row {row_number} has a cell outside the sheet")
            yield row_number - 1, list(map(values.get, range(last_col_idx + 1)))


@lru_cache(MAX_COLUMNS)
def _column_index(letters: str) -> int:
    """Convert column letters to a zero-based index: 0 for ``A``, 26 for ``AA``."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def _parse_cell_text(
    cell: Element, namespace: str, shared_strings: list[str]
) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return "".join(map(_parse_string_item, cell.findall(namespace + "is")))
    value = cell.findtext(namespace + "v")
    if not value or cell_type is None:
        return value
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return "TRUE" if value in ("1", "true") else "FALSE"
    return unescape_text(value)


def _parse_string_item(item: Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic hints."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        return unescape_text(item[0].text or "")
    text_elements = item.findall("{*}t") + item.findall("{*}r/{*}t")
    return unescape_text("".join(element.text or "" for element in text_elements))


def unescape_text(text: str) -> str:
    """Decode OOXML character escapes such as ``_x001C_`` in ``text``."""
    return _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
