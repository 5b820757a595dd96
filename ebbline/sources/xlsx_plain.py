"""Vectorized fast path for parsing unmodified `xlsx_writer` sheets. Runs on the executors.

Such a sheet is *plain*: its rows and cells have no references, and its strings are inline. Each
block of rows is validated with a regular expression, after which values are located from the
angle bracket offsets. Edited or corrupt sheets fall back to the XML parser in `xlsx_reader`.
"""

from __future__ import annotations

import re
from typing import IO
from xml.sax.saxutils import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbline.sources.xlsx_reader import MAX_COLUMNS, MAX_ROWS, unescape_text
from ebbline.sources.xlsx_writer import SHEET_XML_SUFFIX, SHEET_XML_PREFIX

BLOCK_BYTES = 2**21

_COLUMN_WIDTH_PATTERN = rb'<col min="\d+" max="\d+" width="\d+" customWidth="1"/>'
_SHEET_START_PATTERN = re.compile(rb"(?:%s)*</cols><sheetData>" % _COLUMN_WIDTH_PATTERN)
_TEXT_PATTERN = r"(?:[^<>&\x00-\x08\x0B-\x1F\x{FFFE}\x{FFFF}]|&(?:amp|lt|gt);)*"
_CELL_PATTERN = (
    '<c/>|<c(?: s="[0-9]")?><v>[-+.0-9A-Za-z]*</v></c>|<c t="b"><v>[01]</v></c>'
    f'|<c t="inlineStr"><is><t(?: xml:space="preserve")?>{_TEXT_PATTERN}</t></is></c>'
)
_ROWS_PATTERN = rf"\A(?:<row>(?:{_CELL_PATTERN})*</row>)*\z"


def parse_plain_rows(
    xml: IO[bytes], block_bytes: int = BLOCK_BYTES
) -> list[tuple[np.ndarray, pa.ListArray]] | None:
    """Return (row_idx, cells) blocks of the non-empty rows, or None if the sheet isn't plain."""
    if xml.read(len(SHEET_XML_PREFIX)) != SHEET_XML_PREFIX.encode():
        return None
    buffer = xml.read(block_bytes)
    if not (start_match := _SHEET_START_PATTERN.match(buffer)):
        return None
    blocks = []
    row_count = 0
    buffer = buffer[start_match.end() :]
    while buffer != SHEET_XML_SUFFIX or xml.peek(1):
        rows_xml, end_tag, buffer = (buffer + xml.read(block_bytes)).rpartition(
            b"</row>"
        )
        block = pa.array([(rows_xml + end_tag).decode()])
        if (
            not (end_tag or buffer == SHEET_XML_SUFFIX)
            or not pc.match_substring_regex(block, _ROWS_PATTERN)[0].as_py()
        ):
            return None
        cells = _parse_cells(block.buffers()[2])
        row_lengths = cells.value_lengths().to_numpy()
        if (
            row_count + len(cells) > MAX_ROWS
            or row_lengths.max(initial=0) > MAX_COLUMNS
        ):
            return None
        if len(non_empty_indices := np.flatnonzero(row_lengths)):
            blocks.append(
                (row_count + non_empty_indices, cells.take(non_empty_indices))
            )
        row_count += len(cells)
    return blocks


def _parse_cells(block: pa.Buffer) -> pa.ListArray:
    """Parse plain XML into a list of strings per row; empty cells are null, or cut if trailing."""
    data = np.frombuffer(block, "S1")
    tag_starts, tag_ends = (
        np.flatnonzero(data.view(np.uint8) == ord(bracket)) for bracket in "<>"
    )
    first_chars = data[tag_starts + 1]
    row_tags = np.flatnonzero(first_chars == b"r")
    cell_tags = np.flatnonzero(first_chars == b"c")
    is_text = first_chars[cell_tags + 1] == b"i"
    value_tags = cell_tags + (first_chars[cell_tags + 1] == b"v") + 2 * is_text
    spans = np.column_stack(
        [tag_ends[value_tags] + 1, tag_starts[value_tags + 1]]
    ).astype(np.int32)
    is_empty = spans[:, 0] == spans[:, 1]

    row_indices = np.searchsorted(row_tags, cell_tags) - 1
    last_non_empty = np.zeros(len(row_tags), np.int64)
    np.maximum.at(last_non_empty, row_indices[~is_empty], cell_tags[~is_empty])
    cell_indices = np.flatnonzero(cell_tags <= last_non_empty[row_indices])
    # Segments alternate between values and markup, so the values are at even indices.
    segment_offsets = np.append(spans, np.int32(len(data)))
    segments = pa.StringArray.from_buffers(
        spans.size, pa.py_buffer(segment_offsets), block
    )
    values = segments.take(pa.array(2 * cell_indices, mask=is_empty[cell_indices]))

    if (
        is_boolean := ((data[tag_starts[cell_tags] + 3] == b"t") & ~is_text)[
            cell_indices
        ]
    ).any():
        values = pc.if_else(
            is_boolean, pc.if_else(pc.equal(values, "1"), "TRUE", "FALSE"), values
        )
    is_escaped = pc.or_(
        pc.match_substring(values, "&"), pc.match_substring(values, "_x")
    )
    unescaped = [
        unescape_text(unescape(text)) for text in values.filter(is_escaped).to_pylist()
    ]
    values = pc.replace_with_mask(values, is_escaped, pa.array(unescaped, pa.string()))
    row_offsets = np.searchsorted(
        row_indices[cell_indices], np.arange(len(row_tags) + 1)
    )
    return pa.ListArray.from_arrays(pa.array(row_offsets, pa.int32()), values)
