"""File naming and labels for spreadsheets that are too large for one file and split into volumes.

``NAME.xlsx`` continues in ``NAME-2.xlsx`` and so on. File names alone are unreliable, so each
volume also stores a label in a small dedicated sheet, which survives editing and saving.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

WORKBOOK_EXTENSION = ".xlsx"


class VolumeLabel(NamedTuple):
    """Identifies a file as ``volume`` of ``volumes``; ``set_id`` is the export's content hash."""

    set_id: str
    volume: int
    volumes: int


LABEL_SHEET = "_Volume"
LABEL_HEADERS = [*VolumeLabel._fields, "sheet"]

_VOLUME_PATH_PATTERN = (
    rf"(?is)\A(.*)-([2-9]|[1-9][0-9]{{1,8}})(\{WORKBOOK_EXTENSION})\z"
)


def volume_name(base_name: str, volume: int) -> str:
    """Return the file name of ``volume``, where ``base_name`` is the name of the first volume."""
    stem, dot, extension = base_name.rpartition(".")
    return base_name if volume == 1 else f"{stem}-{volume}{dot}{extension}"


def volume_path(base_path: Column, volume: Column) -> Column:
    """Column equivalent of `volume_name`."""
    numbered_path = regexp_replace(
        base_path, lit(r"\.[^.]*\z"), format_string("-%d$0", volume)
    )
    return when(volume == 1, base_path).otherwise(numbered_path)


def parse_volume_number(path: Column) -> Column:
    """Parse the volume number (2 or higher) from a file name's suffix; null if it has none."""
    return regexp_extract(path, _VOLUME_PATH_PATTERN, 2).try_cast("long")


def first_volume_path(path: Column) -> Column:
    """Return the first volume's path by removing the volume suffix from ``path``, if it has one."""
    return regexp_replace(path, _VOLUME_PATH_PATTERN, "$1$3")
