"""Month name parsing and calendar-month arithmetic. A month is represented by its first day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    floor,
    lit,
    make_date,
    month,
    pmod,
    try_element_at,
    year,
)

MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()

# Column headers use the full month name or its first three letters; "sept" is also accepted.
MONTH_LABELS = {
    label: number
    for number, name in enumerate(MONTH_NAMES, 1)
    for label in (name, name[:3])
} | {"sept": 9}


def parse_month_label(label: Column) -> Column:
    """Parse a trimmed, lowercase header into a month number from 1 to 12; null if unrecognized."""
    month_map = create_map(
        *[lit(item) for entry in MONTH_LABELS.items() for item in entry]
    )
    return try_element_at(month_map, label)


def to_month_index(date: Column | str) -> Column:
    """Return the months since January of year 0, so that differences count calendar months."""
    return year(date) * 12 + month(date) - 1


def month_index_to_date(month_index: Column) -> Column:
    """Convert an index from `to_month_index` to the first day of that month."""
    return make_date(
        floor(month_index / 12).cast("int"), pmod(month_index, 12) + 1, lit(1)
    )


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``; 1 for consecutive months."""
    return (to_month_index(end) - to_month_index(start)).cast("long")
