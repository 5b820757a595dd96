"""Parse monetary amounts from cells, and compute sums and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    try_divide,
    when,
    zeroifnull,
)

from ebbline.functions.names import WHITESPACE_PATTERN, trim_whitespace
from ebbline.schemas import MONEY

# Placeholders that users enter for a month with no revenue: blank, hyphen, en dash, em dash.
ZERO_PLACEHOLDERS = ["", "-", "–", "—"]

_DIGITS = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT = "(?:[eE][+-]?[0-9]+)?"
# The decimal cast would expand an exponent such as 1e-99999999 digit by digit.
_SHORT_EXPONENT = "(?:[eE][+-]?0*[0-9]{1,5})?"
# Fast path for the format of nearly all cells, which never overflows and needs no rounding.
_PLAIN_NUMBER = r"\A-?[0-9]{1,18}+(?:\.[0-9]{1,6}+)?\z"


def _extract_number(cell: Column, exponent_pattern: str) -> Column:
    """Extract the numeric string from ``cell``; null if it contains anything else but whitespace."""
    pattern = rf"\A{WHITESPACE_PATTERN}*+({_DIGITS}{exponent_pattern}){WHITESPACE_PATTERN}*+\z"
    return nullif(regexp_extract(cell, pattern, 1), lit(""))


def _parsed(cell: Column) -> Column:
    """Parse ``cell``; null if invalid or on overflow. Long exponents are range-checked first."""
    number = _extract_number(cell, _EXPONENT)
    magnitude = F.abs(number.cast("double"))
    range_checked = when(
        magnitude < 1e23, when(magnitude > 1e-8, number.try_cast(MONEY)).otherwise(0)
    )
    return coalesce(
        _extract_number(cell, _SHORT_EXPONENT).try_cast(MONEY), range_checked
    )


def amount(cell: Column) -> Column:
    """Parse a month cell as a decimal revenue amount; 0 if it is non-numeric or overflows."""
    is_null_or_zero = cell.isNull() | cell.isin("0", *ZERO_PLACEHOLDERS)
    return (
        when(is_null_or_zero, lit(0).cast(MONEY))
        .when(cell.rlike(_PLAIN_NUMBER), zeroifnull(cell.cast(MONEY)))
        .otherwise(zeroifnull(_parsed(cell)))
    )


def is_unparseable_amount(cell: Column) -> Column:
    """Return whether `amount` would default ``cell`` to 0 because it cannot be parsed."""
    return _parsed(cell).isNull() & ~trim_whitespace(cell).isin(ZERO_PLACEHOLDERS)


def sum_if(condition: Column, value: str) -> Column:
    """Sum column ``value`` over the rows that satisfy ``condition``; 0 if there are none."""
    return zeroifnull(F.sum(when(condition, col(value))))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles; null on division by zero. Decimal division would keep only six places."""
    quotient = try_divide(numerator.cast("double"), denominator.cast("double"))
    # Adding zero normalizes -0.0 (zero numerator, negative denominator) to 0.0.
    return quotient + 0.0


def share(part: Column, total: Column) -> Column:
    """Return ``part / total`` if ``total`` is positive, else null. Refunds can push it above 1."""
    return when(total > 0, safe_divide(part, total))
