"""Column expressions for the ``text`` column of documents."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
    substring,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def word_count() -> Column:
    """Return the number of words in the text, or 0 for null."""
    return regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("long")


def digest(value: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, enough to make collisions negligible at any row count."""
    return unhex(substring(sha2(value, 256), 1, 32))
