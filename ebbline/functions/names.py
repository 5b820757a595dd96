"""Normalize customer names and derive the reduced forms used for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    trim,
    upper,
)

# Character class for Unicode whitespace plus the separators U+001C to U+001F, and its negation.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
NON_WHITESPACE_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]"

# Legal suffixes, in the order in which they are stripped from a name.
LEGAL_SUFFIXES = (
    "inc incorporated corp corporation ltd limited llc lp ulc plc llp".split()
)
# Legal suffixes that may have a trailing period.
DOTTED_SUFFIXES = "inc corp ltd llp".split()
# Additional stop words that don't help identify a company.
GENERIC_WORDS = (
    "company co technologies technology services group partners "
    "canada canadian international global"
).split()


def trim_whitespace(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace; ``F.trim`` only strips ASCII spaces."""
    return regexp_extract(
        text, f"(?s){NON_WHITESPACE_PATTERN}(?:.*{NON_WHITESPACE_PATTERN})?", 0
    )


def normalize_name(name: Column | str) -> Column:
    """Uppercase ``name`` and trim and collapse its whitespace, keeping punctuation and accents."""
    return upper(trim(regexp_replace(name, f"{WHITESPACE_PATTERN}+", " ")))


def distinctive_name(name: Column | str) -> Column:
    """Lowercase a normalized name; drop legal suffixes and generic words after the first word."""

    def is_distinctive(word: Column, position: Column) -> Column:
        return (position == 0) | ~btrim(word, lit(".,")).isin(
            LEGAL_SUFFIXES + GENERIC_WORDS
        )

    return array_join(F.filter(split(lower(name), " "), is_distinctive), " ")


def legal_stem(name: Column | str) -> Column:
    """Lowercase a normalized name and strip its trailing legal suffixes.

    Each is tried once, in order: ``X LTD INC`` gives ``x`` but ``X INC LTD`` gives ``x inc``.
    """
    suffixes = [
        rf"{suffix}\.?" if suffix in DOTTED_SUFFIXES else suffix
        for suffix in LEGAL_SUFFIXES
    ]
    # The first suffix to strip goes last in the pattern, so one pass equals one pass per suffix.
    suffix_pattern = "".join(f"(?: {suffix})?" for suffix in reversed(suffixes))
    return regexp_replace(lower(name), rf"(?= ){suffix_pattern}\z", "")
