"""Secret detection and redaction using fixed-format patterns and password strength estimation.

The fixed-format patterns miss passwords that contain special characters or appear in prose, command
lines or URLs. These looser contexts also contain ordinary words and placeholders ("the password is
required"), so a value found there is reported only if it is hard to guess. The dictionary of
ordinary words is built from the corpus itself, so it covers whichever languages the corpus contains.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, desc

from ebbline.llm.arrays import slice_by_weight
from ebbline.llm.batches import (
    Columns,
    apply_arrow_udf,
    map_partitions,
    cache_per_worker,
    estimate_row_sizes,
)
from ebbline.llm.columns import temp_column_name
from ebbline.llm.guessing import MIN_WORD_LENGTH, StrengthEstimator
from ebbline.llm.texts import sanitized_text
from ebbline.operators.ranking import with_running_sum
from ebbline.session import materialize

SECRET_KINDS = ("assign", "access", "hex", "guess")
PLACEHOLDER = "[REDACTED]"
# Just above the guess cost of the rarest word in a 30,000-word dictionary, when capitalized.
MIN_BITS = 16.0

# Each fixed-format rule is (kind, regex, capture group of the secret, minimum secret length).
_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_FIXED_FORMAT_RULES = [
    ("assign", re.compile(_ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]{24,}"), 0, 24),
]

# Credential keywords, the prefixes that introduce a value, and the value formats.
_KEYWORD_PATTERN = "pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|secret)[_ -]?key"
_PREFIX_PATTERN = (
    rf"""(?:{_KEYWORD_PATTERN})["']?[ \t]*(?:=>|:=|[:=])|--(?:{_KEYWORD_PATTERN}) """
    r"|pass(?:word|phrase|code) is:? |authorization: \w+ "
)
_VALUE_PATTERN = r""""([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;:)\]}])"""
_CONTEXT_PATTERN = (
    rf"(?i)(?:{_PREFIX_PATTERN})[ \t]*(?:{_VALUE_PATTERN})|://[^\s:/@]*:([^\s/@]+)@"
)
_CONTEXT_RE = re.compile(_CONTEXT_PATTERN, re.ASCII)
# Variables, templates, markers and calls are placeholders, not secrets, if their brackets are closed.
_NAME = r"[A-Za-z_][A-Za-z_.]*[0-9]*"
_LABEL = "[A-Za-z][A-Za-z _-]*"
_ARGUMENT_PATTERN = rf"""(?:{_NAME}|'{_NAME}'|"{_NAME}")?"""
_PLACEHOLDER_RE = re.compile(
    rf"[$%]?\{{\{{? ?{_NAME} ?\}}\}}?|[$%]\({_NAME}\)s?|<{_LABEL}>|\[{_LABEL}\]|\$[A-Z_]+"
    rf"|{_NAME}(?:\({_ARGUMENT_PATTERN}\)|\[{_ARGUMENT_PATTERN}\])"
)
_PREFILTER_PATTERN = f"{_CONTEXT_PATTERN}|{_ASSIGNMENT_PATTERN}|AKIA|[0-9a-f]{{24}}"

_MAX_WORD_LETTERS = 24
_WORD_COUNT_BATCH_BYTES = 2**23
_SECRETS_SCHEMA = (
    "array<struct<kind:string,start:int,end:int,guess_bits:double,patterns:array<string>,"
    "match_start:int>>"
)


def find_common_words(
    docs: DataFrame, count: int = 30_000, min_frequency: int = 5
) -> list[str]:
    """Return the ``count`` most common alphabetic words, lowercased, in descending frequency order.

    Values in credential contexts are excluded, so a widely copied password isn't treated as a word.
    The list is capped because it is broadcast; a word counts toward the cap once per 24 letters. Words
    beyond the cap or below ``min_frequency`` get a higher guess cost, so a shorter list can cause
    false positives but never false negatives.
    """

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for batch_slice in slice_by_weight(
                estimate_row_sizes(batch["text"]), _WORD_COUNT_BATCH_BYTES
            ):
                cleaned = pc.replace_substring_regex(
                    batch["text"][batch_slice], _CONTEXT_PATTERN, " "
                )
                raw_words, counts = pc.value_counts(
                    pc.ascii_split_whitespace(cleaned).values
                ).flatten()
                words = pc.utf8_lower(pc.ascii_trim(raw_words, ".,;:!?\"'()"))
                word_counts = pa.table({"word": words, "uses": counts}).filter(
                    pc.utf8_is_alpha(words)
                )
                sums = word_counts.group_by("word", use_threads=False).aggregate(
                    [("uses", "sum")]
                )
                yield [column.combine_chunks() for column in sums.columns]

    texts = docs.select(sanitized_text().alias("text"))
    partial_counts = map_partitions(texts, count_words, "word string, uses long")
    words = partial_counts.filter(F.length("word") >= MIN_WORD_LENGTH)
    totals = (
        words.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter(col("uses") >= min_frequency)
    )
    totals = totals.withColumn("places", ceil(F.length("word") / _MAX_WORD_LETTERS))
    order = [desc(col("uses") / col("places")), "word"]
    ranked = with_running_sum(materialize(totals), order, "places", "filled")
    top_words = ranked.filter(col("filled") <= count).select("position", "word")
    return [word for _, word in sorted(top_words.collect())]


def find_secrets(
    docs: DataFrame,
    common_words: Sequence[str] | None = None,
    min_bits: float = MIN_BITS,
) -> DataFrame:
    """Add a ``secrets`` array of (kind, start, end, guess_bits, patterns), sorted by start and kind.

    Spans cover only the value and are end-exclusive code point offsets. Fixed-format matches are
    always reported and may overlap. Kind ``guess`` marks a value in a credential context that those
    matches don't cover and that takes at least ``min_bits`` to guess given ``common_words``, which
    defaults to `find_common_words` of ``docs``. A value is exempt from scoring only if all of it is a
    well-formed placeholder, such as ``${TOKEN}``. The ``match_start`` field is the start of the full
    fixed-format match: the credential name for ``assign``, and ``start`` otherwise.

    Null or empty text yields no secrets. Texts are scanned in full, row by row, so duplicate rows and
    null ids pass through. Values are also scored in full, which takes seconds for a few hundred KB of
    hex. Existing columns are preserved, except for ``secrets``.
    """
    return docs.withColumn(
        "secrets", _scan_secrets(docs, common_words, min_bits)["secrets"]
    )


def redact_secrets(
    docs: DataFrame,
    common_words: Sequence[str] | None = None,
    min_bits: float = MIN_BITS,
) -> DataFrame:
    """Replace the secrets that `find_secrets` detects with `PLACEHOLDER`, merging overlapping spans.

    All rows are kept. Only rows with secrets have ``text`` updated, along with ``n_chars`` if present.
    """
    redacted_col = temp_column_name()
    scanned = docs.withColumn(
        redacted_col, _scan_secrets(docs, common_words, min_bits)["redacted"]
    )
    updates = {"text": coalesce(redacted_col, "text")}
    if "n_chars" in docs.columns:
        length = F.length(redacted_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = coalesce(length, "n_chars")
    return scanned.withColumns(updates).drop(redacted_col)


def _scan_secrets(
    docs: DataFrame, common_words: Sequence[str] | None, min_bits: float
) -> Column:
    """Return a struct column with the ``secrets`` and the ``redacted`` text (null without secrets)."""
    common_words = (
        find_common_words(docs) if common_words is None else list(common_words)
    )
    get_estimator = cache_per_worker(docs.sparkSession, StrengthEstimator, common_words)

    def scan_batch(texts: pa.Array) -> Columns:
        secrets = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
            text = texts[row].as_py()
            if detected := _detect_secrets(text, get_estimator(), min_bits):
                secrets[row], redacted[row] = detected, _redact_text(text, detected)
        return [secrets, redacted]

    return apply_arrow_udf(
        scan_batch, sanitized_text(), f"secrets {_SECRETS_SCHEMA}, redacted string"
    )


def _detect_secrets(
    text: str, estimator: StrengthEstimator, min_bits: float
) -> list[tuple]:
    spans, is_covered = [], np.zeros(len(text), bool)
    for kind, pattern, group, min_length in _FIXED_FORMAT_RULES:
        for match in pattern.finditer(text):
            start, end = match.span(group)
            if end - start >= min_length:
                spans.append((kind, start, end, match.start()))
                is_covered[start:end] = True
    for start, end in _find_credential_spans(text):
        if not is_covered[start:end].all():
            spans.append(("guess", start, end, start))

    spans.sort(key=lambda span: (span[1], SECRET_KINDS.index(span[0])))
    scored = [
        (kind, start, end, *estimator.cheapest(text[start:end]), match_start)
        for kind, start, end, match_start in spans
    ]
    return [
        secret for secret in scored if secret[0] != "guess" or secret[3] >= min_bits
    ]


def _find_credential_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield value spans in credential contexts, skipping placeholders but still scanning inside them."""
    position = 0
    while match := _CONTEXT_RE.search(text, position):
        start, end = match.span(match.lastindex)
        if (
            placeholder := _PLACEHOLDER_RE.match(text, start)
        ) and placeholder.end() >= end:
            position = start
        else:
            position = match.end()
            yield start, end


def _redact_text(text: str, secrets: list[tuple]) -> str:
    parts, position = [], 0
    for _, start, end, *_ in secrets:
        if start >= position:
            parts += [text[position:start], PLACEHOLDER]
        position = max(position, end)
    return "".join([*parts, text[position:]])
