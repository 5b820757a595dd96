"""Detect and collapse periodic runs: word sequences that repeat consecutively in a text.

Such runs typically come from broken generators and scrapers, and models trained on them learn to
repeat themselves. A *run* is a maximal periodic span: no adjacent word extends it with the same
smallest period. A `RunRule` defines which runs qualify; `diagonals` finds all of them, including
nested and overlapping ones.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, get, when

from ebbline.llm.arrays import to_list_array
from ebbline.llm.batches import Columns, apply_arrow_udf
from ebbline.llm.columns import temp_column_name
from ebbline.llm.diagonals import RunRule, find_periodic_runs
from ebbline.llm.texts import sanitized_text
from ebbline.llm.words import WHITESPACE_BYTES, TokenizedBatch

_RUN_FIELDS = ["start", "length", "period"]
_SCAN_SCHEMA = (
    "runs array<struct<start:long,length:long,period:long>>, collapsed string"
)
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITESPACE_BYTES))


def find_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add a ``runs`` array of (start, length, period) in words, sorted by start and then period.

    A null or empty text has no runs. Each text is scanned in full, without a shuffle and with
    memory proportional to its length, so duplicate rows and null ids pass through. Other columns
    are preserved, but an existing ``runs`` column is overwritten.
    """
    return docs.withColumn("runs", _scan_runs(rule)["runs"])


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add ``runs`` as `find_runs` does, and truncate each run in ``text`` to its first period.

    Each word is removed together with its preceding whitespace. No rows are dropped. Only texts
    with runs are modified, and their ``n_chars`` is updated if that column exists.
    """
    scan_col = temp_column_name()
    collapsed = col(scan_col)["collapsed"]
    updates = {"runs": col(scan_col)["runs"], "text": coalesce(collapsed, "text")}
    if "n_chars" in docs.columns:
        length = F.length(collapsed).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = coalesce(length, "n_chars")
    return (
        docs.withColumn(scan_col, _scan_runs(rule)).withColumns(updates).drop(scan_col)
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repetitions (the first on ties), or null if there are none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def _scan_runs(rule: RunRule) -> Column:
    """Return a struct of the text's ``runs`` and its ``collapsed`` text (null without runs)."""

    def scan_batch(texts: pa.Array) -> Columns:
        words = TokenizedBatch(texts)
        collapsed = [None] * len(texts)
        runs = find_periodic_runs(words.ids, words.offsets, rule)
        offsets = np.searchsorted(runs[:, 0], words.offsets)
        runs[:, 0] -= np.repeat(words.offsets[:-1], np.diff(offsets))
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            if start < end:
                collapsed[row] = _collapse_text(
                    texts[row].as_buffer().to_pybytes(), runs[start:end]
                )
        return [
            to_list_array(
                pa.StructArray.from_arrays(list(runs.T), _RUN_FIELDS), offsets
            ),
            collapsed,
        ]

    return apply_arrow_udf(scan_batch, sanitized_text(), _SCAN_SCHEMA)


def _collapse_text(text: bytes, runs: np.ndarray) -> bytes:
    is_word = _IS_WORD_BYTE[np.frombuffer(text + b" ", np.uint8)]
    word_ends = np.flatnonzero(is_word[:-1] & ~is_word[1:]) + 1
    starts, lengths, periods = runs.T
    removed_spans = word_ends[np.column_stack([starts + periods, starts + lengths]) - 1]
    parts, position = [], 0
    for start, end in sorted(removed_spans.tolist()):
        parts.append(text[position:start])
        position = max(position, end)
    return b"".join([*parts, text[position:]])
