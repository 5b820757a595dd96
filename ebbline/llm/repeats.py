"""Substring deduplication: remove long passages that already occur in an earlier document.

Recompression turns the words into higher-level symbols, which give every sliding window of words
an anchor hash. Consecutive windows with the same anchor form a *span*. Identical windows have the
same anchor, so three steps can narrow the search without missing a duplicate:

1. Drop spans whose anchor occurs in no other document, which is most of the corpus.
2. Mark a whole span as a duplicate if an earlier document has a span with the same symbols.
3. Where different spans still share an anchor, compare individual windows by their interior
   symbols and the few words at either end.

Each step is an aggregation and a many-to-one join, so a passage can occur in any number of documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, isnull, struct, xxhash64

from ebbline.errors import InvalidInputError
from ebbline.llm.arrays import lengths_to_offsets, ranges, run_offsets
from ebbline.llm.batches import Columns, map_texts
from ebbline.llm.recompression import (
    DOCUMENT_KEY,
    SYMBOL_CODEC,
    map_symbols,
    recompress,
    replay,
)
from ebbline.llm.symbols import Symbols
from ebbline.llm.texts import sanitized_text
from ebbline.llm.words import WHITESPACE_BYTES, TokenizedBatch, windows
from ebbline.operators.joins import lookup_join
from ebbline.session import spool, temporary_spools

MIN_WINDOW = 8

# The window size suited to word-level anchors, and the factor by which it grows with each round.
_WINDOW_OF_WORDS, _GROWTH_PER_ROUND = 14, 1.5
_PASSAGE_SCHEMA = (
    "doc_id long, text_hash long, anchor long, signature long, start int, end int"
)
_IS_SPACE = bytes(byte in WHITESPACE_BYTES for byte in range(256))


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove duplicate passages from each document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans and the remaining ``text``
    for every row.

    A word is removed if it is among ``window`` consecutive words that also occur in a document with
    a smaller id, ignoring whitespace differences. Windows are matched against the original input,
    and repeats within a single document are kept. Spans are zero-based, end-exclusive word ranges;
    the remaining text keeps its whitespace. Passages match if their anchors and symbols do, both of
    which are 64-bit hashes. Each text is processed whole by a single task, regardless of length.

    Null text is treated as empty. Rows with the same id don't affect each other. Rows with a null
    id are excluded from matching. Empty input gives empty output, and other columns are ignored.
    """
    if window < MIN_WINDOW:
        raise InvalidInputError(f"A window must have at least {MIN_WINDOW} words")
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    texts = texts.withColumn("text_hash", xxhash64("text"))
    match_key = ["anchor", "signature"]
    is_duplicate = col("doc_id") > col("first_doc")
    spark = docs.sparkSession
    texts_with_id = texts.filter(isnotnull("doc_id"))

    with temporary_spools(spark) as stage_spool:
        with temporary_spools(spark) as span_spool:
            with temporary_spools(spark, compression=SYMBOL_CODEC) as symbol_spool:
                table, splits = recompress(
                    texts_with_id, rounds_for_window(window), symbol_spool
                )
                spans = span_spool(_extract_spans(table, window))
            candidates = stage_spool(_join_first_doc(spans, ["anchor"], "left_semi"))
        labeled_spans = stage_spool(_join_first_doc(candidates, match_key, "left"))
        first_occurrences = labeled_spans.filter(isnull("first_doc") | ~is_duplicate)
        ambiguous_spans = _join_first_doc(first_occurrences, ["anchor"], "left_semi")
        window_rows = stage_spool(
            _expand_windows(ambiguous_spans, texts, splits, window)
        )
        repeats = labeled_spans.unionByName(
            _join_first_doc(window_rows, match_key, "inner")
        ).filter(is_duplicate)
        repeats_agg = collect_set(struct("start", "end")).alias("repeats")
        repeats = spool(repeats.groupBy(*DOCUMENT_KEY).agg(repeats_agg))

    schema = "doc_id long, n_words long, n_removed long, removed array<struct<start:int,end:int>>"
    return map_texts(
        lookup_join(texts, repeats, DOCUMENT_KEY),
        _remove_passages_batch,
        f"{schema}, text string",
    )


def rounds_for_window(window: int) -> int:
    """Return the maximum rounds after which three symbols and their context usually fit half a window."""
    return max(math.floor(math.log(window / _WINDOW_OF_WORDS, _GROWTH_PER_ROUND)), 0)


def _join_first_doc(passages: DataFrame, join_keys: list[str], how: str) -> DataFrame:
    """Join ``passages`` to the smallest doc_id (``first_doc``) of each key found in multiple documents."""
    doc_id_aggs = F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    shared_keys = (
        passages.groupBy(*join_keys)
        .agg(*doc_id_aggs)
        .filter("first_doc < last_doc")
        .drop("last_doc")
    )
    return lookup_join(passages, shared_keys, join_keys, how)


def _extract_spans(table: DataFrame, window: int) -> DataFrame:
    """Extract the spans of a recompressed table using only its symbols."""

    def extract_batch(rows: pa.RecordBatch, symbols: Symbols) -> Columns:
        starts, row_indices = windows(symbols.word_offsets, window)
        anchors = symbols.window_anchors(window)[starts].view(np.int64)
        offsets = run_offsets(anchors, row_indices)
        first, last = offsets[:-1], offsets[1:] - 1
        bounds = starts[first], starts[last] + window
        signatures = symbols.cover_signatures(*bounds)
        return _build_passage_rows(
            rows, symbols, row_indices[first], anchors[first], signatures, bounds
        )

    return map_symbols(table, extract_batch, _PASSAGE_SCHEMA)


def _expand_windows(
    spans: DataFrame, texts: DataFrame, splits: Sequence[np.ndarray], window: int
) -> DataFrame:
    """Explode ``spans`` into one row per window."""

    def expand_batch(rows: pa.RecordBatch) -> Columns:
        words = TokenizedBatch(rows["text"])
        hashes = words.hashes()
        symbols = replay(Symbols.of_words(hashes, words.offsets), splits)
        anchors, starts, ends = (
            field.to_numpy() for field in rows["stretches"].flatten().flatten()
        )
        row_indices = np.repeat(np.arange(len(rows)), rows["stretches"].value_lengths())
        window_counts = ends - starts - window + 1
        starts = ranges(words.offsets[row_indices] + starts, window_counts)
        row_indices = np.repeat(row_indices, window_counts)
        anchors = np.repeat(anchors, window_counts)
        bounds = starts, starts + window
        signatures = symbols.interior_signatures(hashes, *bounds)
        return _build_passage_rows(
            rows, symbols, row_indices, anchors, signatures, bounds
        )

    spans_agg = collect_set(struct("anchor", "start", "end")).alias("stretches")
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(spans_agg)
    return map_texts(
        lookup_join(texts, spans_by_doc, DOCUMENT_KEY, "inner"),
        expand_batch,
        _PASSAGE_SCHEMA,
    )


def _build_passage_rows(
    rows: pa.RecordBatch,
    symbols: Symbols,
    row_indices: np.ndarray,
    anchors: np.ndarray,
    signatures: np.ndarray,
    bounds: tuple[np.ndarray, np.ndarray],
) -> Columns:
    """Build passage rows, converting ``bounds`` from batch-relative to document-relative word offsets."""
    doc_bounds = [bound - symbols.word_offsets[row_indices] for bound in bounds]
    key_columns = rows.select(DOCUMENT_KEY).take(row_indices).columns
    return [*key_columns, anchors, signatures.view(np.int64), *doc_bounds]


def _remove_passages_batch(rows: pa.RecordBatch) -> Columns:
    texts = rows["text"].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    offsets = lengths_to_offsets(
        rows["repeats"].value_lengths().fill_null(0).to_numpy()
    )
    bounds = (
        np.split(field.to_numpy(), offsets[1:-1])
        for field in rows["repeats"].flatten().flatten()
    )
    return [rows["doc_id"], *zip(*map(_remove_passages, texts, *bounds), strict=True)]


def _remove_passages(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[int, int, list[tuple[int, int]], bytes]:
    """Return (word count, removed word count, merged spans, remaining text). Passages may overlap."""
    is_space = np.frombuffer((b" " + text).translate(_IS_SPACE), bool)
    word_starts = np.flatnonzero(is_space[:-1] > is_space[1:])
    if not len(starts):
        return len(word_starts), 0, [], text
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = starts[np.append(0, gaps + 1)]
    ends = ends[np.append(gaps, -1)]
    byte_offsets = np.append(word_starts, len(text))
    kept_slices = map(
        slice, [0, *byte_offsets[ends]], [*byte_offsets[starts], len(text)]
    )
    spans = list(zip(starts.tolist(), ends.tolist(), strict=True))
    return (
        len(word_starts),
        (ends - starts).sum(),
        spans,
        b"".join(text[part] for part in kept_slices),
    )
