"""Recompression (Jeż, "Recompression: a Simple and Powerful Technique for Word Equations", 2016).

The corpus is a table with one symbol sequence per document. Each Spark round compresses it:

1. Count adjacent pairs of symbol classes across all documents.
2. Split the classes into left and right sets, so that many adjacent pairs are (left, right).
3. Replace runs and (left, right) pairs with new symbols, producing the next round's table.

The split is global and a symbol's hash depends only on what it replaces, so all tasks parse
identical passages consistently. Symbols are never shuffled, so frequent words or pairs cause no skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from ebbline.llm.arrays import slice_by_weight
from ebbline.llm.batches import BATCH_BYTES, Columns, map_partitions, estimate_row_sizes
from ebbline.llm.symbols import CLASSES, Symbols
from ebbline.llm.words import TokenizedBatch
from ebbline.session import Materializer, temporary_spools

# Include the text hash because rows with the same id may have different texts.
DOCUMENT_KEY = ["doc_id", "text_hash"]
# Frequent symbol hashes recur too far apart for Snappy, which produces much larger tables.
SYMBOL_CODEC = "zstd"
_SYMBOL_SCHEMA = "doc_id long, text_hash long, names binary, extents binary"


class RecompressionResult(NamedTuple):
    """The documents after the final round, and the left-class mask used in each round."""

    table: DataFrame
    splits: tuple[np.ndarray, ...]


def recompress(
    texts: DataFrame, num_rounds: int, materializer: Materializer
) -> RecompressionResult:
    """Recompress ``texts`` (doc_id, text_hash, text; no nulls) and materialize the final round.

    Each intermediate table is deleted once the next is written. If ``num_rounds`` is 0, the texts
    are returned unchanged and their words serve as the symbols.
    """
    if not num_rounds:
        return RecompressionResult(texts, ())
    level = num_rounds - 1
    with temporary_spools(texts.sparkSession, compression=SYMBOL_CODEC) as temp_spool:
        table, splits = recompress(texts, level, temp_spool)
        split = choose_left_classes(_count_pairs(table, level))

        def compress_batch(batch: pa.RecordBatch, symbols: Symbols) -> Columns:
            compressed = symbols.with_runs_named().with_pairs_named(level, split)
            return [*batch.select(DOCUMENT_KEY).columns, *compressed.packed()]

        return RecompressionResult(
            materializer(map_symbols(table, compress_batch, _SYMBOL_SCHEMA)),
            (*splits, split),
        )


def replay(symbols: Symbols, splits: Sequence[np.ndarray]) -> Symbols:
    """Reapply the recorded ``splits`` to word-level symbols; cheaper than a join for a few documents."""
    for level, split in enumerate(splits):
        symbols = symbols.with_runs_named().with_pairs_named(level, split)
    return symbols


def choose_left_classes(pair_counts: np.ndarray) -> np.ndarray:
    """Return a left-class mask that merges at least a quarter of the adjacent cross-class pairs.

    A greedy max-cut separates at least half of them, and one of its two orientations covers at
    least half of those.
    """
    edge_weights = pair_counts + pair_counts.T
    sides = np.zeros(len(edge_weights), np.int64)
    for class_id in np.argsort(-edge_weights.sum(axis=1), kind="stable"):
        sides[class_id] = -1 if edge_weights[class_id] @ sides > 0 else 1
    return max(
        sides > 0,
        sides < 0,
        key=lambda is_left: pair_counts[is_left][:, ~is_left].sum(),
    )


def map_symbols(
    table: DataFrame, func: Callable[[pa.RecordBatch, Symbols], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch of a recompressed table and its decoded symbols."""
    return map_partitions(
        table,
        lambda batches: (func(*args) for args in _iter_symbol_batches(batches)),
        schema,
    )


def _iter_symbol_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Symbols]]:
    for batch in batches:
        is_text = "text" in batch.schema.names
        for row_slice in slice_by_weight(
            estimate_row_sizes(batch["text" if is_text else "names"]), BATCH_BYTES
        ):
            chunk = batch[row_slice]
            if is_text:
                words = TokenizedBatch(chunk["text"])
                yield chunk, Symbols.of_words(words.hashes(), words.offsets)
            else:
                yield chunk, Symbols.unpacked(chunk["names"], chunk["extents"])


def _count_pairs(table: DataFrame, level: int) -> np.ndarray:
    """Sum `Symbols.pair_counts` over the table after run compression; tasks emit one row per class."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros((CLASSES, CLASSES), np.int64)
        for _, symbols in _iter_symbol_batches(batches):
            counts += symbols.with_runs_named().pair_counts(level)
        yield np.arange(CLASSES), counts.tolist()

    sums = array(*[F.sum(col("followers")[class_id]) for class_id in range(CLASSES)])
    partial_counts = map_partitions(
        table, count_partition, "kind int, followers array<long>"
    )
    totals = np.zeros((CLASSES, CLASSES), np.int64)
    for class_id, successor_counts in (
        partial_counts.groupBy("kind").agg(sums).collect()
    ):
        totals[class_id] = successor_counts
    return totals
