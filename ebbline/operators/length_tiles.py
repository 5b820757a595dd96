"""An exact similarity join for low thresholds that compares each pair of names at most once.

At a threshold of 0.7 almost any two names share a short substring, so an index would generate more
comparisons than a cross join. Instead, names are grouped by length into blocks, one row per block.
Two blocks form a tile unless their lengths rule out a match, and tiles are distributed across
tasks. Each tile is pruned with two upper bounds that never drop a true match:

1. The number of characters the names have in common. One matrix product computes this for the
   whole tile, and typically leaves one pair in sixty.
2. The length of their longest common subsequence (LCS).

Only pairs that pass both filters are emitted as rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from ebbline.functions.alignment import EncodedTexts, lcs_upper_bounds
from ebbline.functions.arrays import prefix_sums
from ebbline.operators.joins import lookup_join, join_ledger_attributes
from ebbline.operators.pairing import SIMILARITY_FLOOR_PCT, TILE_COLUMNS
from ebbline.schemas import LONG, STRING, table
from ebbline.session import materialize, get_shuffle_partitions

# A name takes one slot per this many characters, which bounds a block's bytes and its name count.
_CHARACTERS_PER_SLOT = 64
_MIN_BLOCK_SIZE = 512
_CELLS_PER_BATCH = 2**22
_COLUMNS_PER_BATCH = 2**9
_PAIRS_PER_BATCH = 2**15


@dataclass(frozen=True)
class LengthTileSearch:
    """Exhaustive search over blocks of about ``tile_size`` names, or fewer to avoid idle tasks."""

    floor_pct: int = SIMILARITY_FLOOR_PCT
    tile_size: int = 16_384

    def pairs(
        self, all_names: DataFrame, self_join: bool, by: Sequence[str]
    ) -> DataFrame:
        """Return each (customer, counterpart) pair that may score above the threshold, once.

        ``all_names`` is the output of `union_name_sides`.
        """
        floor_pct, by = self.floor_pct, list(by)
        schema = StructType(
            [*all_names.select(*by).schema, *table(customer=STRING, counterpart=STRING)]
        )

        def compare_tiles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile in (
                batch[row : row + 1] for batch in batches for row in range(len(batch))
            ):
                left = tile["ones"].flatten()
                right = tile["others"].flatten()
                names, lowercased = pa.concat_arrays([left, right]).flatten()
                for indices in iter_candidate_pairs(
                    lowercased.to_pylist(), len(left), floor_pct
                ):
                    keys = [
                        pa.repeat(tile[column][0], len(indices[0])) for column in by
                    ]
                    yield pa.record_batch(
                        [*keys, *map(names.take, indices)], names=schema.names
                    )

        sides = [_with_lower_case(side).alias(side) for side in ("ones", "others")]
        return (
            self.tiles(all_names, self_join, by)
            .select(*by, *sides)
            .mapInArrow(compare_tiles, schema)
        )

    def tiles(
        self, all_names: DataFrame, self_join: bool, by: Sequence[str]
    ) -> DataFrame:
        """Return one row per tile, with the name arrays ``ones`` and ``others`` to compare.

        ``others`` is empty on diagonal tiles, where ``ones`` is compared with itself.
        """
        num_partitions = get_shuffle_partitions(all_names.sparkSession)
        blocks = materialize(self._blocks(all_names, by, num_partitions))
        # A ledger's index stays small: four values per block of thousands of names.
        index = blocks.groupBy(*by).agg(collect_list("block").alias("index"))
        blocks = join_ledger_attributes(blocks, index, by)
        block = col("block")

        def should_compare(row: Column, column: Column) -> Column:
            in_upper_triangle = (row.number <= column.number) & self_join
            is_eligible = ~row.is_other & (column.is_other | in_upper_triangle)
            shorter = least(row.longest, column.longest).cast("long")
            longer = greatest(row.shortest, column.shortest).cast("long")
            return is_eligible & (
                shorter * (200 - self.floor_pct) > longer * self.floor_pct
            )

        column_blocks = explode(
            F.filter("index", lambda column: should_compare(block, column))
        )
        row_blocks = explode(F.filter("index", lambda row: should_compare(row, block)))
        left = blocks.select(*by, block, column_blocks, "names").toDF(
            *by, *TILE_COLUMNS, "ones"
        )
        right = blocks.select(*by, row_blocks, block, "names").toDF(
            *by, *TILE_COLUMNS, "others"
        )
        is_diagonal = col("tile_row") == col("tile_column")
        join_keys = [*by, *TILE_COLUMNS]
        right = right.withColumn(
            "others", when(is_diagonal, array()).otherwise(right.others)
        )
        left, right = (
            side.repartition(num_partitions, *join_keys) for side in (left, right)
        )
        return left.join(right.hint("merge"), join_keys)

    def _blocks(
        self, all_names: DataFrame, by: Sequence[str], num_partitions: int
    ) -> DataFrame:
        """Return each ``block`` with its ``names``, using a length histogram to avoid a sort."""
        side_keys = [*by, "is_other"]
        slots = F.sum(floor(col("length") / _CHARACTERS_PER_SLOT) + 1).alias("slots")
        sorted_bins = sort_array(collect_list(struct("length", "slots"))).alias("bins")
        histograms = (
            all_names.groupBy(*side_keys, "length").agg(slots).groupBy(*side_keys)
        )
        histograms = histograms.agg(sorted_bins, F.sum("slots").alias("total"))
        offsets = prefix_sums("bins.slots", LONG).alias("earlier")
        bins = histograms.select(
            *side_keys, "total", "bins.length", "bins.slots", offsets
        )
        bins = bins.select(
            *side_keys, "total", inline(arrays_zip("length", "slots", "earlier"))
        )

        # This block size gives each task about eight tiles.
        target_size = greatest(
            col("total") / (4 * num_partitions**0.5), lit(_MIN_BLOCK_SIZE)
        )
        slot = col("earlier") + pmod("name_hash", "slots")
        block_id = floor(slot / least(target_size, lit(self.tile_size))).alias("number")
        length_bounds = F.min("length").alias("shortest"), F.max("length").alias(
            "longest"
        )
        block = struct("is_other", "number", *length_bounds).alias("block")
        bucketed = lookup_join(all_names, bins, [*side_keys, "length"]).select(
            "*", block_id
        )
        names = collect_list("customer").alias("names")
        return (
            bucketed.groupBy(*side_keys, "number")
            .agg(block, names)
            .select(*by, "block", "names")
        )


def iter_candidate_pairs(
    names: list[str], count: int, floor_pct: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (left, right) indices of ``names`` that may score above the threshold.

    The first ``count`` names are compared with the remaining ones. If none remain, each name is
    compared with those after it.
    """
    texts = EncodedTexts(names)
    vectors = texts.character_vectors()
    thresholds = floor_pct * texts.lengths
    is_diagonal = count == len(names)
    columns = _PackedCharVectors(
        vectors, thresholds, count, 0 if is_diagonal else count
    )
    batch_size = max(
        min(_CELLS_PER_BATCH // (len(names) - count or count), count // 4), 64
    )
    for offset in range(0, count, batch_size):
        rows = slice(offset, min(offset + batch_size, count))
        mask, name_indices = columns.share_enough(
            vectors[rows], thresholds[rows], offset * is_diagonal
        )
        batch_ids = (
            np.cumsum([np.count_nonzero(row) for row in mask]) // _PAIRS_PER_BATCH
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(mask)]
        ):
            row_idx, col_idx = np.divmod(
                _sparse_flatnonzero(mask[start:end]), mask.shape[1]
            )
            row_idx = row_idx + offset + start
            col_idx = name_indices[col_idx]
            left = row_idx[row_idx < col_idx]
            right = col_idx[row_idx < col_idx]
            is_candidate = (
                200 * lcs_upper_bounds(texts, left, right)
                > thresholds[left] + thresholds[right]
            )
            yield left[is_candidate], right[is_candidate]


class _PackedCharVectors:
    """Character vectors of the names from ``offset`` on, packed to compare with the first ``count``.

    A float represents three bytes exactly. Unless an overlap count could overflow a byte, three
    names are packed into one vector, and each element of a product holds one byte per name.
    """

    def __init__(
        self, vectors: np.ndarray, thresholds: np.ndarray, count: int, offset: int
    ):
        # Cauchy-Schwarz: a dot product never exceeds the product of the two norms.
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        fits_in_byte = (
            norms[:count].max(initial=0) * norms[offset:].max(initial=0) < 255
        )
        self.lanes, self.word, self.cell = (
            (3, "<i4", "u1") if fits_in_byte else (1, "i8", "i8")
        )
        self.cells = np.dtype(self.word).itemsize // np.dtype(self.cell).itemsize
        self.vectors = vectors[offset:]
        if fits_in_byte:
            self.vectors = np.zeros_like(vectors[offset :: self.lanes])
            for lane in range(self.lanes):
                lane_vectors = vectors[offset + lane :: self.lanes]
                self.vectors[: len(lane_vectors)] += lane_vectors * 256**lane
        # Padding cells have an overlap of 0, so they never pass the filter.
        word_idx, lane_idx = np.divmod(
            np.arange(len(self.vectors) * self.cells), self.cells
        )
        self.places = np.minimum(
            offset + word_idx * self.lanes + lane_idx, len(vectors) - 1
        )
        self.needs, self.kinds = np.unique(thresholds[self.places], return_inverse=True)

    def share_enough(
        self, vectors: np.ndarray, thresholds: np.ndarray, skip_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of (vector, cell) pairs with enough overlap, and each cell's name index.

        Up to ``skip_count`` leading names are skipped.
        """
        start = skip_count // self.lanes
        packed = self.vectors[start:]
        cell_codes = self.kinds[start * self.cells :]
        unique_thresholds, row_codes = np.unique(thresholds, return_inverse=True)
        cutoffs = (unique_thresholds[:, None] + self.needs) // 200
        cutoffs = np.minimum(cutoffs, np.iinfo(self.cell).max).astype(self.cell)
        mask = np.empty((len(vectors), len(cell_codes)), bool)
        for col_start in range(0, len(packed), _COLUMNS_PER_BATCH):
            col_end = col_start + _COLUMNS_PER_BATCH
            overlap = (
                (vectors @ packed[col_start:col_end].T)
                .astype(self.word)
                .view(self.cell)
            )
            cells = slice(col_start * self.cells, col_end * self.cells)
            np.greater(
                overlap,
                cutoffs.take(cell_codes[cells], 1)[row_codes],
                out=mask[:, cells],
            )
        return mask, self.places[start * self.cells :]


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero`` for a sparse ``mask``, skipping false values eight at a time."""
    packed = np.packbits(mask)
    byte_idx = np.flatnonzero(packed != 0)
    bit_idx = np.flatnonzero(np.unpackbits(packed[byte_idx]).view(bool))
    return byte_idx[bit_idx >> 3] * 8 + (bit_idx & 7)


def _with_lower_case(names: str) -> Column:
    return transform(
        names, lambda name: struct(name.alias("name"), lower(name).alias("low"))
    )
