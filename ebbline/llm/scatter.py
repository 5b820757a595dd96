"""Exact sums and cross-products of integer vectors, computed by bit slicing.

Floating-point covariance loses precision when the mean is large relative to the spread, and its
sums depend on the partitioning. Instead, each task shifts every dimension to start at zero and packs
each bit plane across rows into machine words. A cross-product is then a weighted sum of popcounts
over the bitwise AND of two dimensions' planes: 64 rows per instruction, with no rounding. Spark sums
the per-task matrices in 32-bit limbs, so they don't overflow regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.batches import Columns, map_partitions

_LIMB_BITS = 32
# Limit the bit planes processed together so their products, summed over a batch, fit in 64 bits.
_PLANES_PER_BATCH = 16


@dataclass(frozen=True)
class ScatterStats:
    """The vector ``count``, ``sums`` and cross-``products``, as arbitrary-precision integers."""

    count: int
    sums: np.ndarray
    products: np.ndarray

    def centred(self) -> np.ndarray:
        """Return the exact covariance matrix scaled by the squared count."""
        return self.count * self.products - np.outer(self.sums, self.sums)


def compute_exact_scatter(
    df: DataFrame, to_vectors: Callable[[pa.RecordBatch], np.ndarray], num_dims: int
) -> ScatterStats:
    """Compute scatter statistics in one pass; ``to_vectors`` converts each batch to integer vectors.

    Both the output of each task and the data collected to the driver are quadratic in ``num_dims``.
    """
    size = num_dims + 1
    upper_indices = np.triu_indices(size)

    def aggregate_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros((size, size), object)
        for vectors in map(to_vectors, filter(len, batches)):
            # Append a column of ones so the cross-products also include the sums and the count.
            total += cross_products(
                np.column_stack([vectors, np.ones(len(vectors), np.int64)])
            )
        yield from _split_into_limbs(total[upper_indices])

    limbs = map_partitions(df, aggregate_partition, "cell long, limb int, value long")
    sums = limbs.groupBy("cell", "limb").agg(F.sum("value")).toArrow()
    cells, limb_indices, values = (column.to_numpy() for column in sums.columns)
    triangle = np.zeros(len(upper_indices[0]), object)
    matrix = np.zeros((size, size), object)
    np.add.at(
        triangle,
        cells,
        values.astype(object) << (limb_indices.astype(object) * _LIMB_BITS),
    )
    matrix[upper_indices] = matrix.T[upper_indices] = triangle
    return ScatterStats(matrix[-1, -1], matrix[-1, :-1], matrix[:-1, :-1])


def cross_products(vectors: np.ndarray) -> np.ndarray:
    """Compute ``vectors.T @ vectors`` without overflow for one or more rows of 64-bit integers."""
    minima = vectors.min(axis=0)
    shifted = np.ascontiguousarray((vectors - minima).T).view(np.uint64)
    num_bits = int(shifted.max()).bit_length()
    plane_groups = {
        start_bit: _to_bit_planes(
            shifted, range(start_bit, min(start_bit + _PLANES_PER_BATCH, num_bits))
        )
        for start_bit in range(0, num_bits, _PLANES_PER_BATCH)
    }

    minima = minima.astype(object)
    products = len(vectors) * np.outer(minima, minima)
    for start_bit, planes in plane_groups.items():
        sums = (
            _weighted_popcount_sum(np.bitwise_count(planes)).astype(object) << start_bit
        )
        products += np.outer(minima, sums) + np.outer(sums, minima)
        for other_start_bit, other_planes in plane_groups.items():
            products += (
                _plane_products(planes, other_planes).astype(object)
                << start_bit + other_start_bit
            )
    return products


def _to_bit_planes(shifted: np.ndarray, bits: range) -> np.ndarray:
    """Pack the given ``bits`` into an array indexed by [dimension, plane, word], 64 rows per word."""
    num_dims, num_rows = shifted.shape
    digits = np.zeros((num_dims, -(-num_rows // 64) * 64), np.uint16)
    digits[:, :num_rows] = shifted >> np.uint64(bits.start)
    planes = [
        np.packbits(digits & (1 << plane) != 0, axis=1) for plane in range(len(bits))
    ]
    return np.stack(planes, axis=1).view(np.uint64)


def _weighted_popcount_sum(popcounts: np.ndarray) -> np.ndarray:
    """Sum popcounts indexed by [..., plane, word], weighting each plane by ``2 ** plane``."""
    return popcounts.sum(axis=-1, dtype=np.int64) @ (
        1 << np.arange(popcounts.shape[-2])
    )


def _plane_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the cross-products of the integers encoded by two groups of bit planes."""
    products = np.zeros((len(left), len(right)), np.int64)
    for dim, planes in enumerate(left):
        start_dim = dim if left is right else 0
        for bit, plane in enumerate(planes):
            popcounts = np.bitwise_count(right[start_dim:] & plane)
            products[dim, start_dim:] += _weighted_popcount_sum(popcounts) << bit
    return products + np.triu(products, 1).T if left is right else products


def _split_into_limbs(values: np.ndarray) -> Iterator[Columns]:
    """Split arbitrary-precision ``values`` into signed limbs, yielding (cell, limb, value) rows."""
    signs = np.sign(values).astype(np.int64)
    remaining = np.abs(values)
    limb = 0
    while len(cells := np.flatnonzero(remaining)):
        digits = (remaining[cells] % 2**_LIMB_BITS).astype(np.int64)
        yield [cells, np.full(len(cells), limb), signs[cells] * digits]
        remaining = remaining >> _LIMB_BITS
        limb = limb + 1
