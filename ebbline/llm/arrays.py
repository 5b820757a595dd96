"""NumPy building blocks for the work that tasks do on one Arrow batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit ``values``."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_columns(columns: Iterable[np.ndarray], seed: int = 0) -> np.ndarray:
    """One 64-bit hash for each row of equally long, unsigned ``columns``."""
    hashes = scramble(np.array([seed + 1], np.uint64))
    for column in columns:
        hashes = scramble(hashes + column)
    return hashes


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Number the distinct rows from 0 in order of first appearance, comparing them in full."""
    matrix = np.ascontiguousarray(matrix)
    kind = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        kind, len(matrix), [None, pa.py_buffer(matrix.reshape(-1))]
    )
    return rows.dictionary_encode().indices.to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive segments of these ``lengths`` start, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start``, ``start + 1``, ... of all the ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of consecutive rows that agree in all ``columns``."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    changes[[0, -1]] = True
    return np.flatnonzero(changes)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh less than ``limit`` plus their last item."""
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(lengths_to_offsets(weights)[:-1] // limit))
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, end to end, and the offsets of the values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The segments of ``data``, at ``offsets`` counted in items, as binary values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The segments of ``values`` at ``offsets`` as lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
