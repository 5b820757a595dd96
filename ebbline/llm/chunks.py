"""A cache that tokenizes each distinct word once per worker instead of once per occurrence."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbline.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    slice_by_weight,
)
from ebbline.llm.batches import estimate_row_sizes
from ebbline.llm.words import WHITESPACE_BYTES

CACHE_BYTES = 2**26
CACHE_BATCH_BYTES = 2**22
_NEW_CHUNKS_BYTES = 2**19
_INT_LIST_TYPE = pa.list_(pa.int32())

_PUNCTUATION_BYTES = b".,;:!?"
# Bit flags per byte: 1 is whitespace, 2 is punctuation; 4 and 8 may precede a split at 1 and 2 respectively.
_BYTE_FLAGS = bytes(
    (
        1
        if byte in WHITESPACE_BYTES
        else 4 | 2 * (byte in _PUNCTUATION_BYTES) | 8 * bytes([byte]).isalpha()
    )
    for byte in range(256)
)
# Non-ASCII Unicode whitespace code points.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` into a flat array of chunks and return it with the chunk offsets of each text.

    A chunk starts at a whitespace run that begins with an ASCII character, or at punctuation that
    follows an ASCII letter. Standard BPE pre-tokenizer patterns never match or look behind across
    these boundaries.
    """
    data, offsets = flatten_bytes(texts)
    flags = np.frombuffer(data.tobytes().translate(_BYTE_FLAGS), np.uint8)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = flags[:-1] // 4 & flags[1:]

    non_ascii_ends = np.flatnonzero(is_start[1:] & (data >= 0x80))
    suffixes = sum(
        data.take(non_ascii_ends - n, mode="clip").astype(np.int32) << 8 * n
        for n in range(3)
    )
    utf8_spaces = [int.from_bytes(chr(space).encode()) for space in _UNICODE_SPACES]
    is_start[
        non_ascii_ends[
            np.isin(suffixes, utf8_spaces) | np.isin(suffixes & 0xFFFF, utf8_spaces)
        ]
        + 1
    ] = False

    is_start[offsets] = True
    boundaries = np.flatnonzero(is_start)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class ChunkCache:
    """Maps texts to integer lists chunk by chunk, caching the results for frequent chunks.

    ``func`` must return one list per input chunk. When the cache exceeds ``capacity`` bytes, the
    least frequently used chunks are evicted. Eviction affects performance but never results.
    """

    def __init__(
        self, func: Callable[[list[str]], pa.Array | list], capacity: int = CACHE_BYTES
    ):
        self._compute, self._capacity = func, capacity
        self._chunks = pa.chunked_array([], pa.large_binary())
        self._lists = pa.array([], _INT_LIST_TYPE)
        self._uses = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the concatenated chunk results for each text."""
        # The cache is copied as it grows, and Arrow's allocator would otherwise retain the old copies.
        pa.default_memory_pool().release_unused()
        chunks, offsets = split_into_chunks(texts)
        encoded = chunks.dictionary_encode()
        cache_indices = self._remember(encoded.dictionary)
        results = self._lists.take(cache_indices).take(encoded.indices)
        if self._chunks.nbytes + self._lists.nbytes > self._capacity:
            self._forget()
        return to_list_array(results.values, results.offsets.to_numpy()[offsets])

    def _remember(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``chunks``, computing and inserting any misses."""
        input_indices = (
            pc.index_in(self._chunks, value_set=chunks).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))

        new_chunks = chunks.take(misses)
        strings = new_chunks.cast(pa.large_string())
        results = [
            pa.array(
                self._compute(
                    list(strings[batch_slice].to_numpy(zero_copy_only=False))
                ),
                _INT_LIST_TYPE,
            )
            for batch_slice in slice_by_weight(
                estimate_row_sizes(new_chunks), _NEW_CHUNKS_BYTES
            )
        ]
        arrays = [*self._chunks.chunks, new_chunks]
        self._chunks = pa.chunked_array(
            [pa.concat_arrays(arrays)] if len(arrays) > 64 else arrays
        )
        self._lists = pa.concat_arrays([self._lists, *results])
        self._uses = np.pad(self._uses, (0, len(new_chunks)))
        self._uses[cache_indices] += 1
        return cache_indices

    def _forget(self) -> None:
        order = np.argsort(-self._uses, kind="stable")
        sizes = pc.binary_length(self._chunks).to_numpy()[order]
        retained = order[np.cumsum(sizes) <= sizes.sum() // 2]
        self._chunks, self._lists = self._chunks.take(retained), self._lists.take(
            retained
        )
        self._uses = self._uses[retained] // 2
