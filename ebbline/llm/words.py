"""Whitespace tokenization of a batch of texts into integer arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ebbline.llm.arrays import lengths_to_offsets, ranges

WHITESPACE_BYTES = b" \t\n\v\f\r"


class TokenizedBatch:
    """The flattened, dictionary-encoded words of ``texts``. ``ids`` are local to the batch."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.dictionary_encode()
        self._distinct = encoded.dictionary
        self.ids = encoded.indices.to_numpy()[is_word]
        self.offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        self.counts = np.diff(self.offsets)

    def id_hashes(self) -> np.ndarray:
        """Return a 64-bit word hash for each id. Hashes are stable across batches."""
        vocabulary = self._distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, in order."""
        return self.id_hashes()[self.ids]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and text index of every sliding window of ``width`` words."""
        return windows(self.offsets, width)


def windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute `TokenizedBatch.windows` for texts whose words start at the given ``offsets``."""
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return ranges(offsets[:-1], window_counts), np.repeat(
        np.arange(len(window_counts)), window_counts
    )
