"""Symbol sequences for a batch of texts, and the steps of one recompression round.

Each run of a repeated symbol, and then each *left* symbol followed by a *right* one, is replaced by
a new symbol whose *name* is a hash of what it replaces. Each symbol tracks its *context*: the words
inspected to form it. Wherever those words occur, they produce the same symbol and context. Identical
passages therefore have identical *interior* symbols, those whose context lies inside the passage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from ebbline.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    flatten_bytes,
    hash_columns,
    lengths_to_offsets,
    slice_by_weight,
    ranges,
)

# Left/right is decided per class (hash bucket), so a round's statistics don't grow with the alphabet.
_CLASS_BITS = 6
CLASSES = 2**_CLASS_BITS

_RUN_SEED, _PAIR_SEED = 1, 2
_LENGTH_BITS = 6
_NAMES_PER_BATCH = 2**18


@dataclass(frozen=True)
class Symbols:
    """The concatenated symbols of several texts; ``offsets`` marks where each text begins.

    Symbol i covers the words from ``bounds[i]`` up to ``bounds[i + 1]`` and never crosses a text
    boundary. All word positions are relative to the whole batch.
    """

    names: np.ndarray
    bounds: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_words(cls, hashes: np.ndarray, offsets: np.ndarray) -> Symbols:
        """Create the initial symbols: one per word, with that word as its context."""
        bounds = np.arange(len(hashes) + 1, dtype=np.int32)
        return cls(hashes, bounds, bounds[:-1], bounds[1:], offsets)

    @classmethod
    def unpacked(cls, names: pa.Array, extents: pa.Array) -> Symbols:
        """Deserialize rows produced by `packed`, which may come from different batches."""
        name_bytes, offsets = flatten_bytes(names)
        lengths, context_before, context_after = (
            flatten_bytes(extents)[0].view(np.int32).reshape(-1, 3).T
        )
        bounds = lengths_to_offsets(lengths).astype(np.int32)
        contexts = bounds[:-1] - context_before, bounds[1:] + context_after
        return cls(name_bytes.view(np.uint64), bounds, *contexts, offsets // 8)

    def packed(self) -> tuple[pa.Array, pa.Array]:
        """Serialize each text's symbol names and extents (length, context before and after, in words)."""
        starts, ends = self.bounds[:-1], self.bounds[1:]
        extents = [
            ends - starts,
            starts - self.context_starts,
            self.context_ends - ends,
        ]
        extents = np.stack(extents, axis=1, dtype=np.int32).reshape(-1)
        return to_binary_array(self.names, self.offsets), to_binary_array(
            extents, 3 * self.offsets
        )

    @property
    def word_offsets(self) -> np.ndarray:
        """The position of each text's first word, followed by the end of the last text."""
        return self.bounds[self.offsets]

    def with_runs_named(self) -> Symbols:
        """Collapse each run into one symbol; its context includes both neighbours, which delimit it."""
        group_offsets = self._groups(self.names[1:] != self.names[:-1])
        names = self.names[group_offsets[:-1]]
        lengths = np.diff(group_offsets)
        runs = np.flatnonzero(lengths > 1)
        names[runs] = hash_columns(
            [names[runs], lengths[runs].view(np.uint64)], _RUN_SEED
        )
        return self._grouped(
            names, group_offsets, group_offsets[:-1] - 1, group_offsets[1:]
        )

    def pair_counts(self, level: int) -> np.ndarray:
        """Count adjacent symbol pairs within each text, indexed by [first class, second class]."""
        classes = self._classes(level)
        is_same_text = np.ones(len(classes) + 1, bool)
        is_same_text[self.offsets] = False
        pairs = (classes[:-1] * CLASSES + classes[1:])[is_same_text[1:-1]]
        return np.bincount(pairs, minlength=CLASSES**2).reshape(CLASSES, CLASSES)

    def with_pairs_named(self, level: int, left_classes: np.ndarray) -> Symbols:
        """Merge each adjacent (left, right) pair into one symbol.

        Pairing depends on a left symbol's successor and a right symbol's predecessor, so those
        neighbours become part of the context.
        """
        is_left = left_classes[self._classes(level)]
        group_offsets = self._groups(~is_left[:-1] | is_left[1:])
        first_idx = group_offsets[:-1]
        last_idx = group_offsets[1:] - 1
        names = self.names[first_idx]
        pairs = np.flatnonzero(first_idx != last_idx)
        names[pairs] = hash_columns(
            [names[pairs], self.names[last_idx[pairs]]], _PAIR_SEED
        )
        return self._grouped(
            names,
            group_offsets,
            first_idx - ~is_left[first_idx],
            last_idx + is_left[last_idx],
        )

    def window_anchors(self, window: int) -> np.ndarray:
        """Return the *anchor* of the ``window`` words at each position; identical windows share one.

        The anchor is a hash of the interior symbol trigram that covers the most words, among those
        whose context spans at most about half the window. It therefore tends to stay constant over
        consecutive windows. It is 0 if no trigram qualifies, such as inside a long run.
        """
        half_window = (window + 1) // 2
        starts = self.context_starts[:-2]
        ends = self.context_ends[2:]
        eligible = np.flatnonzero(ends - starts <= window - half_window + 1)
        first, second, third = (self.names[n:][eligible] for n in range(3))
        trigram_hashes = hash_columns(
            [(first * GOLDEN_GAMMA + second) * GOLDEN_GAMMA + third]
        )
        word_counts = (self.bounds[3:][eligible] - self.bounds[eligible]).clip(
            0, 2**_LENGTH_BITS - 1
        )
        ranks = (
            word_counts.astype(np.uint64) << (64 - _LENGTH_BITS)
            | trigram_hashes >> _LENGTH_BITS
        )

        # The windows containing a context start in two overlapping ranges of half a window each.
        # Record each range at its last start position, offset by one window to keep the index positive.
        max_ranks = np.zeros(self.bounds[-1] + 2 * window, np.uint64)
        np.maximum.at(max_ranks, ends[eligible] + (half_window - 1), ranks)
        np.maximum.at(max_ranks, starts[eligible] + window, ranks)
        width = 1
        while width < half_window:
            step = min(width, half_window - width)
            max_ranks = np.maximum(max_ranks[:-step], max_ranks[step:])
            width = width + step
        return max_ranks[window : self.bounds[-1] + 1]

    def cover_signatures(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each passage by the symbols it overlaps and its offset and length within them.

        Equal signatures imply identical words, but identical words may get different signatures
        depending on the surrounding text.
        """
        first_idx = np.searchsorted(self.bounds, starts, "right") - 1
        counts = np.searchsorted(self.bounds, ends) - first_idx
        cover_hashes = _hash_ranges(self.names, first_idx[:, None], counts[:, None])
        offset_and_length = starts - self.bounds[first_idx], ends - starts
        return hash_columns(
            [cover_hashes, *(column.astype(np.uint64) for column in offset_and_length)]
        )

    def interior_signatures(
        self, word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Hash each passage by its interior symbols and the remaining ``word_hashes`` at either end.

        Signatures are equal if and only if the words are, regardless of the surrounding text.
        """
        # Only contexts extending beyond their text can be out of order, and they stay outside it.
        start_idx = np.searchsorted(np.maximum.accumulate(self.context_starts), starts)
        end_idx = np.searchsorted(
            np.minimum.accumulate(self.context_ends[::-1])[::-1], ends, "right"
        )
        counts = np.maximum(end_idx - start_idx, 0)
        prefix_ends, suffix_starts = (
            np.where(counts > 0, self.bounds[idx], ends) for idx in (start_idx, end_idx)
        )
        return _hash_ranges(
            np.concatenate([word_hashes, self.names]),
            np.stack([starts, len(word_hashes) + start_idx, suffix_starts], axis=1),
            np.stack([prefix_ends - starts, counts, ends - suffix_starts], axis=1),
        )

    def _classes(self, level: int) -> np.ndarray:
        """Return each symbol's class. Rounds use different hash bits so colliding symbols can pair later."""
        shift = level % (64 // _CLASS_BITS) * _CLASS_BITS
        return self.names.view(np.int64) >> shift & CLASSES - 1

    def _groups(self, is_boundary_after: np.ndarray) -> np.ndarray:
        is_group_start = np.ones(len(self.names) + 1, bool)
        is_group_start[1:-1] = is_boundary_after
        is_group_start[self.offsets] = True
        return np.flatnonzero(is_group_start)

    def _grouped(
        self,
        names: np.ndarray,
        group_offsets: np.ndarray,
        first_context_idx: np.ndarray,
        last_context_idx: np.ndarray,
    ) -> Symbols:
        # An index past either end selects the appended sentinel, which lies outside all word positions.
        starts = np.append(self.context_starts, np.int32(-1))[first_context_idx]
        ends = np.append(self.context_ends, self.bounds[-1] + 1)[last_context_idx]
        offsets = np.searchsorted(group_offsets, self.offsets)
        return Symbols(names, self.bounds[group_offsets], starts, ends, offsets)


def _hash_ranges(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the concatenated ranges of ``values`` given by each row of ``starts`` and ``lengths``."""
    total_lengths = lengths.sum(axis=1)
    digests = np.empty(len(starts), np.uint64)
    for chunk in slice_by_weight(total_lengths, _NAMES_PER_BATCH):
        buffer = memoryview(
            values[ranges(starts[chunk].ravel(), lengths[chunk].ravel())]
        )
        offsets = lengths_to_offsets(total_lengths[chunk]).tolist()
        segments = map(buffer.__getitem__, map(slice, offsets, offsets[1:]))
        digests[chunk] = np.fromiter(map(xxhash.xxh3_64_intdigest, segments), np.uint64)
    return digests
