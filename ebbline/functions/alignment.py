"""Vectorized, bit-parallel alignment of text pairs, using one machine word per comparison row.

Runs on executors. A batch of pairs is two equal-length arrays of indices into `EncodedTexts`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

WORD_BITS = 62

_WORD_MASK = 2**WORD_BITS - 1
_MAX_WORDS = 8
# Upper bounds stay valid when characters collide, so their tables can be capped at this width.
_BOUND_COLUMNS = 128
_MAX_TABLE_CELLS = 2**18
_CHARS_PER_BATCH = 2**15


class EncodedTexts:
    """Texts concatenated into ``symbols``, with one integer below ``alphabet`` per character."""

    def __init__(self, texts: Sequence[str]):
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = self.lengths.cumsum() - self.lengths
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        ranks = np.cumsum(np.bincount(code_points, minlength=1) > 0)
        self.symbols = ranks[code_points] - 1
        self.alphabet = max(int(ranks[-1]), 1)

    @cached_property
    def bound_columns(self) -> np.ndarray:
        """The column index of each symbol in an upper-bound lookup table."""
        return (self.symbols % _BOUND_COLUMNS).astype(np.uint8)

    def characters(
        self, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each character's index into ``text_ids``, position in its text, and symbol."""
        lengths = self.lengths[text_ids]
        text_idx = np.repeat(np.arange(len(text_ids)), lengths)
        positions = np.arange(len(text_idx)) - (lengths.cumsum() - lengths)[text_idx]
        return (
            text_idx,
            positions,
            self.symbols[self.starts[text_ids][text_idx] + positions],
        )

    def places(
        self, text_ids: np.ndarray, num_columns: int, num_words: int = 1
    ) -> np.ndarray:
        """Return position bitmasks indexed by [word, text * num_columns + symbol % num_columns]."""
        text_idx, positions, symbols = self.characters(text_ids)
        word, bit = np.divmod(positions, WORD_BITS) if num_words > 1 else (0, positions)
        symbols = symbols % num_columns if num_columns < self.alphabet else symbols
        masks = np.zeros((num_words, len(text_ids) * num_columns), np.int64)
        np.add.at(
            masks.ravel(),
            (word * len(text_ids) + text_idx) * num_columns + symbols,
            1 << bit,
        )
        return masks

    def character_vectors(self) -> np.ndarray:
        """Return one vector per text; dot products upper-bound the number of shared characters.

        Each column is a feature such as "has a third e". The rarest features share columns.
        """
        text_ids = np.arange(len(self.lengths))
        batches = np.split(
            text_ids, np.flatnonzero(_changes(self.starts // _CHARS_PER_BATCH))[1:]
        )
        batch_features, batch_inverses, batch_counts = zip(
            *map(self._facts, batches), strict=True
        )
        all_features, all_inverse = np.unique(
            np.concatenate(batch_features), return_inverse=True
        )
        totals = np.bincount(all_inverse, np.concatenate(batch_counts))
        columns = np.argsort(np.argsort(-totals, kind="stable")) % _BOUND_COLUMNS
        vectors = np.zeros((len(text_ids), _BOUND_COLUMNS), np.float32)
        for batch, features, inverse in zip(
            batches, batch_features, batch_inverses, strict=True
        ):
            flat_idx = np.repeat(batch * _BOUND_COLUMNS, self.lengths[batch])
            flat_idx += columns[np.searchsorted(all_features, features)][inverse]
            np.add.at(vectors.ravel(), flat_idx, np.float32(1))
        return vectors

    def _facts(self, text_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct features, each character's index into them, and their counts."""
        text_idx, _, symbols = self.characters(text_ids)
        keys = np.sort(text_idx * self.alphabet + symbols)
        indices = np.arange(len(text_idx))
        occurrence_idx = indices - np.maximum.accumulate(
            np.where(_changes(keys), indices, 0)
        )
        features = occurrence_idx * self.alphabet + keys - text_idx * self.alphabet
        unique_features, inverse, counts = np.unique(
            features, return_inverse=True, return_counts=True
        )
        return unique_features, inverse.astype(np.int32), counts


def count_matching_chars(
    texts: EncodedTexts, first_ids: np.ndarray, second_ids: np.ndarray
) -> np.ndarray:
    """Count the characters in matching blocks, for second texts of at most `WORD_BITS` characters.

    The first block is the longest common substring, with ties broken by earliest position in the
    first text, then in the second. The parts to its left and right are matched recursively.
    """
    match_counts = np.zeros(len(first_ids), np.int64)
    batch_size = max(_MAX_TABLE_CELLS // texts.alphabet, 256)
    for start in range(0, len(first_ids), batch_size):
        batch = slice(start, start + batch_size)
        match_counts[batch] = _match_blocks(texts, first_ids[batch], second_ids[batch])
    return match_counts


def lcs_upper_bounds(
    texts: EncodedTexts, first_ids: np.ndarray, second_ids: np.ndarray
) -> np.ndarray:
    """Upper-bound each pair's longest common subsequence (LCS) length; exact for most names."""
    bounds = np.minimum(texts.lengths[first_ids], texts.lengths[second_ids])
    num_words = texts.lengths[first_ids] // WORD_BITS + 1
    for mask in (num_words == 1, (num_words > 1) & (num_words <= _MAX_WORDS)):
        if mask.any():
            pairs = first_ids[mask], second_ids[mask]
            bounds[mask] = _lcs_lengths(texts, *pairs, num_words[mask].max())
    return bounds


def _changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the start of each run of equal values."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _match_blocks(
    texts: EncodedTexts, first_ids: np.ndarray, second_ids: np.ndarray
) -> np.ndarray:
    """Count matches per pair. Each pass extracts the longest block of every unmatched segment."""
    pair_idx, _, symbols = texts.characters(first_ids)
    # One row per character of a first text: a bitmask of the positions it can still match in the
    # second. Blocks cannot span an all-zero row, so one is left after each text as a separator.
    masks = np.zeros(len(pair_idx) + len(first_ids), np.int64)
    row_idx = np.arange(len(pair_idx)) + pair_idx
    masks[row_idx] = texts.places(second_ids, texts.alphabet)[0][
        pair_idx * texts.alphabet + symbols
    ]
    match_counts = np.zeros(len(first_ids), np.int64)
    segment_ids = pair_idx
    while len(active := np.flatnonzero(masks[row_idx] != 0)):
        row_idx = row_idx[active]
        pair_idx = pair_idx[active]
        is_segment_start = _changes(segment_ids[active])
        segment_ids = is_segment_start.cumsum() - 1
        sizes, start_masks = _find_longest_blocks(masks, row_idx)
        scores = (sizes << 32) + np.arange(len(row_idx))[::-1]
        best = (
            len(row_idx)
            - 1
            - np.maximum.reduceat(scores, np.flatnonzero(is_segment_start)) % 2**32
        )
        size = sizes[best]
        start_bit = start_masks[best] & -start_masks[best]
        np.add.at(match_counts, pair_idx[best], size)

        is_left = row_idx < row_idx[best][segment_ids]
        is_right = row_idx >= (row_idx[best] + size)[segment_ids]
        masks[row_idx] &= (
            is_left * (start_bit - 1)[segment_ids]
            - is_right * (start_bit << size)[segment_ids]
        )
        segment_ids = 2 * segment_ids + is_right
    return match_counts


def _find_longest_blocks(
    masks: np.ndarray, row_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest block size starting at each row, and a mask of its second-text starts."""
    sizes = np.ones(len(row_idx), np.int64)
    start_masks = masks[row_idx]
    # A block that could start one character earlier is not the longest, and is left at size 1.
    active = np.arange(len(row_idx))
    candidates = start_masks & ~(masks[row_idx - 1] << 1)
    size = 1
    while len(active):
        candidates &= masks[size:].take(row_idx) >> size
        extended = np.flatnonzero(candidates != 0)
        active = active[extended]
        candidates = candidates[extended]
        row_idx = row_idx[extended]
        size = size + 1
        sizes[active], start_masks[active] = size, candidates
    return sizes, start_masks


def _lcs_lengths(
    texts: EncodedTexts, first_ids: np.ndarray, second_ids: np.ndarray, num_words: int
) -> np.ndarray:
    """Compute the LCS length of each pair with a bit-parallel algorithm.

    A pair's state has one bit per character of its first text, and each match clears one bit.
    See Hyyrö, "Bit-Parallel LCS-length Computation Revisited", 2004.
    """
    # Join output repeats each first text on many consecutive rows, so build its masks once per run.
    is_run_start = _changes(first_ids)
    num_columns = min(texts.alphabet, _BOUND_COLUMNS)
    position_masks = texts.places(first_ids[is_run_start], num_columns, num_words)
    symbols = texts.bound_columns
    lengths = texts.lengths[second_ids]
    longest_first = np.argsort(-lengths)
    table_offsets = (is_run_start.cumsum() - 1)[longest_first] * num_columns
    starts = texts.starts[second_ids[longest_first]]
    states = np.full((num_words, len(second_ids)), _WORD_MASK)
    for step, num_active in enumerate(len(second_ids) - np.bincount(lengths).cumsum()):
        mask_idx = table_offsets[:num_active] + symbols[step:].take(starts[:num_active])
        carry = 0
        for state, word_masks in zip(
            states[:, :num_active], position_masks, strict=True
        ):
            matches = word_masks.take(mask_idx)
            matches &= state
            total = state + matches
            if num_words > 1:
                carry, total = (total + carry) >> WORD_BITS, (
                    total + carry
                ) & _WORD_MASK
            state -= matches
            state |= total

    lcs_lengths = np.empty(len(second_ids), np.int64)
    lcs_lengths[longest_first] = np.bitwise_count(~states & _WORD_MASK).sum(axis=0)
    return lcs_lengths
