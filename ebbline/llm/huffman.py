"""Canonical, length-limited Huffman coding of token ids, vectorised over many blocks."""

from __future__ import annotations

import numpy as np

from ebbline.errors import InvalidInputError
from ebbline.llm.arrays import lengths_to_offsets, ranges, run_offsets

# A code plus a bit offset of up to seven must fit into a single 32-bit read.
MAX_CODE_LENGTH = 24


def code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Return optimal code lengths of at most ``max_length`` bits, with 0 for unused ids.

    Uses package-merge (Larmore and Hirschberg, 1990). Ties are broken by id for determinism.
    """
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(used_ids) > 2**max_length:
        raise InvalidInputError(
            f"Cannot code {len(used_ids)} ids in at most {max_length} bits"
        )

    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(max_length):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


def block_sizes(
    doc_lengths: np.ndarray, block_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count of each block and the block count of each document."""
    block_counts = -(-doc_lengths // block_tokens)
    remaining = np.repeat(doc_lengths, block_counts) - block_tokens * ranges(
        np.zeros_like(block_counts), block_counts
    )
    return np.minimum(remaining, block_tokens), block_counts


class HuffmanCode:
    """A canonical Huffman code for the given ``lengths``, with codes ordered by length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        padding_bits = self._width - lengths[ids].astype(np.int64)
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[ids] = lengths_to_offsets(1 << padding_bits)[:-1] >> padding_bits
        # Decoding table: maps each lookahead bit pattern to the id and length of its leading code.
        self._table = np.repeat(
            (ids << 5 | lengths[ids]).astype(np.int32), 1 << padding_bits
        )

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the documents at ``offsets`` in ``ids``; return the bytes and each id's bit offset.

        Every document must have at least one id, and is padded to a byte boundary.
        """
        lengths = self.lengths[ids]
        padded_lengths = lengths.astype(np.int64)
        padded_lengths[offsets[1:] - 1] += (
            -np.add.reduceat(padded_lengths, offsets[:-1]) % 8
        )
        bit_offsets = lengths_to_offsets(padded_lengths)
        # Shift each code into a 64-bit window aligned to the 32-bit word in which it starts.
        shifted_codes = self.codes[ids] << (
            64 - (bit_offsets[:-1] & 31) - lengths
        ).view(np.uint64)
        word_pairs = np.bitwise_or.reduceat(
            shifted_codes, run_offsets(bit_offsets[:-1] >> 5)[:-1]
        )
        words = np.append(word_pairs >> np.uint64(32), np.uint64(0))
        words[1:] |= word_pairs & np.uint64(0xFFFFFFFF)
        return words.astype(">u4").view(np.uint8)[: bit_offsets[-1] // 8], bit_offsets

    def decode(
        self, data: np.ndarray, checkpoints: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the ids of arbitrary blocks, given their bit offsets in ``data`` and ``sizes``.

        Blocks are independent, so each vectorised table lookup decodes one id from every block.
        """
        num_steps = int(sizes.max())
        first_byte = int(checkpoints.min()) // 8
        num_bytes = (
            (int(checkpoints.max()) + num_steps * self._width) // 8 + 4 - first_byte
        )
        padded = np.zeros(num_bytes, np.uint8)
        padded[: len(data) - first_byte] = data[first_byte : first_byte + num_bytes]
        windows = np.ndarray(num_bytes - 3, ">u4", padded, strides=1).astype(np.uint32)

        bit_offsets = checkpoints - 8 * first_byte
        mask = (1 << self._width) - 1
        entries = np.empty((num_steps, len(sizes)), np.int32)
        for step_entries in entries:
            lookahead = (
                windows[bit_offsets >> 3] >> (32 - self._width - (bit_offsets & 7))
                & mask
            )
            self._table.take(lookahead, out=step_entries, mode="clip")
            bit_offsets += step_entries & 31
        return entries.T[np.arange(num_steps) < sizes[:, None]] >> 5
