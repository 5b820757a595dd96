"""Sign sketches (SimHash): the signs of a unit vector's projections against 128 random hyperplanes.

Based on Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002. A hyperplane
separates two vectors with probability angle / pi. A 16-byte sketch therefore filters out most
dissimilar pairs in a lattice cell, so full vectors are fetched only for likely near-duplicates.
"""

from __future__ import annotations

import math

import numpy as np

from ebbline.llm.arrays import slice_by_weight, ranges
from ebbline.llm.lattice import project

PLANES = 128
_PAIRS_PER_BATCH = 2**18


def compute_sign_bits(unit_vectors: np.ndarray) -> np.ndarray:
    """Return each vector's sign bits as two 64-bit words; zero-padding a vector doesn't change them."""
    hyperplanes = np.random.default_rng(PLANES).normal(
        size=(unit_vectors.shape[1], PLANES)
    )
    return np.packbits(project(unit_vectors, hyperplanes) > 0, axis=1).view(np.int64)


def max_hamming_distance(cosine: float, false_negative_rate: float) -> int:
    """Return the Hamming threshold that meets ``false_negative_rate`` for pairs with this ``cosine``.

    The binomial distribution holds only on average over all choices of hyperplanes, so one bit of
    margin is added.
    """
    flip_prob = math.acos(cosine) / math.pi
    tail_prob = 0.0
    for distance in range(PLANES, 0, -1):
        tail_prob += (
            math.comb(PLANES, distance)
            * flip_prob**distance
            * (1 - flip_prob) ** (PLANES - distance)
        )
        if tail_prob > false_negative_rate:
            return distance + 1
    return 1


def has_candidate_pair(
    sign_bits: np.ndarray,
    labels: np.ndarray,
    host_indices: np.ndarray,
    offsets: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return a mask of the rows in a same-tile pair whose Hamming distance is at most ``max_distance``.

    ``offsets`` gives the tile boundaries. Each pair must include a row from ``host_indices``, and
    pairs with equal ``labels`` are skipped.
    """
    tiles = np.searchsorted(offsets, host_indices, "right") - 1
    starts = offsets[tiles]
    sizes = np.diff(offsets)[tiles]
    has_pair = np.zeros(len(sign_bits), bool)
    bit_words = sign_bits.view(np.uint64).T
    for chunk in slice_by_weight(sizes, _PAIRS_PER_BATCH):
        left, right = np.repeat(host_indices[chunk], sizes[chunk]), ranges(
            starts[chunk], sizes[chunk]
        )
        distances = sum(
            np.bitwise_count(word[left] ^ word[right]) for word in bit_words
        )
        is_candidate = (distances <= max_distance) & (labels[left] != labels[right])
        has_pair[left[is_candidate]] = has_pair[right[is_candidate]] = True
    return has_pair
