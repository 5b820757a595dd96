"""Tiles pack the shared-character counts of three names together without dropping candidate pairs."""

import random

import numpy as np
import pytest

from ebbline.functions.alignment import EncodedTexts, lcs_upper_bounds
from ebbline.operators.length_tiles import iter_candidate_pairs


def generate_random_names(count, min_length, max_length, alphabet="abcde "):
    rng = random.Random(count)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "lengths", [(1, 12), (100, 128), (120, 200), (250, 262), (1, 900)]
)
@pytest.mark.parametrize(
    ("size", "count"), [(2, 1), (200, 200), (200, 99), (200, 100), (200, 101)]
)
def test_candidates_are_exactly_the_pairs_passing_overlap_and_lcs_bounds(
    lengths, size, count
):
    names = generate_random_names(size - 1, *lengths)
    names.append(names[0])
    texts, (left, right) = EncodedTexts(names), np.triu_indices(size, 1)
    vectors = texts.character_vectors()
    thresholds = 70 * (texts.lengths[left] + texts.lengths[right])
    shared_counts = (vectors[left] * vectors[right]).sum(axis=1, dtype=np.float64)
    is_candidate = (
        200 * np.minimum(shared_counts, lcs_upper_bounds(texts, left, right))
        > thresholds
    )
    is_candidate &= (count == size) | ((left < count) & (right >= count))
    actual = [
        pair
        for batch in iter_candidate_pairs(names, count, 70)
        for pair in zip(*batch, strict=True)
    ]
    assert is_candidate.any()
    assert sorted(actual) == list(
        zip(left[is_candidate], right[is_candidate], strict=True)
    )


def test_typical_names_use_one_dot_product_per_three_pairs(monkeypatch):
    product_counts = []
    original_method = EncodedTexts.character_vectors

    class MatmulSpy(np.ndarray):
        def __matmul__(self, other):
            product_counts.append(len(self) * other.shape[1])
            return np.asarray(self) @ np.asarray(other)

    monkeypatch.setattr(
        EncodedTexts,
        "character_vectors",
        lambda texts: original_method(texts).view(MatmulSpy),
    )
    list(iter_candidate_pairs(generate_random_names(600, 10, 40), 300, 70))
    assert sum(product_counts) == 300 * 100
