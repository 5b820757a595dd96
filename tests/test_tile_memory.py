"""Tests for peak memory usage when comparing a full tile of names."""

import random
import string
import tracemalloc

import pytest

from ebbline.operators.length_tiles import LengthTileSearch, iter_candidate_pairs


@pytest.mark.parametrize("ending", ["", " technologies incorporated"])
def test_full_tile_peak_memory_is_bounded_regardless_of_candidate_count(ending):
    rng = random.Random(0)
    tile_size = LengthTileSearch().tile_size
    prefix_length = 30 - len(ending)
    prefixes = (
        "".join(rng.choices(string.ascii_lowercase, k=prefix_length))
        for _ in range(2 * tile_size)
    )
    names = [prefix + ending for prefix in prefixes]
    tracemalloc.start()
    try:
        next(iter_candidate_pairs(names, tile_size, 70))
        assert tracemalloc.get_traced_memory()[1] < 50e6
    finally:
        tracemalloc.stop()
