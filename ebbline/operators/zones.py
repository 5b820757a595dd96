"""Length and position filtering: bucket names into zones to prune pairs that cannot be similar.

A zone combines a name-length band with a position slice. Two names aligned at a position can
match at most as many characters as the shorter prefix plus the shorter suffix.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, substr

MAX_NAME_LENGTH = 200
_POSITION_SLICES = 6
# Maps name length to a logarithmic band; lengths grow by about 20% from one band to the next.
_LENGTH_BANDS = np.unique(
    np.floor(5 * np.log1p(np.arange(MAX_NAME_LENGTH + 1))), return_inverse=True
)[1]
NUM_ZONES = _POSITION_SLICES * (int(_LENGTH_BANDS[-1]) + 1)


def zone(length: Column, offset: Column) -> Column:
    """Return the zone of zero-based ``offset`` in a name of at most `MAX_NAME_LENGTH` characters."""
    return lit(_LENGTH_BANDS)[length] * _POSITION_SLICES + floor(
        offset * _POSITION_SLICES / (length + 1)
    )


def can_be_similar(left_zone: Column, right_zone: Column, floor_pct: int) -> Column:
    """Return whether two names aligned in these zones can have a similarity above ``floor_pct``."""
    flag_pos = (left_zone * NUM_ZONES + right_zone + 1).cast("int")
    return substr(lit(_build_zone_pair_flags(floor_pct)), flag_pos, lit(1)) == lit(
        b"\x01"
    )


@cache
def _build_zone_pair_flags(floor_pct: int) -> bytes:
    """Build a lookup table of one flag per zone pair, using best-case length and slice alignments."""
    length, slice_idx = np.divmod(
        np.arange((MAX_NAME_LENGTH + 1) * _POSITION_SLICES), _POSITION_SLICES
    )
    min_offset = -(-slice_idx * (length + 1) // _POSITION_SLICES)
    max_offset = ((slice_idx + 1) * (length + 1) - 1) // _POSITION_SLICES
    # The longer name's prefix may be longer by the length difference; each extra character loses a match.
    excess_offset = (
        min_offset[:, None] - max_offset - np.maximum(length[:, None] - length, 0)
    )
    max_matches = np.minimum(length[:, None], length) - np.maximum(
        excess_offset, excess_offset.T
    ).clip(0)
    left_idx, right_idx = np.nonzero(
        200 * max_matches > floor_pct * (length[:, None] + length)
    )
    zones = _LENGTH_BANDS[length] * _POSITION_SLICES + slice_idx
    flags = np.zeros((NUM_ZONES, NUM_ZONES), bool)
    flags[zones[left_idx], zones[right_idx]] = True
    return flags.tobytes()
