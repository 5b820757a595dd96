"""Similarity joins that generate candidate name pairs, using one of three search strategies.

Similarity is ``2 * matched / length``, where ``length`` is the combined length of both names and
the matched characters form blocks that appear in the same order in both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ebbline.operators.anchors import RareNgramSearch
from ebbline.operators.length_tiles import LengthTileSearch
from ebbline.operators.pairing import union_name_sides
from ebbline.operators.segments import SegmentIndex

# Candidate generation strategies. ``tile_size`` only affects how the work is partitioned.
SearchStrategy = LengthTileSearch | RareNgramSearch | SegmentIndex

# Finds every pair above the 0.7 similarity threshold. Cost is quadratic in the number of names, as
# is the number of pairs that reach such a low threshold by chance.
EXHAUSTIVE = LengthTileSearch()
# Compares far fewer pairs, but misses some of the weaker matches.
APPROXIMATE = RareNgramSearch()
# Finds every pair that can be graded HIGH, with no recall guarantee for lower grades.
HIGH_CONFIDENCE_SEARCH = SegmentIndex()


def find_candidate_pairs(
    names: DataFrame,
    other_names: DataFrame | None = None,
    self_join: bool = True,
    by: Sequence[str] = (),
    search: SearchStrategy = EXHAUSTIVE,
) -> DataFrame:
    """Return (customer, counterpart) pairs that may score above the threshold of ``search``.

    Both inputs hold distinct normalized names in ``customer``. ``names`` is matched against
    ``other_names`` and, if ``self_join`` is set, against itself. The result may contain duplicate
    pairs, pairs in either order, and names paired with themselves.
    """
    return search.pairs(union_name_sides(names, other_names, by), self_join, by)
