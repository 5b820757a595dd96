"""An approximate similarity join for large sets of names: an equi-join on their rarest n-grams.

* **Blocking.** Each name is padded with start and end markers and split into overlapping character
  n-grams (anchors). Two names are paired only on the rarest anchor that both use as a join key.
  This is the only step that can miss a match.
* **Fingerprint filter.** If an anchor lies in a matching block, the text before it can only match
  the text before it in the other name, and likewise for the text after it. A 64-bit character
  fingerprint of each side gives an upper bound on both. The check is part of the join condition,
  so almost all pairs that share an anchor are never emitted.
* **Subsequence filter.** The remaining pairs are filtered by `similarity_upper_bound` in the same
  task, before any further shuffle.

To limit skew, names that share a frequent anchor are split into tiles, and each pair of tiles gets
its own join key, which bounds the names per key. Very frequent anchors are tiled by `zones` of
length and position, and tiles whose zones rule out a match share no key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    least,
    left,
    lit,
    lower,
    pmod,
    replace,
    right,
    row_number,
    sequence,
    substr,
)

from ebbline.functions.similarity import similarity_upper_bound
from ebbline.operators import zones
from ebbline.operators.joins import lookup_join
from ebbline.operators.pairing import (
    SIMILARITY_FLOOR_PCT,
    count_key_frequencies,
    tiled_self_join,
)
from ebbline.session import materialize, get_shuffle_partitions

# A name that already contains one of these markers only produces a few extra candidates.
_START_MARK, _END_MARK = "^", "$"
# Bit offset between a character's first and second occurrence; avoids collisions for "a" to "z".
_REPEAT_STRIDE = 27
# Longer names are joined on `_length_band_keys` only.
_MAX_ANCHORED_LENGTH = zones.MAX_NAME_LENGTH


@dataclass(frozen=True)
class RareNgramSearch:
    """Join each name on its ``rarest_anchors`` rarest n-grams plus the rarest quarter of the rest."""

    anchor_width: int = 4
    rarest_anchors: int = 8
    tile_size: int = 1024

    def pairs(
        self, names_df: DataFrame, is_self_join: bool, group_cols: Sequence[str]
    ) -> DataFrame:
        """Return (customer, counterpart) candidates that may score above the similarity floor.

        ``names_df`` is the output of `union_name_sides`. A few matching pairs may be missed.
        """
        short_names_df = names_df.filter(col("length") <= _MAX_ANCHORED_LENGTH)
        short_names_df = short_names_df.repartition(
            get_shuffle_partitions(names_df.sparkSession), *group_cols, "customer"
        )
        join_keys_df = _select_join_ngrams(
            _extract_ngrams(short_names_df, self.anchor_width),
            group_cols,
            self.rarest_anchors,
        )
        bands_df = _length_band_keys(names_df, group_cols)
        join_keys_df = materialize(
            join_keys_df.unionByName(bands_df, allowMissingColumns=True)
        )
        shares_rarer_ngram = coalesce(
            arrays_overlap("one.rarer", "two.rarer"), lit(False)
        )
        candidates_df = (
            tiled_self_join(
                join_keys_df, [*group_cols, "anchor"], is_self_join, self.tile_size
            )
            .filter(_may_reach_threshold() & ~shares_rarer_ngram)
            .select(
                *group_cols, "one.customer", col("two.customer").alias("counterpart")
            )
        )
        return candidates_df.filter(
            similarity_upper_bound("customer", "counterpart")
            > SIMILARITY_FLOOR_PCT / 100
        )


def _extract_ngrams(names_df: DataFrame, width: int) -> DataFrame:
    """Explode each name into one row per n-gram (``anchor``) and start position (``place``)."""
    padded_name = concat(lit(_START_MARK), lower("customer"), lit(_END_MARK))
    return (
        names_df.withColumn("marked", padded_name)
        .withColumn("place", explode(sequence(lit(1), col("length") + 1)))
        .withColumn("anchor", substr("marked", "place", lit(width)))
    )


def _with_ngram_counts(ngrams_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return lookup_join(
        ngrams_df,
        count_key_frequencies(ngrams_df, [*group_cols, "anchor"]),
        [*group_cols, "anchor"],
    )


def _length_band_keys(names_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build length-band join keys for very long names and any name long enough to match one.

    Such names share nearly every n-gram many times over, so they are joined by length instead:
    similar names differ in length by less than a factor of two. Their placeholder fingerprints
    filter nothing out.
    """
    floor_pct = SIMILARITY_FLOOR_PCT
    length = col("length")
    band = F.length(F.bin(length))
    bands_df = (
        names_df.filter(length * (200 - floor_pct) > _MAX_ANCHORED_LENGTH * floor_pct)
        .withColumn("anchor", explode(array(band, band + 1)))
        .withColumn("anchor", concat(lit("LENGTH "), "anchor"))
    )
    placeholders = {"head": 0, "tail": 0, "head_excess": 1, "tail_excess": length + 1}
    return _with_ngram_counts(bands_df, group_cols).withColumns(
        {name: lit(value) for name, value in placeholders.items()}
    )


def _character_bit(character: Column, text: Column) -> Column:
    """Return the fingerprint bit that encodes ``character`` and its occurrence count in ``text``."""
    occurrences = F.length(text) - F.length(replace(text, character))
    bit_index = pmod(F.ascii(character) + occurrences * _REPEAT_STRIDE, 64)
    return call_function("shiftleft", lit(1).cast("long"), bit_index)


def _select_join_ngrams(
    ngrams_df: DataFrame, group_cols: Sequence[str], rarest: int
) -> DataFrame:
    """Select the n-grams to join on, with their frequency (``uses``) and join condition columns.

    ``head`` is the fingerprint of the prefix through the n-gram's first character and ``tail`` that
    of the remaining suffix; their ``_excess`` columns count bit collisions. ``rarer`` holds hashes
    of the name's rarer n-grams.
    """
    prefix = left("marked", "place")
    suffix = substr("marked", col("place") + 1)
    fingerprint_bits = {
        "head": _character_bit(right(prefix, lit(1)), prefix),
        "tail": _character_bit(left(suffix, lit(1)), suffix),
    }
    name_window = Window.partitionBy(*group_cols, "customer", "is_other")
    prefix_window = name_window.orderBy("place")
    suffix_window = name_window.orderBy(desc("place"))
    is_shared = col("uses") > 1
    # ``is_other`` names aren't paired with each other, so n-grams found only in them yield no pairs.
    in_primary_side = col("uses") > col("other_uses")
    rarity_window = name_window.orderBy(~is_shared, "uses", "anchor", "place")
    is_among_rarest = (
        row_number().over(rarity_window) <= rarest + (col("length") + 1 - rarest) / 4
    )
    rarer_window = rarity_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        _with_ngram_counts(
            ngrams_df.withColumns(fingerprint_bits).drop("marked"), group_cols
        )
        .withColumn("useful", is_among_rarest)
        .withColumns(
            {
                "head": bit_or("head").over(prefix_window),
                "tail": bit_or("tail").over(suffix_window),
                "rarer": collect_list(F.hash("anchor")).over(rarer_window),
            }
        )
        .filter(col("useful") & is_shared & in_primary_side)
        .withColumns(
            {
                "zone": zones.zone(col("length"), col("place") - 1),
                "head_excess": col("place") - bit_count("head"),
                "tail_excess": col("length") + 2 - col("place") - bit_count("tail"),
            }
        )
        .drop("useful", "place")
    )


def _may_reach_threshold() -> Column:
    """Return whether ``one`` and ``two``, aligned at an n-gram, may exceed the similarity floor."""

    def overlap_upper_bound(part: str) -> Column:
        shared_bits = bit_count(col(f"one.{part}").bitwiseAND(col(f"two.{part}")))
        return shared_bits + least(f"one.{part}_excess", f"two.{part}_excess")

    max_matches = (
        overlap_upper_bound("head")
        + overlap_upper_bound("tail")
        - len(_START_MARK + _END_MARK)
    )
    return (
        max_matches * 200
        > (col("one.length") + col("two.length")) * SIMILARITY_FLOOR_PCT
    )
