"""Lossless blocking index for names similar enough to be merged without review.

Above a similarity of 0.9, fewer than a tenth of two names' characters are unmatched. Call this
bound ``d``; deleting the unmatched characters leaves equal strings. The alphabet is partitioned
into ``d + 2`` segments, and each name gets one signature per segment (the ``spellings`` column): a
hash of the name restricted to that segment's characters. An unmatched character changes only one
signature, so by the pigeonhole principle the two names share at least two. Every pair of a name's
signatures is therefore used as an equi-join key, and matches are deduplicated by keeping only
their first shared key.

Partitioning the alphabet works better than partitioning the name. Alphabet segments don't shift on
insertion, and each spans the whole name, whereas common suffixes such as "... Technologies Inc"
would put a large share of all names under the same key.

A name is *probe-only* at a tolerance that it needs only for longer or shorter counterparts. Two
probe-only names never need that tolerance for each other, so they are not joined.

When one name contains the other, the threshold is 0.85; these pairs are found by substring lookup.
Names too long for either index fall back to `LengthTileSearch`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    ceil,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    sequence,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from ebbline.functions.arrays import evaluate_once
from ebbline.operators.joins import bulk_lookup_join, lookup_join
from ebbline.operators.length_tiles import LengthTileSearch
from ebbline.operators.pairing import count_key_frequencies, tiled_self_join
from ebbline.session import run_concurrently, materialize, get_shuffle_partitions

# Exclusive similarity thresholds in percent: for any pair, and when one name contains the other.
VERY_SIMILAR_PCT, CONTAINED_PCT = 90, 85
# Up to this length, a pair's tolerance always equals that of one of its names paired with a name
# of the same length.
MAX_INDEXED_LENGTH = 60

# Name characters by descending frequency. The order only affects how balanced the segments are.
_CHARS_BY_FREQUENCY = " eaoirntslcudmphgbykfwv.zxjq0123456789"


@dataclass(frozen=True)
class SegmentIndex:
    """Blocking index whose join keys each combine ``intact`` segment signatures.

    Increasing ``intact`` produces more rows but far fewer comparisons.
    """

    intact: int = 2
    tile_size: int = 1024

    def pairs(
        self, everyone: DataFrame, among_names: bool, by: Sequence[str]
    ) -> DataFrame:
        """Return all (customer, counterpart) merge candidates in the `union_name_sides` output."""

        def find_indexed_pairs() -> list[DataFrame]:
            indexed = self._indexed(everyone, by)
            return [
                find(indexed, among_names, by)
                for find in (self._very_similar, _find_containment_pairs)
            ]

        searches = [
            find_indexed_pairs,
            partial(_find_long_name_pairs, everyone, among_names, by),
        ]
        return reduce(
            DataFrame.union, chain(*run_concurrently(everyone.sparkSession, searches))
        )

    def comparisons(self, everyone: DataFrame, by: Sequence[str] = ()) -> int:
        """Count same-key comparisons in the `union_name_sides` output, for tuning ``intact``."""
        counts = count_key_frequencies(
            self._keyed(self._indexed(everyone, by), True), [*by, "key"]
        )
        ordered_pairs = counts.uses * (counts.uses - 1) - counts.other_uses * (
            counts.other_uses - 1
        )
        return counts.select(zeroifnull(F.sum(ordered_pairs))).first()[0] // 2

    def _indexed(self, everyone: DataFrame, by: Sequence[str]) -> DataFrame:
        names = everyone.filter(col("length").between(1, MAX_INDEXED_LENGTH))
        num_partitions = get_shuffle_partitions(everyone.sparkSession)
        return materialize(
            self._spelt(names.repartition(num_partitions, *by, "customer"))
        )

    def _spelt(self, names: DataFrame) -> DataFrame:
        """Add signatures (``spellings``) for each applicable tolerance, and a ``parity`` bitmask.

        A tolerance applies if some counterpart length requires it. Deleting a character flips one
        parity bit.
        """
        rank_codes = "".join(chr(1 + rank) for rank in range(len(_CHARS_BY_FREQUENCY)))
        chars = split(translate("lowered", _CHARS_BY_FREQUENCY, rank_codes), "")
        length = col("length")
        max_length = ceil(length * (200 - VERY_SIMILAR_PCT) / VERY_SIMILAR_PCT) - 1
        length_bounds = _min_match_length(length, VERY_SIMILAR_PCT), max_length
        tolerances = sequence(
            *[_tolerance(length + bound) for bound in length_bounds], lit(2)
        )

        def build_signatures(tolerance: Column) -> Column:
            num_segments = tolerance + self.intact

            def hash_segment(segment: Column) -> Column:
                def is_in_segment(rank: Column) -> Column:
                    # Assign ranks in zigzag order to balance frequent characters across segments.
                    return (
                        F.abs(2 * (rank % (2 * num_segments)) + 1 - 2 * num_segments)
                        == 2 * segment + 1
                    )

                return F.hash(F.filter("ranks", is_in_segment))

            return transform(sequence(lit(0), num_segments - 1), hash_segment)

        def flip_bit(acc: Column, rank: Column) -> Column:
            return acc.bitwiseXOR(
                call_function("shiftleft", lit(1).cast("long"), rank % 64)
            )

        ranks = transform(chars, lambda char: F.abs(F.ascii(char) - 1))
        parity = aggregate("ranks", lit(0).cast("long"), flip_bit)
        return (
            names.withColumn("lowered", lower("customer"))
            .withColumn("ranks", ranks)
            .withColumns(
                {"spellings": transform(tolerances, build_signatures), "parity": parity}
            )
            .drop("ranks")
        )

    def _keyed(self, indexed: DataFrame, among_names: bool) -> DataFrame:
        """Explode to one row per name and join ``key``; ``last`` is the key's last segment index.

        When names are matched only against each other, probe-only rows are flagged ``is_other``,
        because two such rows are never paired.
        """
        df = indexed.drop("lowered").withColumn("spellings", explode("spellings"))
        if among_names and indexed.filter("is_other").isEmpty():
            is_probe_only = (
                F.size("spellings") != _tolerance(2 * col("length")) + self.intact
            )
            df = df.withColumn("is_other", is_probe_only)
        df = df.withColumns({"key": F.size("spellings").cast("long"), "last": lit(-1)})
        for remaining in range(self.intact, 0, -1):
            next_segments = sequence(col("last") + 1, F.size("spellings") - remaining)
            df = df.withColumn("last", explode(next_segments))
            df = df.withColumn("key", xxhash64("key", "last", get("spellings", "last")))
        return df

    def _very_similar(
        self, indexed: DataFrame, among_names: bool, by: Sequence[str]
    ) -> DataFrame:
        keyed = self._keyed(indexed, among_names)
        join_key = [*by, "key"]
        skewed_keys = count_key_frequencies(keyed, join_key).filter(
            col("uses") > self.tile_size
        )
        # Non-skewed keys need only one tile per side (names and others).
        keyed = bulk_lookup_join(keyed, skewed_keys, join_key).fillna(
            {"uses": 2, "other_uses": 1}
        )
        keyed = keyed.withColumn("zone", lit(None).cast("long"))

        total_length = col("one.length") + col("two.length")
        parity_distance = bit_count(col("one.parity").bitwiseXOR(col("two.parity")))
        tolerance_matches = (
            F.size("one.spellings") == _tolerance(total_length) + self.intact
        )
        num_earlier_matches = F.size(
            F.filter(F.slice("one.spellings", 1, "one.last"), _segment_matches)
        )
        lowered = lower("one.customer"), lower("two.customer")
        within_edit_distance = (
            call_function("levenshtein", *lowered, _max_unmatched_chars(total_length))
            >= 0
        )
        passes_parity_filter = parity_distance * 100 < total_length * (
            100 - VERY_SIMILAR_PCT
        )
        is_pair = (
            tolerance_matches
            & (num_earlier_matches == self.intact - 1)
            & within_edit_distance
        )
        # Only the parity filter runs in the join; more predicates would make its generated loop
        # too large for the JVM to compile.
        return (
            tiled_self_join(keyed, join_key, among_names, self.tile_size)
            .filter(passes_parity_filter)
            .withColumn("is_pair", evaluate_once(is_pair))
            .filter("is_pair")
            .select(*by, "one.customer", col("two.customer").alias("counterpart"))
        )


def _segment_matches(spelling: Column, segment: Column) -> Column:
    return spelling == get("two.spellings", segment)


def _min_match_length(length: Column, threshold_pct: int) -> Column:
    return (floor(length * threshold_pct / (200 - threshold_pct)) + 1).cast("int")


def _max_unmatched_chars(total_length: Column) -> Column:
    """Return the maximum unmatched characters for a very similar pair of ``total_length``."""
    return (ceil(total_length * (100 - VERY_SIMILAR_PCT) / 100) - 1).cast("int")


def _tolerance(total_length: Column) -> Column:
    """Round `_max_unmatched_chars` up to an even number so most names need only one tolerance."""
    return (2 * ceil(_max_unmatched_chars(total_length) / 2)).cast("int")


def _find_containment_pairs(
    indexed: DataFrame, among_names: bool, by: Sequence[str]
) -> DataFrame:
    """The pairs in which one name contains the other, and is too long to be very similar to it."""
    length, size = col("length"), col("size")
    lower_bound, upper_bound = (
        _min_match_length(length, pct) for pct in (CONTAINED_PCT, VERY_SIMILAR_PCT)
    )
    substrings = (
        indexed.withColumn(
            "size",
            explode(
                when(lower_bound < upper_bound, sequence(lower_bound, upper_bound - 1))
            ),
        )
        .withColumn("start", explode(sequence(lit(1), length - size + 1)))
        .select(*by, substr("lowered", "start", size), struct("is_other", "customer"))
        .toDF(*by, "lowered", "outer")
    )
    full_names = indexed.select(
        *by, "lowered", struct("is_other", "customer").alias("inner")
    )
    left = least("outer", "inner")
    right = greatest("outer", "inner")
    return (
        lookup_join(substrings, full_names, [*by, "lowered"], "inner")
        .filter(~left.is_other & (right.is_other | lit(among_names)))
        .select(
            *by, left.customer.alias("customer"), right.customer.alias("counterpart")
        )
    )


def _find_long_name_pairs(
    everyone: DataFrame, among_names: bool, by: Sequence[str]
) -> list[DataFrame]:
    """Find pairs involving a name too long to index; return an empty list if no name is."""
    if everyone.filter(col("length") > MAX_INDEXED_LENGTH).isEmpty():
        return []
    min_length = _min_match_length(lit(MAX_INDEXED_LENGTH), CONTAINED_PCT)
    candidates = everyone.filter(col("length") >= min_length)
    pairs = LengthTileSearch(CONTAINED_PCT).pairs(candidates, among_names, by)
    max_length = greatest(
        *[F.length(lower(name)) for name in ("customer", "counterpart")]
    )
    return [pairs.filter(max_length > MAX_INDEXED_LENGTH)]
