"""Many-to-one joins that tolerate heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from ebbline.session import materialize

BROADCAST_BYTES = 64 * 2**20
SALT_BUCKETS = 16
_ROW_OVERHEAD_BYTES = 100
FILTER_WORDS = 2**20


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with one row per key, splitting hot keys across tasks.

    Adaptive query execution (AQE) broadcasts ``lookup`` if it is small, and otherwise splits
    skewed partitions of ``rows``. Splitting requires that both sides come directly from a shuffle
    and that no downstream operator relies on the join's partitioning, which doesn't hold for a
    table just aggregated by the same key. Adding the key's hash to the join keys ensures both.
    """
    key_hash = {"_key_hash": xxhash64(*on)}
    joined = rows.withColumns(key_hash).join(
        lookup.withColumns(key_hash), [*key_hash, *on], how
    )
    return joined.drop(*key_hash)


def bulk_lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join input-sized or streaming ``rows`` to ``lookup``, choosing the strategy up front.

    With `lookup_join`, AQE would choose only after shuffling the rows, and not at all in a
    stateful stream. A table within `BROADCAST_BYTES` is broadcast, unless the session disables
    broadcast joins. Otherwise the join is salted, spreading each key over `SALT_BUCKETS` tasks.
    """
    lookup = materialize(lookup)
    row_bytes = (
        octet_length(struct(*lookup.columns).cast("string")) + _ROW_OVERHEAD_BYTES
    )
    is_small = lookup.select(zeroifnull(F.sum(row_bytes))).first()[0] <= BROADCAST_BYTES
    broadcast_disabled = rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if is_small and not broadcast_disabled:
        return rows.join(broadcast(lookup), list(on), "left")
    salted = rows.withColumn("_salt", pmod(F.hash(*rows.columns), SALT_BUCKETS))
    replicated = lookup.withColumn("_salt", explode(lit(list(range(SALT_BUCKETS)))))
    return salted.join(replicated.hint("merge"), [*on, "_salt"], "left").drop("_salt")


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``keys`` and non-matches.

    Uses a blocked Bloom filter in which each key sets three bits in one of `FILTER_WORDS` words.
    Only the words are broadcast, so memory is bounded; more keys raise the false positive rate.
    """
    key_hash = xxhash64(*on)
    one = lit(1).cast("long")
    word_idx = pmod(key_hash, lit(FILTER_WORDS))
    bit_offsets = [shiftrightunsigned(key_hash, shift) % 64 for shift in (46, 52, 58)]
    bits = [
        call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets
    ]
    mask = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])
    bloom_filter = keys.groupBy(word_idx.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = rows.join(broadcast(bloom_filter), word_idx == col("_word"), "left")
    may_match = zeroifnull("_bits").bitwiseAND(mask) == mask
    return joined.filter(may_match).select(*rows.columns), joined.filter(
        ~may_match
    ).select(*rows.columns)


def join_ledger_attributes(
    rows: DataFrame, attributes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``attributes`` (one row per ledger) to every row of that ledger."""
    if by:
        return lookup_join(rows, attributes, by)
    scalar_subquery = attributes.select(struct(*attributes.columns)).scalar()
    return rows.withColumn("_facts", scalar_subquery).select(*rows.columns, "_facts.*")
