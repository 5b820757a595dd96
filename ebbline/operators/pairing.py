"""Shared helpers for name similarity searches: input preparation and tiled joins on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    least,
    length,
    lit,
    lower,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ebbline.operators import zones
from ebbline.session import get_shuffle_partitions

# The similarity, in percent, that a pair must exceed to match any score-based rule.
SIMILARITY_FLOOR_PCT = 70
TILE_COLUMNS = ["tile_row", "tile_column"]

# Most names fall into about this many zones. For keys with fewer tiles, zoning costs more than it saves.
_HOT_KEY_ZONES = 16


def union_name_sides(
    names: DataFrame, other_names: DataFrame | None, by: Sequence[str]
) -> DataFrame:
    """Union both inputs, adding ``is_other``, the lowercased name's ``length`` and ``name_hash``."""
    all_names = names.select(*by, "customer", lit(False).alias("is_other"))
    if other_names is not None:
        all_names = all_names.union(other_names.select(*by, "customer", lit(True)))
    return all_names.withColumns(
        {"length": length(lower("customer")), "name_hash": xxhash64("customer")}
    )


def count_key_frequencies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows per key, in total (``uses``) and on the ``is_other`` side (``other_uses``)."""
    counts = count("*").alias("uses"), count_if("is_other").alias("other_uses")
    return df.groupBy(*keys).agg(*counts)


def tiled_self_join(
    df: DataFrame, keys: Sequence[str], among_names: bool, size: int
) -> DataFrame:
    """Self-join on ``keys``, returning each pair of rows once under the aliases ``one`` and ``two``.

    The sides come from `build_tiled_join_sides`. A filter on the result is pushed down into the
    join condition, so rejected pairs are never materialized.
    """
    join_keys = [*keys, *TILE_COLUMNS]
    num_partitions = get_shuffle_partitions(df.sparkSession)
    left, right = (
        side.repartition(num_partitions, *join_keys)
        for side in build_tiled_join_sides(df, among_names, size)
    )
    # Pairs within the same tile appear in both orders; compare hashes to deduplicate them.
    is_hash_ordered = col("one.name_hash") <= col("two.name_hash")
    is_canonical_pair = (col("tile_row") < col("tile_column")) | is_hash_ordered
    return (
        left.alias("one")
        .join(right.alias("two").hint("merge"), join_keys)
        .filter(is_canonical_pair)
    )


def build_tiled_join_sides(
    df: DataFrame, among_names: bool, size: int
) -> tuple[DataFrame, DataFrame]:
    """Build both sides of a join on a key and `TILE_COLUMNS`, pairing two tiles at most once per key.

    ``df`` holds rows from `union_name_sides`, with their key's total ``uses``, its ``other_uses``
    and a nullable ``zone``. Each tile holds about ``size`` rows.

    Name tiles are numbered first, followed by the ``is_other`` tiles. Each name tile is paired with
    every ``is_other`` tile and, if ``among_names``, with itself and all later name tiles. For zoned
    keys, a tile's zone is its ID modulo the number of zones.
    """
    is_zoned = (col("uses") >= _HOT_KEY_ZONES * size) & col("zone").isNotNull()

    def count_tiles(row_count: Column) -> Column:
        tiles_per_zone = ceil(row_count / (_HOT_KEY_ZONES * size))
        return when(is_zoned, zones.NUM_ZONES * tiles_per_zone).otherwise(
            ceil(row_count / size)
        )

    # For zoned keys, the tile count is a multiple of the zone count, so the modulo preserves the zone.
    salt = shiftrightunsigned("name_hash", 16)
    salt = when(is_zoned, salt * zones.NUM_ZONES + col("zone")).otherwise(salt)
    row_counts = {
        "name_tiles": col("uses") - col("other_uses"),
        "other_tiles": col("other_uses"),
    }
    df = df.withColumns(
        {name: count_tiles(row_count) for name, row_count in row_counts.items()}
    )
    name_tiles, other_tiles = map(col, row_counts)
    tile_id = when(~col("is_other"), pmod(salt, name_tiles))
    df = df.withColumn("own", tile_id.otherwise(name_tiles + pmod(salt, other_tiles)))
    tile_id = col("own")

    def may_match(tile: Column) -> Column:
        return zones.can_be_similar(
            col("zone"), tile % zones.NUM_ZONES, SIMILARITY_FLOOR_PCT
        )

    def explode_tile_range(first: Column, last: Column) -> Column:
        return explode(when(first <= last, sequence(first, last)))

    tile_columns = explode_tile_range(
        tile_id if among_names else name_tiles, name_tiles + other_tiles - 1
    )
    tile_rows = explode_tile_range(lit(0), least(tile_id, name_tiles - 1))
    right = df if among_names else df.filter("is_other")
    left = df.filter("NOT is_other").withColumns(
        {"tile_row": tile_id, "tile_column": tile_columns}
    )
    right = right.withColumns({"tile_row": tile_rows, "tile_column": tile_id})
    return (
        left.filter(~is_zoned | may_match(col("tile_column"))),
        right.filter(~is_zoned | may_match(col("tile_row"))),
    )
