from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from ebbline.llm.tiles import (
    find_connected_components,
    map_tiles,
    build_cross_label_tiles,
)
from tests.support import create_df, collect_sorted_rows


def collect_tiles(spark, members, block_size):
    members = create_df(
        spark, members, "group long, node long, label long, weight long"
    )
    tiles = defaultdict(list)
    for row in build_cross_label_tiles(members, block_size).collect():
        tiles[row.tile].append(row)
    return list(tiles.values())


def test_cross_label_pairs_are_generated_exactly_once(spark):
    members = [(1, n, max(n, 60), 1) for n in range(100)] + [
        (2, n, n % 2, 1) for n in range(5)
    ]
    pair_counts = Counter(
        (left.group, *sorted([left.node, right.node]))
        for tile in collect_tiles(spark, members, 10)
        for left, right in combinations(tile, 2)
        if left.label != right.label and left.side == -right.side
    )
    expected_pairs = [
        (a[0], a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and a[2] != b[2]
    ]
    assert pair_counts == Counter(expected_pairs)


def test_skewed_label_has_linear_tile_count_and_bounded_tile_size(spark):
    members = [(group, n, 0, 1) for group in (1, 2) for n in range(2000)] + [
        (1, -1, -1, 1)
    ]
    tiles = collect_tiles(spark, members, 20)
    assert len(tiles) <= 101 and max(map(len, tiles)) < 45


def test_map_tiles_reassembles_tiles_across_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rows = [(tile, node, 1) for tile in range(1, 20) for node in range(tile)]
    tiles_df = create_df(spark, rows, "tile long, node long, weight long")
    sizes_df = map_tiles(
        tiles_df, lambda _, offsets: [np.diff(offsets)], "size long", 10
    )
    assert collect_sorted_rows(sizes_df) == [(size,) for size in range(1, 20)]


def test_connected_components_are_merged_across_tasks(spark, scattered):
    chain = [(n + 1, n) for n in range(12)]
    star = [(n, 100) for n in range(101, 160)]
    edges_df = create_df(spark, chain + star, "node long, other long").repartition(8)
    expected = [(n, 0) for n in range(13)] + [(n, 100) for n in range(100, 160)]
    assert (
        collect_sorted_rows(find_connected_components(edges_df, links_per_task=10))
        == expected
    )
