"""Groups of nearly parallel embeddings: E8 lattice cells find them, and their cosines confirm.

Equal vectors become one node. Nodes visit their cells as narrow rows with a sketch of `signs`, a
few tables at a time, so the disk in use doesn't grow with the number of tables. A crowded cell is
cut into tiles. Only the vectors with a likely partner in a tile are fetched and compared. A pair
can meet in many tables, but counts only in the first, which each task can work out for itself.
Tasks therefore return counts and spanning links, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    forall,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ebbline.errors import InvalidInputError
from ebbline.llm.arrays import slice_by_weight, ranges
from ebbline.llm.batches import Columns, map_partitions, estimate_row_sizes
from ebbline.llm.lattice import LatticeHash, is_home_cell_in
from ebbline.llm.signs import (
    has_candidate_pair,
    max_hamming_distance,
    compute_sign_bits,
)
from ebbline.llm.texts import digest
from ebbline.llm.tiles import (
    find_connected_components,
    map_tiles,
    build_cross_label_tiles,
    with_labels,
)
from ebbline.operators.joins import bulk_lookup_join, lookup_join
from ebbline.session import Materializer, spool, temporary_spools

_VALUES_PER_BATCH = 2**17
_MEMBERS_PER_BATCH = 2048
_PROBES_PER_BATCH = 2**14
# What one node's visit to one cell takes on disk, stored and shuffled.
_PROBE_BYTES = 64
# The signs may lose this part of the links that the recall allows to be lost.
_SIGN_FILTER_MISS_SHARE = 0.01
_CLIQUE_TABLES = 8


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.999,
    hashing: LatticeHash | None = None,
    block_rows: int = 512,
    pass_bytes: int = 2**27,
) -> DataFrame:
    """For every row of (vec_id, embedding, label): vec_id, ``n_links``, ``component_id``, ``kept``.

    Vectors of one label and length are linked if their cosine, in double precision, is at least
    ``min_cosine``. No link is false. One at the threshold is found with probability ``recall`` at
    any size of the input, unless ``hashing`` overrides the tuning. ``n_links`` counts the other
    rows linked directly, ``component_id`` is the smallest id that links lead to, and ``kept`` says
    whether that is the row's own. A task compares two blocks of ``block_rows`` vectors at a time.
    A pass takes as many tables as fit into twice the vectors' bytes, or into ``pass_bytes`` if that
    is more; neither of these two settings changes what is searched.

    A row with a null label, or whose vector is null, empty or zero or holds a null or non-finite
    value, is linked with nothing. Repeated rows are linked with each other. A null id is kept only
    if its group has no other. An empty table stays empty, and other columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise InvalidInputError("The cosine must be in (0, 1] and the recall in (0, 1)")
    scope = xxhash64("label", size("embedding"))
    key = when(_is_comparable(), digest(to_json(struct("label", "embedding"))))
    rows = vectors.select("vec_id", "embedding", scope.alias("scope"), key.alias("key"))
    sign_misses = (1 - recall) * _SIGN_FILTER_MISS_SHARE
    with temporary_spools(vectors.sparkSession) as step:
        with temporary_spools(vectors.sparkSession) as brief_step:
            nodes = rows.filter(isnotnull("key")).groupBy("key", "scope", "embedding")
            nodes = nodes.agg(
                F.count("*").alias("copies"), F.min("vec_id").alias("vec_id")
            )
            nodes = brief_step(nodes.withColumn("node", monotonically_increasing_id()))
            count, largest, vector_bytes = _compute_node_stats(nodes)
            hashing = hashing or LatticeHash.tuned(
                min_cosine, largest, recall + sign_misses
            )
            cliques = _find_cliques(nodes, hashing, min_cosine, block_rows, brief_step)
            nodes = step(with_labels(nodes, cliques))

        room = max(2 * count * vector_bytes, pass_bytes)
        flips = max_hamming_distance(min_cosine, sign_misses)
        at_once = max(room // (max(count, 1) * (hashing.probes + 1) * _PROBE_BYTES), 1)
        tables = range(hashing.tables)
        likely = [
            _filter_candidates(
                nodes, hashing, tables[first:][:at_once], flips, block_rows, step
            )
            for first in tables[::at_once]
        ]
        tiles = reduce(DataFrame.unionByName, likely)
        rows_at_once = room // (2 * vector_bytes)
        found = _compare_tiles_in_passes(
            tiles, nodes, rows_at_once, hashing, min_cosine, step
        )

        component = coalesce("component_id", "vec_id")
        verdicts = lookup_join(
            rows.select("vec_id", "key"), _aggregate_links(nodes, found, step), ["key"]
        )
        return spool(
            verdicts.select(
                "vec_id",
                zeroifnull("n_links").alias("n_links"),
                component.alias("component_id"),
                col("vec_id").eqNullSafe(component).alias("kept"),
            )
        )


def _is_comparable() -> Column:
    # NaN sorts above infinity, so the maximum reveals it.
    low = array_min("embedding")
    high = array_max("embedding")
    is_whole = forall("embedding", isnotnull) & (low > -math.inf) & (high < math.inf)
    return isnotnull("label") & is_whole & ((low != 0) | (high != 0))


def _to_padded_matrix(embeddings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors as rows padded with zeros, and their norms.

    Each is scaled by a power of two, which is exact and keeps its squares from overflowing.
    """
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    places = ranges(np.arange(len(lengths)) * matrix.shape[1], lengths)
    matrix.reshape(-1)[places] = embeddings.flatten().to_numpy()
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    # A running sum doesn't depend on the padding, so norms are the same in every batch.
    return matrix, np.sqrt(np.cumsum(matrix * matrix, axis=1)[:, -1])


def _compute_node_stats(nodes: DataFrame) -> tuple[int, int, int]:
    """The number of nodes, the most in one scope, and the mean bytes of a vector of floats."""
    scopes = nodes.groupBy("scope", size("embedding").alias("length")).count()
    totals = F.sum("count"), F.max("count"), F.sum(col("count") * col("length"))
    count, largest, values = scopes.select(*map(zeroifnull, totals)).first()
    return count, largest, 4 * values // count if count else 4


def _assign_cells(nodes: DataFrame, hashing: LatticeHash, tables: range) -> DataFrame:
    """A row for every cell of the ``tables``, as ``group``, that a node ``lives`` in or probes."""

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        per_table = hashing.probes + 1
        for batch in batches:
            for part in slice_by_weight(
                estimate_row_sizes(batch["embedding"]), _VALUES_PER_BATCH
            ):
                matrix, norms = _to_padded_matrix(batch["embedding"][part])
                directions = matrix / norms[:, None]
                own = [batch[name][part] for name in ("node", "label", "scope")]
                own = [
                    np.repeat(column, per_table)
                    for column in [*own, *compute_sign_bits(directions).T]
                ]
                lives = np.arange(len(matrix) * per_table) % per_table == 0
                for table in tables:
                    cells = hashing.cells(directions, table).reshape(-1)
                    yield [*own, cells, np.full(len(cells), table), lives]

    schema = "node long, label long, scope long, signs long, more_signs long"
    schema += ", cell long, table int, lives boolean"
    cells = map_partitions(
        nodes.select("node", "label", "scope", "embedding"), locate, schema
    )
    return cells.withColumn("group", xxhash64("scope", "table", "cell")).drop(
        "scope", "cell"
    )


def _find_oversized_cells(cells: DataFrame, block_rows: int) -> DataFrame:
    """Each ``group`` with more ``members`` than fit into a block."""
    counts = cells.groupBy("group").agg(F.count("*").alias("members"))
    return counts.filter(col("members") > block_rows)


def _filter_candidates(
    nodes: DataFrame,
    hashing: LatticeHash,
    tables: range,
    flips: int,
    block_rows: int,
    step: Materializer,
) -> DataFrame:
    """The tiles of the ``tables``, narrowed down to the members whose signs promise a partner."""
    kept = ["tile", "side", "node", "label", "table", "lives", "weight"]
    schema = "tile long, side int, node long, label long, table int, lives boolean, weight int"

    def narrow(rows: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        words = np.column_stack([rows["signs"], rows["more_signs"]])
        hosts = np.flatnonzero(rows["lives"])
        labels = rows["label"].to_numpy()
        return (
            rows.select(kept)
            .filter(has_candidate_pair(words, labels, hosts, offsets, flips))
            .columns
        )

    with temporary_spools(nodes.sparkSession) as brief_step:
        cells = brief_step(_assign_cells(nodes, hashing, tables)).withColumn(
            "weight", lit(1)
        )
        crowds = brief_step(_find_oversized_cells(cells, block_rows))
        whole_cell = {"tile": col("group"), "side": lit(0)}
        if crowds.isEmpty():
            tiles = cells.withColumns(whole_cell)
        else:
            cells = bulk_lookup_join(cells, crowds, ["group"])
            tiles = build_cross_label_tiles(
                cells.filter(isnotnull("members")), block_rows
            )
            tiles = tiles.unionByName(
                cells.filter(isnull("members")).withColumns(whole_cell)
            )
        tiles = tiles.select(*kept, "signs", "more_signs")
        return step(map_tiles(tiles, narrow, schema, _PROBES_PER_BATCH))


def _find_largest_cells(
    nodes: DataFrame, hashing: LatticeHash, block_rows: int, step: Materializer
) -> DataFrame | None:
    """For the nodes in a crowd of the first table, if any, their fullest ``group`` of a few."""
    nodes = nodes.withColumn("label", col("node"))
    tables = range(hashing.tables)
    with temporary_spools(nodes.sparkSession) as brief_step:
        cells = brief_step(
            _assign_cells(nodes, hashing, tables[:1]).select("group", "node")
        )
        crowds = brief_step(_find_oversized_cells(cells, block_rows))
        if crowds.isEmpty():
            return None
        crowded = nodes.join(
            lookup_join(cells, crowds, ["group"], "left_semi"), "node", "left_semi"
        )
        cells = _assign_cells(crowded, hashing, tables[:_CLIQUE_TABLES])
        cells = brief_step(cells.select("group", "node"))
        cells = lookup_join(
            cells, _find_oversized_cells(cells, block_rows), ["group"], "inner"
        )
        fullest = F.max(struct("members", "group"))["group"].alias("group")
        return step(cells.groupBy("node").agg(fullest))


def _find_cliques(
    nodes: DataFrame,
    hashing: LatticeHash,
    min_cosine: float,
    block_rows: int,
    step: Materializer,
) -> DataFrame:
    """One ``label`` for the nodes close to the mean direction of their most crowded cell.

    Within half the threshold angle of one direction, all vectors are linked with each other. They
    need no comparing, which keeps a huge group of near copies from costing its size squared.
    """
    fullest = _find_largest_cells(nodes, hashing, block_rows, step)
    if fullest is None:
        return nodes.select("node", col("node").alias("label")).limit(0)

    def dot(one: Column, other: Column) -> Column:
        products = zip_with(one, other, lambda a, b: a * b)
        return aggregate(products, lit(0.0), lambda total, product: total + product)

    crowd = fullest.join(nodes, "node")
    peak = greatest(array_max("embedding"), -array_min("embedding"))
    crowd = step(crowd.select("group", "node", "embedding", peak.alias("peak")))
    scaled = transform("embedding", lambda value: value.cast("double") / col("peak"))
    sums = crowd.select("group", posexplode(scaled)).groupBy("group", "pos").sum("col")
    in_order = sort_array(collect_list(struct("pos", col("sum(col)").alias("sum"))))
    means = sums.groupBy("group").agg(in_order["sum"].alias("mean"))

    mean = col("mean")
    bound = math.sqrt((1 + min_cosine) / 2) + 1e-9
    is_close = dot(scaled, mean) > bound * sqrt(dot(scaled, scaled) * dot(mean, mean))
    close = step(
        lookup_join(crowd, means, ["group"]).filter(is_close).select("group", "node")
    )
    labels = close.groupBy("group").agg(F.min("node").alias("label"))
    return lookup_join(close, labels, ["group"]).select("node", "label")


def _compare_tiles_in_passes(
    tiles: DataFrame,
    nodes: DataFrame,
    rows_at_once: int,
    hashing: LatticeHash,
    min_cosine: float,
    step: Materializer,
) -> DataFrame:
    """`_compare` all ``tiles``, with the vectors of about so many of their rows at a time."""
    vectors = step(
        nodes.select("node", "copies", "embedding").join(tiles, "node", "left_semi")
    )
    parts = tiles.count() // max(rows_at_once, 1) + 1
    dealt = (tiles.filter(pmod("tile", parts) == part) for part in range(parts))
    found = [
        step(_compare_tiles(lookup_join(part, vectors, ["node"]), hashing, min_cosine))
        for part in dealt
    ]
    return reduce(DataFrame.unionByName, found)


def _compare_tiles(
    tiles: DataFrame, hashing: LatticeHash, min_cosine: float
) -> DataFrame:
    """Per portion of tiles, each linked ``node`` with its ``n_links`` and a connected ``other``."""

    def compare(rows: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        nodes, firsts, places = np.unique(
            rows["node"], return_index=True, return_inverse=True
        )
        matrix, norms = _to_padded_matrix(rows["embedding"].take(firsts))
        hosts, guests = _find_similar_pairs(
            rows, offsets, matrix[places], norms[places], min_cosine
        )
        tables = rows["table"].to_numpy()[hosts]
        hosts, guests = places[hosts], places[guests]
        counted = _is_first_collision(
            hosts, guests, tables, matrix / norms[:, None], hashing
        )

        ends = np.concatenate([hosts[counted], guests[counted]])
        others = np.concatenate([guests[counted], hosts[counted]])
        links = np.zeros(len(nodes), np.int64)
        np.add.at(links, ends, rows["copies"].to_numpy()[firsts][others])
        linked = np.flatnonzero(links)
        least = _min_reachable_nodes(ends, others, len(nodes))
        return [nodes[linked], links[linked], nodes[least[linked]]]

    schema = "node long, n_links long, other long"
    return map_tiles(tiles, compare, schema, _MEMBERS_PER_BATCH)


def _find_similar_pairs(
    rows: pa.RecordBatch,
    offsets: np.ndarray,
    matrix: np.ndarray,
    norms: np.ndarray,
    least: float,
) -> tuple[np.ndarray, np.ndarray]:
    """The similar pairs that the tiles must compare; the first of each lives in the tile's cell."""
    living = np.flatnonzero(rows["lives"])
    hosts, guests = [living[:0]], [living[:0]]
    per_tile = np.split(living, np.searchsorted(living, offsets[1:-1]))
    for own, (first, end) in zip(per_tile, pairwise(offsets.tolist()), strict=True):
        cosines = (
            matrix[own] @ matrix[first:end].T / (norms[own, None] * norms[first:end])
        )
        host, guest = np.nonzero(cosines >= least)
        hosts.append(own[host])
        guests.append(first + guest)
    hosts = np.concatenate(hosts)
    guests = np.concatenate(guests)
    labels = rows["label"].to_numpy()
    sides = rows["side"].to_numpy()
    is_due = (labels[hosts] != labels[guests]) & (sides[hosts] == -sides[guests])
    return hosts[is_due], guests[is_due]


def _is_first_collision(
    hosts: np.ndarray,
    guests: np.ndarray,
    tables: np.ndarray,
    directions: np.ndarray,
    hashing: LatticeHash,
) -> np.ndarray:
    """Whether pairs met in no earlier table. If each hosts the other, the smaller one counts it."""
    is_first = np.zeros(len(hosts), bool)
    waiting = np.arange(len(hosts))
    cells = np.zeros((len(directions), hashing.probes + 1), np.int64)
    for table in range(hashing.tables):
        if not len(waiting):
            break
        host, guest = hosts[waiting], guests[waiting]
        needed = np.flatnonzero(np.bincount(np.concatenate([host, guest])))
        cells[needed] = hashing.cells(directions[needed], table)
        hosted = is_home_cell_in(cells[host], cells[guest])
        visited = is_home_cell_in(cells[guest], cells[host])
        is_now = tables[waiting] == table
        is_first[waiting[is_now & ((host < guest) | ~visited)]] = True
        waiting = waiting[~(is_now | hosted | visited)]
    return is_first


def _min_reachable_nodes(
    ends: np.ndarray, others: np.ndarray, count: int
) -> np.ndarray:
    """For each of ``count`` nodes the least one it is connected to; edges are given both ways."""
    least = np.arange(count)
    while (least[ends] != least[others]).any():
        np.minimum.at(least, least[ends], least[others])
        while (least != least[least]).any():
            least = least[least]
    return least


def _aggregate_links(
    nodes: DataFrame, found: DataFrame, step: Materializer
) -> DataFrame:
    """The ``n_links`` and ``component_id`` of each vector's ``key``."""
    nodes = nodes.select("node", "key", "vec_id", "copies", col("label").alias("other"))
    links = found.select("node", "other").union(nodes.select("node", "other"))
    nodes = step(
        with_labels(
            nodes,
            find_connected_components(step(links.filter("node != other").distinct())),
        )
    )
    firsts = nodes.groupBy("label").agg(F.min("vec_id").alias("component_id"))
    inside = nodes.groupBy("other").agg((F.sum("copies") - 1).alias("inside"))
    outside = found.groupBy("node").agg(F.sum("n_links").alias("outside"))
    nodes = nodes.join(outside, "node", "left")
    nodes = lookup_join(lookup_join(nodes, inside, ["other"]), firsts, ["label"])
    n_links = col("inside") + zeroifnull("outside")
    return nodes.select("key", n_links.alias("n_links"), "component_id")
