"""Graph algorithms over names: connected components and transitive mapping resolution."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from ebbline.errors import NotConvergedError
from ebbline.operators.joins import lookup_join
from ebbline.session import materialize

MAX_ITERATIONS = 50
EDGES_PER_CHUNK = 500_000


def connected_components(
    pairs: DataFrame,
    by: Sequence[str] = (),
    max_passes: int = MAX_ITERATIONS,
    edges_per_chunk: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Assign a ``cluster_id`` to each ``customer`` in ``pairs`` (customer1, customer2).

    The id is the smallest name in the component. Alternating large-star and small-star passes
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) shorten paths
    geometrically until every cluster is a star; converged clusters are excluded from later passes.
    As in a map-side combine, each task first contracts its local edges in bounded chunks, which
    reduces the number of passes without collecting a whole cluster in one task.
    """
    edges = pairs.filter(col("customer1") != col("customer2")).select(
        *by,
        greatest("customer1", "customer2").alias("node"),
        least("customer1", "customer2").alias("parent"),
    )
    converged = []
    for _ in range(max_passes):
        edges = materialize(_contract_edge_chunks(edges, edges_per_chunk))
        multi_star_nodes = materialize(_find_multi_star_nodes(edges, by))
        if multi_star_nodes.isEmpty():
            return _edges_to_members(
                reduce(DataFrame.unionByName, converged, edges), by
            ).distinct()
        edges = materialize(_mark_unconverged_stars(edges, multi_star_nodes, by))
        converged.append(edges.filter(isnull("is_open")).drop("is_open"))
        edges = _small_star(materialize(_large_star(edges.filter("is_open"), by)), by)
    raise NotConvergedError(f"Clusters were still merging after {max_passes} passes.")


def _contract_edge_chunks(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, remaining = [], edges_per_chunk
        for batch in batches:
            while len(batch) >= remaining:
                yield _build_star_edges(pa.concat_batches([*buffer, batch[:remaining]]))
                buffer = []
                batch = batch[remaining:]
                remaining = edges_per_chunk
            buffer.append(batch)
            remaining -= len(batch)
        if remaining < edges_per_chunk:
            yield _build_star_edges(pa.concat_batches(buffer))

    return edges.mapInArrow(contract_partition, edges.schema)


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Return (ledger keys..., node, parent) edges from each node to its component's minimum."""
    *ledger_keys, nodes, parents = edges.columns
    names = pa.concat_arrays([nodes, parents])
    encoded = names.dictionary_encode()
    # Within a ledger, node ids follow the sort order of the names.
    node_ids = (
        pc.rank(encoded.dictionary)
        .to_numpy()
        .astype(np.int64)[encoded.indices.to_numpy()]
        - 1
    )
    for key in ledger_keys:
        key_ids = np.tile(
            key.dictionary_encode("encode").indices.to_numpy().astype(np.int64), 2
        )
        node_ids = np.unique(key_ids * len(node_ids) + node_ids, return_inverse=True)[1]

    positions = np.empty(node_ids.max() + 1, np.int64)
    positions[node_ids] = np.arange(len(node_ids))
    roots = _union_find_roots(*node_ids.reshape(2, -1), len(positions))
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    columns = [key.take(positions[non_roots] % len(edges)) for key in ledger_keys]
    columns += [
        names.take(positions[non_roots]),
        names.take(positions[roots[non_roots]]),
    ]
    return pa.record_batch(columns, schema=edges.schema)


def _union_find_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node id in each node's component, using vectorized union-find.

    Each round links every root to its smallest neighbour, then applies path compression. A tree
    that isn't merged in one round is merged in the next, so the number of rounds is logarithmic.
    """
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def _edges_to_members(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Emit both endpoints of each edge as ``customer``, with its parent as ``cluster_id``."""
    endpoints = explode(array("node", "parent"))
    return edges.select(
        *by, endpoints.alias("customer"), col("parent").alias("cluster_id")
    )


def _find_multi_star_nodes(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find nodes in more than one star: those with several parents, or a parent and children."""
    is_multi_star = (F.min("cluster_id") != F.max("cluster_id")).alias("torn")
    return (
        _edges_to_members(edges, by)
        .groupBy(*by, "customer")
        .agg(is_multi_star)
        .filter("torn")
    )


def _mark_unconverged_stars(
    edges: DataFrame, multi_star_nodes: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Set ``is_open`` on the edges of stars with a multi-star node. Other stars have converged."""
    members = lookup_join(
        _edges_to_members(edges, by), multi_star_nodes, [*by, "customer"], "left_semi"
    )
    stars = members.select(*by, col("cluster_id").alias("parent")).distinct()
    return lookup_join(edges, stars.withColumn("is_open", lit(True)), [*by, "parent"])


def _min_parents(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    return edges.groupBy(*by, "node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Link each node's children to its smallest parent."""
    grandparents = _min_parents(edges, by).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, [*by, "parent"])
    return joined.select(*by, "node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Link each node, and all its other parents, to its smallest parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = lookup_join(edges, _min_parents(edges, by), [*by, "node"])
    return joined.select(
        *by, child.alias("node"), col("least").alias("parent")
    ).distinct()


def resolve_terminal_targets(mapping: DataFrame) -> DataFrame:
    """Resolve each ``name`` to its final ``target`` by following ``mapping`` transitively.

    ``mapping`` has one row per name. A chain ends at a name that is unmapped or maps to itself.
    Adds ``hops`` and ``ended``; ``ended`` is false for names that are on a cycle or lead into one.
    Each pass doubles the distance covered (pointer jumping), so once a pass resolves no chain,
    only those names remain.
    """
    is_self_loop = col("name") == col("target")
    paths = materialize(
        mapping.withColumns(
            {"hops": (~is_self_loop).cast("long"), "ended": is_self_loop}
        )
    )
    resolved = paths.filter("ended")
    paths = paths.filter("NOT ended")
    should_continue = True
    while should_continue:
        next_hops = paths.unionByName(resolved).select(
            col("name").alias("target"),
            struct("target", "hops", "ended").alias("onward"),
        )
        paths = materialize(
            lookup_join(paths, next_hops, ["target"]).select(
                "name",
                coalesce("onward.target", "target").alias("target"),
                (col("hops") + zeroifnull("onward.hops")).alias("hops"),
                coalesce("onward.ended", lit(True)).alias("ended"),
            )
        )
        should_continue = paths.select(bool_or("ended") & ~bool_and("ended")).first()[0]
        resolved = resolved.unionByName(paths.filter("ended"))
        paths = paths.filter("NOT ended")
    return resolved.unionByName(paths)
