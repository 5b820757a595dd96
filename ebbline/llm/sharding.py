"""Balanced sharding that co-locates linked documents, using balanced label propagation.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs", 2013.
Uses only joins, aggregations and window functions, and collects at most one number per shard.

Single-document moves stall in a local optimum once shards are full, because no document leaves its
neighbours to free capacity. The graph is therefore coarsened: documents whose neighbourhoods have
the same minimum id form a *group*, and the members of a group within one shard are contracted into
a *supernode* (the ``party`` column), which then moves as a unit.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ebbline.errors import InvalidInputError
from ebbline.llm.columns import temp_column_name
from ebbline.llm.texts import digest, sanitized_text
from ebbline.operators.joins import lookup_join
from ebbline.operators.ranking import with_running_sum, with_row_number
from ebbline.session import materialize, temporary_spools

# Moves with similar gain are admitted in this many random buckets, bounding the quota table's size.
_RANDOM_BUCKETS = 256


def byte_size() -> Column:
    """Return the UTF-8 byte length of the text, plus one for a separator."""
    return zeroifnull(octet_length("text")).cast("long") + 1


def link_by_key(rows: DataFrame, key: Column) -> DataFrame:
    """Link each document to the smallest doc_id with the same ``key``: a star graph, not all pairs."""
    keyed = rows.select("doc_id", key.alias("key"))
    key_stats = keyed.groupBy("key").agg(
        F.min("doc_id").alias("other_id"), count("*").alias("rows")
    )
    return lookup_join(keyed, key_stats.filter("rows > 1"), ["key"], "inner").select(
        "doc_id", "other_id"
    )


def assign_shards(
    rows: DataFrame,
    links: DataFrame,
    num_shards: int,
    size: Column,
    slack: float = 0.03,
    max_rounds: int = 10,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the row's contiguous index in the shard by ``doc_id``.

    ``links`` (doc_id, other_id) are undirected. Linked documents are hash-partitioned and then move
    towards their neighbours, first individually and then as supernodes. Each phase runs until
    convergence or for ``max_rounds``, during which a shard may exceed its target size by ``slack``.
    The remaining capacity is then filled, group by group, with unlinked documents, groups that are
    still split, and the least connected supernodes of overfull shards. Each shard's total ``size``
    (a positive integer per row) ends within one row of the mean; with size 1, row counts differ by
    at most one. This may split one group per shard, in addition to groups too large for any shard.
    All columns are carried through the sort, so drop large ones first.

    The result is deterministic: ties between shards are broken by a hash of the id, and ties
    between equally connected supernodes keep the larger one, then the smaller group id. Every row
    is assigned, even if its id is duplicated or null. A null size counts as 1. Duplicate links
    count once; null links, self-loops and links to unknown ids attract no rows. Empty input gives
    empty output. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise InvalidInputError("There must be at least one shard")
    with temporary_spools(rows.sparkSession) as spool:
        records = spool(
            rows.select(
                struct("*").alias("row"),
                col("doc_id").alias("node"),
                greatest(size.cast("long"), lit(1)).alias("size"),
                xxhash64(struct("*").cast("string")).alias("content"),
                monotonically_increasing_id().alias("copy"),
            )
        )
        base_size, remainder = divmod(
            records.select(zeroifnull(F.sum("size"))).first()[0], num_shards
        )
        target_sizes = [base_size + (shard < remainder) for shard in range(num_shards)]
        capacities = [round(target_size * (1 + slack)) for target_size in target_sizes]

        edges = materialize(_symmetrize_links(links)).withColumn("weight", lit(1))
        node_sizes = records.groupBy("node").agg(F.sum("size").alias("size"))
        initial_shard = pmod(xxhash64("node"), num_shards).cast("int")
        nodes = materialize(node_sizes.join(edges.select("node").distinct(), "node"))
        nodes = _propagate_labels(
            nodes.withColumn("shard", initial_shard), edges, capacities, max_rounds
        )

        members = spool(_assign_supernodes(nodes, edges, base_size))
        supernodes, superedges = map(spool, _contract_graph(members, edges))
        if not superedges.isEmpty():
            supernodes = spool(
                _split_weak_supernodes(
                    _propagate_labels(supernodes, superedges, capacities, max_rounds),
                    superedges,
                )
            )
        supernodes = _evict_overflow(supernodes, superedges, target_sizes)

        assignments = supernodes.select(col("node").alias("party"), "shard")
        assignments = lookup_join(members.drop("shard"), assignments, ["party"])
        records = spool(
            lookup_join(
                records, assignments.select("node", "party.group", "shard"), ["node"]
            )
        )
        assigned = spool(
            _fill_shards(records, _remaining_capacity(supernodes, target_sizes))
        )
        numbered = with_row_number(
            assigned, [asc_nulls_last("node"), "content", "copy"], ["shard"]
        )

    assignment_col = temp_column_name()
    slot = (col("position") - 1).alias("slot")
    unpacked = numbered.select("row.*", struct("shard", slot).alias(assignment_col))
    new_columns = {name: col(assignment_col)[name] for name in ("shard", "slot")}
    return unpacked.withColumns(new_columns).drop(assignment_col)


def write_shards(
    docs: DataFrame, path: str, num_shards: int, links: DataFrame | None = None
) -> None:
    """Write the documents as Parquet to the new directory ``path``, partitioned by ``shard``.

    Shards are balanced by byte size and each row includes its ``slot``; see `assign_shards`. If
    ``links`` is omitted, identical texts are linked, including null and empty ones. The texts are
    shuffled only once.
    """
    row_id_col = temp_column_name()
    with temporary_spools(docs.sparkSession) as spool:
        docs = spool(
            docs.drop("shard", "slot").withColumn(
                row_id_col, monotonically_increasing_id()
            )
        )
        links = link_by_key(docs, digest(sanitized_text())) if links is None else links
        doc_sizes = docs.select(row_id_col, "doc_id", byte_size().alias("size"))
        assignments = assign_shards(doc_sizes, links, num_shards, col("size")).select(
            row_id_col, "shard", "slot"
        )
        sharded = (
            docs.join(assignments, row_id_col)
            .drop(row_id_col)
            .sortWithinPartitions("shard", "slot")
        )
        sharded.write.partitionBy("shard").parquet(path)


def _symmetrize_links(links: DataFrame) -> DataFrame:
    endpoints = [("doc_id", "other_id"), ("other_id", "doc_id")]
    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in endpoints
    ]
    return (
        links.filter("doc_id != other_id")
        .select(inline(array(*directed_edges)))
        .distinct()
    )


def _remaining_capacity(nodes: DataFrame, capacities: list[int]) -> list[int]:
    """Return each shard's capacity minus its current load."""
    loads = dict(nodes.groupBy("shard").sum("size").collect())
    return [capacity - loads.get(shard, 0) for shard, capacity in enumerate(capacities)]


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, capacities: list[int], max_rounds: int
) -> DataFrame:
    """Reassign ``nodes`` (node, size, shard) along ``edges`` (node, other, weight) within ``capacities``."""
    for iteration in range(max_rounds):
        moves = _select_moves(
            nodes, edges, _remaining_capacity(nodes, capacities), iteration
        )
        if moves.isEmpty():
            break
        with_targets = nodes.join(moves.select("node", "target"), "node", "left")
        shard = coalesce("target", "shard").alias("shard")
        nodes = materialize(with_targets.select("node", "size", shard))
    return nodes


def _assign_supernodes(
    nodes: DataFrame, edges: DataFrame, max_group_size: int
) -> DataFrame:
    """Add each node's supernode id as ``party``. Groups over ``max_group_size`` remain singletons."""
    min_ids = edges.groupBy("node").agg(least(F.min("other"), "node").alias("least"))
    nodes = nodes.join(min_ids, "node")
    groups = nodes.groupBy("least").agg((F.sum("size") <= max_group_size).alias("fits"))
    group_id = when(col("fits"), col("least")).otherwise(col("node"))
    supernode_id = struct(group_id.alias("group"), col("shard").alias("origin")).alias(
        "party"
    )
    return lookup_join(nodes, groups, ["least"]).select(
        "node", "size", "shard", supernode_id
    )


def _contract_graph(
    members: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the supernodes and the edges between them, with edge weights summed."""
    supernodes = members.groupBy(col("party").alias("node"), "shard").agg(
        F.sum("size").alias("size")
    )
    cross_edges = _join_endpoints(edges, members, "party").filter("here != there")
    return supernodes, cross_edges.groupBy("here", "there").sum("weight").toDF(
        "node", "other", "weight"
    )


def _join_endpoints(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Add ``column`` from each edge's source node as ``here`` and from its destination as ``there``."""
    dst_nodes = nodes.select(col("node").alias("other"), col(column).alias("there"))
    src_nodes = nodes.select("node", col(column).alias("here"))
    return lookup_join(
        lookup_join(edges, dst_nodes, ["other"], "inner"), src_nodes, ["node"], "inner"
    )


def _split_weak_supernodes(supernodes: DataFrame, superedges: DataFrame) -> DataFrame:
    """Unassign groups that have more cut internal links than uncut external links."""
    is_internal = col("node.group") == col("other.group")
    is_cut = col("here") != col("there")
    weight = col("weight")
    # Internal links appear once per endpoint, so external links are weighted double.
    gain = when(is_internal & is_cut, weight).when(~is_internal & ~is_cut, -2 * weight)
    group_gains = (
        _join_endpoints(superedges, supernodes, "shard")
        .groupBy("node.group")
        .agg(F.sum(gain).alias("gain"))
    )
    supernodes = supernodes.withColumn("group", col("node.group"))
    return lookup_join(
        supernodes, group_gains.filter("gain > 0"), ["group"], "left_anti"
    ).drop("group")


def _compute_move_gains(nodes: DataFrame, edges: DataFrame, seed: int) -> DataFrame:
    """Add each node's same-shard edge weight (``at_home``), best other shard (``target``) and ``gain``."""
    neighbour_shards = nodes.select(
        col("node").alias("other"), col("shard").alias("target")
    )
    shard_weights = lookup_join(edges, neighbour_shards, ["other"], "inner").groupBy(
        "node", "target"
    )
    shard_weights = shard_weights.agg(F.sum("weight").alias("count"))
    is_current_shard = col("target") == col("shard")
    candidate = struct("count", xxhash64("node", "target", lit(seed)), "target")
    node_scores = (
        nodes.join(shard_weights, "node")
        .groupBy(*nodes.columns)
        .agg(
            zeroifnull(F.max(when(is_current_shard, col("count")))).alias("at_home"),
            F.max(when(~is_current_shard, candidate)).alias("best"),
        )
    )
    gain = (col("best.count") - col("at_home")).alias("gain")
    return node_scores.select(*nodes.columns, "at_home", "best.target", gain)


def _select_moves(
    nodes: DataFrame, edges: DataFrame, free_capacity: list[int], seed: int
) -> DataFrame:
    moves = materialize(_compute_move_gains(nodes, edges, seed).filter("gain > 0"))
    if moves.isEmpty():
        return moves
    return materialize(
        _apply_move_quotas(
            materialize(_filter_conflicting_moves(moves, edges, seed)),
            free_capacity,
            seed,
        )
    )


def _filter_conflicting_moves(
    moves: DataFrame, edges: DataFrame, seed: int
) -> DataFrame:
    """Keep moves whose gain stays positive if neighbours earlier in a random order move first.

    Otherwise two linked documents would swap shards indefinitely.
    """
    neighbour_moves = moves.selectExpr(
        "node AS other", "shard AS leaves", "target AS enters"
    )
    earlier_edges = edges.filter(
        xxhash64("other", lit(seed)) < xxhash64("node", lit(seed))
    )
    move_pairs = lookup_join(
        lookup_join(earlier_edges, neighbour_moves, ["other"], "inner"),
        moves,
        ["node"],
        "inner",
    )

    def gain_contribution(shard_col: str) -> Column:
        neighbour_shard = col(shard_col)
        return (neighbour_shard == col("target")).cast("int") - (
            neighbour_shard == col("shard")
        ).cast("int")

    gain_delta = F.sum(
        col("weight") * (gain_contribution("enters") - gain_contribution("leaves"))
    )
    gain_deltas = move_pairs.groupBy("node").agg(gain_delta.alias("change"))
    return moves.join(gain_deltas, "node", "left").filter(
        col("gain") + zeroifnull("change") > 0
    )


def _apply_move_quotas(
    moves: DataFrame, free_capacity: list[int], seed: int
) -> DataFrame:
    """Admit moves by descending gain: first as swaps between shard pairs, then into ``free_capacity``."""
    random_bucket = pmod(xxhash64(lit(seed), "node"), _RANDOM_BUCKETS)
    moves = moves.withColumn(
        "lot", random_bucket - _RANDOM_BUCKETS * floor(log2("gain"))
    )
    keys = ["shard", "target", "lot"]
    size = col("size")
    buckets = moves.groupBy(*keys).agg(F.sum(size).alias("size"))

    pair_window = Window.partitionBy(
        least("shard", "target"), greatest("shard", "target")
    )
    is_forward = col("shard") < col("target")
    forward_size, reverse_size = (
        F.sum(when(direction, size).otherwise(0))
        for direction in (is_forward, ~is_forward)
    )
    priority_window = pair_window.orderBy("lot")
    running_size = when(is_forward, forward_size.over(priority_window)).otherwise(
        reverse_size.over(priority_window)
    )
    buckets = buckets.withColumn(
        "swaps",
        running_size
        <= least(forward_size.over(pair_window), reverse_size.over(pair_window)),
    )

    available = lit(free_capacity)[col("target")]
    inflow = F.sum(when(~col("swaps") & (size <= available), size))
    running_inflow = inflow.over(Window.partitionBy("target").orderBy("lot", "shard"))
    buckets = buckets.withColumn(
        "admitted", col("swaps") | (greatest(size, running_inflow) <= available)
    )
    return lookup_join(
        moves, buckets.filter("admitted").select(*keys), keys, "left_semi"
    )


def _evict_overflow(
    nodes: DataFrame, edges: DataFrame, target_sizes: list[int]
) -> DataFrame:
    """Evict from overfull shards the nodes with the lowest same-shard edge weight per unit of size."""
    if min(_remaining_capacity(nodes, target_sizes)) >= 0:
        return nodes
    scored = nodes.join(
        _compute_move_gains(nodes, edges, 0).select("node", "at_home"), "node", "left"
    )
    scored = materialize(scored.withColumn("hold", zeroifnull("at_home") / col("size")))
    ranked = with_running_sum(
        scored, [desc("hold"), desc("size"), "node"], "size", "load", ["shard"]
    )
    retained = ranked.filter(col("load") <= lit(target_sizes)[col("shard")])
    return materialize(retained.select(*nodes.columns))


def _fill_shards(records: DataFrame, free_capacity: list[int]) -> DataFrame:
    """Sort unassigned records by group and range-partition them to fill each shard's free capacity."""
    sort_key = when(isnull("group"), col("content")).otherwise(xxhash64("group"))
    unassigned = records.filter(isnull("shard"))
    with_offsets = with_running_sum(
        unassigned, [sort_key, "node", "content", "copy"], "size", "end"
    )
    boundaries = lit([2 * boundary for boundary in itertools.accumulate(free_capacity)])
    shard_index = F.size(
        F.filter(boundaries, lambda boundary: boundary <= 2 * col("end") - col("size"))
    )
    newly_assigned = with_offsets.withColumn("shard", shard_index).select(
        *records.columns
    )
    return records.filter(isnotnull("shard")).unionByName(newly_assigned)
