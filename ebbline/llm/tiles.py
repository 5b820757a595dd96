"""Pairwise comparison within arbitrarily large groups, in bounded tasks and without listing pairs.

Members are rows with ``group``, ``node`` and ``weight`` columns. Each group is hash-partitioned
into blocks of roughly equal weight, and a *tile* holds one or two blocks. Tasks compare members
within each tile and emit only enough edges to connect the matches they found.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from ebbline.llm.arrays import slice_by_weight, run_offsets
from ebbline.llm.batches import Columns, map_partitions
from ebbline.operators.graph import EDGES_PER_CHUNK, connected_components
from ebbline.operators.joins import lookup_join


def assign_block(num_blocks: Column) -> Column:
    """Hash a member to one of ``num_blocks`` blocks, salting the hash with its group."""
    return pmod(xxhash64("node", "group"), num_blocks)


def build_cross_label_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate members across tiles so that any two with different labels share a ``tile``.

    Each such pair appears either on opposite sides of a tile (``side`` -1 and 1) or together on
    side 0. Members with the same ``label`` need no comparison. A single-label group produces no
    tiles, and the blocks of a group's heaviest label are not paired with each other, so the tile
    count for a large group of duplicates grows linearly with its size.
    """
    total_weight = F.sum("weight").alias("weight")
    label_weights = members.groupBy("group", "label").agg(total_weight)
    group_weights = label_weights.groupBy("group").agg(
        total_weight, F.max(struct("weight", "label")).alias("main")
    )
    is_split = col("weight") > block_weight
    main_weight = when(is_split, col("main.weight")).otherwise(0)
    block_counts = group_weights.filter("main.weight < weight").select(
        "group",
        when(is_split, col("main.label")).alias("main_label"),
        ceil(main_weight / block_weight).alias("main_blocks"),
        ceil((col("weight") - main_weight) / block_weight).alias("other_blocks"),
    )

    is_main = col("label").eqNullSafe(col("main_label"))
    main_blocks = col("main_blocks")
    other_blocks = col("other_blocks")
    block = when(is_main, other_blocks + assign_block(main_blocks)).otherwise(
        assign_block(other_blocks)
    )
    partner_blocks = sequence(
        lit(0), when(is_main, other_blocks).otherwise(other_blocks + main_blocks) - 1
    )
    replicated = lookup_join(members, block_counts, ["group"], "inner").withColumn(
        "partner", explode(partner_blocks)
    )
    return replicated.select(
        *members.columns,
        xxhash64("group", least(block, "partner"), greatest(block, "partner")).alias(
            "tile"
        ),
        signum(block - col("partner")).cast("int").alias("side"),
    )


def map_tiles(
    tiles: DataFrame,
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
    batch_weight: int,
) -> DataFrame:
    """Apply ``func`` to complete tiles and their offsets, in batches of about ``batch_weight``.

    Unlike ``applyInArrow``, this processes thousands of small tiles in a single call. Members are
    sorted by ``node``, so a retried task produces the same rows.
    """

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        offsets = run_offsets(batch["tile"].to_numpy())
        for tile_slice in slice_by_weight(
            np.add.reduceat(batch["weight"].to_numpy(), offsets[:-1]), batch_weight
        ):
            bounds = offsets[tile_slice.start : tile_slice.stop + 1]
            yield func(batch[bounds[0] : bounds[-1]], bounds - bounds[0])

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_tile_start = run_offsets(batch["tile"].to_numpy())[-2]
            pending = [batch[last_tile_start:]]
            yield from process_batch(batch[:last_tile_start])
        for batch in pending:
            yield from process_batch(batch)

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "node")
    return map_partitions(sorted_tiles, process_partition, schema)


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each ``node`` with the smallest node in its connected component as ``label``.

    ``edges`` (node, other) should already be materialized. Each task first contracts about
    ``links_per_task`` edges locally; larger tasks need fewer join iterations to merge the results.
    """
    num_partitions = max(math.ceil(edges.count() / links_per_task), 1)
    pairs = (
        edges.select("node", "other")
        .coalesce(num_partitions)
        .toDF("customer1", "customer2")
    )
    return connected_components(pairs, edges_per_chunk=links_per_task).toDF(
        "node", "label"
    )


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``label`` of each row's ``node``, defaulting to the node itself."""
    return lookup_join(df, labels, ["node"]).withColumn(
        "label", coalesce("label", "node")
    )
