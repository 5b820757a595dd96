"""Near-duplicate text detection using SetSketch LSH and exact Jaccard verification on shingles.

Identical texts are deduplicated into one node. Nodes that match on a band of registers share a
bucket. Within a bucket, sketch estimates select candidate pairs, and only those texts are fetched
and compared. This runs in two passes. The first compares each node with one block from each of its
two largest buckets, which connects almost every duplicate cluster at linear cost. The second
compares the pairs that are still unconnected in all buckets, so no candidate is skipped and bucket
size is not capped. Before the second pass, `crowds` prunes pairs that cannot match from buckets
that are skewed by a shared template.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    substring,
    xxhash64,
)

from ebbline.errors import InvalidInputError
from ebbline.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    hash_columns,
    factorize_rows,
    lengths_to_offsets,
    ranges,
)
from ebbline.llm.batches import BATCH_BYTES, Columns, apply_arrow_udf, map_texts
from ebbline.llm.columns import temp_column_name, with_struct_fields
from ebbline.llm.crowds import (
    find_skewed_groups,
    compute_partner_limits,
    select_boundary_rows,
    prune_members,
)
from ebbline.llm.setsketch import estimate_jaccard, sketch_sets
from ebbline.llm.texts import digest, sanitized_text
from ebbline.llm.tiles import (
    assign_block,
    find_connected_components,
    map_tiles,
    build_cross_label_tiles,
    with_labels,
)
from ebbline.llm.words import TokenizedBatch
from ebbline.operators.joins import lookup_join
from ebbline.operators.ranking import limit_per_group
from ebbline.session import Materializer, spool, temporary_spools

# Verify a pair exactly unless its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5
_NODE_BYTES = 1024
_NO_WORD = -1
# For buckets below block_bytes divided by this, comparing texts is cheaper than counting shingles.
_SKEWED_GROUP_BLOCKS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near duplicates, and how they are searched for.

    A text's set is its distinct runs of ``shingle_words`` words, with A to Z in lower case; a
    shorter text is one shingle. Two are linked if they share ``percent`` of their union. A pair
    of similarity J shares no band with probability (1 - J ** band_registers) ** bands. With the
    defaults that is 3e-6 at 0.8 and 4e-13 at 0.9; a lower threshold needs shorter or more bands.
    A task compares two blocks of about ``block_bytes`` of text at a time.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_registers: int = 5
    block_bytes: int = 2**20

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1 or self.percent > 100:
            raise InvalidInputError(
                f"Settings must be positive and at most 100 percent: {self}"
            )

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers


def near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. A null text or one without words has no shingles and matches nothing.
    Matching uses only the text: duplicate rows get the same result, and a null id is kept only if
    its component has no other id. Empty input gives empty output. Other columns are ignored.
    """
    return _label_duplicates(docs, config).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per `near_duplicates` component, with its columns unchanged.

    If several rows share the component's smallest id, the tie is broken deterministically.
    """
    key_col = temp_column_name()
    rank_col = temp_column_name()
    canonical = _label_duplicates(docs, config).filter("is_first")
    canonical = canonical.select(struct("doc_id", "text_key").alias(key_col)).distinct()
    tiebreaker = struct("*").withField("text", isnull("text")).cast("string")
    dedup_key = struct("doc_id", digest(sanitized_text()).alias("text_key"))
    keyed = docs.withColumns({key_col: dedup_key, rank_col: xxhash64(tiebreaker)})
    window = Window.partitionBy(key_col).orderBy(rank_col)
    deduped = keyed.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) == 1
    )
    return deduped.join(canonical, key_col, "left_semi").drop(key_col, rank_col)


def shingle_sets(
    texts: pa.Array, width: int
) -> tuple[TokenizedBatch, np.ndarray, np.ndarray]:
    """Return the words, each text's distinct shingles as word id rows, and their text indices."""
    words = TokenizedBatch(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(words.ids, (0, width)), width
    )
    shingles = windows[ranges(words.offsets[:-1], counts)]
    short_rows = np.flatnonzero((words.counts < width)[text_indices])
    in_bounds = np.arange(width) < words.counts[text_indices[short_rows], None]
    shingles[short_rows] = np.where(in_bounds, shingles[short_rows], _NO_WORD)
    codes = factorize_rows(np.column_stack([text_indices, shingles]))
    is_first_occurrence = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return words, shingles[is_first_occurrence], text_indices[is_first_occurrence]


def _label_duplicates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    texts = texts.withColumn("text_key", digest(col("text")))
    with temporary_spools(docs.sparkSession) as materialize:
        rows = materialize(_sketch_texts(texts, config))
        sketch_aggs = [
            first(name).alias(name) for name in ("n_shingles", "weight", "sketch")
        ]
        nodes = rows.filter("n_shingles > 0").groupBy("text_key")
        nodes = nodes.agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
        nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

        labels = _cluster_nodes(nodes, texts, config, materialize)
        labelled = materialize(
            nodes.select("node", "doc_id", "text_key").join(labels, "node")
        )
        min_doc = F.min(struct(isnull("doc_id").alias("no_id"), "doc_id", "text_key"))
        canonical = lookup_join(
            labelled, labelled.groupBy("label").agg(min_doc.alias("first")), ["label"]
        )
        groups = nodes.join(canonical.select("node", "first"), "node", "left").select(
            "text_key",
            coalesce("first.doc_id", "doc_id").alias("first_id"),
            coalesce("first.text_key", "text_key").alias("first_key"),
        )

        component_id = coalesce("first_id", "doc_id")
        is_kept = col("doc_id").eqNullSafe(component_id)
        is_first = is_kept & (coalesce("first_key", "text_key") == col("text_key"))
        rows = lookup_join(
            rows.select("doc_id", "text_key", "n_shingles"), groups, ["text_key"]
        )
        result_columns = {
            "component_id": component_id,
            "kept": is_kept,
            "is_first": is_first,
        }
        return spool(rows.withColumns(result_columns).drop("first_id", "first_key"))


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash that is stable across batches and a text index for each `shingle_sets` row."""
    words, shingles, text_indices = shingle_sets(texts, width)
    word_hashes = np.append(words.id_hashes(), np.uint64(0))
    return hash_columns(word_hashes[column] for column in shingles.T), text_indices


def _sketch_texts(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> Columns:
        hashes, text_indices = _shingle_hashes(batch, config.shingle_words)
        sketches = sketch_sets(hashes, text_indices, len(batch), config.registers)
        offsets = config.registers * np.arange(len(batch) + 1)
        return [
            np.bincount(text_indices, minlength=len(batch)),
            to_binary_array(sketches.reshape(-1), offsets),
        ]

    sketched = with_struct_fields(
        texts,
        apply_arrow_udf(sketch_batch, col("text"), "n_shingles long, sketch binary"),
    )
    weight = least(octet_length("text") + _NODE_BYTES, lit(config.block_bytes))
    return sketched.withColumn("weight", weight.cast("long")).drop("text")


def _cluster_nodes(
    nodes: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return the connected component ``label`` of every ``node`` with at least one edge."""
    members = materialize(_find_shared_buckets(nodes, config))
    candidates = nodes.drop("doc_id", "weight").join(members, "node", "left_semi")
    candidates = materialize(
        texts.drop("doc_id").dropDuplicates(["text_key"]).join(candidates, "text_key")
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        sketched = lookup_join(
            tiles, candidates.select("node", "n_shingles", "sketch"), ["node"]
        )
        groups = _find_candidate_groups(sketched, config)
        return _verify_candidates(
            lookup_join(groups, candidates.select("node", "text"), ["node"]), config
        )

    largest_buckets = limit_per_group(
        members, [desc("group_weight"), "group"], 2, ["node"]
    )
    block = assign_block(ceil(col("group_weight") / config.block_bytes))
    blocks = largest_buckets.withColumns(
        {"tile": xxhash64("group", block), "label": col("node")}
    )
    labels = materialize(find_connected_components(materialize(find_edges(blocks))))

    labelled = materialize(with_labels(members.drop("group_weight"), labels))
    labelled = _prune_skewed_buckets(labelled, candidates, config, materialize)
    new_edges = materialize(
        find_edges(build_cross_label_tiles(labelled, config.block_bytes))
    )
    return (
        labels
        if new_edges.isEmpty()
        else find_connected_components(new_edges.union(labels))
    )


def _prune_skewed_buckets(
    members: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Apply `prune_members` to skewed buckets and pass the other ``members`` through unchanged."""
    skewed_groups = materialize(
        find_skewed_groups(members, config.block_bytes // _SKEWED_GROUP_BLOCKS)
    )
    if skewed_groups.isEmpty():
        return members

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        hashes, text_indices = _shingle_hashes(batch["text"], config.shingle_words)
        key_columns = (
            batch[name].to_numpy()[text_indices] for name in ("node", "label")
        )
        return select_boundary_rows(*key_columns, hashes.view(np.int64))

    skewed_members = materialize(
        lookup_join(members, skewed_groups, ["group"], "inner")
    )
    assignments = skewed_members.groupBy("node", "label").agg(
        F.min("main_label").alias("crowd")
    )
    nodes = candidates.join(assignments, "node")
    sort_keys = ["crowd", "label", "node"]
    # Range partitioning batches similar texts together but still splits large groups across tasks.
    texts = (
        nodes.select(*sort_keys, "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shingles = map_texts(texts, explode_shingles, "node long, label long, element long")
    sizes = nodes.select("node", col("n_shingles").alias("size"))
    limits = materialize(compute_partner_limits(sizes, shingles, config.percent))
    unskewed_members = lookup_join(members, skewed_groups, ["group"], "left_anti")
    return materialize(
        unskewed_members.unionByName(prune_members(skewed_members, limits))
    )


def _find_shared_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of multi-node LSH buckets. Buckets with the same nodes form one group."""
    band_bytes = 2 * config.band_registers
    band_hashes = [
        xxhash64(lit(band), substring("sketch", 1 + band * band_bytes, band_bytes))
        for band in range(config.bands)
    ]
    entries = nodes.select(
        "node", "weight", explode(array(*band_hashes)).alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("nodes"),
        F.sum("weight").alias("group_weight"),
        bit_xor(xxhash64("node")).alias("group"),
    )
    members = lookup_join(entries, buckets.filter("nodes > 1"), ["bucket"], "inner")
    return members.select("group", "group_weight", "node", "weight").distinct()


def _find_candidate_groups(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Split tiles into connected components by estimated similarity, dropping singletons."""
    threshold = config.percent / 100
    std_error = math.sqrt(threshold * (1 - threshold) / config.registers)
    min_estimate = threshold - _STANDARD_ERRORS * std_error - 1 / config.registers

    def filter_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        sizes = batch["n_shingles"].to_numpy()
        sketches = flatten_bytes(batch["sketch"])[0].view("<u2").reshape(len(batch), -1)

        def is_candidate(row: int, others: np.ndarray) -> np.ndarray:
            size, other_sizes = sizes[row], sizes[others]
            size_ok = 100 * np.minimum(
                size, other_sizes
            ) >= config.percent * np.maximum(size, other_sizes)
            return size_ok & (
                estimate_jaccard(sketches[row], size, sketches[others], other_sizes)
                >= min_estimate
            )

        roots = _search_components(offsets, batch["label"].to_numpy(), is_candidate)
        matched = np.flatnonzero(np.bincount(roots)[roots] > 1)
        return [
            *batch.select(tile_columns).take(matched).columns,
            batch["node"].take(roots[matched]),
        ]

    tile_columns = ["tile", "node", "label", "weight"]
    schema = ", ".join(f"{name} long" for name in [*tile_columns, "root"])
    tiles = tiles.select(*tile_columns, "n_shingles", "sketch")
    groups = map_tiles(tiles, filter_batch, schema, 16 * BATCH_BYTES)
    return groups.withColumn("tile", xxhash64("tile", "root")).drop("root")


def _verify_candidates(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (node, other) edges spanning each tile's components under exact Jaccard similarity."""

    def verify_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        _, shingles, text_indices = shingle_sets(batch["text"], config.shingle_words)
        sizes = np.bincount(text_indices)
        sets = np.split(
            factorize_rows(shingles).astype(np.int64), lengths_to_offsets(sizes)[1:-1]
        )
        in_row_set = np.zeros(len(shingles), bool)

        def is_similar(row: int, others: np.ndarray) -> np.ndarray:
            in_row_set[sets[row]] = True
            hits = in_row_set[np.concatenate([sets[other] for other in others])]
            in_row_set[sets[row]] = False
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
            )
            return 100 * overlap >= config.percent * (
                sizes[row] + sizes[others] - overlap
            )

        nodes = batch["node"].to_numpy()
        roots = nodes[
            _search_components(offsets, batch["label"].to_numpy(), is_similar)
        ]
        return [nodes[nodes != roots], roots[nodes != roots]]

    return map_tiles(tiles, verify_batch, "node long, other long", BATCH_BYTES)


def _search_components(
    offsets: np.ndarray,
    labels: np.ndarray,
    has_edge: Callable[[int, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Map each row to the first row of its connected component within its tile.

    Only edges between different labels are followed. Each row is tested against unvisited rows
    only, so a tile of duplicates needs a single ``has_edge`` call.
    """
    roots = np.arange(len(labels))
    for start, end in pairwise(offsets.tolist()):
        unvisited = np.arange(start, end)
        while len(unvisited) > 1:
            root, unvisited = unvisited[0], unvisited[1:]
            frontier = [root]
            while frontier and len(unvisited):
                row = frontier.pop()
                is_neighbour = labels[unvisited] != labels[row]
                if is_neighbour.any():
                    is_neighbour[is_neighbour] = has_edge(row, unvisited[is_neighbour])
                    roots[unvisited[is_neighbour]] = root
                    frontier.extend(unvisited[is_neighbour])
                    unvisited = unvisited[~is_neighbour]
    return roots
