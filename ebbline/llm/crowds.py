"""A lossless prefix filter for skewed buckets of sets that fall short of the similarity threshold.

Pages generated from one template share many buckets, and comparing them pairwise is quadratic.
However, the rarest elements of such a set are *private*: no set with a different label contains them.
The remaining elements bound its overlap with any partner, and therefore the partner's size. In a
matching pair, the smaller set must allow a partner of its own size; such a set is a *host*. A bucket
with no host has no matches. In other buckets the remaining sets, the *guests*, only need to be
compared with hosts.

Members are (group, node, label, weight) rows, as in `tiles`. Labels are non-negative.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    struct,
    when,
    zeroifnull,
)

from ebbline.llm.arrays import run_offsets
from ebbline.operators.joins import lookup_join

GUEST_LABEL = -1


def find_skewed_groups(members: DataFrame, weight_limit: int) -> DataFrame:
    """Return each ``group`` with more than ``weight_limit`` outside its heaviest label, ``main_label``."""
    total_weight = F.sum("weight").alias("weight")
    label_weights = members.groupBy("group", "label").agg(total_weight)
    groups = label_weights.groupBy("group").agg(
        total_weight, F.max(struct("weight", "label")).alias("main")
    )
    skewed = groups.filter(col("weight") - col("main.weight") > weight_limit)
    return skewed.select("group", col("main.label").alias("main_label"))


def select_boundary_rows(
    nodes: np.ndarray, labels: np.ndarray, elements: np.ndarray
) -> list[np.ndarray]:
    """Keep each element's first and last row by (label, node), which determine `compute_partner_limits`.

    An element shared across a skewed group is reduced to two rows, regardless of the number of sets.
    """
    order = np.lexsort((nodes, labels, elements))
    offsets = run_offsets(elements[order])
    boundary_indices = order[np.union1d(offsets[:-1], offsets[1:] - 1)]
    return [column[boundary_indices] for column in (nodes, labels, elements)]


def compute_partner_limits(
    sizes: DataFrame, elements: DataFrame, threshold_pct: int
) -> DataFrame:
    """Add ``largest_partner`` to ``sizes`` (node, size), using ``elements`` (node, label, element).

    No larger set with a different label reaches a Jaccard similarity of ``threshold_pct`` percent with
    the node. Elements are aggregated once and never joined, so template elements are combined before
    the shuffle. A private element is counted only for its first and last node, and hashes may collide;
    both effects can only raise a limit.
    """
    owners = array_distinct(array(F.min("node"), F.max("node"))).alias("owners")
    is_private = (F.min("label") == F.max("label")).alias("is_private")
    private_elements = (
        elements.groupBy("element").agg(owners, is_private).filter("is_private")
    )
    private_counts = (
        private_elements.select(explode("owners").alias("node")).groupBy("node").count()
    )
    max_overlap = col("size") - zeroifnull("count")
    # A match requires 100 * overlap >= threshold_pct * (size + partner size - overlap).
    max_partner_size = floor(max_overlap * (100 + threshold_pct) / threshold_pct) - col(
        "size"
    )
    return (
        sizes.join(private_counts, "node", "left")
        .withColumn("largest_partner", max_partner_size)
        .drop("count")
    )


def prune_members(members: DataFrame, limits: DataFrame) -> DataFrame:
    """Keep the ``members`` whose partner size limit allows the smallest host in their group.

    ``members`` must include the group's ``main_label``. Guests are relabeled with `GUEST_LABEL` so that
    tiles don't pair them with each other. Guests with the main label keep it, since otherwise a large
    cluster of duplicates would be compared with itself again.
    """
    members = lookup_join(members, limits, ["node"], "inner")
    is_host = col("largest_partner") >= col("size")
    min_host_sizes = (
        members.filter(is_host)
        .groupBy("group")
        .agg(F.min("size").alias("smallest_host"))
    )
    candidates = lookup_join(members, min_host_sizes, ["group"], "inner").filter(
        "largest_partner >= smallest_host"
    )
    keeps_label = is_host | (col("label") == col("main_label"))
    label = when(keeps_label, col("label")).otherwise(GUEST_LABEL)
    return candidates.select("group", "node", label.alias("label"), "weight")
