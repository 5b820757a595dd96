"""The customer master: the table in which reviewers decide which names are the same customer."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, inline, isnull, lit, struct, when

from ebbline.operators.candidates import EXHAUSTIVE, SearchStrategy
from ebbline.operators.clusters import suggest_cluster_names
from ebbline.operators.graph import connected_components
from ebbline.operators.joins import lookup_join
from ebbline.operators.mapping import (
    NAME,
    TARGET,
    carry_forward_targets,
    effective_mapping,
)
from ebbline.operators.matching import (
    HIGH,
    find_high_confidence_clusters,
    find_duplicates,
    update_duplicates,
)
from ebbline.operators.ranking import with_row_number
from ebbline.operators.spellings import aggregate_customer_names
from ebbline.schemas import CUSTOMER_MASTER, DUPLICATE_PAIRS
from ebbline.session import materialize


class Merge(str, Enum):
    """Controls which suggestions overwrite the mapping without manual review.

    A name's last row determines its mapping, so with ``HIGH_ROWS`` a name stays unmerged if its
    last row is a lower-confidence match. ``WHOLE_NAMES`` always takes effect.
    """

    NOTHING = "nothing"
    WHOLE_NAMES = "whole-names"
    HIGH_ROWS = "high-rows"


def build_master(
    revenue: DataFrame,
    previous_mapping: DataFrame | None = None,
    merge: Merge = Merge.NOTHING,
    by: Sequence[str] = (),
    search: SearchStrategy = EXHAUSTIVE,
    matched_before: DataFrame | None = None,
) -> DataFrame:
    """Build the master from loaded ``revenue``, keeping the targets in ``previous_mapping``.

    Returns one row per name and likely duplicate, or a single row for a name with no matches. For
    each cluster of HIGH matches, the name with the most revenue is suggested. ``review_position``
    gives the review priority: matched names before unmatched, then new names before known ones.
    Without ``by``, rows are returned in that order. Passing `HIGH_CONFIDENCE_SEARCH` as ``search``
    lists only HIGH matches, at a fraction of the cost and with the same suggestions and merges.

    ``matched_before`` is an unedited result of this function for the same ``search``. Its matches
    are reused, so an incremental run only has to match the new names.
    """
    join_keys = [*by, "customer"]
    names = materialize(
        aggregate_customer_names(revenue, by).select(
            *join_keys, "raw_variations", "net_revenue"
        )
    )
    pairs = materialize(_find_likely_duplicates(names, matched_before, by, search))
    clusters = connected_components(pairs.filter(col("confidence") == HIGH), by)
    entries = _build_entries(names, clusters, previous_mapping, by)

    matches = _symmetrize_pairs(pairs, by)
    unmatched = names.select(*join_keys).join(
        matches.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    master = lookup_join(
        matches.unionByName(unmatched, allowMissingColumns=True), entries, join_keys
    )
    master = master.withColumn(TARGET, _merged_target(merge)).fillna(
        {"suggested_consolidation": ""}
    )

    order = [
        isnull("potential_duplicate"),
        desc("is_new"),
        "customer",
        "potential_duplicate",
    ]
    numbered = with_row_number(master, order, by, "review_position")
    return numbered.withColumnRenamed("customer", NAME).select(
        *by, *CUSTOMER_MASTER.names
    )


def extract_mapping(master: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the effective mapping of a master produced by `build_master`."""
    return effective_mapping(
        master.withColumnRenamed("review_position", "row_order"), by
    )


def build_merged_mapping(
    revenue: DataFrame,
    previous_mapping: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the mapping of a ``WHOLE_NAMES`` master without searching for lower-confidence matches."""
    names = materialize(
        aggregate_customer_names(revenue, by).select(*by, "customer", "net_revenue")
    )
    entries = _build_entries(
        names, find_high_confidence_clusters(names, by), previous_mapping, by
    )
    target = _merged_target(Merge.WHOLE_NAMES).alias(TARGET)
    return entries.select(*by, col("customer").alias(NAME), target)


def _build_entries(
    names: DataFrame,
    clusters: DataFrame,
    previous_mapping: DataFrame | None,
    by: Sequence[str],
) -> DataFrame:
    """Add each name's carried-forward target and, for names in ``clusters``, the suggested one."""
    join_keys = [*by, "customer"]
    suggestions = suggest_cluster_names(clusters, names, by).select(
        *join_keys, "suggested_consolidation"
    )
    return carry_forward_targets(
        names.join(suggestions, join_keys, "left"), previous_mapping, by
    )


def _find_likely_duplicates(
    names: DataFrame,
    previous_master: DataFrame | None,
    by: Sequence[str],
    search: SearchStrategy,
) -> DataFrame:
    if previous_master is None:
        return find_duplicates(names, by, search)
    previous_pairs = (
        previous_master.filter(col(NAME) < col("potential_duplicate"))
        .select(
            *by,
            NAME,
            "potential_duplicate",
            "similarity_score",
            "confidence",
            "merge_reason",
        )
        .toDF(*by, *DUPLICATE_PAIRS.names)
    )
    previous_names = previous_master.select(*by, col(NAME).alias("customer")).distinct()
    return update_duplicates(names, previous_names, previous_pairs, by, search)


def _symmetrize_pairs(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    directions = [
        struct(col(src).alias("customer"), col(dst).alias("potential_duplicate"))
        for src, dst in [("customer1", "customer2"), ("customer2", "customer1")]
    ]
    return pairs.select(
        *by,
        inline(array(*directions)),
        "confidence",
        col("reason").alias("merge_reason"),
        col("similarity").alias("similarity_score"),
    )


def _merged_target(merge: Merge) -> Column:
    should_merge = {
        Merge.NOTHING: lit(False),
        Merge.WHOLE_NAMES: col("suggested_consolidation").isNotNull(),
        Merge.HIGH_ROWS: col("confidence") == HIGH,
    }[merge]
    return when(should_merge, col("suggested_consolidation")).otherwise(col(TARGET))
