"""Clusters of names that refer to the same customer, and canonical name selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, zeroifnull

from ebbline.functions.names import legal_stem
from ebbline.operators.joins import lookup_join
from ebbline.session import materialize


def with_cluster_sizes(clusters: DataFrame) -> DataFrame:
    """Add ``cluster_size``, the number of members with the same ``cluster_id``."""
    sizes = clusters.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return lookup_join(clusters, sizes, ["cluster_id"]).select(
        *clusters.columns, "cluster_size"
    )


def canonical_name_aggregates() -> list[Column]:
    """Return aggregates for ``suggested_consolidation``, ``group_size`` and ``group_revenue``.

    The suggested name is the ``customer`` with the highest ``net_revenue``. Ties go to the name
    that sorts first, so the result doesn't depend on row order.
    """
    sort_key = struct(-col("net_revenue"), "customer")
    return [
        min_by("customer", sort_key).alias("suggested_consolidation"),
        count("*").alias("group_size"),
        F.sum("net_revenue").alias("group_revenue"),
    ]


def with_canonical_names(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `canonical_name_aggregates`, grouped by ``keys``, to each member."""
    members = materialize(members)
    return lookup_join(
        members, members.groupBy(*keys).agg(*canonical_name_aggregates()), keys
    )


def suggest_cluster_names(
    clusters: DataFrame, names: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Pick each cluster's canonical name by ``net_revenue`` in ``names``, using 0 if missing."""
    revenue = names.select(*by, "customer", "net_revenue")
    members = clusters.join(revenue, [*by, "customer"], "left")
    members = members.withColumn("net_revenue", zeroifnull("net_revenue"))
    return with_canonical_names(members, [*by, "cluster_id"])


def group_by_legal_suffix(names: DataFrame) -> DataFrame:
    """Group names that differ only by legal suffix and can be merged without similarity scoring."""
    members = names.select(
        "customer", legal_stem("customer").alias("legal_stem"), "net_revenue"
    )
    return (
        with_canonical_names(members, ["legal_stem"])
        .filter(col("group_size") > 1)
        .select(
            "customer",
            "legal_stem",
            "group_size",
            "net_revenue",
            "suggested_consolidation",
        )
    )
