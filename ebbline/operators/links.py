"""Operators for links: pairs of names that staff have flagged as possible duplicate customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from ebbline.functions.classes import rank_by_order
from ebbline.functions.names import normalize_name
from ebbline.functions.similarity import similarity
from ebbline.operators.graph import connected_components
from ebbline.operators.joins import lookup_join
from ebbline.operators.matching import (
    CONFIDENCES,
    HIGH,
    grade_pairs,
    ordered_pair_columns,
)
from ebbline.session import ensure_min_partitions, materialize


def score_linked_pairs(links: DataFrame) -> DataFrame:
    """Compute the ``similarity`` of each link's raw names; null if either name is missing."""
    sorted_names = sort_array(array("customer1", "customer2"))
    return links.select(
        "link_id", similarity(sorted_names[0], sorted_names[1]).alias("similarity")
    )


def normalize_linked_pairs(links: DataFrame) -> DataFrame:
    """Drop links with a null name, then normalize each pair and put it in canonical order."""
    name_cols = ordered_pair_columns(
        normalize_name("customer1"), normalize_name("customer2")
    )
    return (
        ensure_min_partitions(links)
        .dropna(subset=["customer1", "customer2"])
        .withColumns(name_cols)
    )


def grade_links(links: DataFrame) -> DataFrame:
    """Apply the matching rules to each link whose normalized names are non-empty and different."""
    is_valid_pair = (col("customer1") != "") & (col("customer1") != col("customer2"))
    graded = grade_pairs(normalize_linked_pairs(links).filter(is_valid_pair))
    return graded.select("link_id", "similarity", "confidence", "reason")


def cluster_linked_customers(links: DataFrame) -> DataFrame:
    """Assign a ``cluster_id`` to each ``customer`` using the connected components of HIGH links."""
    return connected_components(links.filter(col("grade") == HIGH))


def find_unreviewed_pairs(links: DataFrame, names: DataFrame) -> DataFrame:
    """Return unreviewed pairs in both directions, with their best grade and each side's revenue.

    ``names`` provides the ``net_revenue`` of each ``customer``.
    """
    best_rank = F.min(rank_by_order("grade", CONFIDENCES)).cast("int")
    pairs = (
        links.filter(col("customer1") != col("customer2"))
        .withColumns(ordered_pair_columns("customer1", "customer2"))
        .groupBy("customer1", "customer2")
        .agg(
            get(lit(CONFIDENCES), best_rank - 1).alias("grade"),
            count("same_customer").alias("verdicts"),
        )
        .filter(col("verdicts") == 0)
    )
    revenue = materialize(names.select("customer", "net_revenue"))
    for side in "12":
        pairs = lookup_join(
            pairs,
            revenue.toDF(f"customer{side}", f"revenue{side}"),
            [f"customer{side}"],
        )

    def build_directed_pair(src: str, dst: str) -> Column:
        return struct(
            col(f"customer{src}").alias("customer"),
            col(f"customer{dst}").alias("counterpart"),
            "grade",
            zeroifnull(f"revenue{src}").alias("customer_revenue"),
            zeroifnull(f"revenue{dst}").alias("counterpart_revenue"),
        )

    return pairs.select(
        inline(array(build_directed_pair("1", "2"), build_directed_pair("2", "1")))
    )
