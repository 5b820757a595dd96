"""Queries for customer name normalization, duplicate detection and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators import clusters, links, matching, spellings
from ebbline.operators.candidates import APPROXIMATE, HIGH_CONFIDENCE_SEARCH
from ebbline.operators.mapping import effective_mapping
from ebbline.operators.revenue import lifetime_revenue
from ebbline.queries.common import cast_decimals_to_double
from ebbline.session import materialize
from ebbline.sources.tables import read_table


def _read_customer_names(
    spark: SparkSession, data_dir: str, *group_cols: str
) -> DataFrame:
    return spellings.aggregate_customer_names(
        read_table(spark, data_dir, "revenue_long"), group_cols
    )


def _materialize_names(
    spark: SparkSession, data_dir: str, *group_cols: str
) -> DataFrame:
    return materialize(
        _read_customer_names(spark, data_dir, *group_cols).select(
            *group_cols, "customer"
        )
    )


def _read_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime_revenue(
        read_table(spark, data_dir, "revenue_detail"), "net_revenue"
    )


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw name with its normalized form and row count."""
    return spellings.spellings(read_table(spark, data_dir, "revenue_long")).drop(
        "net_revenue"
    )


def raw_variations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw variants and net revenue for each normalized name."""
    return cast_decimals_to_double(
        _read_customer_names(spark, data_dir).drop("records")
    )


def name_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two match keys per name: one without generic words and one without legal suffixes."""
    return spellings.build_match_keys(_read_customer_names(spark, data_dir))


def name_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the name similarity score for each flagged link."""
    return links.score_linked_pairs(read_table(spark, data_dir, "name_links"))


def match_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the matching rules to assign each flagged link a confidence level and reason."""
    return links.grade_links(read_table(spark, data_dir, "name_links"))


def duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all potential duplicate name pairs using an exact search."""
    return matching.find_duplicates(_materialize_names(spark, data_dir))


def duplicate_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all strong `duplicate_pairs` with an approximate search, far cheaper at scale."""
    return matching.find_duplicates(
        _materialize_names(spark, data_dir), search=APPROXIMATE
    )


def confident_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all HIGH-confidence `duplicate_pairs` using an exact search on a dedicated index."""
    return matching.find_duplicates(
        _materialize_names(spark, data_dir), search=HIGH_CONFIDENCE_SEARCH
    )


def duplicate_pairs_per_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates within each workbook, so owners can deduplicate their own lists."""
    return matching.find_duplicates(
        _materialize_names(spark, data_dir, "source"), by=["source"]
    )


def new_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best existing match for each name that is missing from the master."""
    mapping = effective_mapping(read_table(spark, data_dir, "prior_master"))
    return matching.find_best_known_matches(
        _read_customer_names(spark, data_dir), mapping
    )


def legal_suffix_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names that differ only by legal suffix and suggest each group's highest-revenue name."""
    return cast_decimals_to_double(
        clusters.group_by_legal_suffix(_read_customer_names(spark, data_dir))
    )


def match_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unreviewed flagged pairs in both directions, with each customer's revenue."""
    name_links = read_table(spark, data_dir, "name_links")
    return cast_decimals_to_double(
        links.find_unreviewed_pairs(name_links, _read_net_revenue(spark, data_dir))
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster names into the connected components of the HIGH-confidence links."""
    members = links.cluster_linked_customers(read_table(spark, data_dir, "name_links"))
    return clusters.with_cluster_sizes(members)


def canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a canonical name for each linked name: the highest-revenue member of its cluster."""
    members = links.cluster_linked_customers(read_table(spark, data_dir, "name_links"))
    suggestions = clusters.suggest_cluster_names(
        members, _read_net_revenue(spark, data_dir)
    )
    result = suggestions.select(
        "customer", "net_revenue", "suggested_consolidation", "group_revenue"
    )
    return cast_decimals_to_double(
        result.withColumnRenamed("group_revenue", "cluster_revenue")
    )
