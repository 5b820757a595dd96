"""Build the churn report and segment matrix tables from classified customers."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_contains_key,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from ebbline.functions.classes import STATUSES, is_high_value, rank_by_order, status
from ebbline.functions.labels import (
    MILLION,
    money_label,
    name_label,
    percent_label,
    status_rule_label,
    value_rule_label,
)
from ebbline.functions.money import safe_divide, sum_if
from ebbline.operators.joins import bulk_lookup_join
from ebbline.operators.ranking import with_row_number
from ebbline.operators.summary import classify
from ebbline.schemas import THRESHOLD_PROFILES
from ebbline.session import materialize
from ebbline.thresholds import DEFAULT_THRESHOLDS, Thresholds

TOTAL = "Total"
HIGH_VALUE = "High Value"
# Value tier labels (high value first) for the churn report, the matrix and the heatmap.
SECTIONS = ["HIGH VALUE CUSTOMERS", "OTHER CUSTOMERS"]
MATRIX_TIERS = [HIGH_VALUE, "Not High Value"]
HEATMAP_TIERS = [HIGH_VALUE, "Other"]

LISTING_COLUMNS = [
    "customer",
    "section",
    "status",
    "position",
    "lifetime_revenue",
    "ttm_revenue_last",
    "peak_share_pct",
    "months_since",
]
PROFILES_PER_GROUP = 64


class Tier(str, Enum):
    """Value tier to include in a churn report."""

    HIGH_VALUE = "high-value"
    LOW_VALUE = "low-value"
    ALL = "all"


def filter_by_tier(customers: DataFrame, tier: Tier) -> DataFrame:
    """Filter customers to the given report ``tier``."""
    if tier is Tier.ALL:
        return customers
    return customers.filter(col("is_high_value") == (tier is Tier.HIGH_VALUE))


def status_sort_key() -> Column:
    """Return a sort key that orders ``status`` from active to churned, with the total last."""
    return rank_by_order("status", [*STATUSES, TOTAL])


def tier_sort_key() -> Column:
    """Return a sort key for the matrix's ``value_tier``: high value first, total last."""
    return rank_by_order("value_tier", [*MATRIX_TIERS, TOTAL])


def _tier_label(labels: Sequence[str]) -> Column:
    return when(col("is_high_value"), labels[0]).otherwise(labels[1])


def _aggregate_by_tier_and_status(customers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate customer count and revenue by tier and status (at most six rows per ledger)."""
    return customers.groupBy(*by, "is_high_value", "status").agg(
        count("*").alias("customers"), F.sum("lifetime_revenue").alias("revenue")
    )


def churn_listing(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank customers within each section by status, then by descending lifetime revenue.

    The rank is returned as ``position``. For a single ledger, rows are returned in that order.
    """
    listing = materialize(
        customers.select(
            *by,
            "customer",
            _tier_label(SECTIONS).alias("section"),
            "status",
            "lifetime_revenue",
            "ttm_revenue_last",
            (col("peak_ttm_share") * 100).alias("peak_share_pct"),
            col("months_since_last_purchase").alias("months_since"),
        )
    )
    order_by = [status_sort_key(), desc("lifetime_revenue"), "customer"]
    ranked = with_row_number(listing, order_by, [*by, "section"], few_groups=not by)
    return ranked.select(*by, *LISTING_COLUMNS)


def line_labels(peak_share_pct: Column) -> list[Column]:
    """Return the formatted display columns for a customer row in the churn report."""
    return [
        name_label(col("customer")).alias("display_name"),
        money_label(col("lifetime_revenue")).alias("lifetime_label"),
        money_label(col("ttm_revenue_last")).alias("ttm_label"),
        percent_label(peak_share_pct).alias("peak_label"),
    ]


def churn_subtotals(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute customer count and total and average lifetime revenue by section and status.

    Each section also gets a total row, with a null average.
    """
    totals = (
        _aggregate_by_tier_and_status(customers, by)
        .withColumn("status", explode(array("status", lit(TOTAL))))
        .groupBy(*by, _tier_label(SECTIONS).alias("section"), "status")
        .agg(
            F.sum("customers").alias("customers"),
            F.sum("revenue").alias("total_revenue"),
        )
    )
    avg_revenue = safe_divide(col("total_revenue"), col("customers"))
    return totals.withColumn("avg_revenue", when(col("status") != TOTAL, avg_revenue))


def _build_tier_status_grid(
    customers: DataFrame,
    tiers: Sequence[str],
    margin_labels: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Return every (``tier``, ``status``) combination with its ``cell``, null if it is empty.

    ``margin_labels`` is either empty or holds the label of an extra tier and status that total all
    the others. ``cells`` maps (tier, status) to each non-empty cell of the ledger.
    """

    def explode_with_margin(label: Column) -> Column:
        return explode(array(label, *map(lit, margin_labels)))

    cell_key = struct("tier", "status")
    return (
        _aggregate_by_tier_and_status(customers, by)
        .withColumn("tier", explode_with_margin(_tier_label(tiers)))
        .withColumn("status", explode_with_margin(col("status")))
        .groupBy(*by, "tier", "status")
        .agg(F.sum("customers").alias("customers"), F.sum("revenue").alias("revenue"))
        .withColumn("entry", struct(cell_key, struct("customers", "revenue")))
        .groupBy(*by)
        .agg(map_from_entries(collect_list("entry")).alias("cells"))
        .withColumn("tier", explode(lit([*tiers, *margin_labels])))
        .withColumn("status", explode(lit([*STATUSES, *margin_labels])))
        .withColumn("cell", try_element_at("cells", cell_key))
    )


def segment_matrix(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate customers and lifetime revenue by ``value_tier`` and ``status``, with totals.

    Tiers and statuses with no customers are omitted. Any other empty cell has a count of 0 and
    null revenue.
    """
    tier_exists = map_contains_key("cells", struct("tier", lit(TOTAL).alias("status")))
    status_exists = map_contains_key(
        "cells", struct(lit(TOTAL).alias("tier"), "status")
    )
    grid = _build_tier_status_grid(customers, MATRIX_TIERS, [TOTAL], by).filter(
        tier_exists & status_exists
    )
    return grid.select(
        *by,
        col("tier").alias("value_tier"),
        "status",
        zeroifnull("cell.customers").alias("customers"),
        col("cell.revenue").alias("lifetime_revenue"),
    )


def pivot_by_status(
    matrix: DataFrame, measure: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Pivot one ``measure`` of `segment_matrix` to a row per tier and a column per status."""
    return (
        matrix.groupBy(*by, "value_tier")
        .pivot("status", [*STATUSES, TOTAL])
        .agg(F.max(measure))
    )


def segment_heatmap(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the fixed 2x3 grid of customer counts and revenue in millions; empty cells are 0."""
    return _build_tier_status_grid(customers, HEATMAP_TIERS, [], by).select(
        *by,
        col("tier").alias("value_segment"),
        "status",
        zeroifnull("cell.customers").alias("customers"),
        (zeroifnull("cell.revenue").cast("double") / MILLION).alias("revenue_millions"),
    )


def segment_insights(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize high-value customer count and revenue, overall and by status, per ledger."""
    measures = ["customers", "revenue"]

    def sum_measures(prefix: str, condition: Column) -> list[Column]:
        return [
            sum_if(condition, measure).alias(f"{prefix}_{measure}")
            for measure in measures
        ]

    high_value = col("is_high_value")
    customer_pct, revenue_pct = [
        safe_divide(sum_if(high_value, m), F.sum(m)) * 100 for m in measures
    ]
    status_aggs = [
        column
        for name in STATUSES
        for column in sum_measures(
            f"{name.lower()}_high_value", high_value & (col("status") == name)
        )
    ]
    return (
        _aggregate_by_tier_and_status(customers, by)
        .groupBy(*by)
        .agg(
            *sum_measures("total", lit(True)),
            *sum_measures("high_value", high_value),
            customer_pct.alias("high_value_customer_pct"),
            revenue_pct.alias("high_value_revenue_pct"),
            *status_aggs,
        )
    )


def rule_labels(thresholds: Thresholds | Column) -> list[Column]:
    """Return labels describing the rules that determine a report row's section and status."""
    return [
        value_rule_label(col("section") == SECTIONS[0], thresholds).alias(
            "section_rule"
        ),
        status_rule_label(col("status"), thresholds).alias("status_rule"),
    ]


def fill_profile_defaults(profiles: DataFrame, baseline: Thresholds) -> DataFrame:
    """Fill null thresholds in ``profiles`` with the values from ``baseline``."""
    threshold_names = THRESHOLD_PROFILES.names[1:]
    filled_cols = [
        coalesce(name, lit(getattr(baseline, name))).alias(name)
        for name in threshold_names
    ]
    return profiles.select("profile", *filled_cols)


def classify_by_profile(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Classify every customer once per profile returned by `fill_profile_defaults`.

    Profiles are batched into groups of bounded size, and a customer is classified against a whole
    group within the task that holds its row.
    """
    num_groups = profiles.count() // PROFILES_PER_GROUP + 1
    profile_groups = profiles.groupBy(
        pmod(F.hash("profile"), num_groups).alias("group")
    ).agg(collect_list(struct(*profiles.columns)).alias("profiles"))
    group_ids = explode(sequence(lit(0), lit(num_groups - 1)))
    thresholds = col("limits")
    classification_cols = {
        "is_high_value": is_high_value(thresholds),
        "status": status(col("months_since_last_purchase"), thresholds),
    }
    return (
        bulk_lookup_join(
            customers.withColumn("group", group_ids), profile_groups, ["group"]
        )
        .withColumn("limits", explode("profiles"))
        .withColumns(classification_cols)
        .select("limits.profile", *customers.columns)
    )


def threshold_scenarios(
    customers: DataFrame, profiles: DataFrame, baseline: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate customers by value tier and status under each of the threshold ``profiles``.

    Null thresholds default to ``baseline``. ``reclassified`` counts the customers whose
    classification differs from their baseline classification.
    """
    classification = struct("is_high_value", "status")
    baseline_df = classify(customers, baseline).withColumn(
        "usual_classes", classification
    )
    return (
        classify_by_profile(baseline_df, fill_profile_defaults(profiles, baseline))
        .groupBy("profile", "is_high_value", "status")
        .agg(
            count("*").alias("customers"),
            F.sum("lifetime_revenue").alias("lifetime_revenue"),
            count_if(classification != col("usual_classes")).alias("reclassified"),
        )
    )
