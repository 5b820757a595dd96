"""Detect customers who appear inactive but kept buying under an unmerged name variant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    min_by,
    nvl,
    struct,
    unix_date,
    when,
)

from ebbline.functions.classes import status
from ebbline.functions.months import month_diff
from ebbline.functions.names import normalize_name
from ebbline.operators.clusters import canonical_name_aggregates
from ebbline.operators.joins import lookup_join, join_ledger_attributes
from ebbline.operators.mapping import NAME, TARGET
from ebbline.operators.matching import find_high_confidence_clusters
from ebbline.session import materialize
from ebbline.thresholds import DEFAULT_THRESHOLDS, Thresholds


def false_churn(
    revenue: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return customers whose ``status`` is worse than that of their group of near-duplicate names.

    Customers are grouped if their normalized names are equal or connected by HIGH matches; blank
    names are excluded. ``continued_as`` is the member with the most recent purchase, and
    ``suggested_consolidation`` is the member with the highest revenue. Ties go to the name that
    sorts first.
    """
    members = _group_members(revenue)
    last_purchase = col("last_purchase_month")
    recency = when(
        last_purchase.isNotNull(), struct(-unix_date(last_purchase), "customer")
    )
    groups = members.groupBy("group").agg(
        F.max(last_purchase).alias("group_last_purchase"),
        min_by("customer", recency).alias("continued_as"),
        *canonical_name_aggregates(),
    )

    def derive_status(last_purchase_col: str) -> Column:
        return status(month_diff(last_purchase_col, "data_end"), thresholds)

    statuses = lookup_join(
        members, groups.filter("group_size > 1"), ["group"], "inner"
    ).select(
        "customer",
        derive_status("last_purchase_month").alias("status"),
        last_purchase,
        col("net_revenue").alias("lifetime_revenue"),
        derive_status("group_last_purchase").alias("group_status"),
        "continued_as",
        "suggested_consolidation",
        "group_revenue",
    )
    return statuses.filter(col("status") != col("group_status"))


def proposed_merges(audit: DataFrame) -> DataFrame:
    """Build the customer name mapping that resolves every finding in a `false_churn` audit."""
    name = explode(array("customer", "continued_as")).alias(NAME)
    merges = audit.select(name, col("suggested_consolidation").alias(TARGET))
    return merges.filter(col(NAME) != col(TARGET)).distinct()


def _group_members(revenue: DataFrame) -> DataFrame:
    """Assign a ``group`` to each customer with a non-blank name. The only scan of ``revenue``."""
    customers = materialize(
        revenue.groupBy("customer").agg(
            normalize_name("customer").alias("name"),
            F.sum("revenue").alias("net_revenue"),
            F.max(when(col("revenue") != 0, col("date"))).alias("last_purchase_month"),
            F.max("date").alias("last_month"),
        )
    )
    non_blank = customers.filter(col("name") != "")
    names = materialize(non_blank.select(col("name").alias("customer")).distinct())
    clusters = find_high_confidence_clusters(names).withColumnRenamed(
        "customer", "name"
    )
    members = lookup_join(non_blank, clusters, ["name"]).withColumn(
        "group", nvl("cluster_id", "name")
    )
    data_end = customers.select(F.max("last_month").alias("data_end"))
    return materialize(join_ledger_attributes(members, data_end))
