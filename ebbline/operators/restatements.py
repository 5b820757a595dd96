"""Apply restatements to monthly revenue and update customer metrics incrementally.

In the monthly table, a null ``revenue`` marks a withdrawn month. The row is kept as a tombstone so
that an older, late-arriving restatement cannot restore the amount.
"""

from __future__ import annotations

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct, when, zeroifnull

from ebbline.functions.money import sum_if
from ebbline.operators.joins import split_by_bloom_filter
from ebbline.operators.ranking import get_latest_rows
from ebbline.session import materialize

MONTH_KEY = ["customer", "date"]
RECENCY_ORDER = ["received_at", "restatement_id"]


def get_latest_restatements(restatements: DataFrame) -> DataFrame:
    """Return the latest restatement per customer and month. Supports streaming DataFrames."""
    return get_latest_rows(restatements, MONTH_KEY, RECENCY_ORDER)


def exclude_withdrawn(monthly: DataFrame) -> DataFrame:
    """Filter withdrawn rows (tombstones) out of the monthly table."""
    return monthly.dropna(subset="revenue")


def filter_newer_restatements(monthly: DataFrame, restatements: DataFrame) -> DataFrame:
    """Return the latest restatement per key if it is newer than any applied to ``monthly``."""
    restated = monthly.dropna(subset="restatement_id")
    applied_versions = restated.select(*MONTH_KEY, struct(*RECENCY_ORDER).alias("seen"))
    return (
        get_latest_restatements(restatements)
        .join(applied_versions, MONTH_KEY, "left")
        .filter(isnull("seen") | (struct(*RECENCY_ORDER) > col("seen")))
        .drop("seen")
        .withColumn("is_active", col("revenue") != 0)
    )


def count_rows_per_month(monthly: DataFrame) -> DataFrame:
    """Count non-withdrawn customer rows per month. A month exists only while it has such a row."""
    return exclude_withdrawn(monthly).groupBy("date").agg(count("*").alias("customers"))


def get_restated_histories(
    monthly: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows replaced by ``changes`` and the affected customers' updated histories.

    The second result may include other customers (Bloom filter false positives). Only candidates
    for replacement are materialized and joined; the rest of the table is never shuffled.
    """
    histories, _ = split_by_bloom_filter(
        monthly.dropna(subset="customer"), changes, ["customer"]
    )
    candidates, unchanged = split_by_bloom_filter(histories, changes, MONTH_KEY)
    candidates = materialize(candidates)
    retained = unchanged.unionByName(candidates.join(changes, MONTH_KEY, "left_anti"))
    return candidates.join(changes, MONTH_KEY, "left_semi"), changes.unionByName(
        retained
    )


def update_month_counts(
    counts: DataFrame, old_rows: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Update the `count_rows_per_month` result after ``new_rows`` replace ``old_rows``."""
    decrements = count_rows_per_month(old_rows).withColumn(
        "customers", -col("customers")
    )
    combined = counts.union(decrements).union(count_rows_per_month(new_rows))
    return (
        combined.groupBy("date")
        .agg(F.sum("customers").alias("customers"))
        .filter("customers > 0")
    )


def compute_customer_metrics(
    monthly: DataFrame, window: Collection[datetime.date]
) -> DataFrame:
    """Compute each customer's lifetime revenue, revenue in the ``window`` months, and activity."""
    return (
        exclude_withdrawn(monthly)
        .groupBy("customer")
        .agg(
            F.sum("revenue").alias("lifetime_revenue"),
            sum_if(col("date").isin(*window), "revenue").alias("window_revenue"),
            count_if("is_active").alias("active_months"),
            F.max(when(col("is_active"), col("date"))).alias("last_purchase_month"),
        )
    )


def shift_metrics_window(
    metrics: DataFrame,
    monthly: DataFrame,
    old_window: Collection[datetime.date],
    new_window: Collection[datetime.date],
) -> DataFrame:
    """Update the `compute_customer_metrics` result for a new window.

    Only the months that enter or leave the window are read.
    """
    sign = when(col("date").isin(*new_window), 1).otherwise(-1)
    deltas = (
        monthly.filter(col("date").isin(*sorted(set(old_window) ^ set(new_window))))
        .groupBy("customer")
        .agg(F.sum(sign * col("revenue")).alias("shift"))
    )
    updated_revenue = col("window_revenue") + zeroifnull("shift")
    with_deltas = metrics.join(deltas, "customer", "left")
    return with_deltas.withColumn("window_revenue", updated_revenue).drop("shift")
