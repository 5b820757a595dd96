"""Customer purchase timing and frequency metrics.

Any non-zero row counts as a purchase, including refunds and amounts that cancel each other out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    trunc,
    when,
    zeroifnull,
)

from ebbline.functions.classes import status
from ebbline.functions.months import month_diff
from ebbline.thresholds import DEFAULT_THRESHOLDS, Thresholds

REPEAT_YEARS = 2


def purchase_months(
    revenue_df: DataFrame, group_cols: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Return each customer's ``revenue`` per purchase month, with the ``gap`` preceding it.

    ``previous`` is the prior purchase month, and ``gap`` counts the months between the two.
    Zero-revenue rows, usually the majority, collapse to one row per customer with a null ``date``.
    Rows are aggregated by month first, so a customer's window holds at most one row per month.

    ``tasks`` sets the partition count for both the monthly aggregation and the per-customer window,
    so that no task holds the aggregates of an entire file or shuffle partition.
    """
    revenue_df = revenue_df.withColumn("date", when(col("revenue") != 0, col("date")))
    customer_window = Window.partitionBy(*group_cols, "customer").orderBy("date")
    if tasks:
        revenue_df = revenue_df.repartition(tasks, *group_cols, "customer", "date")
    monthly_df = revenue_df.groupBy(*group_cols, "customer", "date").agg(
        F.sum("revenue").alias("revenue")
    )
    if tasks:
        monthly_df = monthly_df.repartition(tasks, *group_cols, "customer")
    monthly_df = monthly_df.withColumn("previous", lag("date").over(customer_window))
    return monthly_df.withColumn("gap", month_diff("previous", "date") - 1)


def activity_aggregates() -> list[Column]:
    """Return tenure and active-period aggregates over a customer's `purchase_months`."""

    def count_active_periods(period: str) -> Column:
        return count_if(~trunc("date", period).eqNullSafe(trunc("previous", period)))

    first_month = F.min("date")
    last_month = F.max("date")
    active_months = count("date")
    active_years = count_active_periods("year")
    tenure = month_diff(first_month, last_month) + 1
    return [
        first_month.alias("first_purchase_month"),
        last_month.alias("last_purchase_month"),
        active_months.alias("active_months"),
        count_active_periods("quarter").alias("active_quarters"),
        active_years.alias("active_years"),
        zeroifnull(tenure).alias("tenure_months"),
        zeroifnull(active_months / tenure).alias("activity_ratio"),
        (active_years >= REPEAT_YEARS).alias("is_repeat_customer"),
    ]


def gap_aggregates() -> list[Column]:
    """Return gap aggregates over a customer's `purchase_months`; the mean includes 0-month gaps."""
    return [
        zeroifnull(avg("gap")).alias("avg_gap_months"),
        zeroifnull(F.max("gap")).cast("double").alias("max_gap_months"),
        count_if(col("gap") > 0).alias("reactivations"),
    ]


def purchase_activity(revenue_df: DataFrame) -> DataFrame:
    """Compute `activity_aggregates` for every customer, including those with no purchases."""
    return purchase_months(revenue_df).groupBy("customer").agg(*activity_aggregates())


def purchase_gaps(revenue_df: DataFrame) -> DataFrame:
    """Compute `gap_aggregates` for every customer; all are 0 with fewer than two purchase months."""
    return purchase_months(revenue_df).groupBy("customer").agg(*gap_aggregates())


def reactivations(
    revenue_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return every purchase month that follows a gap, with the customer's status just before it."""
    reactivations_df = purchase_months(revenue_df).filter(col("gap") > 0)
    return reactivations_df.select(
        "customer",
        col("date").alias("return_month"),
        col("previous").alias("previous_purchase_month"),
        col("gap").alias("gap_months"),
        status(col("gap"), thresholds).alias("status_before"),
        col("revenue").alias("return_revenue"),
    )
