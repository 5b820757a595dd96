"""Pareto analysis: cumulative share of revenue by cumulative share of customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, inline, lit, struct, when

from ebbline.functions.money import safe_divide
from ebbline.operators.joins import join_ledger_attributes
from ebbline.operators.ranking import with_running_sum
from ebbline.session import materialize

REVENUE_MARKS_PCT = (50, 80)
# Floating-point division can turn an exact 80% into 79.99999999999999.
_DIVISION_TOLERANCE = 1e-15


def pareto_curve(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank customers by descending ``lifetime_revenue``, adding cumulative revenue and percentages.

    Customers with negative revenue rank last, so the curve may exceed 100% before ending at 100%.
    """
    customer_revenue = materialize(
        customers.select(*by, "customer", "lifetime_revenue")
    )
    totals = customer_revenue.groupBy(*by).agg(
        count("*").alias("all_customers"),
        F.sum("lifetime_revenue").alias("all_revenue"),
    )
    order = [desc("lifetime_revenue"), "customer"]
    ranked = with_running_sum(
        customer_revenue, order, "lifetime_revenue", "cumulative_revenue", by
    )
    return join_ledger_attributes(ranked, totals, by).select(
        *by,
        "customer",
        col("position").alias("customer_rank"),
        "lifetime_revenue",
        "cumulative_revenue",
        (safe_divide(col("cumulative_revenue"), col("all_revenue")) * 100).alias(
            "revenue_pct"
        ),
        (safe_divide(col("position"), col("all_customers")) * 100).alias(
            "customer_pct"
        ),
    )


def pareto_thresholds(
    curve: DataFrame,
    thresholds_pct: Sequence[int] = REVENUE_MARKS_PCT,
    by: Sequence[str] = (),
) -> DataFrame:
    """Find the minimum number of top customers needed to reach each percentage of revenue."""

    def aggregate_threshold(threshold_pct: int) -> Column:
        is_reached = col("revenue_pct") >= threshold_pct * (1 - _DIVISION_TOLERANCE)
        return struct(
            lit(threshold_pct).alias("threshold"),
            F.min(when(is_reached, col("customer_rank"))).alias("customers"),
            F.min(when(is_reached, col("customer_pct"))).alias("customer_pct"),
        )

    aggregated = curve.groupBy(*by).agg(
        array(*map(aggregate_threshold, thresholds_pct)).alias("marks")
    )
    return aggregated.select(*by, inline("marks"))
