"""Queries for the customer lifecycle: acquisition, inactivity, reactivation and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators import activity, lifecycle, sketches
from ebbline.operators.false_churn import false_churn
from ebbline.queries.common import load_detail_book, cast_decimals_to_double
from ebbline.sources.tables import read_table


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn status as of each month and count the customers in each status transition."""
    return lifecycle.status_transitions(load_detail_book(spark, data_dir))


def reactivation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reactivation after a purchase gap, with the customer's prior churn status."""
    return cast_decimals_to_double(
        activity.reactivations(read_table(spark, data_dir, "revenue_detail"))
    )


def false_churn_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inactive and churned customers who kept buying under an unmerged near-duplicate name."""
    return cast_decimals_to_double(
        false_churn(read_table(spark, data_dir, "revenue_detail"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly retention and revenue for each cohort, defined by first purchase year."""
    return cast_decimals_to_double(
        lifecycle.cohort_retention(load_detail_book(spark, data_dir))
    )


def repeat_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each year's revenue by new, continuing and returning customers."""
    detail_df = read_table(spark, data_dir, "revenue_detail")
    return cast_decimals_to_double(lifecycle.repeat_revenue_by_year(detail_df))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each year's revenue change into new, returned, expansion, contraction and lapsed."""
    return cast_decimals_to_double(
        lifecycle.revenue_bridge(load_detail_book(spark, data_dir))
    )


def year_versus_trailing_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's calendar year revenue rank with its trailing 36 month rank."""
    return cast_decimals_to_double(
        lifecycle.year_versus_trailing_rank(load_detail_book(spark, data_dir))
    )


def active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct active customer count in each trailing 12, 24 and 36 month window."""
    return sketches.estimate_active_customers(
        read_table(spark, data_dir, "revenue_detail")
    )
