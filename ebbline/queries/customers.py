"""Queries for per-customer metrics: revenue, purchase frequency, revenue share and segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators import activity, revenue, summary, transactions
from ebbline.queries.common import load_detail_book, cast_decimals_to_double
from ebbline.sources.tables import read_table


def _read_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "revenue_detail")


def _get_top_customers(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    summary_df = summary.customer_summary(load_detail_book(spark, data_dir))
    return cast_decimals_to_double(summary.top_customers(summary_df, metric))


def dataset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue detail's date range and its month, record and customer counts."""
    return revenue.describe_revenue(_read_detail(spark, data_dir))


def customer_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue per customer and month, flagging months with any nonzero amount."""
    return cast_decimals_to_double(
        revenue.monthly_revenue(_read_detail(spark, data_dir))
    )


def monthly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue into zero-filled month columns, with one row per customer and year."""
    return cast_decimals_to_double(
        revenue.matrix_by_year(load_detail_book(spark, data_dir))
    )


def trailing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 12, 24 and 36 month revenue per customer and month."""
    return cast_decimals_to_double(
        revenue.trailing_revenue(load_detail_book(spark, data_dir))
    )


def customer_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime revenue and latest trailing 12, 24 and 36 month revenue."""
    return cast_decimals_to_double(
        revenue.revenue_totals(load_detail_book(spark, data_dir))
    )


def purchase_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first and last purchase months, frequency and repeat customer flag."""
    return activity.purchase_activity(_read_detail(spark, data_dir))


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's average and maximum purchase gap and reactivation count."""
    return activity.purchase_gaps(_read_detail(spark, data_dir))


def peak_ttm_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's peak share of trailing 12 month revenue."""
    metrics_df = summary.compute_base_metrics(load_detail_book(spark, data_dir))
    return metrics_df.select("customer", "peak_ttm_share")


def top_ten_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of months in which each customer ranked in the top 10."""
    return summary.top_ten_persistence(load_detail_book(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, churn status, value tier and segment."""
    metrics_df = summary.compute_base_metrics(load_detail_book(spark, data_dir))
    return summary.classify(metrics_df).select(
        "customer", *summary.CLASSIFICATION_COLUMNS
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main output table, with all metrics and classifications for each customer."""
    return cast_decimals_to_double(
        summary.customer_summary(load_detail_book(spark, data_dir))
    )


def top_customers_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 customers by lifetime revenue, with all their metrics."""
    return _get_top_customers(spark, data_dir, "lifetime_revenue")


def top_customers_ttm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 customers by latest trailing 12 month revenue, with all their metrics."""
    return _get_top_customers(spark, data_dir, "ttm_revenue_last")


def top_customers_peak_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 customers by peak trailing 12 month share, with all their metrics."""
    return _get_top_customers(spark, data_dir, "peak_ttm_share")


def order_customer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's revenue and churn status from a plain orders table."""
    orders_df, customers_df = (
        read_table(spark, data_dir, name) for name in ("orders", "customer")
    )
    return cast_decimals_to_double(
        transactions.order_customer_status(orders_df, customers_df)
    )
