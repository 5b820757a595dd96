"""Queries that measure customer revenue concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbline.functions.names import normalize_name
from ebbline.operators import concentration, pareto, revenue, sketches
from ebbline.operators.book import TTM
from ebbline.operators.mapping import effective_mapping
from ebbline.queries.common import load_detail_book, cast_decimals_to_double
from ebbline.sources.tables import read_table


def _read_lifetime_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.lifetime_revenue(read_table(spark, data_dir, "revenue_detail"))


def _read_normalized_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    revenue_df = read_table(spark, data_dir, "revenue_long")
    return revenue_df.withColumn("customer", normalize_name("customer_raw"))


def rolling_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1, 5 and 10 customers' share of trailing revenue for each month."""
    return cast_decimals_to_double(
        concentration.rolling_concentration(load_detail_book(spark, data_dir))
    )


def trailing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue across all customers for each trailing 12, 24 and 36 month window."""
    totals_df = revenue.trailing_totals(load_detail_book(spark, data_dir))
    return cast_decimals_to_double(totals_df.drop("month_idx"))


def trailing_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers per trailing window, with individual and cumulative shares."""
    top_customers_df = concentration.rank_top_customers_by_window(
        load_detail_book(spark, data_dir)
    )
    return cast_decimals_to_double(concentration.with_revenue_shares(top_customers_df))


def concentration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1, 5 and 10 customers' percentage of trailing 12 month revenue over time."""
    rolling_df = concentration.rolling_concentration(
        load_detail_book(spark, data_dir), [TTM]
    )
    return concentration.concentration_trend(rolling_df)


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by lifetime revenue and compute their cumulative revenue share."""
    return cast_decimals_to_double(
        pareto.pareto_curve(_read_lifetime_revenue(spark, data_dir))
    )


def pareto_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of customers that accounts for 50 and 80 percent of total revenue."""
    return pareto.pareto_thresholds(
        pareto.pareto_curve(_read_lifetime_revenue(spark, data_dir))
    )


def pareto_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 100-point Pareto curve with revenue cutoffs, for any number of customers."""
    return sketches.estimate_pareto_curve(_read_lifetime_revenue(spark, data_dir))


def consolidation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare concentration before and after the customer master merges duplicate names."""
    mapping_df = effective_mapping(read_table(spark, data_dir, "prior_master"))
    revenue_df = _read_normalized_revenue(spark, data_dir)
    return cast_decimals_to_double(
        concentration.consolidation_impact(revenue_df, mapping_df)
    )


def workbook_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest concentration per workbook, treating each as a separate business."""
    revenue_df = _read_normalized_revenue(spark, data_dir)
    return cast_decimals_to_double(
        concentration.latest_concentration(revenue_df, by=["source"])
    )
