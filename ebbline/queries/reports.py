"""Queries for the churn report, segment matrix and chart data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from ebbline.functions.labels import range_label
from ebbline.operators import reports
from ebbline.operators.summary import classify, compute_base_metrics
from ebbline.plans import deliverables
from ebbline.plans import reports as report_jobs
from ebbline.plans.analytics import Analytics, publish_analytics
from ebbline.plans.outputs import Outputs
from ebbline.queries.common import (
    load_detail_book,
    create_scratch_outputs,
    cast_decimals_to_double,
)
from ebbline.sources.tables import read_table

# Chart table name -> (key columns identifying a data point, plotted series columns).
CHARTS = {
    "pareto_curve": (["customer_rank"], ["customer_pct", "revenue_pct"]),
    "pareto_thresholds": (["threshold"], ["customer_pct"]),
    "concentration_trend": (["date"], ["top1_pct", "top5_pct", "top10_pct"]),
    "segment_heatmap": (["value_segment", "status"], ["customers", "revenue_millions"]),
}


def _load_classified_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify(compute_base_metrics(load_detail_book(spark, data_dir)))


def _published(spark: SparkSession, data_dir: str) -> tuple[Analytics, Outputs]:
    outputs = create_scratch_outputs(spark)
    version = publish_analytics(read_table(spark, data_dir, "revenue_detail"), outputs)
    return Analytics(version.read), outputs


def churn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the listing of all customers by value tier and status, ranked by lifetime revenue."""
    version = report_jobs.publish_churn_report(
        *_published(spark, data_dir), reports.Tier.ALL
    )
    return cast_decimals_to_double(
        version.read(report_jobs.LISTING).select(*reports.LISTING_COLUMNS)
    )


def segment_matrix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customer counts and revenue by value tier and status, with row and column totals."""
    version = report_jobs.publish_segment_matrix(*_published(spark, data_dir))
    return cast_decimals_to_double(version.read(report_jobs.CELLS))


def chart_data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the chart data and unpivot it into (chart, series, point, value) rows."""
    version = report_jobs.publish_chart_data(*_published(spark, data_dir))
    chart_dfs = [
        version.read(chart)
        .unpivot(
            [concat_ws("/", *key_cols).alias("point")], series_cols, "series", "value"
        )
        .select(lit(chart).alias("chart"), "series", "point", "value")
        for chart, (key_cols, series_cols) in CHARTS.items()
    ]
    return reduce(DataFrame.union, chart_dfs)


def analytics_workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the analytics workbook and read back all values; persistence includes warm-up months."""
    outputs = create_scratch_outputs(spark)
    detail = read_table(spark, data_dir, "revenue_detail")
    analytics = publish_analytics(detail, outputs, count_warmup=True)
    export = deliverables.publish_analytics_workbook(analytics, outputs)
    path = deliverables.exported_analytics_path(export)
    return deliverables.read_workbook_values(
        spark, path, deliverables.build_analytics_sheets(analytics)
    )


def reports_from_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the churn listing and rule labels per threshold profile, using only workbook analytics."""
    _, outputs = _published(spark, data_dir)
    export = deliverables.publish_analytics_workbook(
        outputs.analytics.current(), outputs
    )
    analytics = deliverables.analytics_in_workbook(
        spark, deliverables.exported_analytics_path(export)
    )
    profiles = read_table(spark, data_dir, "threshold_profiles")
    version = report_jobs.publish_profile_reports(analytics, profiles, outputs)
    listing = version.read(report_jobs.LISTING)
    listing_cols = [
        "profile",
        "customer",
        "section",
        "status",
        "position",
        "lifetime_revenue",
    ]
    return cast_decimals_to_double(
        listing.select(*listing_cols, "section_rule", "status_rule", "data_range")
    )


def value_tier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the churn listing for high-value customers directly from the revenue detail."""
    customers = reports.filter_by_tier(
        _load_classified_customers(spark, data_dir), reports.Tier.HIGH_VALUE
    )
    return cast_decimals_to_double(reports.churn_listing(customers))


def segment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot customer counts to one row per value tier and one column per status."""
    cells = reports.segment_matrix(_load_classified_customers(spark, data_dir))
    return reports.pivot_by_status(cells, col("customers"))


def churn_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and total and average lifetime revenue by report section and status."""
    return cast_decimals_to_double(
        reports.churn_subtotals(_load_classified_customers(spark, data_dir))
    )


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the display labels for each customer row in the churn report."""
    book = load_detail_book(spark, data_dir)
    data_range = range_label(col("data_start"), col("data_end")).alias("data_range")
    labels = reports.line_labels(col("peak_ttm_share") * 100)
    customers = book.with_facts(compute_base_metrics(book), data_range)
    return customers.select("customer", *labels, "data_range")


def segment_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize high-value customer counts and revenue, overall and by activity status."""
    return cast_decimals_to_double(
        reports.segment_insights(_load_classified_customers(spark, data_dir))
    )


def segment_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2x3 grid of customer counts and revenue by value segment and status."""
    return reports.segment_heatmap(_load_classified_customers(spark, data_dir))


def threshold_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts and revenue by classification under each threshold profile."""
    customers = compute_base_metrics(load_detail_book(spark, data_dir))
    profiles = read_table(spark, data_dir, "threshold_profiles")
    return cast_decimals_to_double(reports.threshold_scenarios(customers, profiles))
