"""Jobs that build the churn report, segment matrix and chart data from published analytics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from ebbline.functions.labels import millions_label, money_label
from ebbline.operators import reports
from ebbline.operators.concentration import concentration_trend
from ebbline.operators.joins import bulk_lookup_join
from ebbline.operators.pareto import pareto_curve, pareto_thresholds
from ebbline.operators.reports import Tier
from ebbline.plans.analytics import CONCENTRATION, Analytics
from ebbline.plans.outputs import Outputs
from ebbline.schemas import THRESHOLD_PROFILES
from ebbline.session import run_concurrently, materialize
from ebbline.sources.versions import Version
from ebbline.thresholds import DEFAULT_THRESHOLDS, Thresholds

LISTING = "listing"
SUBTOTALS = "subtotals"
CELLS = "cells"
CUSTOMER_COUNTS = "customer_counts"
REVENUE_SUMS = "lifetime_revenue"
REVENUE_LABELS = "revenue_labels"
INSIGHTS = "insights"
THRESHOLDS = "thresholds"


def publish_churn_report(
    analytics: Analytics,
    outputs: Outputs,
    tier: Tier = Tier.HIGH_VALUE,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> Version:
    """Publish the ``listing`` of a tier's customers, in report order, and its ``subtotals``.

    Both include display labels and the data range alongside the exact values. The ``thresholds``
    appear as text on every listing row, and as exact values in a table and the version notes.
    """
    customers = reports.filter_by_tier(analytics.customers(thresholds), tier)
    subtotals = _to_single_sorted_partition(
        _build_subtotals(customers, analytics), "section", reports.status_sort_key()
    )
    with outputs.churn_report.publishing(
        tier=tier.value, **_get_report_thresholds(thresholds)
    ) as version:
        actions = [
            lambda: version.write(
                LISTING,
                _add_display_labels(
                    reports.churn_listing(customers), analytics, thresholds
                ),
            ),
            lambda: version.write(SUBTOTALS, subtotals),
            lambda: version.write(
                THRESHOLDS,
                _build_thresholds_table(outputs.spark, analytics, thresholds),
            ),
        ]
        run_concurrently(outputs.spark, actions)
    return version


def publish_segment_matrix(
    analytics: Analytics, outputs: Outputs, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Version:
    """Publish the segment matrix's ``cells``, pivot tables, ``insights`` and ``thresholds``."""
    tables = _build_matrix_tables(analytics.customers(thresholds), analytics)
    with outputs.segment_matrix.publishing(
        **_get_report_thresholds(thresholds)
    ) as version:
        version.write_all(
            {
                **tables,
                THRESHOLDS: _build_thresholds_table(
                    outputs.spark, analytics, thresholds
                ),
            }
        )
    return version


def publish_profile_reports(
    analytics: Analytics,
    profiles: DataFrame,
    outputs: Outputs,
    baseline: Thresholds = DEFAULT_THRESHOLDS,
) -> Version:
    """Publish the churn report and segment matrix for all customers under each of the ``profiles``.

    Runs as a single plan keyed by ``profile``. A profile's null thresholds default to ``baseline``.
    """
    by = ["profile"]
    profiles = reports.fill_profile_defaults(profiles, baseline)
    customers = materialize(
        reports.classify_by_profile(analytics.customers(baseline), profiles)
    )
    profile_thresholds = profiles.select(*by, struct("*").alias("limits"))
    listing = bulk_lookup_join(
        reports.churn_listing(customers, by), profile_thresholds, by
    )
    listing = _add_display_labels(
        listing.orderBy(*by, "section", "position"), analytics, col("limits")
    )
    subtotals = _build_subtotals(customers, analytics, by)
    with outputs.profile_reports.publishing() as version:
        version.write_all(
            {
                LISTING: listing.drop("limits"),
                SUBTOTALS: _to_single_sorted_partition(
                    subtotals, *by, "section", reports.status_sort_key()
                ),
                **_build_matrix_tables(customers, analytics, by),
                THRESHOLDS: profiles.withColumn("data_range", analytics.data_range()),
            }
        )
    return version


def publish_chart_data(
    analytics: Analytics, outputs: Outputs, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Version:
    """Publish the chart tables: Pareto curve and thresholds, concentration trend and heatmap."""
    customers = analytics.customers(thresholds)
    trend = concentration_trend(analytics.read(CONCENTRATION))

    def write_pareto() -> None:
        version.write("pareto_curve", pareto_curve(customers))
        version.write(
            "pareto_thresholds", pareto_thresholds(version.read("pareto_curve"))
        )

    with outputs.charts.publishing() as version:
        actions = [
            write_pareto,
            lambda: version.write("concentration_trend", trend),
            lambda: version.write(
                "segment_heatmap", reports.segment_heatmap(customers)
            ),
        ]
        run_concurrently(outputs.spark, actions)
    return version


def _get_report_thresholds(thresholds: Thresholds) -> dict[str, float]:
    """Return the four thresholds that the reports depend on."""
    return {name: getattr(thresholds, name) for name in THRESHOLD_PROFILES.names[1:]}


def _build_thresholds_table(
    spark: SparkSession, analytics: Analytics, thresholds: Thresholds
) -> DataFrame:
    threshold_cols = [
        lit(value).alias(name)
        for name, value in _get_report_thresholds(thresholds).items()
    ]
    data_range = analytics.data_range().alias("data_range")
    return spark.range(1, numPartitions=1).select(*threshold_cols, data_range)


def _add_display_labels(
    listing: DataFrame, analytics: Analytics, thresholds: Thresholds | Column
) -> DataFrame:
    labels = [
        *reports.line_labels(col("peak_share_pct")),
        *reports.rule_labels(thresholds),
    ]
    return listing.select("*", *labels, analytics.data_range().alias("data_range"))


def _build_subtotals(
    customers: DataFrame, analytics: Analytics, by: Sequence[str] = ()
) -> DataFrame:
    return reports.churn_subtotals(customers, by).select(
        "*",
        money_label(col("total_revenue")).alias("total_label"),
        money_label(col("avg_revenue")).alias("avg_label"),
        analytics.data_range().alias("data_range"),
    )


def _build_matrix_tables(
    customers: DataFrame, analytics: Analytics, by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    cells = materialize(reports.segment_matrix(customers, by))
    measures = {
        CUSTOMER_COUNTS: col("customers"),
        REVENUE_SUMS: col("lifetime_revenue"),
        REVENUE_LABELS: millions_label(col("lifetime_revenue")),
    }
    sort_keys = [*by, reports.tier_sort_key()]
    pivot_tables = {
        name: _to_single_sorted_partition(
            reports.pivot_by_status(cells, measure, by), *sort_keys
        )
        for name, measure in measures.items()
    }
    insights = reports.segment_insights(customers, by)
    insights = insights.withColumn("data_range", analytics.data_range())
    return {CELLS: cells, **pivot_tables, INSIGHTS: insights}


def _to_single_sorted_partition(df: DataFrame, *sort_keys: Column | str) -> DataFrame:
    """Sort into a single partition. Only for small tables, with one row per tier or status."""
    return df.repartition(1).sortWithinPartitions(*sort_keys)
