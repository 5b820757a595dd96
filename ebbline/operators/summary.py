"""Build the customer summary: revenue, activity, concentration and classification per customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    desc_nulls_last,
    greatest,
    least,
    lit,
    size,
    transform,
    when,
)

from ebbline.functions.classes import is_high_value, segment, status
from ebbline.functions.money import safe_divide
from ebbline.functions.months import month_diff
from ebbline.operators.book import (
    TTM,
    WINDOWS,
    RevenueLedger,
    complete_windows,
    trailing_revenue_sum,
)
from ebbline.operators.concentration import rank_top_customers_by_window
from ebbline.operators.ranking import limit_per_group, rank_top_rows
from ebbline.operators.revenue import latest_window_column
from ebbline.thresholds import DEFAULT_THRESHOLDS, Thresholds

METRICS = [
    "lifetime_revenue",
    *map(latest_window_column, WINDOWS),
    "first_purchase_month",
    "last_purchase_month",
    "active_months",
    "active_quarters",
    "active_years",
    "tenure_months",
    "activity_ratio",
    "avg_gap_months",
    "max_gap_months",
    "reactivations",
    "is_repeat_customer",
    "peak_ttm_share",
    "top10_ttm_persistence",
]
CLASSIFICATION_COLUMNS = [
    "months_since_last_purchase",
    "status",
    "is_high_value",
    "segment",
]

PERSISTENCE_TOP_N = 10
TOP_LIST_LENGTH = 25
# Maps each published top-customer table to the metric it is ranked by.
TOP_LISTS = {
    "top_customers_lifetime": "lifetime_revenue",
    "top_customers_ttm": "ttm_revenue_last",
    "top_customers_peak_share": "peak_ttm_share",
}


def compute_base_metrics(book: RevenueLedger) -> DataFrame:
    """Compute the metrics that need no ranking: recency and all `METRICS` except persistence."""
    return _base_metrics_from_histories(book, book.histories)


def _base_metrics_from_histories(
    book: RevenueLedger, histories: DataFrame
) -> DataFrame:
    def ttm_share(window: Column) -> Column:
        # Most windows fall outside a customer's purchase history, so skip the sum for those.
        overlaps = (window.month_idx - col("first_idx")).between(
            0, size("running") + TTM
        )
        ttm_revenue = when(
            overlaps, trailing_revenue_sum(window.month_idx, TTM).cast("double")
        ).otherwise(0.0)
        return safe_divide(ttm_revenue, window.total)

    def cast_total_to_double(window: Column) -> Column:
        return window.withField("total", window.total.cast("double"))

    month_count = col("month_count")
    latest_window_revenue = {
        latest_window_column(length): when(
            month_count >= length, trailing_revenue_sum(month_count, length)
        )
        for length in WINDOWS
    }
    windows = transform(complete_windows([TTM]), cast_total_to_double).alias("windows")
    return book.with_facts(histories, "month_count", "data_end", windows).withColumns(
        {
            **latest_window_revenue,
            "peak_ttm_share": array_max(transform("windows", ttm_share)),
            "months_since_last_purchase": month_diff("last_purchase_month", "data_end"),
        }
    )


def classify(
    customers: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Derive ``status``, ``is_high_value`` and ``segment`` from each customer's metrics."""
    classification = {
        "status": status(col("months_since_last_purchase"), thresholds),
        "is_high_value": is_high_value(thresholds),
    }
    return customers.withColumns(classification).withColumn(
        "segment", segment(thresholds)
    )


def _with_persistence(
    book: RevenueLedger, customers: DataFrame, leaders: DataFrame | None
) -> DataFrame:
    """Add the count of TTM top-ten appearances (``places``) and its ratio to all complete windows."""
    if leaders is None:
        leaders = rank_top_customers_by_window(book, [TTM], PERSISTENCE_TOP_N)
    join_keys = [*book.by, "customer"]
    top_ten_counts = (
        leaders.filter(
            (col("window_months") == TTM) & (col("position") <= PERSISTENCE_TOP_N)
        )
        .groupBy(*join_keys)
        .agg(count("*").alias("places"))
    )
    window_count = greatest(col("month_count") - (TTM - 1), lit(1))
    return (
        customers.join(top_ten_counts, join_keys, "left")
        .fillna({"places": 0})
        .withColumn("top10_ttm_persistence", col("places") / window_count)
    )


def _with_warmup_persistence(
    book: RevenueLedger, customers: DataFrame, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the persistence over all months, including the 11-month warm-up."""
    join_keys = [*book.by, "customer"]
    names = book.stored_histories.select(*join_keys, lit(True).alias("is_first"))
    warmup_top_ten = limit_per_group(names, ["customer"], PERSISTENCE_TOP_N, book.by)
    warmup_months = when(col("is_first"), least("month_count", lit(TTM - 1))).otherwise(
        0
    )
    persistence = (col("places") + warmup_months) / col("month_count")
    return customers.join(warmup_top_ten, join_keys, "left").withColumn(
        output_col, persistence
    )


def top_ten_persistence(book: RevenueLedger) -> DataFrame:
    """Compute the fraction of windows in which each customer ranked in the top ten by TTM revenue.

    ``persistence_with_warmup`` also counts the first eleven months, when no customer has TTM
    revenue yet and ranking falls back to name order. Use it to compare with results computed that way.
    """
    key_cols = [*book.by, "customer"]
    customers = book.with_facts(book.stored_histories.select(*key_cols), "month_count")
    metrics = _with_warmup_persistence(
        book, _with_persistence(book, customers, None), "persistence_with_warmup"
    )
    return metrics.select(*key_cols, "top10_ttm_persistence", "persistence_with_warmup")


def customer_summary(
    book: RevenueLedger,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    leaders: DataFrame | None = None,
    count_warmup: bool = False,
) -> DataFrame:
    """Return `METRICS` and `CLASSIFICATION_COLUMNS` for all customers, even those with no purchases.

    Pass ``leaders`` to reuse a `rank_top_customers_by_window` result that covers the TTM top ten.
    ``count_warmup`` includes the warm-up months in persistence; see `top_ten_persistence`.
    """
    metrics = _with_persistence(
        book, _base_metrics_from_histories(book, book.stored_histories), leaders
    )
    if count_warmup:
        metrics = _with_warmup_persistence(book, metrics, "top10_ttm_persistence")
    return classify(metrics, thresholds).select(
        *book.by, "customer", *METRICS, *CLASSIFICATION_COLUMNS
    )


def top_customers(
    summary: DataFrame,
    metric: str,
    limit: int = TOP_LIST_LENGTH,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``limit`` customers by ``metric``, with all their `METRICS`."""
    ranked = rank_top_rows(summary, [desc_nulls_last(metric), "customer"], limit, by)
    return ranked.select(*by, "position", "customer", *METRICS)
