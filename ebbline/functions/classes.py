"""Classify customers by churn status, value tier and segment, using their summary columns.

``thresholds`` is a `Thresholds`, or a struct column with the same fields for per-row thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, lit, nullifzero, when

from ebbline.thresholds import Thresholds

ACTIVE, INACTIVE, CHURNED = STATUSES = ["Active", "Inactive", "Churned"]


def status(months_since: Column, thresholds: Thresholds | Column) -> Column:
    """Return the status by months since the last purchase. Null (no purchases) means churned."""
    return (
        when(months_since <= thresholds.active_max, ACTIVE)
        .when(months_since <= thresholds.inactive_max, INACTIVE)
        .otherwise(CHURNED)
    )


def is_high_value(thresholds: Thresholds | Column) -> Column:
    """Return whether lifetime revenue or peak TTM share meets its threshold. Never null."""
    has_high_revenue = col("lifetime_revenue") >= thresholds.lifetime_revenue_min
    has_high_share = col("peak_ttm_share") >= thresholds.peak_ttm_share_min
    return coalesce(has_high_revenue | has_high_share, lit(False))


def segment(thresholds: Thresholds) -> Column:
    """Return an active customer's current value segment, or an empty string for other customers."""
    ttm_revenue = col("ttm_revenue_last")
    is_established = (col("tenure_months") >= thresholds.strategic_tenure_min) | (
        col("lifetime_revenue") >= thresholds.strategic_lifetime_min
    )
    return (
        when(col("status") != ACTIVE, "")
        .when(
            (ttm_revenue >= thresholds.strategic_ttm_min) & is_established, "Strategic"
        )
        .when(ttm_revenue >= thresholds.high_value_ttm_min, "High Value")
        .otherwise("Mid Value")
    )


def rank_by_order(value: Column | str, ordering: list[str]) -> Column:
    """Return the 1-based position of ``value`` in ``ordering`` as a sort key, or null if absent."""
    column = col(value) if isinstance(value, str) else value
    return nullifzero(array_position(lit(ordering), column))
