"""Tests that approximate queries match exact results within their documented error bounds."""

from math import ceil, floor

import pytest

from ebbline.queries import concentration_sql, lifecycle_sql
from ebbline.queries.concentration import pareto_curve_approx
from ebbline.queries.lifecycle import active_customers_approx
from tests.support import collect_sorted_rows, run_duckdb_sql

DATASETS = ["large_sample", "awkward", "brief", "empty"]


@pytest.mark.parametrize("folder", DATASETS)
def test_approx_active_customer_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_rows = collect_sorted_rows(
        run_duckdb_sql(lifecycle_sql.EXACT_ACTIVE_CUSTOMERS, data_dir)
    )
    approx_rows = collect_sorted_rows(active_customers_approx(spark, data_dir))
    for (*exact_window, exact_count), (*approx_window, approx_count) in zip(
        exact_rows, approx_rows, strict=True
    ):
        assert exact_window == approx_window
        assert abs(approx_count - exact_count) <= (
            max(0.05 * exact_count, 2) if exact_count else 0
        )


@pytest.mark.parametrize("folder", DATASETS)
def test_approx_pareto_points_lie_on_exact_curve(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_table = run_duckdb_sql(concentration_sql.PARETO_CURVE, data_dir)
    exact_curve = exact_table.sort_by("customer_rank").to_pylist()
    approx_points = collect_sorted_rows(pareto_curve_approx(spark, data_dir))
    assert [point[0] for point in approx_points] == (
        list(range(1, 101)) if exact_curve else []
    )
    cutoffs = [point[1] for point in approx_points]
    assert cutoffs == sorted(cutoffs, reverse=True)
    rank_tolerance = floor(1 + len(exact_curve) / 1000)
    for customer_pct, cutoff, revenue_pct in approx_points:
        target_rank = ceil(len(exact_curve) * customer_pct / 100)
        candidate_rows = exact_curve[
            max(target_rank - rank_tolerance, 1) - 1 : target_rank + rank_tolerance
        ]
        assert any(
            (row["lifetime_revenue"], row["revenue_pct"])
            == pytest.approx((cutoff, revenue_pct))
            for row in candidate_rows
        )
