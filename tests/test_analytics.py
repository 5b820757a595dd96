"""Tests for the analytics operators on datasets small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ebbline.operators import concentration, reports
from ebbline.operators.book import RevenueLedger
from ebbline.operators.concentration import (
    rolling_concentration,
    rank_top_customers_by_window,
)
from ebbline.operators.pareto import pareto_curve, pareto_thresholds
from ebbline.operators.revenue import (
    pivot_by_customer,
    matrix_by_year,
    trailing_revenue,
)
from ebbline.operators.summary import (
    compute_base_metrics,
    customer_summary,
    top_ten_persistence,
)
from ebbline.queries.common import load_detail_book
from ebbline.schemas import REVENUE_DETAIL, THRESHOLD_PROFILES
from ebbline.sources.tables import read_table
from tests.support import (
    assert_tables_equal,
    make_detail_row,
    create_df,
    month,
    collect_sorted_rows,
)


def make_book(spark, rows) -> RevenueLedger:
    return RevenueLedger(
        create_df(spark, [make_detail_row(*row) for row in rows], REVENUE_DETAIL)
    )


@pytest.fixture(scope="module")
def irregular(spark) -> RevenueLedger:
    """Build a 14-month ledger: A buys monthly, B irregularly, C is fully refunded, D never buys."""
    monthly_rows = [("A", offset, 100) for offset in range(14)]
    irregular_rows = [("B", 0, 600), ("B", 3, 300), ("B", 13, 300)]
    return make_book(
        spark,
        [*monthly_rows, *irregular_rows, ("C", 5, 50), ("C", 5, -50), ("D", 2, 0)],
    )


def test_customer_summary_metrics(irregular):
    assert customer_summary(irregular).orderBy("customer").toArrow().to_pydict() == {
        "customer": ["A", "B", "C", "D"],
        "lifetime_revenue": [1400, 1200, 0, 0],
        "ttm_revenue_last": [1200, 600, 0, 0],
        "t24m_revenue_last": [None] * 4,
        "t36m_revenue_last": [None] * 4,
        "first_purchase_month": [month(0), month(0), month(5), None],
        "last_purchase_month": [month(13), month(13), month(5), None],
        "active_months": [14, 3, 1, 0],
        "active_quarters": [5, 3, 1, 0],
        "active_years": [2, 2, 1, 0],
        "tenure_months": [14, 14, 1, 0],
        "activity_ratio": [1, 3 / 14, 1, 0],
        "avg_gap_months": [0, 5.5, 0, 0],
        "max_gap_months": [0, 9, 0, 0],
        "reactivations": [0, 2, 0, 0],
        "is_repeat_customer": [True, True, False, False],
        "peak_ttm_share": [0.8, 3 / 7, 0, 0],
        "top10_ttm_persistence": [1, 1, 1, 1],
        "months_since_last_purchase": [0, 0, 8, None],
        "status": ["Active", "Active", "Inactive", "Churned"],
        "is_high_value": [True, True, False, False],
        "segment": ["Mid Value", "Mid Value", "", ""],
    }


def test_customer_summary_accepts_double_typed_revenue(irregular):
    double_df = irregular.revenue.withColumn("revenue", col("revenue").cast("double"))
    assert_tables_equal(
        customer_summary(RevenueLedger(double_df)), customer_summary(irregular)
    )


def test_concentration_is_null_for_incomplete_windows(irregular):
    columns = rolling_concentration(irregular).orderBy("date").toArrow().to_pydict()
    assert columns["total_trailing_12m"] == [0] * 11 + [2100, 1500, 1800]
    assert columns["top1_customer_trailing_12m"] == [None] * 11 + ["A"] * 3
    assert columns["top1_share_trailing_12m"] == [None] * 11 + [4 / 7, 0.8, 2 / 3]
    assert columns["total_trailing_24m"] == [0] * 14


def test_pareto_thresholds(irregular):
    thresholds_df = pareto_thresholds(pareto_curve(irregular.histories))
    assert collect_sorted_rows(thresholds_df) == [(50, 1, 25.0), (80, 2, 50.0)]


def test_pareto_thresholds_are_inclusive(spark):
    histories_df = make_book(spark, [("A", 0, "4.52"), ("B", 0, "1.13")]).histories
    assert collect_sorted_rows(pareto_thresholds(pareto_curve(histories_df), [80])) == [
        (80, 1, 50.0)
    ]


def test_pivot_creates_one_column_per_selected_customer(irregular):
    pivot_df = pivot_by_customer(irregular, ["B", "Unknown Inc."])
    assert pivot_df.columns == ["date", "B", "Unknown Inc."]
    amounts = {0: 600, 3: 300, 13: 300}
    assert collect_sorted_rows(pivot_df) == [
        (month(offset), amounts.get(offset, 0), 0) for offset in range(14)
    ]


def test_missing_months_are_skipped_in_windows_but_counted_in_gaps(spark):
    ledger = make_book(spark, [("A", 0, 1), ("A", 1, 2), ("A", 5, 4)])
    assert [row[-1] for row in collect_sorted_rows(trailing_revenue(ledger, [2]))] == [
        None,
        3,
        6,
    ]
    assert collect_sorted_rows(
        ledger.histories.select("max_gap_months", "tenure_months")
    ) == [(3, 6)]


def test_refunds_can_make_shares_null_or_greater_than_one(spark):
    rows = [
        ("A", 0, 100),
        ("C", 0, -40),
        ("A", 1, 10),
        ("B", 1, -30),
        ("B", 2, 5),
        ("C", 2, -5),
    ]
    result_df = rolling_concentration(
        make_book(spark, rows), windows=[1], top_counts=[1, 2, 5]
    )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (60, "A", 100, 5 / 3, 5 / 3, 1.0),
        (-20, "A", 10, None, None, None),
        (0, None, None, None, None, None),
    ]


def test_warmup_months_rank_customers_alphabetically(spark):
    rows = [
        (f"C{amount:02}", offset, amount)
        for amount in range(1, 13)
        for offset in range(12)
    ]
    ledger = make_book(spark, rows)
    persistence_rows = collect_sorted_rows(top_ten_persistence(ledger))
    assert [row[1:] for row in persistence_rows] == [(0, 11 / 12)] * 2 + [
        (1, 1)
    ] * 8 + [(1, 1 / 12)] * 2
    summary_df = customer_summary(ledger, count_warmup=True).select(
        "customer", "top10_ttm_persistence"
    )
    assert collect_sorted_rows(summary_df) == [
        (customer, with_warmup) for customer, _, with_warmup in persistence_rows
    ]


def test_sums_are_exact_beyond_double_precision(spark):
    large_amount = 10**21
    rows = [("A", 0, large_amount), ("B", 0, large_amount), ("B", 0, "0.000001")]
    ranked_df = rank_top_customers_by_window(make_book(spark, rows), [1]).select(
        "position", "customer"
    )
    assert collect_sorted_rows(ranked_df) == [(1, "B"), (2, "A")]


def test_top_customers_do_not_depend_on_pruning_sample_size(spark, sample, monkeypatch):
    ledger = load_detail_book(spark, sample)
    baseline_df = rank_top_customers_by_window(ledger)
    monkeypatch.setattr(concentration, "PACEMAKERS_PER_PLACE", 1)
    assert_tables_equal(rank_top_customers_by_window(ledger), baseline_df)


@pytest.mark.parametrize(
    "operator", [customer_summary, rolling_concentration, matrix_by_year]
)
def test_grouped_ledger_matches_per_source_ledgers(spark, awkward, operator):
    revenue_df = read_table(spark, awkward, "revenue_long").withColumnRenamed(
        "customer_raw", "customer"
    )
    grouped_df = operator(RevenueLedger(revenue_df, by=["source"]))
    for source in ("steady", "shrinking", "young"):
        source_filter = col("source") == source
        assert_tables_equal(
            grouped_df.filter(source_filter).drop("source"),
            operator(RevenueLedger(revenue_df.filter(source_filter))),
        )


def test_threshold_scenarios_cover_all_customers_with_many_profiles(spark, irregular):
    profiles = [
        (f"p{threshold}", None, None, threshold, None) for threshold in range(200)
    ]
    scenarios_df = reports.threshold_scenarios(
        compute_base_metrics(irregular), create_df(spark, profiles, THRESHOLD_PROFILES)
    )
    totals_df = scenarios_df.groupBy("profile").agg(
        F.sum("customers"), F.sum("reclassified")
    )
    assert collect_sorted_rows(totals_df) == sorted(
        (f"p{threshold}", 4, int(threshold >= 8)) for threshold in range(200)
    )
