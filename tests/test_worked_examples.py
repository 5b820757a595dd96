"""Query tests on datasets small enough to verify by hand. All names are fictional."""

import datetime

import pytest

from ebbline.queries import concentration, customers, lifecycle, names, reports, runs
from tests.support import (
    make_detail_row,
    timestamp_at_hour,
    month,
    collect_sorted_rows,
    write_tables,
)

HIGH = "HIGH VALUE CUSTOMERS"
OTHER = "OTHER CUSTOMERS"


def book(data_dir, purchases, months=()):
    """Write each customer's monthly revenue to ``data_dir``, adding zero rows for ``months``."""
    rows = [
        make_detail_row(name, *entry)
        for name, amounts in purchases.items()
        for entry in amounts.items()
    ]
    zero_revenue_rows = [
        make_detail_row(next(iter(purchases)), offset, 0) for offset in months
    ]
    return write_tables(data_dir, revenue_detail=rows + zero_revenue_rows)


def make_revenue_line(name, offset, revenue, source="north"):
    return *make_detail_row(name, offset, revenue), source


@pytest.fixture(scope="module")
def four_dates(tmp_path_factory):
    """Dataset with purchases in January and August 2020, September 2021 and January 2022."""
    purchases = {
        "A": {0: 10, 7: 20, 20: 30},
        "B": {0: 70, 24: 5},
        "C": {20: 10, 24: 15},
    }
    purchases["NEVER"] = {0: 0}
    return book(tmp_path_factory.mktemp("dates"), purchases)


def test_status_transitions(spark, four_dates):
    assert collect_sorted_rows(lifecycle.status_transitions(spark, four_dates)) == [
        (month(0), "New", "Active", 2),
        (month(7), "Active", "Active", 1),
        (month(7), "Active", "Inactive", 1),
        (month(20), "Active", "Active", 1),
        (month(20), "Inactive", "Churned", 1),
        (month(20), "New", "Active", 1),
        (month(24), "Active", "Active", 2),
        (month(24), "Churned", "Active", 1),
    ]


def test_reactivation_events(spark, four_dates):
    assert collect_sorted_rows(lifecycle.reactivation_events(spark, four_dates)) == [
        ("A", month(7), month(0), 6, "Active", 20),
        ("A", month(20), month(7), 12, "Inactive", 30),
        ("B", month(24), month(0), 23, "Churned", 5),
        ("C", month(24), month(20), 3, "Active", 15),
    ]


def test_cohort_retention(spark, four_dates):
    assert collect_sorted_rows(lifecycle.cohort_retention(spark, four_dates)) == [
        (2020, 2020, 2, 2, 1.0, 100),
        (2020, 2021, 2, 1, 0.5, 30),
        (2020, 2022, 2, 1, 0.5, 5),
        (2021, 2021, 1, 1, 1.0, 10),
        (2021, 2022, 1, 1, 1.0, 15),
    ]


def test_repeat_revenue_by_year(spark, four_dates):
    assert collect_sorted_rows(lifecycle.repeat_revenue_by_year(spark, four_dates)) == [
        (2020, "New", 2, 100, 1.0),
        (2021, "Continuing", 1, 30, 0.75),
        (2021, "New", 1, 10, 0.25),
        (2022, "Continuing", 1, 15, 0.75),
        (2022, "Returning", 1, 5, 0.25),
    ]


class TestRevenueBridge:
    """Columns: year, months, opening, uncompared, new, returned, up, down, lapsed, closing."""

    def test_partial_last_year_is_not_counted_as_contraction_or_lapse(
        self, spark, tmp_path
    ):
        purchases = {"FLAT": dict.fromkeys(range(21), 10), "DECEMBER": {11: 500}}
        assert collect_sorted_rows(
            lifecycle.revenue_bridge(spark, book(tmp_path, purchases))
        ) == [
            (2020, 12, 0, 0, 620, 0, 0, 0, 0, 620),
            (2021, 9, 620, -530, 0, 0, 0, 0, 0, 90),
        ]

    def test_partial_first_year_is_not_counted_as_expansion(self, spark, tmp_path):
        purchases = {"FLAT": dict.fromkeys(range(6, 24), 10)}
        purchases |= {"UP": {8: 1, 20: 4}, "DOWN": {9: 7, 23: 2}}
        assert collect_sorted_rows(
            lifecycle.revenue_bridge(spark, book(tmp_path, purchases))
        ) == [
            (2020, 6, 0, 0, 68, 0, 0, 0, 0, 68),
            (2021, 12, 68, 60, 0, 0, 3, -5, 0, 126),
        ]

    def test_missing_year_reports_lapsed_then_returned_revenue(self, spark, tmp_path):
        purchases = {"A": {0: 100, 35: 40}, "B": {30: 5}}
        assert collect_sorted_rows(
            lifecycle.revenue_bridge(spark, book(tmp_path, purchases))
        ) == [
            (2020, 1, 0, 0, 100, 0, 0, 0, 0, 100),
            (2021, 0, 100, 0, 0, 0, 0, 0, -100, 0),
            (2022, 2, 0, 0, 5, 40, 0, 0, 0, 45),
        ]


def test_year_versus_trailing_rank(spark, tmp_path):
    data_dir = book(
        tmp_path, {"RARE": {0: 100}, "STEADY": {0: 5, 12: 5, 24: 5}}, range(36)
    )
    assert collect_sorted_rows(
        lifecycle.year_versus_trailing_rank(spark, data_dir)
    ) == [
        (2022, "RARE", 0, 100, 2, 1, 1),
        (2022, "STEADY", 5, 15, 1, 2, -1),
    ]


@pytest.fixture(scope="module")
def two_tiers(tmp_path_factory):
    """Dataset with too few months for a trailing share, so tiers use only lifetime revenue."""
    purchases = {"A": {30: 3_000_000}, "B": {24: 1_000_000}, "C": {11: 5_000_000}}
    purchases |= {"D": {23: 999_999}, "E": {12: 1}, "F": {0: 0}}
    return book(tmp_path_factory.mktemp("tiers"), purchases)


def test_churn_subtotals(spark, two_tiers):
    assert collect_sorted_rows(reports.churn_subtotals(spark, two_tiers)) == [
        (HIGH, "Active", 2, 4e6, 2e6),
        (HIGH, "Churned", 1, 5e6, 5e6),
        (HIGH, "Total", 3, 9e6, None),
        (OTHER, "Churned", 1, 0, 0),
        (OTHER, "Inactive", 2, 1e6, 5e5),
        (OTHER, "Total", 3, 1e6, None),
    ]


def test_segment_insights(spark, two_tiers):
    expected = (6, 1e7, 3, 9e6, 50, 90, 2, 4e6, 0, 0, 1, 5e6)
    assert collect_sorted_rows(reports.segment_insights(spark, two_tiers)) == [expected]


def test_segment_heatmap(spark, two_tiers):
    assert collect_sorted_rows(reports.segment_heatmap(spark, two_tiers)) == [
        ("High Value", "Active", 2, 4),
        ("High Value", "Churned", 1, 5),
        ("High Value", "Inactive", 0, 0),
        ("Other", "Active", 0, 0),
        ("Other", "Churned", 1, 0),
        ("Other", "Inactive", 2, 1),
    ]


@pytest.fixture(scope="module")
def split_name(tmp_path_factory):
    """Twelve-month dataset in which the largest customer appears under two names."""
    lines = [
        make_revenue_line("Acme", 0, 30),
        make_revenue_line("acme  inc", 5, 30),
        make_revenue_line("Zeta", 11, 40),
    ]
    lines += [make_revenue_line("Zeta", offset, 0) for offset in range(12)] + [
        make_revenue_line("Zeta", 3, 0, "south")
    ]
    return write_tables(
        tmp_path_factory.mktemp("names"),
        revenue_long=lines,
        prior_master=[(1, "ACME INC", "ACME", None)],
        master_edits=[
            (1, timestamp_at_hour(0), "ACME INC", None),
            (2, timestamp_at_hour(0), "ZETA", "Zeta Group"),
        ],
    )


def test_consolidation_impact(spark, split_name):
    assert collect_sorted_rows(
        concentration.consolidation_impact(spark, split_name)
    ) == [
        ("after", month(11), 100, 2, 0.6, 1.0),
        ("before", month(11), 100, 3, 0.4, 1.0),
    ]


def test_workbook_concentration(spark, split_name):
    assert collect_sorted_rows(
        concentration.workbook_concentration(spark, split_name)
    ) == [
        ("north", month(11), 3, 100, "ZETA", 0.4, 1.0, 1.0),
        ("south", month(3), 1, 0, None, None, None, None),
    ]


def test_run_comparison(spark, split_name):
    assert [
        row[:4] + row[6:8]
        for row in collect_sorted_rows(runs.run_comparison(spark, split_name))
    ] == [
        ("ACME", "changed", 60, 30, "Active", "Inactive"),
        ("ACME INC", "added", None, 30, None, "Active"),
        ("ZETA", "removed", 40, None, "Active", None),
        ("Zeta Group", "added", None, 40, None, "Active"),
    ]


def test_order_customer_status(spark, tmp_path):
    def make_order(customer_key, offset, price):
        return (
            customer_key,
            price,
            datetime.datetime.combine(month(offset), datetime.time(9)),
        )

    orders = [
        make_order(1, 0, 10.0),
        make_order(2, 14, 2.5),
        make_order(3, 20, 7.0),
        make_order(4, 20, float("nan")),
    ]
    customer_rows = [(1, "Acme"), (2, " ACME "), (3, "Zeta"), (4, "Idle"), (5, " ")]
    data_dir = write_tables(
        tmp_path, orders=[*orders, make_order(5, 40, 1.0)], customer=customer_rows
    )
    assert collect_sorted_rows(customers.order_customer_status(spark, data_dir)) == [
        ("ACME", 12.5, 2.5, 2, month(14), 6, "Active"),
        ("IDLE", 0, 0, 0, None, None, "Churned"),
        ("ZETA", 7, 7, 1, month(20), 0, "Active"),
    ]


def test_new_name_matches_includes_unnormalized_master_names(spark, tmp_path):
    prior_mapping = {
        "acme inc": "Acme Group",
        "ABCDEFGH": "FAR",
        "ABCDEFGX INC": "NEAR",
        "ZETA": "ZETA",
    }
    data_dir = write_tables(
        tmp_path,
        revenue_long=[
            make_revenue_line(name, 0, 1)
            for name in ("Acme Inc", "abcdefgx", "Zeta", "Quux")
        ],
        prior_master=[
            (i, *entry, None) for i, entry in enumerate(prior_mapping.items())
        ],
    )
    assert collect_sorted_rows(names.new_name_matches(spark, data_dir)) == [
        ("ABCDEFGX", "ABCDEFGX INC", "HIGH", 0.8, "NEAR"),
        ("ACME INC", "acme inc", "HIGH", 1.0, "Acme Group"),
        ("QUUX", None, None, None, None),
    ]


def test_match_review_queue(spark, tmp_path):
    links = [
        ("A", "B", "LOW", None),
        ("B", "A", "MEDIUM", None),
        ("A", "C", "HIGH", None),
    ]
    links += [
        ("C", "A", "LOW", False),
        ("A", "A", "HIGH", None),
        ("D", "B", "high", None),
    ]
    data_dir = write_tables(
        tmp_path,
        name_links=[(link_id, *link) for link_id, link in enumerate(links)],
        revenue_detail=[
            make_detail_row("A", 0, 5),
            make_detail_row("A", 0, 5),
            make_detail_row("B", 1, -2),
        ],
    )
    assert collect_sorted_rows(names.match_review_queue(spark, data_dir)) == [
        ("A", "B", "MEDIUM", 10, -2),
        ("B", "A", "MEDIUM", -2, 10),
        ("B", "D", None, -2, 0),
        ("D", "B", None, 0, -2),
    ]
