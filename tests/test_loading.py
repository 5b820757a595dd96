"""Tests for loading messy sheets, checked against hand-computed results."""

import pytest
from pyspark.sql.functions import spark_partition_id

from ebbline.errors import InvalidInputError
from ebbline.operators.sheets import flatten_sheets, detect_sheet_layouts
from ebbline.plans.loading import QUARANTINE, REJECTED, load_sheets, validate_sheets
from ebbline.schemas import SHEET_ROWS
from tests.support import create_df, sort_rows, month, collect_sorted_rows

VALID_ROWS = [
    ("a", "2020", 0, ["Revenue report"]),
    ("a", "2020", 2, [None, "Name of Customer", "Jan", "February", " MAR ", "Total"]),
    ("a", "2020", 3, [None, " Acme  Inc ", "100", "-", "50.5", "150.5"]),
    ("a", "2020", 4, [None, "acme", "1,200", "20"]),
    ("a", "2020", 5, [None, None, "9", "9", "9", "27"]),
    ("a", "2020", 6, [None, "Grand Total", "100", "20", "50.5", "170.5"]),
    ("a", "2021", 0, ["name of customer", "Jan", "Feb", "Sept"]),
    ("a", "2021", 1, ["ACME INC", "10", "5", "0"]),
    ("a", "2021", 2, ["Beta LLC", "—", "-5", "0"]),
    ("a", "Notes", 0, ["ignored"]),
]
INVALID_ROWS = [
    ("notes", "Notes", 0, ["Name of Customer", "Jan"]),
    ("deep", "2020", 60, ["Name of Customer", "Jan"]),
    ("deep", "2021", 0, ["Name of Customer", "Jan-21"]),
    ("deep", "2022", 0, ["Name of Customer", "Jan"]),
    ("deep", "2022", 1, ["Gamma", "7"]),
    ("broken", None, None, None),
]
EXPECTED_ERRORS = [
    ("broken", None, "unreadable"),
    ("deep", "2020", "no_header"),
    ("deep", "2021", "no_month_column"),
    ("notes", None, "no_year_sheet"),
]


def test_valid_workbooks_load_through_last_month_with_revenue(spark):
    loaded = load_sheets(create_df(spark, VALID_ROWS + INVALID_ROWS, SHEET_ROWS))
    assert collect_sorted_rows(
        loaded.revenue.select("date", "customer_raw", "customer", "revenue")
    ) == [
        (month(0), "Acme  Inc", "ACME INC", 100),
        (month(0), "acme", "ACME", 0),
        (month(1), "Acme  Inc", "ACME INC", 0),
        (month(1), "acme", "ACME", 20),
        (month(2), "Acme  Inc", "ACME INC", 50.5),
        (month(2), "acme", "ACME", 0),
        (month(12), "ACME INC", "ACME INC", 10),
        (month(12), "Beta LLC", "BETA LLC", 0),
    ]
    assert collect_sorted_rows(loaded.faults) == EXPECTED_ERRORS


def test_validation_quarantines_entire_workbooks(spark, outputs):
    version = validate_sheets(
        create_df(spark, VALID_ROWS + INVALID_ROWS, SHEET_ROWS), outputs
    )
    assert collect_sorted_rows(version.read(REJECTED)) == EXPECTED_ERRORS
    assert collect_sorted_rows(version.read(QUARANTINE)) == sort_rows(INVALID_ROWS)


def test_strict_mode_raises_on_any_validation_error(spark, outputs):
    validate_sheets(create_df(spark, VALID_ROWS, SHEET_ROWS), outputs, strict=True)
    rows_df = create_df(spark, VALID_ROWS + INVALID_ROWS, SHEET_ROWS)
    with pytest.raises(
        InvalidInputError, match="4 fault.*broken unreadable; deep 2020 no_header"
    ):
        validate_sheets(rows_df, outputs, strict=True)
    assert (
        collect_sorted_rows(outputs.validation.current().read(REJECTED))
        == EXPECTED_ERRORS
    )
    with pytest.raises(InvalidInputError):
        load_sheets(rows_df, strict=True)


def test_long_sheet_is_spread_across_partitions(spark, scattered):
    data_rows = [("a", "2020", 700 * n, ["Acme", "1"]) for n in range(1, 301)]
    rows_df = create_df(
        spark, [("a", "2020", 0, ["Name of Customer", "Jan"]), *data_rows], SHEET_ROWS
    )
    flattened_df = flatten_sheets(rows_df, detect_sheet_layouts(rows_df))
    partition_sizes = [
        count
        for _, count in flattened_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300 and max(partition_sizes) < 100
