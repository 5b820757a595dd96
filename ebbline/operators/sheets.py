"""From raw sheet rows (source, sheet, row_idx, cells) to one row per customer line and month.

A revenue sheet is named by its year. Somewhere near its top is a header with a customer column
and month columns; titles, totals and further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    floor,
    get,
    inline,
    inline_outer,
    lit,
    lower,
    make_date,
    octet_length,
    size,
    struct,
    transform,
    when,
)

from ebbline.functions.money import amount
from ebbline.functions.months import parse_month_label
from ebbline.functions.names import normalize_name, trim_whitespace
from ebbline.operators.joins import (
    bulk_lookup_join,
    lookup_join,
    join_ledger_attributes,
)
from ebbline.session import materialize

SHEET_KEY = ["source", "sheet"]
YEAR_SHEET_PATTERN = r"\A[0-9]{4}\z"
HEADER_SEARCH_ROWS = 60
# Rows meet their layout in blocks of this many, so that a very long sheet is spread over tasks.
ROWS_PER_BLOCK = 2048

# Cell texts with a meaning, compared in lower case: the heading of the customer column, names
# that stand for "no name", and names of total lines.
CUSTOMER_HEADER = "name of customer"
BLANK_NAMES = ["", "nan"]
TOTAL_NAMES = ["total", "totals", "grand total"]


def _normalize_cell(cell: Column) -> Column:
    return lower(trim_whitespace(cell))


def _row_block_id() -> Column:
    return floor(col("row_idx") / ROWS_PER_BLOCK)


def _is_customer_header(cell: Column) -> Column:
    # The length alone rules out the amounts, which are most cells.
    return (octet_length(cell) >= len(CUSTOMER_HEADER)) & (
        _normalize_cell(cell) == CUSTOMER_HEADER
    )


def detect_sheet_layouts(rows: DataFrame) -> DataFrame:
    """One row per sheet: ``year``, ``header_row``, ``customer_column`` and ``month_columns``.

    The year is null unless the sheet is named by one, and the rest is null without a header.
    ``month_columns`` lists (month_column, label, date); positions count from 0. ``blocks`` lists
    the blocks in which the sheet has rows.
    """
    year = when(col("sheet").rlike(YEAR_SHEET_PATTERN), col("sheet").try_cast("int"))
    may_be_header = col("year").isNotNull() & (col("row_idx") < HEADER_SEARCH_ROWS)
    is_header = may_be_header & exists("cells", _is_customer_header)
    headers = (
        rows.withColumn("year", year)
        .withColumn("header", when(is_header, struct("row_idx", "cells")))
        .groupBy(*SHEET_KEY, "year")
        .agg(
            F.min("header").alias("header"),
            collect_set(_row_block_id()).alias("blocks"),
        )
    )

    def binding(label: Column, position: Column) -> Column:
        date = make_date("year", parse_month_label(_normalize_cell(label)), lit(1))
        return struct(
            position.alias("month_column"), label.alias("label"), date.alias("date")
        )

    customer_column = (
        array_position(transform("header.cells", _is_customer_header), True) - 1
    )
    bindings = transform("header.cells", binding)
    return headers.select(
        *SHEET_KEY,
        "year",
        col("header.row_idx").alias("header_row"),
        customer_column.cast("int").alias("customer_column"),
        F.filter(bindings, lambda column: column.date.isNotNull()).alias(
            "month_columns"
        ),
        "blocks",
    )


def explode_month_columns(layouts: DataFrame) -> DataFrame:
    """One row per month column of each sheet, with the month it stands for."""
    return layouts.select(
        *SHEET_KEY, "header_row", "customer_column", inline("month_columns")
    )


def find_workbook_errors(layouts: DataFrame) -> DataFrame:
    """Every reason (source, sheet, error) for which a workbook cannot be loaded."""
    sheet_error = when(col("header_row").isNull(), "no_header").when(
        size("month_columns") == 0, "no_month_column"
    )
    of_sheets = layouts.dropna(subset="year").select(
        *SHEET_KEY, sheet_error.alias("error")
    )
    file_error = when(count("sheet") == 0, "unreadable").when(
        count("year") == 0, "no_year_sheet"
    )
    of_files = layouts.groupBy("source").agg(file_error.alias("error"))
    return of_sheets.unionByName(of_files, allowMissingColumns=True).dropna(
        subset="error"
    )


def classify_rows(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add to each row its sheet's layout, the name on it (``customer_raw``) and ``row_kind``."""
    name = lower("customer_raw")
    row_kind = (
        when(col("year").isNull(), "other_sheet")
        .when(col("header_row").isNull(), "no_header")
        .when(col("row_idx") < col("header_row"), "above_header")
        .when(col("row_idx") == col("header_row"), "header")
        .when(coalesce(name, lit("")).isin(BLANK_NAMES), "no_name")
        .when(name.isin(TOTAL_NAMES), "total")
        .otherwise("customer")
    )
    per_block = layouts.withColumn("block", explode("blocks")).drop("blocks")
    return (
        rows.withColumn("block", _row_block_id())
        .join(per_block, [*SHEET_KEY, "block"], "left")
        .withColumn("customer_raw", trim_whitespace(get("cells", "customer_column")))
        .withColumn("row_kind", row_kind)
    )


def month_cells(lines: DataFrame, *kept: str) -> DataFrame:
    """Unpivot classified rows: columns ``kept``, then ``month_column``, ``date`` and ``cell``."""
    # A plain inline would make the layout join an inner one, in which the rows could be broadcast.
    columns = lines.select(*kept, "cells", inline_outer("month_columns")).dropna(
        subset="date"
    )
    cell = get("cells", "month_column").alias("cell")
    return columns.select(*kept, "month_column", "date", cell)


def extract_customer_lines(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Each customer line with its ``months`` (date, revenue). Faulty workbooks are left out."""
    rejected = find_workbook_errors(layouts).select("source").distinct()
    accepted = lookup_join(
        layouts.dropna(subset="year"), rejected, ["source"], "left_anti"
    )
    lines = classify_rows(rows, accepted).filter(col("row_kind") == "customer")

    def month(column: Column) -> Column:
        revenue = amount(get("cells", column.month_column))
        return struct(column.date.alias("date"), revenue.alias("revenue"))

    return lines.select(
        "source",
        "year",
        "customer_raw",
        normalize_name("customer_raw").alias("customer"),
        transform("month_columns", month).alias("months"),
    )


def unpivot_months(lines: DataFrame) -> DataFrame:
    """One row per month column of `customer_lines`."""
    months = lines.select("*", inline_outer("months")).withColumn(
        "month", F.month("date")
    )
    return months.select(
        "source", "date", "year", "month", "customer_raw", "customer", "revenue"
    )


def flatten_sheets(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """One row per customer line and month column. A faulty workbook is left out whole."""
    return unpivot_months(extract_customer_lines(rows, layouts))


def month_totals(revenue: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The number of ``records`` and the net ``total_monthly_revenue`` of every month."""
    return revenue.groupBy(*by, "date").agg(
        count("*").alias("records"), F.sum("revenue").alias("total_monthly_revenue")
    )


def _data_end(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    last_with_revenue = F.max(when(col("total_monthly_revenue") != 0, col("date")))
    return totals.groupBy(*by).agg(
        coalesce(last_with_revenue, F.max("date")).alias("data_end")
    )


def flag_trailing_empty_months(revenue: DataFrame) -> DataFrame:
    """`month_totals` with ``is_trimmed`` for the months that `trim_empty_final_months` drops."""
    totals = materialize(month_totals(revenue))
    marked = join_ledger_attributes(totals, _data_end(totals, ()))
    return marked.select(
        *totals.columns, (col("date") > col("data_end")).alias("is_trimmed")
    )


def trim_trailing_empty_months(revenue: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop the months after a book's last one with a non-zero total, if it has one.

    The current year's sheet has columns for months that haven't happened yet; kept, they would
    make every customer look idle.
    """
    ends = _data_end(month_totals(revenue, by), by)
    dated = (
        bulk_lookup_join(revenue, ends, by)
        if by
        else join_ledger_attributes(revenue, materialize(ends))
    )
    return dated.filter(col("date") <= col("data_end")).select(*revenue.columns)
