"""Monthly, trailing-window and lifetime revenue aggregations per customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count,
    get,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from ebbline.functions.months import MONTH_NAMES
from ebbline.operators.book import (
    TTM,
    WINDOWS,
    RevenueLedger,
    complete_windows,
    trailing_revenue_sum,
    years,
)


def describe_revenue(revenue: DataFrame) -> DataFrame:
    """Return a single row with the date range and the month, record and customer counts."""
    customer_count = revenue.select("customer").distinct().select(count("*"))
    monthly_counts = revenue.groupBy("date").agg(count("*").alias("records"))
    return monthly_counts.agg(
        F.min("date").alias("data_start_date"),
        F.max("date").alias("data_end_date"),
        count("*").alias("months"),
        zeroifnull(F.sum("records")).alias("records"),
    ).withColumn("customers", customer_count.scalar())


def monthly_revenue(revenue: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum net ``revenue`` per customer and month; ``is_active`` is true if any row is non-zero."""
    return revenue.groupBy(*by, "customer", "date").agg(
        F.sum("revenue").alias("revenue"),
        bool_or(col("revenue") != 0).alias("is_active"),
    )


def matrix_by_year(book: RevenueLedger) -> DataFrame:
    """Pivot revenue to one row per customer and ledger year, with a column for each month.

    A month with no rows for the customer is 0, or null if it is missing from the whole ledger.
    Pivoting on months rather than customers keeps the schema fixed.
    """
    key_cols = [*book.by, "customer"]
    month_sums = [
        F.sum(when(F.month("date") == month, col("revenue"))) for month in range(1, 13)
    ]
    revenue_by_year = (
        book.revenue.filter(col("revenue") != 0)
        .groupBy(*key_cols, F.year("date").alias("year"))
        .agg(array(*month_sums).alias("cells"))
    )

    def build_year_struct(year: Column) -> Column:
        dates = F.filter("months.date", lambda date: F.year(date) == year)
        return struct(year.alias("year"), transform(dates, F.month).alias("present"))

    customers = book.revenue.select(*key_cols).distinct()
    calendar = transform(years(), build_year_struct).alias("years")
    grid = book.with_facts(customers, calendar).select(*key_cols, inline("years"))
    revenue_cols = [
        when(
            array_contains("present", month), zeroifnull(get("cells", month - 1))
        ).alias(f"revenue_{name[:3]}")
        for month, name in enumerate(MONTH_NAMES, 1)
    ]
    return grid.join(revenue_by_year, [*key_cols, "year"], "left").select(
        *key_cols, "year", *revenue_cols
    )


def pivot_by_customer(book: RevenueLedger, customers: Sequence[str]) -> DataFrame:
    """Pivot revenue to one row per ledger month, with a zero-filled column per given customer."""
    month_key = [*book.by, "date"]
    filtered = book.revenue.filter(col("customer").isin(*customers))
    pivoted = (
        filtered.groupBy(*month_key).pivot("customer", list(customers)).sum("revenue")
    )
    return book.axis.select(*month_key).join(pivoted, month_key, "left").fillna(0)


def trailing_revenue(
    book: RevenueLedger, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Compute each customer's revenue and trailing sums for every month of the ledger.

    A sum is null until the ledger (not the customer) has enough months to fill the window.
    """
    histories = book.with_facts(book.histories, col("months.date").alias("dates"))
    grid = histories.select(
        *book.by,
        "customer",
        "first_idx",
        "running",
        posexplode("dates").alias("offset", "date"),
    )
    month_idx = col("offset") + 1
    trailing_cols = [
        when(month_idx >= length, trailing_revenue_sum(month_idx, length)).alias(
            f"trailing_{length}m"
        )
        for length in windows
    ]
    return grid.select(
        *book.by,
        "customer",
        "date",
        trailing_revenue_sum(month_idx, 1).alias("revenue"),
        *trailing_cols,
    )


def trailing_totals(book: RevenueLedger, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Return the ``total`` across customers per complete window (window_months, month_idx, date)."""
    return book.calendar.select(*book.by, inline(complete_windows(windows)))


def latest_window_column(length: int) -> str:
    """Return the column name for revenue over the ledger's last ``length`` months."""
    return "ttm_revenue_last" if length == TTM else f"t{length}m_revenue_last"


def revenue_totals(book: RevenueLedger, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Compute each customer's lifetime revenue and latest trailing sums.

    A trailing sum is null if the ledger is shorter than its window.
    """
    window_starts = array(
        *[try_element_at("months.date", lit(-length)) for length in windows]
    )

    def sum_revenue_since(start: Column) -> Column:
        in_window = col("date") >= start
        return F.sum(when(in_window, col("revenue")).when(~in_window, 0))

    trailing_cols = [
        sum_revenue_since(col("starts")[i]).alias(latest_window_column(length))
        for i, length in enumerate(windows)
    ]
    with_starts = book.with_facts(book.revenue, window_starts.alias("starts"))
    by_customer = with_starts.groupBy(*book.by, "customer")
    return by_customer.agg(F.sum("revenue").alias("lifetime_revenue"), *trailing_cols)


def lifetime_revenue(
    revenue: DataFrame, output_col: str = "lifetime_revenue"
) -> DataFrame:
    """Sum net revenue per ``customer`` into ``output_col``."""
    return revenue.groupBy("customer").agg(F.sum("revenue").alias(output_col))
