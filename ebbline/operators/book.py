"""A revenue ledger and the two views the analytics are built on: calendar and customer histories.

Trailing windows count only the months present in the ledger, so they skip over any month or year
that is missing entirely. Tenure, gaps and recency are measured in calendar months.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    year,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from ebbline.functions.arrays import evaluate_once, prefix_sums
from ebbline.operators.activity import (
    activity_aggregates,
    gap_aggregates,
    purchase_months,
)
from ebbline.operators.joins import lookup_join, join_ledger_attributes
from ebbline.schemas import MONEY, MONEY_SUM
from ebbline.session import materialize

TTM = 12
WINDOWS = (TTM, 24, 36)


class RevenueLedger:
    """Revenue rows (date, customer, revenue) for one ledger, or for several keyed by ``by``.

    Dates must be the first of the month, and none of these columns may be null. Operators given
    the same `RevenueLedger` reuse its materialized calendar and customer histories.
    """

    def __init__(self, revenue: DataFrame, by: Sequence[str] = ()):
        is_decimal = isinstance(revenue.schema["revenue"].dataType, DecimalType)
        revenue_as_money = col("revenue").cast(MONEY)
        self.revenue = (
            revenue if is_decimal else revenue.withColumn("revenue", revenue_as_money)
        )
        self.by = list(by)

    @cached_property
    def calendar(self) -> DataFrame:
        """One row per ledger: sorted ``months`` (date, total), their count and range, ``records``.

        ``running_total`` is the cumulative revenue before the first month and after each month.
        Row size grows with the number of months, not the number of customers.
        """
        return materialize(
            self.revenue.groupBy(*self.by, "date")
            .agg(F.sum("revenue").alias("total"), count("*").alias("records"))
            .groupBy(*self.by)
            .agg(
                sort_array(collect_list(struct("date", "total"))).alias("months"),
                count("*").cast("int").alias("month_count"),
                F.min("date").alias("data_start"),
                F.max("date").alias("data_end"),
                zeroifnull(F.sum("records")).alias("records"),
            )
            .withColumn("running_total", prefix_sums("months.total", MONEY_SUM))
        )

    @cached_property
    def axis(self) -> DataFrame:
        """One row per month, with its ``date``, ``total`` and 1-based ``month_idx``."""
        months = self.calendar.select(*self.by, "month_count", posexplode("months"))
        month_idx = (col("pos") + 1).alias("month_idx")
        return months.select(
            *self.by, "col.date", "col.total", month_idx, "month_count"
        )

    @cached_property
    def histories(self) -> DataFrame:
        """One row per customer, with activity and gap metrics and `trailing_revenue_sum` inputs.

        ``running`` holds the customer's cumulative revenue for each ledger month from its first
        purchase (at ``first_idx``) to its last. Any trailing sum is the difference of two entries,
        which avoids shuffling a customer-by-month grid. ``inflow`` is an upper bound on those sums.
        """
        customer_window = Window.partitionBy(*self.by, "customer").orderBy("date")
        running_window = customer_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        months = self.with_month_idx(
            purchase_months(self.revenue, self.by)
        ).withColumns(
            {
                "cumulative": F.sum("revenue").over(running_window),
                "holds_for": lead("month_idx").over(customer_window) - col("month_idx"),
            }
        )
        step = struct(
            "month_idx", "cumulative", coalesce("holds_for", lit(1)).alias("span")
        )
        steps = sort_array(collect_list(when(col("date").isNotNull(), step)))
        running = flatten(
            transform(steps, lambda x: array_repeat(x.cumulative, x.span))
        )
        customers = months.groupBy(*self.by, "customer").agg(
            F.sum("revenue").alias("lifetime_revenue"),
            F.sum(greatest("revenue", lit(0))).alias("inflow"),
            F.min("month_idx").alias("first_idx"),
            running.alias("running"),
            *activity_aggregates(),
            *gap_aggregates(),
        )
        return customers.withColumn("running", evaluate_once(col("running")))

    @cached_property
    def stored_histories(self) -> DataFrame:
        """Materialized `histories`, for operators that read them more than once."""
        return materialize(self.histories)

    def with_facts(self, df: DataFrame, *attributes: Column | str) -> DataFrame:
        """Add ledger-level ``attributes``, given as expressions over `calendar`, to each row."""
        return join_ledger_attributes(
            df, self.calendar.select(*self.by, *attributes), self.by
        )

    def with_month_idx(self, df: DataFrame) -> DataFrame:
        """Add the ``month_idx`` of each row's ``date``, and the ledger's ``month_count``."""
        axis = self.axis.drop("total")
        if self.by:
            return lookup_join(df, axis, [*self.by, "date"])
        # Safe to broadcast: a single ledger's axis has at most one row per calendar month.
        return df.join(broadcast(axis), "date", "left")


def trailing_revenue_sum(month_idx: Column, window_months: Column | int) -> Column:
    """Sum the revenue of the ``window_months`` months ending at ``month_idx``.

    The expression is evaluated against `RevenueLedger.histories`.
    """

    def cumulative_revenue_at(idx: Column) -> Column:
        offset = least(idx - col("first_idx"), size("running") - 1)
        return coalesce(get("running", offset), lit(0).cast(MONEY_SUM))

    return cumulative_revenue_at(month_idx) - cumulative_revenue_at(
        month_idx - window_months
    )


def complete_windows(lengths: Sequence[int]) -> Column:
    """Build an array of (window_months, month_idx, date, total), one entry per complete window.

    The expression is evaluated against `RevenueLedger.calendar`.
    """

    def build_windows(length: Column) -> Column:
        def build_window(end_month: Column, offset: Column) -> Column:
            total = get("running_total", offset + length) - get("running_total", offset)
            return struct(
                length.alias("window_months"),
                (offset + length).alias("month_idx"),
                end_month.date.alias("date"),
                total.alias("total"),
            )

        return transform(F.slice("months", length, "month_count"), build_window)

    return flatten(transform(lit(list(lengths)), build_windows))


def years() -> Column:
    """Return the sorted distinct years, as an expression over `RevenueLedger.calendar`."""
    return array_distinct(transform("months.date", year))
