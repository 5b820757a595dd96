"""Customer lifecycle metrics for one ledger: acquisition, retention, reactivation and churn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    isnull,
    lag,
    lead,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from ebbline.functions.classes import status
from ebbline.functions.money import share, sum_if
from ebbline.functions.months import month_diff
from ebbline.operators.activity import purchase_months
from ebbline.operators.book import RevenueLedger, years
from ebbline.operators.ranking import with_row_number
from ebbline.thresholds import DEFAULT_THRESHOLDS, Thresholds

LONG_WINDOW_MONTHS = 36


def _filter_purchases(revenue: DataFrame) -> DataFrame:
    return revenue.filter(col("revenue") != 0)


def status_transitions(
    ledger: RevenueLedger, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count the customers in each month-over-month ``from_status`` to ``to_status`` transition.

    Between two purchases, status depends only on the dates. Customers are therefore pre-aggregated
    by (purchase month, next purchase month), and only those counts are expanded to monthly rows.
    """
    month_idx = col("month_idx")
    purchase_idx = col("since")

    def date_at(idx: Column) -> Column:
        return get("dates", idx - 1)

    def status_at(idx: Column) -> Column:
        return status(month_diff(date_at(purchase_idx), date_at(idx)), thresholds)

    def build_transition(
        from_status: Column, to_status: Column, count_col: str
    ) -> Column:
        customer_count = col(count_col).alias("moved")
        return struct(
            from_status.alias("from_status"),
            to_status.alias("to_status"),
            customer_count,
        )

    prev_status = status_at(month_idx - 1)
    purchase_status = status_at(purchase_idx)
    acquisitions = array(build_transition(lit("New"), purchase_status, "new"))
    changes = array(
        build_transition(prev_status, purchase_status, "back"),
        build_transition(prev_status, status_at(month_idx), "away"),
    )
    transitions = when(month_idx == purchase_idx, acquisitions).otherwise(changes)
    return (
        ledger.with_facts(
            _inactivity_cohorts(ledger), col("months.date").alias("dates")
        )
        .select(date_at(month_idx).alias("date"), inline(transitions))
        .filter(col("date").isNotNull() & (col("moved") > 0))
        .groupBy("date", "from_status", "to_status")
        .agg(F.sum("moved").alias("customers"))
    )


def _inactivity_cohorts(ledger: RevenueLedger) -> DataFrame:
    """Track the buyers of each purchase month (``since``) over that and every later ``month_idx``.

    ``back`` counts those whose next purchase is in that month, and ``away`` those who have not
    purchased again yet. Where ``month_idx`` equals ``since``, ``new`` counts first-time buyers.
    """
    next_purchase = lead("month_idx").over(
        Window.partitionBy("customer").orderBy("date")
    )
    intervals = (
        ledger.with_month_idx(purchase_months(_filter_purchases(ledger.revenue)))
        .withColumn("until", coalesce(next_purchase, col("month_count") + 1))
        .groupBy(col("month_idx").alias("since"), "until")
        .agg(count("*").alias("buyers"), count_if(isnull("previous")).alias("new"))
    )
    # Each interval expands only to the months after the next shorter one ends, up to its own end.
    cohort_window = Window.partitionBy("since").orderBy("until")
    remaining_window = cohort_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    first_month = coalesce(lag("until").over(cohort_window) + 1, col("since"))
    repeat_buyers = when(col("month_idx") == col("until"), col("buyers")).otherwise(0)
    return (
        intervals.withColumns(
            {
                "waiting": F.sum("buyers").over(remaining_window),
                "new": F.sum("new").over(remaining_window),
                "months": sequence(first_month, "until"),
            }
        )
        .withColumn("month_idx", explode("months"))
        .withColumns({"back": repeat_buyers, "away": col("waiting") - repeat_buyers})
        .select("since", "month_idx", "new", "back", "away")
    )


def _active_years(revenue: DataFrame) -> DataFrame:
    by_year = _filter_purchases(revenue).groupBy(
        "customer", F.year("date").alias("year")
    )
    return by_year.agg(F.sum("revenue").alias("revenue"))


def cohort_retention(ledger: RevenueLedger) -> DataFrame:
    """Compute yearly active customers, retention and revenue for each acquisition-year cohort."""
    year_entry = struct("year", struct("customers", "revenue"))
    activity = (
        _active_years(ledger.revenue)
        .withColumn("cohort_year", F.min("year").over(Window.partitionBy("customer")))
        .groupBy("cohort_year", "year")
        .agg(count("*").alias("customers"), F.sum("revenue").alias("revenue"))
        .groupBy("cohort_year")
        .agg(map_from_entries(collect_list(year_entry)).alias("by_year"))
    )
    year_metrics = try_element_at("by_year", "year")
    cohort_size = try_element_at("by_year", "cohort_year").customers
    active_customers = zeroifnull(year_metrics.customers)
    return (
        ledger.with_facts(activity, years().alias("years"))
        .withColumn("year", explode("years"))
        .filter(col("year") >= col("cohort_year"))
        .select(
            "cohort_year",
            "year",
            cohort_size.alias("cohort_size"),
            active_customers.alias("active_customers"),
            (active_customers / cohort_size).alias("retention"),
            zeroifnull(year_metrics.revenue).alias("revenue"),
        )
    )


def repeat_revenue_by_year(revenue: DataFrame) -> DataFrame:
    """Break down each year's revenue by 'New', 'Continuing' and 'Returning' customers."""
    year_gap = col("year") - lag("year").over(
        Window.partitionBy("customer").orderBy("year")
    )
    customer_type = (
        when(year_gap == 1, "Continuing")
        .when(year_gap > 1, "Returning")
        .otherwise("New")
    )
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return (
        _active_years(revenue)
        .withColumn("customer_type", customer_type)
        .groupBy("year", "customer_type")
        .agg(count("*").alias("customers"), F.sum("revenue").alias("revenue"))
        .withColumn("revenue_share", share(col("revenue"), year_total))
    )


def revenue_bridge(ledger: RevenueLedger) -> DataFrame:
    """Build a year-over-year revenue bridge from customer-level movements.

    Returns one row per year in the ledger's date range, with its ``months_covered``. Years are
    compared like for like: if the ledger starts or ends mid-year, months present in only one of the
    two years go to ``uncompared_revenue``. That, ``opening_revenue`` and the five movements sum to
    ``closing_revenue``. A customer who skips a year counts as lapsed in that year and returned in a
    later one, rather than lost and new.
    """
    date, year = col("date"), F.year("date")
    is_first_year = year == F.year("data_start")
    # Each month counts toward its own year's closing revenue and the next year's opening revenue.
    periods = [
        (year, True, is_first_year | (month_diff("data_start", date) >= 12)),
        (year + 1, False, month_diff(date, "data_end") >= 12),
    ]
    periods = [
        struct(
            bridge_year.alias("year"),
            lit(is_closing).alias("closes"),
            compared.alias("is_compared"),
        )
        for bridge_year, is_closing, compared in periods
    ]
    is_closing = col("closes")
    is_compared = col("is_compared")
    revenue = col("revenue")
    customer_years = (
        ledger.with_facts(_filter_purchases(ledger.revenue), "data_start", "data_end")
        .select("customer", "revenue", inline(array(*periods)))
        .groupBy("customer", "year")
        .agg(
            F.sum(when(is_compared & ~is_closing, revenue)).alias("was"),
            F.sum(when(is_compared & is_closing, revenue)).alias("now"),
            sum_if(~is_closing, "revenue").alias("opening"),
            sum_if(is_closing, "revenue").alias("closing"),
        )
        .withColumn(
            "is_new", col("year") == F.min("year").over(Window.partitionBy("customer"))
        )
    )

    prior = col("was")
    current = col("now")
    is_new = col("is_new")
    opening = col("opening")
    closing = col("closing")
    components = {
        "opening_revenue": opening,
        "uncompared_revenue": (closing - zeroifnull(current))
        - (opening - zeroifnull(prior)),
        "new_revenue": when(is_new, current),
        "returned_revenue": when(~is_new & prior.isNull(), current),
        "expansion_revenue": when(current > prior, current - prior),
        "contraction_revenue": when(current < prior, current - prior),
        "lapsed_revenue": when(current.isNull(), -prior),
        "closing_revenue": closing,
    }
    totals = customer_years.groupBy("year").agg(
        *[F.sum(expr).alias(name) for name, expr in components.items()]
    )
    all_years = explode(sequence(F.year("data_start"), F.year("data_end"))).alias(
        "year"
    )
    months_covered = size(
        F.filter("months.date", lambda month: F.year(month) == col("year"))
    )
    calendar = ledger.calendar.select("months", all_years).select(
        "year", months_covered.alias("months_covered")
    )
    return calendar.join(totals, "year", "left").fillna(0)


def year_versus_trailing_rank(ledger: RevenueLedger) -> DataFrame:
    """Rank customers by annual revenue and by trailing 36-month revenue at each year end.

    ``rank_shift`` is positive when the customer ranks better over 36 months than in the single year.
    """
    year_ends = ledger.axis.groupBy(F.year("date").alias("year")).agg(
        F.max("month_idx").alias("end")
    )
    month_range = sequence(col("end") - (LONG_WINDOW_MONTHS - 1), col("end"))
    window_months = (
        year_ends.filter(col("end") >= LONG_WINDOW_MONTHS)
        .select("year", explode(month_range).alias("month_idx"))
        .join(ledger.axis, "month_idx")
        .select("year", "date")
    )
    # The broadcast side has only 36 rows per calendar year.
    customer_years = (
        _filter_purchases(ledger.revenue.select("customer", "date", "revenue"))
        .join(broadcast(window_months), "date")
        .groupBy("year", "customer")
        .agg(
            sum_if(F.year("date") == col("year"), "revenue").alias("year_revenue"),
            F.sum("revenue").alias("t36m_revenue"),
        )
    )
    for period in ("year", "t36m"):
        order = [desc(f"{period}_revenue"), "customer"]
        customer_years = with_row_number(
            customer_years, order, by=["year"], name=f"{period}_rank"
        )
    return customer_years.withColumn("rank_shift", col("year_rank") - col("t36m_rank"))
