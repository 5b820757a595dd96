"""Revenue concentration: the top customers' share of revenue over trailing windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    inline,
    lead,
    least,
    lit,
    map_from_entries,
    min_by,
    sequence,
    signum,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from ebbline.functions.money import share, sum_if
from ebbline.operators.activity import purchase_months
from ebbline.operators.book import (
    TTM,
    WINDOWS,
    RevenueLedger,
    complete_windows,
    trailing_revenue_sum,
)
from ebbline.operators.joins import bulk_lookup_join, join_ledger_attributes
from ebbline.operators.mapping import TARGET, carry_forward_targets
from ebbline.operators.ranking import limit_per_group, rank_top_rows
from ebbline.operators.sheets import trim_trailing_empty_months
from ebbline.session import materialize

TOP_COUNTS = (1, 5, 10)
PACEMAKERS_PER_PLACE = 20


def rank_top_customers_by_window(
    book: RevenueLedger, windows: Sequence[int] = WINDOWS, top_n: int = max(TOP_COUNTS)
) -> DataFrame:
    """Return the ``top_n`` customers of every complete window, with their rank as ``position``.

    Customers with no revenue in a window are ranked with 0, and ties go to the name that sorts
    first. Each row has the customer's ``trailing_revenue`` and the window's ``total``.

    The ``top_n``-th highest revenue in any subset of customers is a lower bound for the overall
    top ``top_n``. A small seed set, the largest customers by lifetime revenue, therefore sets a
    cutoff for each window, and only values at or above it are ranked. The choice of seed customers
    affects performance but never the result.
    """
    by = book.by
    customers = join_ledger_attributes(
        book.stored_histories, _window_revenue_cutoffs(book, windows, top_n), by
    )
    candidates = (
        _explode_windows(customers.filter(col("inflow") >= col("lowest_bar")))
        .filter((col("inflow") >= col("bar")) & (col("trailing_revenue") >= col("bar")))
        .select(*by, "window_months", "date", "total", "customer", "trailing_revenue")
    )
    order_by = [desc("trailing_revenue"), "customer"]
    return rank_top_rows(candidates, order_by, top_n, [*by, "window_months", "date"])


def _window_revenue_cutoffs(
    book: RevenueLedger, windows: Sequence[int], top_n: int
) -> DataFrame:
    """Return each ledger's complete ``windows`` with their cutoffs (``bar``), as a single row.

    ``lowest_bar`` is the minimum cutoff across those windows.
    """
    order_by = [desc("lifetime_revenue"), "customer"]
    seeds = limit_per_group(
        book.stored_histories, order_by, top_n * PACEMAKERS_PER_PLACE, book.by
    )
    window_cols = ["window_months", "month_idx", "date", "total"]
    top_revenues = F.slice(
        sort_array(collect_list("trailing_revenue"), asc=False), 1, top_n
    )
    return materialize(
        _explode_windows(
            book.with_facts(seeds, complete_windows(windows).alias("windows"))
        )
        .groupBy(*book.by, *window_cols)
        .agg(array_min(top_revenues).alias("bar"))
        .groupBy(*book.by)
        .agg(
            collect_list(struct(*window_cols, "bar")).alias("windows"),
            F.min("bar").alias("lowest_bar"),
        )
    )


def _explode_windows(histories: DataFrame) -> DataFrame:
    """Explode ``windows`` to one row per customer and window, and add ``trailing_revenue``."""
    revenue = trailing_revenue_sum(col("month_idx"), col("window_months"))
    return histories.select("*", inline("windows")).withColumn(
        "trailing_revenue", revenue
    )


def with_revenue_shares(leaders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``share`` and ``cumulative_share`` to the output of `rank_top_customers_by_window`."""
    keys = [*by, "window_months", "date"]
    running_sum = F.sum("trailing_revenue").over(
        Window.partitionBy(*keys).orderBy("position")
    )
    return leaders.select(
        *keys,
        "position",
        "customer",
        "trailing_revenue",
        share(col("trailing_revenue"), col("total")).alias("share"),
        share(running_sum, col("total")).alias("cumulative_share"),
    )


def _concentration_aggregates(top_counts: Sequence[int]) -> dict[str, Column]:
    """Return aggregates over a window's top customers. The top customer is null if it nets to 0."""
    total = F.max("total")
    position = col("position")
    shares = {
        f"top{count}_share": share(sum_if(position <= count, "trailing_revenue"), total)
        for count in top_counts
    }
    return {
        "total": total,
        "top1_customer": when(total != 0, min_by("customer", position)),
        "top1_revenue": when(total != 0, F.max("trailing_revenue")),
        **shares,
    }


def _aggregate_by_window(
    leaders: DataFrame, keys: Sequence[str], top_counts: Sequence[int]
) -> DataFrame:
    metrics = _concentration_aggregates(top_counts)
    return leaders.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )


def rolling_concentration(
    book: RevenueLedger,
    windows: Sequence[int] = WINDOWS,
    top_counts: Sequence[int] = TOP_COUNTS,
    leaders: DataFrame | None = None,
) -> DataFrame:
    """Return one row per month with each window's total, top customer and top-N shares.

    Until the ledger has enough months to fill a window, its total is 0 and its other metrics are
    null. Pass ``leaders`` to reuse a `rank_top_customers_by_window` result that covers these
    windows and counts.
    """
    if leaders is None:
        leaders = rank_top_customers_by_window(book, windows, max(top_counts))
    keys = [*book.by, "date"]
    by_window = _aggregate_by_window(leaders, [*keys, "window_months"], top_counts)
    metric_cols = by_window.drop(*keys, "window_months").columns
    entry = struct("window_months", struct(*metric_cols))
    by_month = by_window.groupBy(*keys).agg(
        map_from_entries(collect_list(entry)).alias("windows")
    )
    pivoted_cols = [
        try_element_at("windows", lit(length))[name].alias(f"{name}_trailing_{length}m")
        for length in windows
        for name in metric_cols
    ]
    total_cols = [f"total_trailing_{length}m" for length in windows]
    return (
        book.axis.join(by_month, keys, "left")
        .select(*keys, col("total").alias("total_monthly_revenue"), *pivoted_cols)
        .withColumns({name: zeroifnull(name) for name in total_cols})
    )


def concentration_trend(concentration: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the top-N TTM shares from `rolling_concentration` as percentages, where defined."""
    percentages = [
        (col(f"top{count}_share_trailing_{TTM}m") * 100).alias(f"top{count}_pct")
        for count in TOP_COUNTS
    ]
    return concentration.select(*by, "date", *percentages).dropna(subset="top1_pct")


def buying_customers(book: RevenueLedger, length: int = TTM) -> DataFrame:
    """Count the distinct customers with a purchase in the window ending at each ``month_idx``.

    A purchase counts only toward windows in which it is the customer's latest. No customer is
    counted twice, so the result is exact without a distinct aggregation.
    """
    customer_window = Window.partitionBy(*book.by, "customer").orderBy("date")
    month_idx = col("month_idx")
    last_window = least(month_idx + length, lead(month_idx).over(customer_window)) - 1
    return (
        book.with_month_idx(
            purchase_months(book.revenue.filter(col("revenue") != 0), book.by)
        )
        .withColumn("last_window", last_window)
        .groupBy(*book.by, "month_idx", "last_window")
        .agg(F.count("*").alias("customers"))
        .withColumn("month_idx", explode(sequence("month_idx", "last_window")))
        .groupBy(*book.by, "month_idx")
        .agg(F.sum("customers").alias("buying_customers"))
    )


def consolidation_impact(revenue: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute TTM concentration 'before' and 'after' applying ``mapping``, keyed by ``basis``."""
    name_by_basis = create_map(lit("before"), "customer", lit("after"), TARGET)
    # Sum sales and refunds separately so that a month in which they cancel out stays active.
    monthly_revenue = revenue.groupBy(
        "customer", "date", signum("revenue").alias("sign")
    ).agg(F.sum("revenue").alias("revenue"))
    mapped = materialize(carry_forward_targets(monthly_revenue, mapping))
    stacked = mapped.select(
        "date", "revenue", explode(name_by_basis).alias("basis", "customer")
    )
    book = RevenueLedger(stacked, by=["basis"])
    shares = _aggregate_by_window(
        rank_top_customers_by_window(book, [TTM]), ["basis", "date"], TOP_COUNTS
    )
    buyer_counts = buying_customers(book)
    joined = book.with_month_idx(shares).join(
        buyer_counts, ["basis", "month_idx"], "left"
    )
    return joined.select(
        "basis",
        "date",
        col("total").alias(f"total_trailing_{TTM}m"),
        zeroifnull("buying_customers").alias("buying_customers"),
        "top1_share",
        "top10_share",
    )


def latest_concentration(revenue: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per ledger with its TTM concentration as of its own ``data_end``."""
    totals = materialize(
        revenue.groupBy(*by, "date").agg(F.sum("revenue").alias("revenue"))
    )
    calendar = RevenueLedger(trim_trailing_empty_months(totals, by), by).calendar
    window_start = try_element_at("months.date", lit(-TTM)).alias("window_start")
    window_bounds = calendar.select(*by, window_start, "data_end")
    ttm_revenue = materialize(
        bulk_lookup_join(
            revenue.select(*by, "customer", "date", "revenue"), window_bounds, by
        )
        .filter(col("date") <= col("data_end"))
        .groupBy(*by, "data_end", "customer")
        .agg(
            sum_if(col("date") >= col("window_start"), "revenue").alias(
                "trailing_revenue"
            )
        )
    )
    ledger_totals = ttm_revenue.groupBy(*by).agg(
        F.count("*").alias("customers"), F.sum("trailing_revenue").alias("total")
    )
    leaders = rank_top_rows(
        ttm_revenue, [desc("trailing_revenue"), "customer"], max(TOP_COUNTS), by
    )
    with_totals = leaders.join(ledger_totals, list(by))
    return _aggregate_by_window(
        with_totals, [*by, "data_end", "customers"], TOP_COUNTS
    ).select(
        *by,
        "data_end",
        "customers",
        col("total").alias(f"total_trailing_{TTM}m"),
        "top1_customer",
        *[f"top{count}_share" for count in TOP_COUNTS],
    )
