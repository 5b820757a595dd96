"""DuckDB SQL for the results of `ebbline.queries.concentration`."""

from ebbline.queries.common_sql import (
    FLATTENED,
    MAPPED_DETAIL,
    MAPPING,
    STORED_ANALYTICS,
    share,
)


def _top_share_sql(top_n: int, window_filter: str = "true") -> str:
    top_revenue = f"sum(value) FILTER ({window_filter} AND place <= {top_n})"
    return share(top_revenue, f"max(total) FILTER ({window_filter})")


def _window_columns_sql(window_months: int) -> str:
    window_filter = f"window_months = {window_months}"
    top1_filter = f"FILTER ({window_filter} AND place = 1 AND total <> 0)"
    columns = {
        "total": f"coalesce(max(total) FILTER ({window_filter}), 0)::DOUBLE",
        "top1_customer": f"max(customer) {top1_filter}",
        "top1_revenue": f"(max(value) {top1_filter})::DOUBLE",
        **{
            f"top{top_n}_share": _top_share_sql(top_n, window_filter)
            for top_n in (1, 5, 10)
        },
    }
    return ", ".join(
        f"{expr} AS {name}_trailing_{window_months}m" for name, expr in columns.items()
    )


ROLLING_CONCENTRATION = f"""
WITH {STORED_ANALYTICS}
SELECT date, month_total::DOUBLE AS total_monthly_revenue,
       {_window_columns_sql(12)}, {_window_columns_sql(24)}, {_window_columns_sql(36)}
FROM axis LEFT JOIN ranked USING (date) GROUP BY date, month_total
"""

TRAILING_TOTALS = f"""
WITH {STORED_ANALYTICS} SELECT DISTINCT window_months, date, total::DOUBLE AS total FROM ranked
"""

TRAILING_TOP_CUSTOMERS = f"""
WITH {STORED_ANALYTICS}
SELECT window_months, date, place::INT AS position, customer, value::DOUBLE AS trailing_revenue,
       {share("value", "total")} AS share,
       {share("sum(value) OVER (PARTITION BY window_months, date ORDER BY place)", "total")}
           AS cumulative_share
FROM ranked WHERE place <= 10
"""

CONCENTRATION_TREND = f"""
WITH {STORED_ANALYTICS}
SELECT date, 100 * {_top_share_sql(1)} AS top1_pct, 100 * {_top_share_sql(5)} AS top5_pct,
       100 * {_top_share_sql(10)} AS top10_pct
FROM ranked WHERE window_months = 12 AND total > 0 GROUP BY date
"""

PARETO_CURVE = """
WITH sums AS (SELECT customer, sum(revenue) AS own FROM revenue_detail GROUP BY customer)
SELECT customer, row_number() OVER largest_first AS customer_rank, own::DOUBLE AS lifetime_revenue,
       (sum(own) OVER largest_first)::DOUBLE AS cumulative_revenue,
       cumulative_revenue / nullif(sum(own) OVER (), 0)::DOUBLE * 100 AS revenue_pct,
       customer_rank / count(*) OVER () * 100 AS customer_pct
FROM sums WINDOW largest_first AS (ORDER BY own DESC, customer)
"""

PARETO_THRESHOLDS = f"""
SELECT threshold, min(customer_rank) AS customers, min(customer_pct) AS customer_pct
FROM (VALUES (50), (80)) marks(threshold) LEFT JOIN ({PARETO_CURVE}) ON revenue_pct >= threshold
GROUP BY threshold
"""

CONSOLIDATION_IMPACT = f"""
WITH {FLATTENED}, {MAPPING}, {MAPPED_DETAIL},
both_ways AS (
    SELECT 'before' AS basis, customer, date, revenue FROM loaded
    UNION ALL SELECT 'after', customer, date, revenue FROM detail
),
windows AS (
    SELECT date AS last, lag(date, 11) OVER (ORDER BY date) AS first
    FROM (SELECT DISTINCT date FROM loaded) QUALIFY first IS NOT NULL
),
ranked AS (
    SELECT *, sum(value) OVER (PARTITION BY basis, last) AS total,
           row_number() OVER (PARTITION BY basis, last ORDER BY value DESC) AS place
    FROM (SELECT basis, last, sum(if(date BETWEEN first AND last, revenue, 0)) AS value,
                 bool_or(date BETWEEN first AND last AND revenue <> 0) AS bought
          FROM both_ways, windows GROUP BY basis, last, customer)
)
SELECT basis, last AS date, max(total)::DOUBLE AS total_trailing_12m,
       count(*) FILTER (bought) AS buying_customers,
       {_top_share_sql(1)} AS top1_share, {_top_share_sql(10)} AS top10_share
FROM ranked GROUP BY basis, last
"""

WORKBOOK_CONCENTRATION = f"""
WITH {FLATTENED},
ends AS (
    SELECT source, coalesce(max(date) FILTER (net <> 0), max(date)) AS data_end
    FROM (SELECT source, date, sum(revenue) AS net FROM loaded GROUP BY ALL) GROUP BY source
),
kept AS (
    SELECT *, dense_rank() OVER (PARTITION BY source ORDER BY date DESC) AS back,
           count(DISTINCT date) OVER (PARTITION BY source) AS dates
    FROM loaded JOIN ends USING (source) WHERE date <= data_end
),
ranked AS (
    SELECT *, sum(value) OVER (PARTITION BY source) AS total,
           row_number() OVER (PARTITION BY source ORDER BY value DESC, customer) AS place
    FROM (SELECT source, data_end, customer,
                 sum(if(dates >= 12 AND back <= 12, revenue, 0)) AS value
          FROM kept GROUP BY ALL)
)
SELECT source, data_end, count(*) AS customers, max(total)::DOUBLE AS total_trailing_12m,
       max(customer) FILTER (place = 1 AND total <> 0) AS top1_customer,
       {_top_share_sql(1)} AS top1_share, {_top_share_sql(5)} AS top5_share, {_top_share_sql(10)} AS top10_share
FROM ranked GROUP BY source, data_end
"""
