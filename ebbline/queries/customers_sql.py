"""DuckDB SQL for the results of `ebbline.queries.customers`."""

from ebbline.queries.common_sql import STORED_ANALYTICS, normalize_name_sql, status

_SEGMENT_COLUMNS = "months_since_last_purchase, status, is_high_value, segment"
_MONTH_COLUMNS = ", ".join(
    f"(sum(revenue) FILTER (month(date) = {month_number}))::DOUBLE AS revenue_{month_name}"
    for month_number, month_name in enumerate(
        "jan feb mar apr may jun jul aug sep oct nov dec".split(), 1
    )
)


def _select_from_summary(columns: str) -> str:
    return f"WITH {STORED_ANALYTICS} SELECT customer, {columns} FROM summary"


def _top_customers_sql(metric: str) -> str:
    return f"""
WITH {STORED_ANALYTICS},
exact AS (SELECT customer, sum(revenue) AS lifetime, arg_max(t12, date) AS ttm FROM grid GROUP BY 1)
SELECT (row_number() OVER (ORDER BY {metric} DESC NULLS LAST, customer))::INT AS position,
       summary.* EXCLUDE ({_SEGMENT_COLUMNS})
FROM summary JOIN exact USING (customer) QUALIFY position <= 25
"""


DATASET_METADATA = """
SELECT min(date) AS data_start_date, max(date) AS data_end_date, count(DISTINCT date) AS months,
       count(*) AS records, count(DISTINCT customer) AS customers
FROM revenue_detail
"""

CUSTOMER_MONTHLY_REVENUE = f"""
WITH {STORED_ANALYTICS} SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM monthly
"""

MONTHLY_MATRIX = f"""
WITH {STORED_ANALYTICS}
SELECT customer, year(date)::INT AS year, {_MONTH_COLUMNS} FROM grid GROUP BY 1, 2
"""

TRAILING_REVENUE = f"""
WITH {STORED_ANALYTICS}
SELECT customer, date, revenue::DOUBLE AS revenue, t12::DOUBLE AS trailing_12m,
       t24::DOUBLE AS trailing_24m, t36::DOUBLE AS trailing_36m
FROM grid
"""

CUSTOMER_REVENUE_TOTALS = _select_from_summary(
    "lifetime_revenue, ttm_revenue_last, t24m_revenue_last, t36m_revenue_last"
)

PURCHASE_ACTIVITY = _select_from_summary(
    "first_purchase_month, last_purchase_month, active_months, active_quarters, active_years, "
    "tenure_months, activity_ratio, is_repeat_customer"
)

PURCHASE_GAPS = _select_from_summary("avg_gap_months, max_gap_months, reactivations")

PEAK_TTM_SHARE = _select_from_summary("peak_ttm_share")

TOP_TEN_PERSISTENCE = f"""
WITH {STORED_ANALYTICS},
warmup AS (
    SELECT customer, month_count,
           if(row_number() OVER (ORDER BY customer) <= 10, least(month_count, 11), 0) AS free_places
    FROM everyone, span
)
SELECT customer, coalesce(places / windows, 0) AS top10_ttm_persistence,
       (coalesce(places, 0) + free_places) / month_count AS persistence_with_warmup
FROM warmup LEFT JOIN importance USING (customer)
"""

CUSTOMER_SEGMENTS = _select_from_summary(_SEGMENT_COLUMNS)

CUSTOMER_SUMMARY = f"WITH {STORED_ANALYTICS} FROM summary"

TOP_CUSTOMERS_LIFETIME = _top_customers_sql("lifetime")

TOP_CUSTOMERS_TTM = _top_customers_sql("ttm")

TOP_CUSTOMERS_PEAK_SHARE = _top_customers_sql("peak_ttm_share")

ORDER_CUSTOMER_STATUS = f"""
WITH used AS (
    SELECT {normalize_name_sql("c_name")} AS name, date_trunc('month', o_orderdate)::DATE AS date,
           coalesce(try_cast(o_totalprice::VARCHAR AS DECIMAL(28, 6)), 0) AS amount
    FROM orders JOIN customer ON o_custkey = c_custkey WHERE name <> '' AND date IS NOT NULL
),
aged AS (SELECT *, date_diff('month', date, max(date) OVER ()) AS age FROM used)
SELECT name AS customer, sum(amount)::DOUBLE AS lifetime_revenue,
       CASE WHEN (SELECT max(age) FROM aged) >= 11
            THEN sum(if(age < 12, amount, 0))::DOUBLE END AS ttm_revenue_last,
       count(DISTINCT date) FILTER (amount <> 0) AS active_months,
       max(date) FILTER (amount <> 0) AS last_purchase_month,
       min(age) FILTER (amount <> 0) AS months_since, {status("months_since")} AS status
FROM aged GROUP BY name
"""
