"""DuckDB SQL for the final tables of `ebbline.queries.streams`, over the whole feed at once."""

from ebbline.queries.common_sql import (
    DUPLICATES,
    LATEST_RESTATEMENTS,
    MAPPING,
    POSTINGS,
    SHEETS,
    normalize_name_sql,
    share,
    status,
)

# Expected output of `stream_workbook_ingest`, assuming the files are already parsed into ``sheet_rows``.
UNTRIMMED_LINES = (
    f"WITH {SHEETS} SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM lines"
)

STREAM_MONTHLY_REVENUE = f"""
WITH {POSTINGS}, {MAPPING}
SELECT coalesce(customer_master, customer) AS customer, date, count(*) AS postings,
       sum(revenue)::DOUBLE AS revenue
FROM postings LEFT JOIN mapping ON postings.customer = customer_normalized GROUP BY 1, 2
"""

STREAM_CUSTOMER_ACTIVITY = f"""
WITH {POSTINGS},
purchases AS (
    SELECT *, date_diff('month', lag(date) OVER (PARTITION BY customer ORDER BY date), date) AS step
    FROM (SELECT DISTINCT customer, date FROM postings WHERE revenue <> 0)
)
SELECT customer, lifetime_revenue,
       min(date) AS first_purchase_month, max(date) AS last_purchase_month,
       count(date) AS active_months, count(*) FILTER (step > 1) AS reactivations,
       {status("date_diff('month', max(date), (SELECT max(date) FROM postings))")} AS status
FROM (SELECT customer, sum(revenue)::DOUBLE AS lifetime_revenue FROM postings GROUP BY customer)
LEFT JOIN purchases USING (customer) GROUP BY customer, lifetime_revenue
"""

STREAM_NEW_NAMES = f"""
WITH {POSTINGS}, {MAPPING}
SELECT customer, first(posting_id ORDER BY received_at, posting_id) AS first_posting_id,
       first(customer_raw ORDER BY received_at, posting_id) AS first_spelling,
       count(*) AS postings, sum(revenue)::DOUBLE AS revenue
FROM postings ANTI JOIN mapping ON customer = customer_normalized GROUP BY customer
"""

STREAM_DUPLICATE_PAIRS = f"""
WITH RECURSIVE names AS (
    SELECT DISTINCT {normalize_name_sql("customer_raw")} AS customer
    FROM revenue_postings WHERE customer <> ''
), {DUPLICATES}
FROM duplicates
"""

STREAM_RESTATEMENT_UPSERT = f"""
WITH {LATEST_RESTATEMENTS}
SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM last_restatements WHERE revenue IS NOT NULL
"""

STREAM_TTM_LEADERS = f"""
WITH {POSTINGS},
windows AS (
    SELECT unnest(generate_series(
        min(date) + INTERVAL 11 MONTH, max(date), INTERVAL 1 MONTH))::DATE AS last
    FROM postings
),
sums AS (
    SELECT last, customer, sum(revenue) AS value
    FROM postings JOIN windows ON date <= last AND date > last - INTERVAL 12 MONTH GROUP BY ALL
)
SELECT last AS date,
       (row_number() OVER (PARTITION BY last ORDER BY value DESC, customer))::INT AS position,
       customer, value::DOUBLE AS ttm_revenue,
       {share("value", "sum(value) OVER (PARTITION BY last)")} AS share
FROM sums QUALIFY position <= 10 AND value > 0
"""
