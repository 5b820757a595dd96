"""DuckDB SQL for the results of `ebbline.queries.runs`."""

from ebbline.queries import (
    concentration_sql,
    customers_sql,
    ingest_sql,
    masters_sql,
    reports_sql,
)
from ebbline.queries.common_sql import (
    ANALYTICS,
    LATEST_EDITS,
    LATEST_RESTATEMENTS,
    MAPPED_DETAIL,
    MAPPING,
    NAMES,
    SHEETS,
    normalize_name_sql,
)

FULL_RUN_RESUME = f"WITH {SHEETS}, {MAPPING}, {MAPPED_DETAIL}, {ANALYTICS} FROM summary"

# Expected output of the file-based runs, assuming the files are already parsed into ``sheet_rows``.
MERGED_CHURN_LISTING = f"""
WITH {SHEETS},
mapping AS (
    SELECT DISTINCT customer_normalized, suggested_consolidation AS customer_master
    FROM ({masters_sql.PREPARE_CUSTOMERS}) WHERE suggested_consolidation <> ''
), {MAPPED_DETAIL}, {ANALYTICS} {reports_sql.CHURN_LISTING}
"""
REVENUE_PER_UPLOAD = f"""
WITH {SHEETS}
SELECT source, source IN (SELECT source FROM faults) AS is_rejected,
       coalesce(sum(revenue), 0)::DOUBLE AS lifetime_revenue
FROM workbook_files LEFT JOIN lines USING (source) GROUP BY source
"""

RERUN_AFTER_REVIEW = f"""
WITH {SHEETS}, {NAMES}, {LATEST_EDITS}
SELECT customer AS customer_normalized, coalesce(edited, customer) AS customer_master,
       edit_id IS NOT NULL AND edited IS NULL AS is_new,
       (sum(net_revenue) OVER (PARTITION BY customer_master))::DOUBLE AS master_lifetime_revenue
FROM names LEFT JOIN last_edits ON customer = last_edits.customer_normalized
"""

PREPARE_REVENUE_DETAIL = f"""
WITH {SHEETS}, {MAPPING}, {MAPPED_DETAIL} SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM detail
"""

_PUBLISHED_TABLES = {
    "customer_summary": ("lifetime_revenue", customers_sql.CUSTOMER_SUMMARY),
    "monthly_matrix": ("revenue", customers_sql.CUSTOMER_MONTHLY_REVENUE),
    "rolling_concentration": (
        "total_monthly_revenue",
        concentration_sql.ROLLING_CONCENTRATION,
    ),
    "top_customers_lifetime": (
        "lifetime_revenue",
        customers_sql.TOP_CUSTOMERS_LIFETIME,
    ),
    "top_customers_ttm": ("lifetime_revenue", customers_sql.TOP_CUSTOMERS_TTM),
    "top_customers_peak_share": (
        "lifetime_revenue",
        customers_sql.TOP_CUSTOMERS_PEAK_SHARE,
    ),
}
RUN_ANALYTICS = " UNION ALL ".join(
    [
        "SELECT 'metadata' AS table_name, 2::BIGINT AS row_count, NULL::DOUBLE AS revenue_sum"
    ]
    + [
        f"SELECT '{name}', count(*), fsum({column}) FROM ({query})"
        for name, (column, query) in _PUBLISHED_TABLES.items()
    ]
)


def _summary_for_mapping_sql(mapping_sql: str) -> str:
    return f"""(
WITH loaded AS (
    SELECT *, {normalize_name_sql("customer_raw")} AS customer FROM revenue_long
    WHERE date IN (SELECT date FROM ({ingest_sql.MONTHLY_TOTALS}) WHERE NOT is_trimmed)
), mapping AS ({mapping_sql}), {MAPPED_DETAIL}, {ANALYTICS} FROM summary)"""


_COMPARED_COLUMNS = [
    "lifetime_revenue",
    "ttm_revenue_last",
    "status",
    "is_high_value",
    "segment",
]
RUN_COMPARISON = f"""
SELECT customer, CASE WHEN b.status IS NULL THEN 'added' WHEN a.status IS NULL THEN 'removed'
                      ELSE 'changed' END AS change,
       {", ".join(f"b.{name} AS {name}_before, a.{name} AS {name}_after" for name in _COMPARED_COLUMNS)}
FROM {_summary_for_mapping_sql(masters_sql.MASTER_MAPPING)} b
FULL JOIN {_summary_for_mapping_sql(masters_sql.MASTER_EDITS_UPSERT)} a USING (customer)
WHERE {" OR ".join(f"b.{name} IS DISTINCT FROM a.{name}" for name in _COMPARED_COLUMNS)}
"""

RESTATEMENT_MERGE = f"""
WITH {LATEST_RESTATEMENTS}
SELECT customer, date, sum(revenue)::DOUBLE AS revenue, NULL::BIGINT AS restatement_id
FROM revenue_detail ANTI JOIN last_restatements USING (customer, date) GROUP BY customer, date
UNION ALL SELECT customer, date, revenue::DOUBLE, restatement_id
FROM last_restatements WHERE revenue IS NOT NULL
"""

SUMMARY_INCREMENTAL_REFRESH = f"""
WITH {LATEST_RESTATEMENTS},
earlier AS (SELECT customer, status AS previous_status FROM ({customers_sql.CUSTOMER_SUMMARY})),
detail AS (
    SELECT customer, date, revenue
    FROM revenue_detail ANTI JOIN last_restatements USING (customer, date)
    UNION ALL SELECT customer, date, revenue FROM last_restatements WHERE revenue IS NOT NULL
), {ANALYTICS}
SELECT customer, lifetime_revenue, ttm_revenue_last, active_months, last_purchase_month, status,
       previous_status
FROM summary LEFT JOIN earlier USING (customer)
"""
