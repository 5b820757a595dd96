"""DuckDB SQL for the results of `ebbline.queries.ingest`."""

from ebbline.queries.common_sql import MAPPING, POSTINGS, SHEETS

REPEATED_UPLOADS = """
SELECT source,
       first(source) OVER (PARTITION BY content ORDER BY modified_at, source) AS original_source
FROM workbook_files WHERE octet_length(content) > 0 QUALIFY source <> original_source
"""

INGEST_VALIDATION = f"WITH {SHEETS} FROM faults"

HEADER_DETECT = f"""
WITH {SHEETS}
SELECT source, sheet, sheet::INT AS year, headers.header_row, headers.customer_column,
       CASE WHEN headers.header_row IS NOT NULL THEN count(month_column)::INT END AS month_columns
FROM year_sheets LEFT JOIN headers USING (source, sheet) LEFT JOIN bindings USING (source, sheet)
GROUP BY source, sheet, headers.header_row, headers.customer_column
"""

COLUMN_BINDING = f"WITH {SHEETS} FROM bindings"

LOAD_REVENUE = (
    f"WITH {SHEETS} SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM loaded"
)

SHEET_ROW_AUDIT = f"WITH {SHEETS} SELECT source, sheet, row_idx, row_kind FROM kinds"

UNPARSED_AMOUNTS = f"""
WITH {SHEETS}
SELECT source, sheet, row_idx, month_column, date, cell FROM month_cells
WHERE row_kind = 'customer' AND number IS NULL AND folded NOT IN ('', '-', '–', '—')
"""

SHEET_TOTAL_RECONCILIATION = f"""
WITH {SHEETS},
sums AS (
    SELECT source, sheet, month_column, date,
           arg_max(amount, row_idx) FILTER (row_kind = 'total') AS stated,
           coalesce(sum(amount) FILTER (row_kind = 'customer'), 0) AS summed
    FROM month_cells GROUP BY ALL
)
SELECT source, sheet, month_column, date, stated::DOUBLE AS stated_total,
       summed::DOUBLE AS loaded_total, (summed - stated)::DOUBLE AS difference,
       abs(summed - stated) < 0.005 AS reconciles
FROM sums WHERE stated IS NOT NULL
"""

# Expected result of `upload_check`. The files must first be decoded into ``sheet_rows``.
UPLOAD_VERDICTS = f"""
WITH {SHEETS},
coverage AS (
    SELECT source, date, count(month_column) AS columns
    FROM (SELECT source, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH)) AS date
          FROM bindings GROUP BY source)
    LEFT JOIN bindings USING (source, date) GROUP BY ALL
),
counts AS (
    SELECT source,
        (SELECT count(*) FROM faults WHERE source = u.source) AS faults,
        (SELECT count(*) FROM ({UNPARSED_AMOUNTS}) WHERE source = u.source) AS unparsed_cells,
        (SELECT count(*) FROM ({SHEET_TOTAL_RECONCILIATION})
         WHERE source = u.source AND NOT reconciles) AS unreconciled_totals,
        (SELECT count(*) FROM coverage WHERE source = u.source AND columns = 0) AS missing_months,
        (SELECT count(*) FROM coverage WHERE source = u.source AND columns > 1) AS doubled_months
    FROM (SELECT DISTINCT source FROM sheet_rows WHERE sheet IS NOT NULL) u
)
SELECT source,
       CASE WHEN faults > 0 THEN 'faulty' WHEN faults = 0 THEN 'accepted' ELSE 'unreadable' END
           AS verdict,
       original_source AS copy_of, counts.* EXCLUDE (source)
FROM workbook_files LEFT JOIN counts USING (source) LEFT JOIN ({REPEATED_UPLOADS}) USING (source)
"""

MONTHLY_TOTALS = """
SELECT date, count(*) AS records, sum(revenue)::DOUBLE AS total_monthly_revenue,
       coalesce(date > max(CASE WHEN sum(revenue) <> 0 THEN date END) OVER (), false) AS is_trimmed
FROM revenue_long GROUP BY date
"""

TRIM_TRAILING_MONTHS = f"""
SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM revenue_long
WHERE date IN (SELECT date FROM ({MONTHLY_TOTALS}) WHERE NOT is_trimmed)
"""

POSTINGS_TO_REVENUE_DETAIL = f"""
WITH {POSTINGS}, {MAPPING},
sums AS (
    SELECT coalesce(customer_master, customer) AS customer, date, sum(revenue) AS revenue
    FROM postings LEFT JOIN mapping ON postings.customer = customer_normalized GROUP BY 1, 2
),
months AS (
    SELECT customer, unnest(generate_series(
        min(date), (SELECT max(date) FROM sums), INTERVAL 1 MONTH))::DATE AS date
    FROM sums GROUP BY customer
)
SELECT date, year(date)::INT AS year, month(date)::INT AS month, customer,
       coalesce(revenue, 0)::DOUBLE AS revenue
FROM months LEFT JOIN sums USING (customer, date)
"""
