"""DuckDB SQL for the results of `ebbline.queries.reports`."""

from ebbline.queries import concentration_sql, customers_sql
from ebbline.queries.common_sql import STORED_ANALYTICS, status
from ebbline.queries.concentration_sql import (
    CONCENTRATION_TREND,
    PARETO_CURVE,
    PARETO_THRESHOLDS,
)

_SECTION = "if(is_high_value, 'HIGH VALUE CUSTOMERS', 'OTHER CUSTOMERS')"
_CLASSIFIED = (
    f"{STORED_ANALYTICS}, classified AS (FROM summary JOIN everyone USING (customer))"
)
_STATUSES = ["Active", "Inactive", "Churned"]


def _count_and_sum_sql(prefix: str, predicate: str) -> str:
    return (
        f"count(*) FILTER ({predicate}) AS {prefix}_customers, "
        f"coalesce(sum(lifetime) FILTER ({predicate}), 0)::DOUBLE AS {prefix}_revenue"
    )


def _chart_series_sql(
    chart: str, query: str, point_expr: str, *series_cols: str
) -> str:
    values = ", ".join(f"{name}::DOUBLE" for name in series_cols)
    return (
        f"SELECT '{chart}' AS chart, unnest({list(series_cols)}) AS series, "
        f"({point_expr})::VARCHAR AS point, unnest([{values}]) AS value FROM ({query})"
    )


# Requires the ``summary`` and ``everyone`` CTEs.
CHURN_LISTING = f"""
SELECT customer, {_SECTION} AS section, status,
       row_number() OVER (PARTITION BY is_high_value
           ORDER BY list_position({_STATUSES}, status), lifetime DESC, customer
       ) AS position,
       lifetime_revenue, ttm_revenue_last, peak_ttm_share * 100 AS peak_share_pct,
       months_since_last_purchase AS months_since
FROM summary JOIN everyone USING (customer)
"""

CHURN_REPORT = f"WITH {STORED_ANALYTICS} {CHURN_LISTING}"

SEGMENT_MATRIX_REPORT = f"""
WITH {_CLASSIFIED},
cells AS (
    SELECT coalesce(tier, 'Total') AS value_tier, coalesce(status, 'Total') AS status,
           count(*) AS customers, sum(lifetime)::DOUBLE AS lifetime_revenue
    FROM (SELECT *, if(is_high_value, 'High Value', 'Not High Value') AS tier FROM classified)
    GROUP BY CUBE (tier, status) HAVING count(*) > 0
)
SELECT value_tier, status, coalesce(customers, 0) AS customers, lifetime_revenue
FROM (SELECT DISTINCT a.value_tier, b.status FROM cells a, cells b)
LEFT JOIN cells USING (value_tier, status)
"""

VALUE_TIER_FILTER = f"FROM ({CHURN_REPORT}) WHERE section = 'HIGH VALUE CUSTOMERS'"

SEGMENT_MATRIX = f"""
PIVOT ({SEGMENT_MATRIX_REPORT}) ON status IN ('Active', 'Inactive', 'Churned', 'Total')
USING max(customers) GROUP BY value_tier
"""

CHURN_SUBTOTALS = f"""
WITH {_CLASSIFIED}
SELECT {_SECTION} AS section, status, count(*) AS customers, sum(lifetime)::DOUBLE AS total_revenue,
       total_revenue / customers AS avg_revenue
FROM classified GROUP BY 1, 2
UNION ALL SELECT {_SECTION}, 'Total', count(*), sum(lifetime)::DOUBLE, NULL
FROM classified GROUP BY 1
"""

_MONEY_LABEL = (
    "CASE WHEN {0} >= 1e6 THEN printf('$%.1fM', {0} / 1e6) WHEN {0} IS NULL THEN '-' ELSE "
    "printf('$%s%,dK', if({0} < 0, '-', ''), printf('%.0f', abs({0}) / 1e3)::HUGEINT) END"
)
REPORT_LABELS = f"""
WITH {STORED_ANALYTICS}
SELECT customer, left(customer, 40) AS display_name,
       {_MONEY_LABEL.format("lifetime_revenue")} AS lifetime_label,
       {_MONEY_LABEL.format("ttm_revenue_last")} AS ttm_label,
       coalesce(printf('%.1f%%', peak_ttm_share * 100 + 0.0), '-') AS peak_label,
       strftime(data_start, '%b %Y') || ' - ' || strftime(data_end, '%b %Y') AS data_range
FROM summary, span
"""

_BY_STATUS = ", ".join(
    _count_and_sum_sql(
        f"{name.lower()}_high_value", f"is_high_value AND status = '{name}'"
    )
    for name in _STATUSES
)
SEGMENT_INSIGHTS = f"""
WITH {_CLASSIFIED}
SELECT {_count_and_sum_sql("total", "true")}, {_count_and_sum_sql("high_value", "is_high_value")},
       100 * high_value_customers / nullif(total_customers, 0) AS high_value_customer_pct,
       100 * high_value_revenue / nullif(total_revenue, 0) AS high_value_revenue_pct, {_BY_STATUS}
FROM classified
"""

SEGMENT_HEATMAP = f"""
WITH {_CLASSIFIED},
places AS (
    SELECT *, unnest({_STATUSES}) AS status
    FROM (VALUES ('High Value', true), ('Other', false)) tiers(value_segment, is_high_value)
)
SELECT value_segment, status, count(customer) AS customers,
       coalesce(sum(lifetime), 0)::DOUBLE / 1e6 AS revenue_millions
FROM places LEFT JOIN classified USING (is_high_value, status) GROUP BY ALL
"""

CHART_DATA_EXPORT = " UNION ALL ".join(
    [
        _chart_series_sql(
            "pareto_curve", PARETO_CURVE, "customer_rank", "customer_pct", "revenue_pct"
        ),
        _chart_series_sql(
            "pareto_thresholds", PARETO_THRESHOLDS, "threshold", "customer_pct"
        ),
        _chart_series_sql(
            "concentration_trend",
            CONCENTRATION_TREND,
            "date",
            "top1_pct",
            "top5_pct",
            "top10_pct",
        ),
        _chart_series_sql(
            "segment_heatmap",
            SEGMENT_HEATMAP,
            "value_segment || '/' || status",
            "customers",
            "revenue_millions",
        ),
    ]
)

THRESHOLD_SCENARIOS = f"""
WITH {_CLASSIFIED},
tried AS (
    SELECT profile, lifetime, is_high_value AS usually_high, status AS usual_status,
           lifetime >= coalesce(lifetime_revenue_min, 1000000)
               OR coalesce(peak_ttm_share >= coalesce(peak_ttm_share_min, 0.02), false) AS high,
           months_since_last_purchase AS months,
           {status("months", "coalesce(active_max, 6)", "coalesce(inactive_max, 18)")} AS new_status
    FROM classified, threshold_profiles
)
SELECT profile, high AS is_high_value, new_status AS status, count(*) AS customers,
       sum(lifetime)::DOUBLE AS lifetime_revenue,
       count(*) FILTER (high <> usually_high OR new_status <> usual_status) AS reclassified
FROM tried GROUP BY ALL
"""

REPORTS_FROM_WORKBOOK = f"""
WITH {_CLASSIFIED},
limits AS (
    SELECT profile, coalesce(lifetime_revenue_min, 1000000) AS least_money,
           coalesce(peak_ttm_share_min, 0.02) AS least_share,
           coalesce(active_max, 6) AS active, coalesce(inactive_max, 18) AS inactive
    FROM threshold_profiles
),
tried AS (
    SELECT limits.*, customer, lifetime,
           coalesce(lifetime >= least_money OR peak_ttm_share >= least_share, false)
               AS is_high_value,
           {status("months_since_last_purchase", "active", "inactive")} AS status
    FROM classified, limits
)
SELECT profile, customer, {_SECTION} AS section, status,
       row_number() OVER (PARTITION BY profile, is_high_value
           ORDER BY list_position({_STATUSES}, status), lifetime DESC, customer) AS position,
       lifetime::DOUBLE AS lifetime_revenue,
       printf(if(is_high_value, 'Lifetime >= %s OR Peak TTM Share >= %.0f%%',
                 'Lifetime < %s AND Peak TTM Share < %.0f%%'),
              if(least_money >= 1000000, printf('$%.0fM', least_money::DOUBLE / 1e6),
                 printf('$%.0fK', least_money::DOUBLE / 1e3)), least_share * 100) AS section_rule,
       CASE status WHEN 'Active' THEN printf('Last purchase within %d months', active)
            WHEN 'Inactive' THEN printf('Last purchase %d-%d months ago', active + 1, inactive)
            ELSE printf('Last purchase over %d months ago', inactive) END AS status_rule,
       strftime(data_start, '%b %Y') || ' - ' || strftime(data_end, '%b %Y') AS data_range
FROM tried, span
"""


def _sheet_values_sql(sheet: str, table: str, key_col: str) -> str:
    text_col_pattern = "customer|.*_purchase_month|status|segment|value|top1_customer.*"
    return f"""
SELECT '{sheet}' AS sheet, row_key, field,
       if(text_value IS NULL, try_cast(cell AS DOUBLE), NULL) AS number_value, text_value
FROM (
    SELECT *, CASE WHEN starts_with(field, 'is_') THEN upper(cell)
                   WHEN regexp_full_match(field, '{text_col_pattern}') THEN cell END AS text_value
    FROM (UNPIVOT (SELECT {key_col}::VARCHAR AS row_key, COLUMNS(* EXCLUDE ({key_col}))::VARCHAR
                   FROM {table})
          ON COLUMNS(* EXCLUDE (row_key)) INTO NAME field VALUE cell)
    WHERE cell <> '')"""


def _top_customers_values_sql(sheet: str, metric_col: str) -> str:
    ranked = f"""(
        SELECT * EXCLUDE (months_since_last_purchase, status, is_high_value, segment),
               row_number() OVER (ORDER BY {metric_col} DESC NULLS LAST, customer) AS place
        FROM with_warmup QUALIFY place <= 25)"""
    return _sheet_values_sql(sheet, ranked, "place")


ANALYTICS_WORKBOOK_EXPORT = f"""
WITH {STORED_ANALYTICS},
with_warmup AS (
    SELECT summary.* REPLACE (persistence_with_warmup AS top10_ttm_persistence)
    FROM summary JOIN ({customers_sql.TOP_TEN_PERSISTENCE}) USING (customer)
),
concentration AS ({concentration_sql.ROLLING_CONCENTRATION}),
properties AS (
    SELECT unnest(['data_start_date', 'data_end_date']) AS property,
           unnest([data_start, data_end]) AS value
    FROM span
)
{_sheet_values_sql("Metadata", "properties", "property")}
UNION ALL {_sheet_values_sql("Customer_Summary", "with_warmup", "customer")}
UNION ALL {_sheet_values_sql("Rolling_Concentration", "concentration", "date")}
UNION ALL {_top_customers_values_sql("Top25_Lifetime", "lifetime_revenue")}
UNION ALL {_top_customers_values_sql("Top25_TTM", "ttm_revenue_last")}
UNION ALL {_top_customers_values_sql("Top25_PeakTTMShare", "peak_ttm_share")}
UNION ALL SELECT 'Monthly_Matrix', date::VARCHAR, customer, revenue::DOUBLE, NULL FROM grid
"""
