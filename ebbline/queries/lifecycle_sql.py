"""DuckDB SQL for the results of `ebbline.queries.lifecycle`."""

from ebbline.queries.common_sql import (
    CLUSTERS,
    STORED_ANALYTICS,
    duplicates_above_sql,
    normalize_name_sql,
    status,
)

_ACTIVE_YEARS = """
active_years AS (
    SELECT customer, year, sum(revenue) AS revenue FROM revenue_detail
    GROUP BY ALL HAVING bool_or(revenue <> 0)
)"""

STATUS_TRANSITIONS = f"""
WITH {STORED_ANALYTICS},
replayed AS (
    SELECT customer, date,
           max(purchases.date) OVER (PARTITION BY customer ORDER BY grid.date) AS last_purchase,
           {status("date_diff('month', last_purchase, grid.date)")} AS to_status
    FROM grid LEFT JOIN purchases USING (customer, date) QUALIFY last_purchase IS NOT NULL
)
SELECT date, from_status, to_status, count(*) AS customers
FROM (SELECT *, lag(to_status, 1, 'New') OVER (PARTITION BY customer ORDER BY date) AS from_status
      FROM replayed)
GROUP BY ALL
"""

REACTIVATION_EVENTS = f"""
WITH {STORED_ANALYTICS}
SELECT customer, date AS return_month, previous AS previous_purchase_month, gap AS gap_months,
       {status("gap")} AS status_before, revenue::DOUBLE AS return_revenue
FROM purchases WHERE gap >= 1
"""

COHORT_RETENTION = f"""
WITH {_ACTIVE_YEARS},
cohorts AS (SELECT customer, min(year) AS cohort_year FROM active_years GROUP BY customer)
SELECT cohort_year, year, count(*) AS cohort_size, count(revenue) AS active_customers,
       count(revenue) / count(*) AS retention, coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM cohorts JOIN (SELECT DISTINCT year FROM revenue_detail) ON year >= cohort_year
LEFT JOIN active_years USING (customer, year) GROUP BY cohort_year, year
"""

REPEAT_REVENUE_BY_YEAR = f"""
WITH {_ACTIVE_YEARS},
typed AS (
    SELECT *, sum(revenue) OVER (PARTITION BY year) AS total, CASE
        WHEN EXISTS (FROM active_years b WHERE b.customer = a.customer AND b.year = a.year - 1)
            THEN 'Continuing'
        WHEN EXISTS (FROM active_years b WHERE b.customer = a.customer AND b.year < a.year)
            THEN 'Returning'
        ELSE 'New' END AS customer_type
    FROM active_years a
)
SELECT year, customer_type, count(*) AS customers, sum(revenue)::DOUBLE AS revenue,
       CASE WHEN total > 0 THEN sum(typed.revenue)::DOUBLE / total::DOUBLE END AS revenue_share
FROM typed GROUP BY year, customer_type, total
"""

REVENUE_BRIDGE = """
WITH span AS (SELECT min(date) AS since, max(date) AS until FROM revenue_detail),
years AS (SELECT *, unnest(generate_series(year(since), year(until)))::INT AS y FROM span),
steps AS (
    SELECT y, min(year) = y AS is_new,
           sum(revenue) FILTER (year = y - 1) AS opening, sum(revenue) FILTER (year = y) AS closing,
           sum(revenue) FILTER (year = y - 1 AND date + INTERVAL 1 YEAR <= until) AS was,
           sum(revenue) FILTER (
               year = y AND (y = year(since) OR date - INTERVAL 1 YEAR >= since)) AS now
    FROM years, revenue_detail WHERE revenue <> 0 GROUP BY y, customer
),
sums AS (
    SELECT y, sum(opening) AS opening_revenue,
           sum(list_sum([closing, -now, -opening, was])) AS uncompared_revenue,
           sum(now) FILTER (is_new) AS new_revenue,
           sum(now) FILTER (NOT is_new AND was IS NULL) AS returned_revenue,
           sum(now - was) FILTER (now > was) AS expansion_revenue,
           sum(now - was) FILTER (now < was) AS contraction_revenue,
           sum(-was) FILTER (now IS NULL) AS lapsed_revenue, sum(closing) AS closing_revenue
    FROM steps GROUP BY y
)
SELECT y AS year,
       (SELECT count(DISTINCT date)::INT FROM revenue_detail WHERE year = y) AS months_covered,
       coalesce(COLUMNS('_revenue'), 0)::DOUBLE
FROM years LEFT JOIN sums USING (y)
"""

YEAR_VERSUS_TRAILING_RANK = f"""
WITH {STORED_ANALYTICS},
year_ends AS (
    SELECT year(date)::INT AS year, max(month_idx) AS last FROM axis GROUP BY 1 HAVING last >= 36
),
sums AS (
    SELECT year, customer, sum(if(year(date) = year, revenue, 0)) AS short, sum(revenue) AS long
    FROM purchases JOIN axis USING (date) JOIN year_ends ON month_idx BETWEEN last - 35 AND last
    GROUP BY ALL
)
SELECT year, customer, short::DOUBLE AS year_revenue, long::DOUBLE AS t36m_revenue,
       row_number() OVER (PARTITION BY year ORDER BY short DESC, customer) AS year_rank,
       row_number() OVER (PARTITION BY year ORDER BY long DESC, customer) AS t36m_rank,
       year_rank - t36m_rank AS rank_shift
FROM sums
"""

# The exact distinct counts that `active_customers_approx` estimates.
EXACT_ACTIVE_CUSTOMERS = f"""
WITH {STORED_ANALYTICS},
windows AS (SELECT date, month_idx AS last, unnest([12, 24, 36]) AS window_months FROM axis),
bought AS (SELECT customer, month_idx FROM purchases JOIN axis USING (date))
SELECT window_months, date, count(DISTINCT customer) AS active_customers
FROM windows LEFT JOIN bought ON month_idx BETWEEN last - window_months + 1 AND last
WHERE last >= window_months GROUP BY ALL
"""

FALSE_CHURN_AUDIT = f"""
WITH RECURSIVE {STORED_ANALYTICS},
named AS (
    SELECT customer, status, last_purchase_month, lifetime, {normalize_name_sql("customer")} AS name,
           list_position(['Active', 'Inactive', 'Churned'], status) AS standing
    FROM summary JOIN everyone USING (customer) WHERE name <> ''
),
names AS (SELECT DISTINCT name AS customer FROM named), {duplicates_above_sql(85)},
edges AS (FROM duplicates WHERE confidence = 'HIGH'), {CLUSTERS},
members AS (
    SELECT named.*, coalesce(cluster_id, name) AS team
    FROM named LEFT JOIN clusters ON name = clusters.customer
),
teams AS (
    SELECT team, min(standing) AS best, arg_min(status, standing) AS group_status,
           first(customer ORDER BY last_purchase_month DESC NULLS LAST, customer) AS continued_as,
           first(customer ORDER BY lifetime DESC, customer) AS suggested_consolidation,
           sum(lifetime)::DOUBLE AS group_revenue
    FROM members GROUP BY team
)
SELECT customer, status, last_purchase_month, lifetime::DOUBLE AS lifetime_revenue,
       teams.* EXCLUDE (team, best)
FROM members JOIN teams USING (team) WHERE standing > best
"""
