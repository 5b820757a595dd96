"""DuckDB SQL for the rows of `ebbline.queries.predictions`, without the learned column."""

from ebbline.queries.common_sql import STORED_ANALYTICS

_REVENUE_WITH_MONTH_OFFSETS = """
dated AS (
    SELECT customer, revenue,
           date_diff('month', date, (SELECT max(date) FROM revenue_detail)) - 12 AS before_cut_off
    FROM revenue_detail WHERE revenue <> 0
)"""

LAPSE_OUTCOMES = f"""
WITH {_REVENUE_WITH_MONTH_OFFSETS}
SELECT customer, min(before_cut_off) >= 0 AS lapsed FROM dated
GROUP BY customer HAVING bool_or(before_cut_off BETWEEN 0 AND 18)
"""

YEAR_ON_YEAR = f"""
WITH {_REVENUE_WITH_MONTH_OFFSETS}
SELECT customer, sum(if(before_cut_off BETWEEN 0 AND 11, revenue, 0))::DOUBLE AS baseline_revenue,
       sum(if(before_cut_off < 0, revenue, 0))::DOUBLE AS actual_revenue
FROM dated GROUP BY customer HAVING max(before_cut_off) >= 0
"""

STYLE_MEASURES = f"""
WITH {STORED_ANALYTICS}
SELECT customer, activity_ratio, tenure_months, avg_gap_months, lifetime_revenue
FROM summary WHERE active_months > 0
"""

LINK_ROLES = """
SELECT link_id, CASE WHEN same_customer IS NULL THEN 'unreviewed'
                     WHEN link_id % 5 = 0 THEN 'test' ELSE 'train' END AS role
FROM name_links WHERE customer1 IS NOT NULL AND customer2 IS NOT NULL
"""
