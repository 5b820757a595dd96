"""DuckDB SQL for the results of `ebbline.queries.masters`."""

from ebbline.queries.common_sql import (
    CLUSTERS,
    DUPLICATES,
    FLATTENED,
    LATEST_EDITS,
    MAPPED_DETAIL,
    MAPPING,
    NAMES,
    SHEETS,
    normalize_name_sql,
)


def _master(target_expr: str, is_new_expr: str) -> str:
    return f"""
WITH RECURSIVE {SHEETS}, {NAMES}, {DUPLICATES}, {MAPPING},
edges AS (FROM duplicates WHERE confidence = 'HIGH'), {CLUSTERS},
suggestions AS (
    SELECT customer,
           first(customer) OVER (PARTITION BY cluster_id ORDER BY net_revenue DESC, customer)
               AS best
    FROM clusters JOIN names USING (customer)
),
matches AS (
    SELECT *, unnest([customer1, customer2]) AS customer, unnest([customer2, customer1]) AS other
    FROM duplicates
),
earlier AS (SELECT customer_normalized AS customer, customer_master AS carried FROM mapping)
SELECT customer AS customer_normalized, {target_expr} AS customer_master,
       coalesce(best, '') AS suggested_consolidation, raw_variations, other AS potential_duplicate,
       confidence, reason AS merge_reason, similarity AS similarity_score, {is_new_expr} AS is_new,
       row_number() OVER (ORDER BY other IS NULL, is_new DESC, customer, other) AS review_position
FROM names LEFT JOIN suggestions USING (customer) LEFT JOIN matches USING (customer)
LEFT JOIN earlier USING (customer)
"""


PREPARE_CUSTOMERS = _master("customer", "true")

PREPARE_CUSTOMERS_UPDATE = _master("coalesce(carried, customer)", "carried IS NULL")

PREPARE_CUSTOMERS_AUTO_MERGE = _master(
    "coalesce(best, carried, customer)", "carried IS NULL"
)

MASTER_MAPPING = f"WITH {MAPPING} FROM mapping"

MASTER_CARRY_FORWARD = f"""
WITH {FLATTENED}, {NAMES}, {MAPPING}
SELECT customer AS customer_normalized,
       coalesce(mapping.customer_master, customer) AS customer_master,
       mapping.customer_master IS NULL AS is_new
FROM names LEFT JOIN mapping ON customer = mapping.customer_normalized
"""

APPLY_MASTER = f"""
WITH {FLATTENED}, {MAPPING}, {MAPPED_DETAIL} SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM detail
"""

CONSOLIDATION_COUNTS = f"""
WITH {FLATTENED}, {MAPPING}
SELECT count(*) AS records, count(DISTINCT customer) AS customers_before,
       count(DISTINCT coalesce(customer_master, customer)) AS customers_after,
       count(DISTINCT customer) FILTER (customer_master IS NULL) AS new_customers,
       coalesce(sum(revenue) FILTER (customer_master <> customer), 0)::DOUBLE AS remapped_revenue
FROM loaded LEFT JOIN mapping ON customer = customer_normalized
"""

MASTER_REVIEW_ROUND_TRIP = """
SELECT row_order, nullif(customer_normalized, '') AS customer_normalized,
       nullif(customer_master, '') AS customer_master, nullif(review_note, '') AS review_note
FROM prior_master
"""

MASTER_EDITS_UPSERT = f"""
WITH {MAPPING}, {LATEST_EDITS},
merged AS (
    SELECT customer_normalized, customer_master AS before, edit_id,
           CASE WHEN edit_id IS NULL THEN customer_master ELSE edited END AS after
    FROM mapping FULL JOIN last_edits USING (customer_normalized)
)
SELECT customer_normalized, after AS customer_master,
       CASE WHEN before IS NULL THEN 'inserted' WHEN before = after THEN 'unchanged'
            ELSE 'updated' END AS change, edit_id
FROM merged WHERE after IS NOT NULL
"""

MASTER_AUDIT = f"""
WITH {FLATTENED}, {NAMES}, {MAPPING},
entries AS (SELECT customer_normalized AS name, customer_master AS target FROM mapping),
issues AS (
    SELECT *, 'conflict' AS issue FROM entries WHERE EXISTS (
        FROM prior_master WHERE customer_normalized = name AND customer_master NOT IN ('', target))
    UNION ALL SELECT *, 'chained' FROM entries WHERE target <> name AND EXISTS (
        FROM mapping WHERE customer_normalized = target AND customer_master <> target)
    UNION ALL SELECT *, 'untidy_target' FROM entries WHERE {normalize_name_sql("target")} <> target
    UNION ALL SELECT *, 'unknown_target' FROM entries
    WHERE target NOT IN (SELECT name FROM entries UNION SELECT customer FROM names)
    UNION ALL SELECT *, 'retired' FROM entries WHERE name NOT IN (SELECT customer FROM names)
)
SELECT name AS customer_normalized, issue, target AS customer_master FROM issues
"""

MASTER_CHAIN_RESOLUTION = f"""
WITH RECURSIVE {MAPPING},
moves AS (
    SELECT customer_normalized AS here, customer_master AS next FROM mapping WHERE here <> next
),
walks(name, here, passed) AS (
    SELECT customer_normalized, customer_normalized, []::VARCHAR[] FROM mapping
    UNION ALL SELECT name, next, list_append(passed, here) FROM walks JOIN moves USING (here)
    WHERE NOT list_contains(passed, here)
),
ends AS (FROM walks ANTI JOIN moves USING (here))
SELECT customer_normalized, here AS final_master, len(passed) AS hops, here IS NULL AS loops
FROM mapping LEFT JOIN ends ON name = customer_normalized
"""

AUTO_MERGE_MAPPING = f"""
SELECT DISTINCT customer_normalized, customer_master FROM ({PREPARE_CUSTOMERS_AUTO_MERGE})
"""
