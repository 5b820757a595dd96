"""DuckDB SQL for the results of `ebbline.queries.names`."""

from ebbline.queries.common_sql import (
    CLUSTERS,
    DUPLICATES,
    FLATTENED,
    GRADED_PAIRS,
    MAPPING,
    NAMES,
    SIMILARITY_SCORES,
    distinctive_name_sql,
    normalize_name_sql,
    stem,
)

_GRADES = "['HIGH', 'MEDIUM', 'LOW']"
_LINK_CLUSTERS = f"edges AS (FROM name_links WHERE grade = 'HIGH'), {CLUSTERS}"
_NET_REVENUE = "net AS (SELECT customer, sum(revenue) AS revenue FROM revenue_detail GROUP BY customer)"

NORMALIZE_NAMES = f"""
WITH {FLATTENED} SELECT customer_raw, customer, count(*) AS records FROM loaded GROUP BY ALL
"""

RAW_VARIATIONS = f"""
WITH {FLATTENED}, {NAMES} SELECT * REPLACE (net_revenue::DOUBLE AS net_revenue) FROM names
"""

NAME_MATCH_KEYS = f"""
WITH {FLATTENED}, {NAMES}
SELECT customer, {distinctive_name_sql("customer")} AS distinctive_name, {stem("customer")} AS legal_stem
FROM names
"""

NAME_SIMILARITY = f"""
WITH RECURSIVE ordered AS (
    SELECT link_id, lower(least(customer1, customer2)) AS a,
           lower(greatest(customer1, customer2)) AS b
    FROM name_links WHERE customer1 IS NOT NULL AND customer2 IS NOT NULL
),
texts AS (SELECT DISTINCT a, b FROM ordered), {SIMILARITY_SCORES}
SELECT link_id, score AS similarity
FROM name_links LEFT JOIN ordered USING (link_id) LEFT JOIN scores USING (a, b)
"""

MATCH_CONFIDENCE = f"""
WITH RECURSIVE name_pairs AS (
    SELECT link_id, least(one, other) AS customer1, greatest(one, other) AS customer2
    FROM (SELECT link_id, {normalize_name_sql("customer1")} AS one, {normalize_name_sql("customer2")} AS other
          FROM name_links)
    WHERE one <> '' AND other <> '' AND one <> other
), {GRADED_PAIRS}
SELECT link_id, similarity, confidence, reason
FROM name_pairs JOIN graded USING (customer1, customer2)
"""

DUPLICATE_PAIRS = f"WITH RECURSIVE {FLATTENED}, {NAMES}, {DUPLICATES} FROM duplicates"

CONFIDENT_DUPLICATES = f"{DUPLICATE_PAIRS} WHERE confidence = 'HIGH'"

DUPLICATE_PAIRS_PER_WORKBOOK = f"""
WITH RECURSIVE {FLATTENED}, {NAMES}, {DUPLICATES},
held AS (SELECT DISTINCT source, customer FROM loaded)
SELECT a.source, duplicates.* FROM duplicates
JOIN held a ON a.customer = customer1 JOIN held b ON b.customer = customer2 AND b.source = a.source
"""

NEW_NAME_MATCHES = f"""
WITH RECURSIVE {FLATTENED}, {MAPPING},
unknown AS (
    SELECT DISTINCT customer FROM loaded ANTI JOIN mapping ON customer = customer_normalized
),
name_pairs AS (
    SELECT customer, customer_normalized AS best_match, customer_master AS proposed_master,
           least(customer, known) AS customer1, greatest(customer, known) AS customer2
    FROM unknown, (SELECT *, {normalize_name_sql("customer_normalized")} AS known FROM mapping)
), {GRADED_PAIRS},
best AS (
    FROM name_pairs JOIN graded USING (customer1, customer2) WHERE confidence IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer
        ORDER BY list_position({_GRADES}, confidence), similarity DESC, best_match) = 1
)
SELECT customer, best_match, confidence, similarity, proposed_master
FROM unknown LEFT JOIN best USING (customer)
"""

LEGAL_SUFFIX_GROUPS = f"""
WITH {FLATTENED}, {NAMES}, stems AS (SELECT *, {stem("customer")} AS legal_stem FROM names)
SELECT customer, legal_stem, count(*) OVER (PARTITION BY legal_stem) AS group_size,
       net_revenue::DOUBLE AS net_revenue,
       first(customer) OVER (PARTITION BY legal_stem ORDER BY stems.net_revenue DESC, customer)
           AS suggested_consolidation
FROM stems QUALIFY group_size > 1
"""

MATCH_REVIEW_QUEUE = f"""
WITH {_NET_REVENUE},
undecided AS (
    SELECT customer, counterpart, {_GRADES}[min(list_position({_GRADES}, grade))] AS grade
    FROM (SELECT *, unnest([customer1, customer2]) AS customer,
                 unnest([customer2, customer1]) AS counterpart FROM name_links)
    WHERE customer <> counterpart GROUP BY customer, counterpart HAVING count(same_customer) = 0
)
SELECT undecided.*, coalesce(own.revenue, 0)::DOUBLE AS customer_revenue,
       coalesce(other.revenue, 0)::DOUBLE AS counterpart_revenue
FROM undecided LEFT JOIN net own ON own.customer = undecided.customer
LEFT JOIN net other ON other.customer = counterpart
"""

DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE {_LINK_CLUSTERS}
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
"""

CANONICAL_NAMES = f"""
WITH RECURSIVE {_LINK_CLUSTERS}, {_NET_REVENUE},
members AS (SELECT *, coalesce(revenue, 0) AS own FROM clusters LEFT JOIN net USING (customer))
SELECT customer, own::DOUBLE AS net_revenue,
       first(customer) OVER (PARTITION BY cluster_id ORDER BY own DESC, customer)
           AS suggested_consolidation,
       (sum(own) OVER (PARTITION BY cluster_id))::DOUBLE AS cluster_revenue
FROM members
"""
