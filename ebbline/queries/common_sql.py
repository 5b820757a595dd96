"""Shared DuckDB SQL fragments for the reference queries that define the expected results.

The SQL is deliberately naive, using dense grids and all-pairs comparisons, so that it shares no
optimizations with the Spark code. It is only run by the tests, on small data. Each fragment is a
list of common table expressions (CTEs); its comment names the CTEs that must be defined before it.

DuckDB's case mapping is simpler than Unicode's full rules, and the similarity score here is only
valid for names under 200 characters. The remaining cases are tested against Python.
"""

_SPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]"
_MONTHS = "january february march april may june july august september october november december"
_GENERIC_WORDS = (
    "inc incorporated corp corporation ltd limited llc lp ulc plc llp "
    "company co technologies technology services group partners "
    "canada canadian international global"
)
_LEGAL_SUFFIXES = r"inc\.? incorporated corp\.? corporation ltd\.? limited llc lp ulc plc llp\.?".split()


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def normalize_name_sql(name: str) -> str:
    return f"upper(replace(trim(regexp_replace({name}, '{_SPACE}+', ' ', 'g')), 'ß', 'SS'))"


def distinctive_name_sql(name: str) -> str:
    word_filter = f"lambda word, place: place = 1 OR trim(word, '.,') NOT IN {tuple(_GENERIC_WORDS.split())}"
    return f"array_to_string(list_filter(string_split(lower({name}), ' '), {word_filter}), ' ')"


def stem(name: str) -> str:
    expr = f"lower({name})"
    for suffix in _LEGAL_SUFFIXES:
        expr = f"regexp_replace({expr}, ' {suffix}$', '')"
    return expr


def status(months: str, active_max: str = "6", inactive_max: str = "18") -> str:
    return (
        f"CASE WHEN {months} <= {active_max} THEN 'Active' "
        f"WHEN {months} <= {inactive_max} THEN 'Inactive' ELSE 'Churned' END"
    )


def share(numerator: str, denominator: str) -> str:
    return f"CASE WHEN {denominator} > 0 THEN ({numerator})::DOUBLE / ({denominator})::DOUBLE END"


MAPPING = """
mapping AS (
    SELECT customer_normalized, arg_max(customer_master, row_order) AS customer_master,
           max(row_order) AS row_order
    FROM prior_master WHERE customer_normalized <> '' AND customer_master <> '' GROUP BY ALL
)"""

LATEST_EDITS = """
last_edits AS (
    SELECT customer_normalized, edit_id, nullif(customer_master, '') AS edited
    FROM master_edits WHERE customer_normalized <> ''
    QUALIFY row_number() OVER (
        PARTITION BY customer_normalized ORDER BY edited_at DESC, edit_id DESC) = 1
)"""

LATEST_RESTATEMENTS = """
last_restatements AS (
    SELECT customer, date, revenue, restatement_id FROM restatements
    QUALIFY row_number() OVER (
        PARTITION BY customer, date ORDER BY received_at DESC, restatement_id DESC) = 1
)"""

POSTINGS = f"""
postings AS (
    SELECT DISTINCT posting_id, received_at, customer_raw, {normalize_name_sql("customer_raw")} AS customer,
           date_trunc('month', invoice_date)::DATE AS date, coalesce(revenue, 0) AS revenue
    FROM revenue_postings WHERE invoice_date IS NOT NULL AND customer <> ''
)"""

FLATTENED = f"""
loaded AS (SELECT *, {normalize_name_sql("customer_raw")} AS customer FROM revenue_long)"""

SHEETS = rf"""
cells AS (
    SELECT *, lower({trim_sql("cell")}) AS folded,
           CASE WHEN regexp_full_match(folded, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?')
                THEN try_cast(folded AS DECIMAL(28, 6)) END AS number
    FROM (SELECT source, sheet, row_idx, unnest(cells) AS cell,
                 (generate_subscripts(cells, 1) - 1)::INT AS col
          FROM sheet_rows)
),
year_sheets AS (
    SELECT DISTINCT source, sheet FROM sheet_rows WHERE regexp_full_match(sheet, '[0-9]{{4}}')
),
headers AS (
    SELECT source, sheet, row_idx AS header_row, col AS customer_column
    FROM cells JOIN year_sheets USING (source, sheet)
    WHERE row_idx < 60 AND folded = 'name of customer'
    QUALIFY row_number() OVER (PARTITION BY source, sheet ORDER BY row_idx, col) = 1
),
month_labels AS (
    SELECT unnest([name, left(name, 3)]) AS folded, month
    FROM unnest({_MONTHS.split()}) WITH ORDINALITY AS months(name, month)
    UNION SELECT 'sept', 9
),
bindings AS (
    SELECT source, sheet, header_row, customer_column, col AS month_column, cell AS label,
           make_date(try_cast(sheet AS INT), month, 1) AS date
    FROM headers JOIN cells USING (source, sheet) JOIN month_labels USING (folded)
    WHERE row_idx = header_row
),
faults AS (
    SELECT DISTINCT source, NULL::VARCHAR AS sheet, 'no_year_sheet' AS error
    FROM sheet_rows ANTI JOIN year_sheets USING (source)
    UNION ALL SELECT *, 'no_header' FROM year_sheets ANTI JOIN headers USING (source, sheet)
    UNION ALL SELECT source, sheet, 'no_month_column'
    FROM headers ANTI JOIN bindings USING (source, sheet)
),
kinds AS (
    SELECT source, sheet, row_idx, {trim_sql("cells[customer_column + 1]")} AS customer_raw,
           CASE WHEN NOT regexp_full_match(sheet, '[0-9]{{4}}') THEN 'other_sheet'
                WHEN header_row IS NULL THEN 'no_header'
                WHEN row_idx < header_row THEN 'above_header'
                WHEN row_idx = header_row THEN 'header'
                WHEN lower(coalesce(customer_raw, '')) IN ('', 'nan') THEN 'no_name'
                WHEN lower(customer_raw) IN ('total', 'totals', 'grand total') THEN 'total'
                ELSE 'customer' END AS row_kind
    FROM sheet_rows LEFT JOIN headers USING (source, sheet)
),
month_cells AS (
    SELECT source, sheet, row_idx, row_kind, customer_raw, col AS month_column, date, cell, folded,
           number, coalesce(number, 0) AS amount
    FROM kinds
    JOIN (SELECT source, sheet, month_column AS col, date FROM bindings) USING (source, sheet)
    LEFT JOIN cells USING (source, sheet, row_idx, col)
),
lines AS (
    SELECT source, date, year(date)::INT AS year, month(date)::INT AS month, customer_raw,
           {normalize_name_sql("customer_raw")} AS customer, amount AS revenue
    FROM month_cells ANTI JOIN faults USING (source) WHERE row_kind = 'customer'
),
loaded AS (
    SELECT * FROM lines WHERE date <= coalesce(
        (SELECT max(date) FROM (SELECT date FROM lines GROUP BY date HAVING sum(revenue) <> 0)),
        date)
)"""

# Requires ``loaded``.
NAMES = """
names AS (
    SELECT customer,
           string_agg(DISTINCT customer_raw, ', ' ORDER BY customer_raw) AS raw_variations,
           count(DISTINCT customer_raw) AS spellings, sum(revenue) AS net_revenue
    FROM loaded GROUP BY customer
)"""

# Requires ``loaded`` and ``mapping``.
MAPPED_DETAIL = """
detail AS (
    SELECT date, year, month, coalesce(customer_master, customer) AS customer, revenue
    FROM loaded LEFT JOIN mapping ON loaded.customer = customer_normalized
)"""

# Requires ``texts(a, b)``. Each step finds a longest common substring and recurses on both sides.
_LONGEST_MATCH = """list_max([
    {'size': len([k FOR k IN range(1, length(x) - i + 2) IF contains(y, substr(x, i, k))]),
     'earliness': -i} FOR i IN range(1, length(x) + 1)])"""
SIMILARITY_SCORES = f"""
pieces(a, b, x, y, longest) AS (
    SELECT *, {_LONGEST_MATCH} FROM (SELECT a, b, a AS x, b AS y FROM texts)
    UNION ALL
    SELECT *, {_LONGEST_MATCH} FROM (
        SELECT a, b, unnest([left(x, in_x - 1), substr(x, in_x + longest.size)]) AS x,
               unnest([left(y, in_y - 1), substr(y, in_y + longest.size)]) AS y
        FROM (SELECT *, -longest.earliness AS in_x, instr(y, substr(x, in_x, longest.size)) AS in_y
              FROM pieces WHERE longest.size > 0))
),
scores AS (
    SELECT a, b, CASE WHEN a = b THEN 1.0
                      ELSE 2 * coalesce(sum(longest.size), 0) / length(a || b) END::DOUBLE AS score
    FROM pieces GROUP BY a, b
)"""

# Requires ``name_pairs(customer1, customer2)``.
GRADED_PAIRS = rf"""
forms AS (
    SELECT DISTINCT customer1, customer2, lower(customer1) AS low1, lower(customer2) AS low2,
           {distinctive_name_sql("customer1")} AS core1, {distinctive_name_sql("customer2")} AS core2,
           {stem("customer1")} = {stem("customer2")} AS same_stem
    FROM name_pairs
),
texts AS (SELECT DISTINCT unnest([low1, core1]) AS a, unnest([low2, core2]) AS b FROM forms),
{SIMILARITY_SCORES},
graded AS (
    SELECT customer1, customer2, similarity, verdict[1] AS confidence, verdict[2] AS reason
    FROM (
        SELECT customer1, customer2, s.score AS similarity, CASE
            WHEN s.score > 0.85 AND (contains(low1, low2) OR contains(low2, low1))
                THEN ['HIGH', 'One name contains the other']
            WHEN same_stem THEN ['HIGH', 'Legal suffix variation only']
            WHEN s.score > 0.90 AND d.score > 0.60
                THEN ['HIGH', printf('Very high similarity (%.2f)', s.score)]
            WHEN s.score > 0.75 AND d.score > 0.50 THEN ['MEDIUM', CASE
                WHEN list_bool_or([
                    regexp_matches(name, ' - [0-9]+ .*(st|street|ave|avenue|rd|road)\.?$')
                    FOR name IN [low1, low2]]) THEN 'Location suffix variation'
                WHEN contains(low1 || low2, '(') THEN 'Parenthetical addition'
                ELSE printf('High similarity (%.2f)', s.score) END]
            WHEN s.score > 0.70 AND d.score > 0.50
                THEN ['LOW', printf('Moderate similarity (%.2f)', s.score)] END AS verdict
        FROM forms
        JOIN scores s ON s.a = low1 AND s.b = low2
        JOIN scores d ON d.a = core1 AND d.b = core2)
)"""


def duplicates_above_sql(min_similarity_pct: int) -> str:
    """Build the CTEs that find duplicate names. Requires ``names``.

    Candidate pairs are pruned by their shared character count, an upper bound on the number of
    matching characters. Pairs with the same stem are always kept.
    """
    return f"""
spelt AS (SELECT customer, lower(customer) AS low, {stem("customer")} AS stem FROM names),
name_pairs AS (
    SELECT a.customer AS customer1, b.customer AS customer2
    FROM spelt a JOIN spelt b ON a.customer < b.customer
    WHERE a.stem = b.stem OR {min_similarity_pct} * length(a.low || b.low) < 200 * list_sum([
        least(len(string_split(a.low, c)), len(string_split(b.low, c))) - 1
        FOR c IN list_distinct(string_split(a.low, ''))])
),
{GRADED_PAIRS},
duplicates AS (SELECT * FROM graded WHERE confidence IS NOT NULL)"""


DUPLICATES = duplicates_above_sql(70)

# Requires ``edges(customer1, customer2)``.
CLUSTERS = """
neighbours AS (
    SELECT DISTINCT unnest([customer1, customer2]) AS customer,
                    unnest([customer2, customer1]) AS next
    FROM edges WHERE customer1 <> customer2
),
reached(customer, origin) AS (
    SELECT customer, customer FROM neighbours
    UNION SELECT next, origin FROM reached JOIN neighbours USING (customer) WHERE origin < next
),
clusters AS (SELECT customer, min(origin) AS cluster_id FROM reached GROUP BY customer)"""


def _trailing_sum_sql(window_months: int) -> str:
    window_spec = (
        f"PARTITION BY customer ORDER BY date ROWS {window_months - 1} PRECEDING"
    )
    return f"CASE WHEN month_idx >= {window_months} THEN sum(revenue) OVER ({window_spec}) END"


# Requires ``detail``.
ANALYTICS = f"""
axis AS (
    SELECT date, sum(revenue) AS month_total, row_number() OVER (ORDER BY date) AS month_idx
    FROM detail GROUP BY date
),
span AS (SELECT min(date) AS data_start, max(date) AS data_end, count(*) AS month_count FROM axis),
everyone AS (SELECT customer, sum(revenue) AS lifetime FROM detail GROUP BY customer),
monthly AS (
    SELECT customer, date, sum(revenue) AS revenue, bool_or(revenue <> 0) AS is_active
    FROM detail GROUP BY customer, date
),
grid AS (
    SELECT *, {_trailing_sum_sql(12)} AS t12, {_trailing_sum_sql(24)} AS t24, {_trailing_sum_sql(36)} AS t36
    FROM (SELECT customer, date, month_idx, coalesce(revenue, 0) AS revenue
          FROM (FROM everyone, axis) LEFT JOIN monthly USING (customer, date))
),
ranked AS (
    SELECT *, sum(value) OVER (PARTITION BY window_months, date) AS total,
           row_number() OVER (
               PARTITION BY window_months, date ORDER BY value DESC, customer) AS place
    FROM (SELECT customer, date, unnest([12, 24, 36]) AS window_months,
                 unnest([t12, t24, t36]) AS value FROM grid)
    WHERE value IS NOT NULL
),
purchases AS (
    SELECT customer, date, revenue,
           lag(date) OVER (PARTITION BY customer ORDER BY date) AS previous,
           date_diff('month', previous, date) - 1 AS gap
    FROM monthly WHERE is_active
),
activity AS (
    SELECT customer, min(date) AS first_purchase_month, max(date) AS last_purchase_month,
           count(date) AS active_months,
           count(DISTINCT date_trunc('quarter', date)) AS active_quarters,
           count(DISTINCT year(date)) AS active_years,
           coalesce(date_diff('month', min(date), max(date)) + 1, 0) AS tenure_months,
           count(date) / greatest(tenure_months, 1) AS activity_ratio,
           coalesce(avg(gap), 0) AS avg_gap_months, coalesce(max(gap), 0)::DOUBLE AS max_gap_months,
           count(*) FILTER (gap >= 1) AS reactivations, active_years >= 2 AS is_repeat_customer
    FROM everyone LEFT JOIN purchases USING (customer) GROUP BY customer
),
importance AS (
    SELECT customer, max(value::DOUBLE / nullif(total, 0)::DOUBLE) AS peak_ttm_share,
           count(*) FILTER (place <= 10) AS places, count(*) AS windows
    FROM ranked WHERE window_months = 12 GROUP BY customer
),
summary AS (
    SELECT customer, lifetime::DOUBLE AS lifetime_revenue, t12::DOUBLE AS ttm_revenue_last,
           t24::DOUBLE AS t24m_revenue_last, t36::DOUBLE AS t36m_revenue_last,
           activity.* EXCLUDE (customer), peak_ttm_share,
           coalesce(places / windows, 0) AS top10_ttm_persistence,
           date_diff('month', last_purchase_month, data_end) AS months_since_last_purchase,
           {status("months_since_last_purchase")} AS status,
           lifetime >= 1000000 OR coalesce(peak_ttm_share >= 0.02, false) AS is_high_value,
           CASE WHEN status <> 'Active' THEN ''
                WHEN t12 >= 2000000 AND (tenure_months >= 36 OR lifetime >= 5000000)
                    THEN 'Strategic'
                WHEN t12 >= 1000000 THEN 'High Value' ELSE 'Mid Value' END AS segment
    FROM everyone JOIN activity USING (customer) JOIN grid USING (customer)
    JOIN span ON date = data_end LEFT JOIN importance USING (customer)
)"""

STORED_ANALYTICS = f"detail AS (FROM revenue_detail), {ANALYTICS}"
