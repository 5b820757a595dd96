"""Brute-force DuckDB reference SQL, where a query allows it, checking every pair and window."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_SQL)} AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n : n + 3], ' ') FOR n IN range(1, greatest(len(words) - 2, 2))]
    ) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT one.doc_id, two.doc_id AS other
    FROM (FROM shingles JOIN sizes USING (doc_id)) one
    JOIN (FROM shingles JOIN sizes USING (doc_id)) two USING (shingle)
    GROUP BY one.doc_id, two.doc_id, one.n_shingles, two.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + two.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS via FROM texts
    UNION
    SELECT reached.doc_id, other FROM reached JOIN links ON links.doc_id = via
)
SELECT doc_id, n_shingles, min(via) AS component_id, doc_id = min(via) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

EMBEDDING_GROUPS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x != 0 FOR x IN embedding])
), links AS (
    SELECT one.vec_id, two.vec_id AS other FROM usable one JOIN usable two USING (label)
    WHERE one.vec_id != two.vec_id AND list_cosine_similarity(one.vector, two.vector) >= 0.93
), reached AS (
    SELECT vec_id, vec_id AS via FROM embeddings
    UNION
    SELECT reached.vec_id, other FROM reached JOIN links ON links.vec_id = via
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(via) AS component_id, vec_id = min(via) AS kept
FROM reached GROUP BY vec_id
"""

REPEATED_PASSAGES = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL.format(text="text")} AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER fifty AS passage FROM words
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER fifty = 50
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place, true AS gone FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM texts LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

RUN_REPORT = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL.format(text="text")} AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), agreements AS (
    SELECT doc_id, one.place, two.place - one.place AS lag
    FROM words one JOIN words two USING (doc_id, word) WHERE one.place < two.place
), stretches AS (
    SELECT doc_id, min(place) AS start, count(*) + lag AS length, lag
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id, lag ORDER BY place) AS island
          FROM agreements)
    GROUP BY doc_id, lag, island HAVING length >= greatest(24, 3 * lag)
), runs AS (
    SELECT doc_id, start, length, min(lag) AS period FROM stretches GROUP BY ALL
), listed AS (
    SELECT doc_id, count(*) AS n_runs,
        first(runs ORDER BY length / period DESC, start, period) AS best,
        string_agg(concat_ws(',', start, length, period) || chr(10), '' ORDER BY start, period)
            AS lines
    FROM runs GROUP BY doc_id
), dropped AS (
    SELECT doc_id, unnest(range(start + period, start + length)) AS place FROM runs
), kept AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS rest
    FROM words ANTI JOIN dropped USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, coalesce(n_runs, 0) AS n_runs, best.start, best.length, best.period,
    1000 * best.length // best.period AS exponent_milli,
    sha256(coalesce(lines, '')) AS runs_sha256, sha256(coalesce(rest, '')) AS collapsed_sha256
FROM texts LEFT JOIN listed USING (doc_id) LEFT JOIN kept USING (doc_id)
"""

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload FROM pages
), traced AS (
    SELECT *, if(strlen(payload) >= 100, min(page_id) OVER (PARTITION BY payload), page_id) AS first
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    if(page_id = first, 'response', 'revisit') AS record_type, nullif(first, page_id) AS refers_to,
    coalesce(nullif(url, ''), 'about:blank') AS url
FROM traced
"""
