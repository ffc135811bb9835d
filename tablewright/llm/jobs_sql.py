"""Naive DuckDB SQL reference implementations of the corpus jobs with an exact expected result."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WHITE_SPACE_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE words AS (SELECT doc_id, {_WORDS_SQL.format(_LOWER_CASE_SQL)} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.s = b.s AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, n AS n_shingles,
    (SELECT min(origin) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

LINE_DEDUP = f"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
),
judged AS (
    SELECT *, content <> '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= 5 AS goes
    FROM (SELECT *, trim(line, {_WHITE_SPACE_SQL}) AS content FROM lines)
),
rebuilt AS (
    SELECT doc_id, count(*) FILTER (goes) AS removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS remaining
    FROM judged GROUP BY doc_id
)
SELECT doc_id, remaining AS text, lang, source, length(remaining) AS n_chars,
    coalesce(removed, 0) AS n_lines_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
