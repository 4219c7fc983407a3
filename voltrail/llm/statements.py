"""DuckDB reference SQL that defines the expected results of some corpus queries."""

BOILERPLATE_LINES_SQL = r"""
WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, text, source,
           count(*) OVER (PARTITION BY source) AS total,
           CASE WHEN text <> '' THEN string_split(text, chr(10)) ELSE [] END AS lines
    FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM (SELECT page, source, total, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
          FROM pages)
), judged AS (
    SELECT page, place, line,
           count(DISTINCT page) OVER (PARTITION BY source, bare) AS holding,
           bare <> '' AND holding >= 3 AND holding / total > 0.02 AS dropped
    FROM lines
), cleaned AS (
    SELECT page, count(*) FILTER (dropped) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text
    FROM judged GROUP BY page
)
SELECT doc_id, len(lines) AS n_lines, coalesce(n_removed, 0) AS n_removed,
       coalesce(cleaned.text, pages.text) AS text
FROM pages LEFT JOIN cleaned USING (page)
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT number, doc_id, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
               PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
           )) AS passage
    FROM words
), judged AS (
    SELECT *, place + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
), covered AS (
    SELECT *, (bool_or(repeats) OVER (
               PARTITION BY number ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW
           )) IS TRUE AS removed
    FROM judged
), kept AS (
    SELECT number, count(*) FILTER (removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS text
    FROM covered GROUP BY number
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (number)
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""
