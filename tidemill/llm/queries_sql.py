"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from tidemill.llm.queries import BLOCKED_SITES, URL_RULES
from tidemill.llm.texts import WORD_TOKEN_PATTERN, WHITESPACE_TOKEN_PATTERN


def _ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _words_sql(pattern: str) -> str:
    return f"coalesce(regexp_extract_all({_ascii_lower('text')}, '{pattern}'), [])"


def _ngrams_sql(width: int) -> str:
    starts = f"range(1, CASE WHEN len(words) = 0 THEN 1 ELSE greatest(len(words) - {width}, 0) + 2 END)"
    return f"list_transform({starts}, lambda i: array_to_string(words[i : i + {width - 1}], ' '))"


URL_VERDICTS = f"""
WITH urls AS (
    SELECT page_id, {_ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), ruled AS (
    SELECT page_id, r.host || r.path AS rule, verdict
    FROM urls u JOIN (VALUES {", ".join(map(str, URL_RULES))}) r(verdict, host, path)
        ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
), listed AS (
    SELECT DISTINCT page_id, 'block' AS verdict
    FROM urls JOIN unnest({list(BLOCKED_SITES)}) sites(site) ON ends_with('.' || host, '.' || site)
)
SELECT page_id, host, path, rule, coalesce(ruled.verdict, listed.verdict, 'allow') AS verdict
FROM urls LEFT JOIN ruled USING (page_id) LEFT JOIN listed USING (page_id)
"""

DUPLICATE_CLASSES = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct({_ngrams_sql(4)}) AS shingles
    FROM (SELECT doc_id, {_words_sql(WHITESPACE_TOKEN_PATTERN)} AS words FROM documents)
), postings AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT other, origin FROM reached JOIN links ON one = doc_id WHERE origin < other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: TRY_CAST(floor(256 * x::DOUBLE) AS BIGINT)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum(list_transform(list_zip(q.vector, c.vector), lambda p: p[1] * p[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, {_words_sql(WORD_TOKEN_PATTERN)} AS words FROM documents
), phrases AS MATERIALIZED (
    SELECT item_id, least(len(words), 10) AS width, unnest({_ngrams_sql(10)}) AS phrase
    FROM (SELECT item_id, {_words_sql(WORD_TOKEN_PATTERN)} AS words FROM benchmark)
), places AS (
    SELECT doc_id, place, array_to_string(following[1:width], ' ') AS phrase
    FROM (
        SELECT doc_id, place,
            list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS following
        FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
    ) JOIN (SELECT DISTINCT width FROM phrases) ON width <= len(following)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM places JOIN phrases USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
