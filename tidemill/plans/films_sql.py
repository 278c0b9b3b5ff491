"""The film queries in DuckDB SQL. Similarities are computed by brute force, so these suit small catalogues only."""

_WEIGHTS = r"""
WITH counts AS (
    SELECT film_id, term, count(*) AS n
    FROM (SELECT film_id, unnest(regexp_extract_all(lower(overview), '[\pL\pN_]{2,}')) AS term FROM films)
    WHERE term NOT IN ('an', 'and', 'for', 'in', 'is', 'it', 'of', 'on', 'that', 'the', 'to', 'with')
    GROUP BY ALL
), unscaled AS (
    SELECT film_id, term, dense_rank() OVER (ORDER BY term) - 1 AS term_index,
        n * (ln((1 + (SELECT count(*) FROM films)) / (1 + count(*) OVER (PARTITION BY term))) + 1) AS weight
    FROM counts
), weights AS (
    SELECT * REPLACE (weight / sqrt(sum(weight * weight) OVER (PARTITION BY film_id)) AS weight) FROM unscaled
), cosines AS (
    SELECT a.film_id, b.film_id AS other_film_id, sum(a.weight * b.weight) AS similarity
    FROM weights a JOIN weights b ON a.term = b.term AND a.film_id <> b.film_id GROUP BY ALL
), ranked AS (
    SELECT c.film_id,
        (row_number() OVER (PARTITION BY c.film_id ORDER BY round(similarity, 9) DESC, other_film_id))::INT AS place,
        other_film_id AS similar_film_id, title AS similar_title, similarity
    FROM cosines c JOIN films f ON f.film_id = other_film_id
)
"""

TERM_WEIGHTS = f"{_WEIGHTS} SELECT * FROM weights"
SIMILAR_FILMS = f"{_WEIGHTS} SELECT * FROM ranked WHERE place <= 10"
SIMILAR_PAIRS = f"{_WEIGHTS} SELECT * FROM cosines WHERE film_id < other_film_id AND round(similarity, 9) >= 0.3"


def _chart(percentile: int, top_n: int) -> str:
    return f"""(
        WITH rated AS (
            SELECT film_id, title, CASE WHEN isfinite(vote_count) THEN vote_count END AS vote_count,
                CASE WHEN isfinite(vote_average) THEN vote_average END AS vote_average
            FROM films
        ), scored AS (
            SELECT rated.*, (vote_count * vote_average + m * c) / nullif(vote_count + m, 0) AS score
            FROM rated, (SELECT avg(vote_average) AS c, quantile_cont(vote_count, {percentile / 100}) AS m FROM rated)
            WHERE vote_count >= m
        )
        SELECT {percentile} AS percentile,
            (row_number() OVER (ORDER BY round(score, 9) DESC NULLS LAST, film_id))::INT AS place, *
        FROM scored ORDER BY 2 LIMIT {top_n}
    )"""


RATING_CHARTS = f"{_chart(90, 20)} UNION ALL {_chart(75, 10)}"

SIMILAR_TO_CHART_TITLES = f"""{_WEIGHTS}
SELECT film_id, place, title, similar_film_id, similar_title, similarity
FROM ranked JOIN films USING (film_id) WHERE place <= 15 AND title IN (SELECT title FROM {_chart(90, 20)})
"""

FILMS_AFTER_CSV = """
SELECT film_id, nullif(title, '') AS title, nullif(overview, '') AS overview,
    CASE WHEN vote_count::VARCHAR NOT LIKE '%nan' THEN vote_count END AS vote_count,
    CASE WHEN vote_average::VARCHAR NOT LIKE '%nan' THEN vote_average END AS vote_average
FROM films
"""
