"""Film recommendations: top-N charts by weighted rating and content-based recommendations by plot similarity."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, nanvl, try_divide

from tidemill.functions.numeric import finite_or_null
from tidemill.functions.text import STOP_WORDS
from tidemill.operators.joins import lookup_join
from tidemill.operators.ordering import number_rows, top_rows
from tidemill.operators.partitioning import repartition_if_small
from tidemill.operators.quantiles import quantiles
from tidemill.operators.sampling import sample_rows
from tidemill.operators.similarity import (
    SimilarityIndex,
    approximate_neighbours,
    find_neighbours,
)
from tidemill.operators.tfidf import fit_vocabulary, term_counts, term_weights
from tidemill.sources.csv import read_csv, write_csv
from tidemill.sources.store import Target, open_store
from tidemill.sources.tables import SCHEMAS, read_table
from tidemill.workspace import materialize, new_temp_path

VOTE_COLUMNS = ("vote_count", "vote_average")
# Maps the minimum vote count percentile for each chart to the number of films it lists.
CHART_SIZES = {90: 20, 75: 10}
SEED = 0


def rating_charts(films: DataFrame, charts: Mapping[int, int]) -> DataFrame:
    """For each ``percentile: n`` in ``charts``, return the top ``n`` films whose vote count reaches that percentile.

    Films are ranked by the Bayesian average ``(v * R + m * C) / (v + m)``, where ``v`` is the film's vote count, ``R``
    its rating, ``m`` the vote count at the percentile and ``C`` the mean rating of all films. This shrinks ratings
    with few votes towards the mean.
    """
    ratings = films.select(
        "film_id",
        "title",
        *(finite_or_null(col(name)).alias(name) for name in VOTE_COLUMNS),
    )
    mean_rating = lit(ratings.agg(avg("vote_average")).first()[0]).cast("double")
    vote_thresholds = quantiles(
        ratings, ["vote_count"], [percentile / 100 for percentile in charts]
    )["vote_count"]

    def build_chart(percentile: int, vote_threshold: float | None) -> DataFrame:
        votes = col("vote_count")
        min_votes = lit(vote_threshold).cast("double")
        score = try_divide(
            votes * col("vote_average") + min_votes * mean_rating, votes + min_votes
        )
        eligible_films = ratings.where(votes >= min_votes).withColumn("score", score)
        top_films = top_rows(
            eligible_films,
            [F.round("score", 9).desc_nulls_last(), "film_id"],
            charts[percentile],
        )
        return top_films.select(
            lit(percentile).alias("percentile"), "place", *eligible_films.columns
        )

    return reduce(DataFrame.unionByName, map(build_chart, charts, vote_thresholds))


def _select_overviews(films: DataFrame) -> DataFrame:
    return films.select("film_id", "overview").toDF("id", "text")


def _join_titles(neighbours: DataFrame, films: DataFrame) -> DataFrame:
    recommendations = materialize(
        neighbours.toDF("film_id", "place", "similar_film_id", "similarity")
    )
    titles = films.select("film_id", "title").toDF("similar_film_id", "similar_title")
    joined_df = lookup_join(
        recommendations, titles, "similar_film_id", row_id="film_id"
    )
    return joined_df.select(
        "film_id", "place", "similar_film_id", "similar_title", "similarity"
    )


def similar_films(
    films: DataFrame, length: int = 10, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Return each film's ``length`` nearest neighbours by plot similarity."""
    return _join_titles(
        SimilarityIndex.build(_select_overviews(films), stop_words).neighbours(length),
        films,
    )


def similar_to_titles(
    films: DataFrame,
    titles: Sequence[str],
    length: int = 15,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return :func:`similar_films` results for the films whose title exactly matches one of ``titles``."""
    query_films = films.where(col("title").isin(*titles)).select("film_id", "title")
    neighbours = find_neighbours(
        _select_overviews(films),
        query_films.select(col("film_id").alias("id")),
        length,
        stop_words,
    )
    recommendations = _join_titles(neighbours, films).join(query_films, "film_id")
    return recommendations.select(
        "film_id", "place", "title", "similar_film_id", "similar_title", "similarity"
    )


def _read_films(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "films")


def film_chart(
    spark: SparkSession, folder: str, charts: Mapping[int, int] = CHART_SIZES
) -> DataFrame:
    """Return the top films by weighted rating: by default 20 from the most-voted 10% and 10 from the most-voted 25%."""
    return rating_charts(_read_films(spark, folder), charts)


def film_tfidf(
    spark: SparkSession, folder: str, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Compute L2-normalised TF-IDF weights for each plot, with terms indexed in code point order."""
    films = _read_films(spark, folder)
    counts = term_counts(
        repartition_if_small(films, "film_id"), ["film_id"], "overview", stop_words
    )
    vocabulary = number_rows(
        fit_vocabulary(counts, films.count()), ["term"], "term_index"
    )
    return term_weights(counts, ["film_id"], vocabulary, ["term", "term_index"])


def film_recommendations(
    spark: SparkSession,
    folder: str,
    length: int = 10,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each film's ``length`` nearest neighbours by plot similarity, using exact search."""
    return similar_films(_read_films(spark, folder), length, stop_words)


def film_recommendations_approx(
    spark: SparkSession,
    folder: str,
    length: int = 10,
    tables: int = 32,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Approximate :func:`film_recommendations` in linear time, with over 90% recall at similarity 0.3 or higher."""
    neighbours = approximate_neighbours(
        _select_overviews(_read_films(spark, folder)), length, tables, stop_words
    )
    return neighbours.toDF("film_id", "place", "similar_film_id", "similarity")


def film_similar_pairs(
    spark: SparkSession,
    folder: str,
    threshold: float = 0.3,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return all pairs of films whose plots have a cosine similarity of at least ``threshold``."""
    pairs = SimilarityIndex.build(
        _select_overviews(_read_films(spark, folder)), stop_words
    ).pairs(threshold)
    return pairs.toDF("film_id", "other_film_id", "similarity")


def film_similar_groups(
    spark: SparkSession,
    folder: str,
    threshold: float = 0.3,
    stop_words: Collection[str] = STOP_WORDS,
    target: Target = None,
) -> DataFrame:
    """Return :func:`film_similar_pairs` with duplicate plots grouped: one row per group pair, with its film pair count.

    A group's ID is its lowest film ID. The film-to-group mapping is written to ``plot_groups``.
    """
    index = SimilarityIndex.build(
        _select_overviews(_read_films(spark, folder)), stop_words
    )
    members = open_store(spark, target).replace(
        "plot_groups", index.members.toDF("film_id", "group_id")
    )
    # Most groups are singletons. Excluding them often makes the size lookup small enough to join without a shuffle.
    group_sizes = materialize(members.groupBy("group_id").count().where("count > 1"))
    group_pairs = index.links(threshold)
    joined_df = lookup_join(
        group_pairs, group_sizes.toDF("doc", "films"), "doc", "left", row_id="other"
    )
    joined_df = lookup_join(
        joined_df,
        group_sizes.toDF("other", "other_films"),
        "other",
        "left",
        row_id="doc",
        probe=group_pairs,
    )
    pair_count = expr("if(doc = other, films * (films - 1) DIV 2, films * other_films)")
    result_df = (
        joined_df.fillna(1, ["films", "other_films"])
        .where(pair_count > 0)
        .select("doc", "other", "similarity", pair_count)
    )
    return result_df.toDF("group_id", "other_group_id", "similarity", "pairs")


def title_recommendations(
    spark: SparkSession, folder: str, titles: Sequence[str] | None = None
) -> DataFrame:
    """Return the 15 most similar films for each requested title, defaulting to the titles in the top-20 chart."""
    films = _read_films(spark, folder)
    if titles is None:
        titles = [
            row["title"]
            for row in rating_charts(films, {90: 20}).select("title").dropna().collect()
        ]
    return similar_to_titles(films, titles)


def film_sample(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Sample films for data exploration: 5 without replacement and 16 with replacement."""
    films = _read_films(spark, folder).select("film_id", "title")
    without_replacement, with_replacement = (
        sample_rows(films, "film_id", n, seed, replace=replace).withColumn(
            "with_replacement", lit(replace)
        )
        for n, replace in ((5, False), (16, True))
    )
    return without_replacement.unionByName(with_replacement).select(
        "with_replacement", "draw", "film_id", "title"
    )


def read_film_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV catalogue with the films schema. Empty strings and NaN become null; all other text is preserved."""
    films = read_csv(spark, path, SCHEMAS["films"])
    return films.withColumns({name: nanvl(name, lit(None)) for name in VOTE_COLUMNS})


def films_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the films through CSV, preserving quotes, commas, line breaks and spaces."""
    path = new_temp_path(spark, "films-csv")
    write_csv(_read_films(spark, folder), path)
    return read_film_csv(spark, path)
