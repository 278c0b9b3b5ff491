from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    read_rows,
    sorted_rows,
    run_sql,
    traffic,
    write_tables,
)
from tidemill.operators import chunk_scores, similarity
from tidemill.operators.packed_vectors import Rarities, pack
from tidemill.plans import films, films_sql

SEARCHES = [
    (films.film_recommendations, films_sql.SIMILAR_FILMS),
    (films.film_similar_pairs, films_sql.SIMILAR_PAIRS),
    (films.title_recommendations, films_sql.SIMILAR_TO_CHART_TITLES),
]
QUERIES = [
    (films.film_chart, films_sql.RATING_CHARTS),
    (films.film_tfidf, films_sql.TERM_WEIGHTS),
    (films.films_csv_ingest, films_sql.FILMS_AFTER_CSV),
    *SEARCHES,
]


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    """Write an edge-case catalogue with a near-universal term, exact and near duplicates, ties and unusual text."""
    rng = np.random.default_rng(5)
    plots = [
        " ".join(["film", *(f"w{n}" for n in rng.zipf(1.4, rng.integers(1, 14)))])
        for _ in range(150)
    ]
    plots += (
        ["Plot to follow."] * 70
        + [f"film w1 w2 only{n}" for n in range(30)]
        + ["w1 w1", "w1", "W1 the"]
    )
    rows = [
        (n - 9, f"T{n % 40}", plot, float(n % 9), n % 7 / 2)
        for n, plot in enumerate(rng.permutation(plots))
    ]
    unicode_text = "L'été, l'ÉTÉ; ete e-mail x_1 ²³ \uffeeфильм \U00010437\U00010437"
    rows += [
        (2**62, ' "Quoted", \\ ', "line\r\nbreak\rand\nmore\t\\", NAN, 9.0),
        (1001, "", None, INF, NAN),
        (1002, None, "", 50.0, None),
        (1003, "#hash", "It is on. A b c", None, -INF),
        (1004, "\ufeffÉté \U0001f600\x00", unicode_text, 8.0, 1.0),
        (1005, '\\"', "film_id,title,overview,vote_count,vote_average", 0.0, 0.0),
        (1006, "\r", " ", 8.0, 1.0),
    ]
    return write_tables(tmp_path_factory.mktemp("films"), films=rows)


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def small_chunks(spark, monkeypatch, no_broadcast):
    """Lower the size limits so that a few hundred films exercise the code paths intended for millions."""
    for name, value in {
        "HEAD": 2,
        "CHUNK": 7,
        "PROBES_PER_TASK": 20,
        "FEW_QUERIES": 3,
    }.items():
        monkeypatch.setattr(similarity, name, value)
    monkeypatch.setattr(chunk_scores, "SCORES_AT_ONCE", 50)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), folder, sql)


@pytest.mark.parametrize(
    ("query", "sql"), SEARCHES, ids=[query.__name__ for query, _ in SEARCHES]
)
def test_search_stays_exact_when_terms_span_many_chunks(
    spark, odd, small_chunks, query, sql
):
    assert_matches_sql(query(spark, odd), odd, sql)


def test_approximate_search_has_high_recall_and_exact_scores(
    spark, folder, small_chunks
):
    catalogue = read_rows(folder, "films")
    plots = [film["overview"] for film in catalogue]
    index = {film["film_id"]: i for i, film in enumerate(catalogue)}
    tfidf = brute_force.reference_tfidf(plots, plots)[1]
    rows = sorted_rows(films.film_recommendations_approx(spark, folder))
    np.testing.assert_allclose(
        [row[3] for row in rows],
        [tfidf[index[row[0]]] @ tfidf[index[row[2]]] for row in rows],
    )
    assert rows == sorted(rows, key=lambda row: (row[0], -round(row[3], 9), row[2]))
    neighbour_counts = Counter(row[0] for row in rows)
    assert [row[1] for row in rows] == [
        rank for n in neighbour_counts.values() for rank in range(1, n + 1)
    ]
    assert max(neighbour_counts.values()) == 10 and all(
        row[0] != row[2] and row[3] > 0 for row in rows
    )
    expected_pairs = {
        (row[0], row[2])
        for row in sorted_rows(run_sql(folder, films_sql.SIMILAR_FILMS))
        if row[4] >= 0.3
    }
    assert (
        len(expected_pairs & {(row[0], row[2]) for row in rows})
        >= 0.95 * len(expected_pairs)
        > 0
    )


def test_packed_vectors_and_tails_round_trip():
    terms = [[], [0, 63, 64, 2**40], [], [70_000], []]
    counts = [[], [1, 2, 2**31 - 1, 1], [], [64], []]
    packed = pack(
        *(pa.array(values, pa.list_(pa.int64())) for values in (terms, counts))
    )
    idf_lookup = Rarities(np.array([0, 64]), np.array([1.1, 2.3]))
    entries = idf_lookup.unpack(
        pa.record_batch({"packed": packed, "norm": [7.0] * 5}).slice(1)
    )
    assert entries.offsets.tolist() == [0, 4, 4, 5, 5] and entries.terms.tolist() == [
        2**40,
        64,
        63,
        0,
        70_000,
    ]
    assert entries.weights.tolist() == [
        2.3 / 7,
        (2**31 - 1) * 2.3 / 7,
        2 * 1.1 / 7,
        1.1 / 7,
        64 * 2.3 / 7,
    ]
    tail = idf_lookup.unpack(
        pa.record_batch(
            {"packed": [packed[1].as_py()[: entries.tails[1]]], "norm": [7.0]}
        )
    )
    assert (
        tail.terms.tolist() == [64, 63, 0]
        and tail.weights.tolist() == entries.weights[1:4].tolist()
    )


@pytest.fixture(scope="module")
def long_plots(tmp_path_factory):
    """Write 200 plots of 100 words each."""
    rng = np.random.default_rng(0)
    rows = [
        (i, "", " ".join(f"w{n}" for n in rng.choice(1500, 100, replace=False)))
        for i in range(200)
    ]
    return write_tables(tmp_path_factory.mktemp("plots"), films=rows)


def measure_shuffle_per_word(spark, query, long_plots):
    """Return the shuffle bytes per input word.

    Uses many partitions, as on a cluster, so that compression cannot hide the cost of replicated vectors.
    """
    repartition_patch = patch.object(
        similarity, "distribute", lambda df, *keys: df.repartition(48, *keys)
    )
    with repartition_patch, traffic(spark) as io_metrics:
        query(spark, long_plots).collect()
    return io_metrics["shuffled"] / (200 * 100)


def test_exact_search_shuffle_size_is_bounded(spark, long_plots):
    assert (
        0
        < measure_shuffle_per_word(spark, films.film_recommendations, long_plots)
        < 450
    )


def test_approximate_search_shuffle_size_is_bounded(spark, long_plots):
    assert (
        0
        < measure_shuffle_per_word(spark, films.film_recommendations_approx, long_plots)
        < 160
    )


def test_pair_search_shuffle_size_is_bounded(spark, long_plots):
    assert (
        0 < measure_shuffle_per_word(spark, films.film_similar_pairs, long_plots) < 300
    )


def test_group_search_shuffle_size_is_bounded(spark, long_plots):
    assert (
        0 < measure_shuffle_per_word(spark, films.film_similar_groups, long_plots) < 300
    )


@pytest.fixture(scope="module")
def shared_words(tmp_path_factory):
    """Write 1,500 plots of 12 words each, drawn from a vocabulary of only 60 words."""
    rng = np.random.default_rng(0)
    rows = [
        (i, "", " ".join(f"w{n}" for n in rng.choice(60, 12, replace=False)))
        for i in range(1500)
    ]
    return write_tables(tmp_path_factory.mktemp("plots"), films=rows)


def test_pair_search_does_not_replicate_vector_tails_per_chunk(spark, shared_words):
    with patch.multiple(similarity, HEAD=2, CHUNK=7), traffic(spark) as io_metrics:
        pairs_df = films.film_similar_pairs(spark, shared_words, threshold=0.65)
    plots = [film["overview"] for film in read_rows(shared_words, "films")]
    tfidf = brute_force.reference_tfidf(plots, plots)[1]
    cosines = np.triu(tfidf @ tfidf.T, 1)
    assert_rows(
        pairs_df,
        [(a, b, cosines[a, b]) for a, b in np.argwhere(cosines >= 0.65).tolist()],
    )
    assert (
        cosines.max() >= 0.65
        and 0 < io_metrics["shuffled"] + io_metrics["written"] < 100 * 1500 * 12
    )


def test_group_search_does_not_replicate_vector_tails_per_chunk(spark, shared_words):
    with patch.multiple(similarity, HEAD=2, CHUNK=7), traffic(spark) as io_metrics:
        links = sorted_rows(
            films.film_similar_groups(spark, shared_words, threshold=0.65)
        )
    plots = [film["overview"] for film in read_rows(shared_words, "films")]
    tfidf = brute_force.reference_tfidf(plots, plots)[1]
    assert (
        sum(link[3] for link in links)
        == (np.triu(tfidf @ tfidf.T, 1) >= 0.65).sum()
        > 0
    )
    assert 0 < io_metrics["shuffled"] + io_metrics["written"] < 100 * 1500 * 12


def measure_group_search_io(spark, data_dir, plots):
    """Run the group search on distinct plots, check it against brute force, and return bytes shuffled and written."""
    data_dir = write_tables(
        data_dir, films=[(i, "", plot) for i, plot in enumerate(plots)]
    )
    with traffic(spark) as io_metrics:
        links = films.film_similar_groups(spark, data_dir).toArrow()
    tfidf = brute_force.reference_tfidf(plots, plots)[1]
    cosines = np.triu(tfidf @ tfidf.T, 1)
    assert_rows(
        links,
        [(a, b, cosines[a, b], 1) for a, b in np.argwhere(cosines >= 0.3).tolist()],
    )
    assert links.num_rows > 0
    return io_metrics["shuffled"] + io_metrics["written"]


def test_group_search_does_not_shuffle_near_duplicates_per_shared_term(spark, tmp_path):
    # Synthetic data: variants of one plot that differ only in term frequencies.
    rng = np.random.default_rng(0)
    plots = [
        " ".join(f"w{n}" for n in [*range(60), *rng.choice(60, 8)]) for _ in range(300)
    ]
    assert 0 < measure_group_search_io(spark, tmp_path, plots) < 50 * 300 * 299 / 2


def test_group_search_io_scales_at_most_linearly_with_frequent_terms(
    spark, tmp_path, monkeypatch
):
    # Synthetic data: each plot has most of 40 frequent terms, plus a name shared with one other plot.
    monkeypatch.setattr(similarity, "PIECE_BYTES", 2000)
    rng = np.random.default_rng(0)
    base_plots = [
        " ".join(f"w{n}" for n in rng.choice(40, 30, replace=False))
        for _ in range(1200)
    ]
    plots = [
        base_plots[0],
        *(f"{words} name{i // 2} name{i // 2}" for i, words in enumerate(base_plots)),
    ]
    small_io, large_io = (
        measure_group_search_io(spark, tmp_path / str(n), plots[:n])
        for n in (300, 1200)
    )
    assert 0 < large_io < 4 * small_io


def test_pair_search_stays_exact_when_terms_span_many_tiles(
    spark, odd, small_chunks, monkeypatch
):
    monkeypatch.setattr(similarity, "PIECE_BYTES", 800)
    assert_matches_sql(
        films.film_similar_pairs(spark, odd), odd, films_sql.SIMILAR_PAIRS
    )


def test_plots_without_shared_terms_produce_no_pairs(spark, tmp_path):
    assert (
        films.film_similar_pairs(
            spark, write_tables(tmp_path, films=[(1, "", "fox"), (2, "", "hen")])
        ).count()
        == 0
    )


def test_group_pair_counts_match_similar_pairs(spark, odd, tmp_path):
    links = sorted_rows(films.film_similar_groups(spark, odd, target=str(tmp_path)))
    group_by_film = dict(sorted_rows(spark.read.parquet(f"{tmp_path}/plot_groups")))
    pairs = sorted_rows(run_sql(odd, films_sql.SIMILAR_PAIRS))
    assert {link[:2]: link[3] for link in links} == Counter(
        tuple(sorted(map(group_by_film.get, pair[:2]))) for pair in pairs
    )
    assert max(link[3] for link in links) == 70 * 69 / 2


def test_similar_pairs_match_hand_computed_values(spark, tmp_path):
    # Each of the three terms appears in two plots, so they all have the same IDF.
    rows = [
        (1, "", "fox hen"),
        (2, "", "Fox owl owl"),
        (3, "", "the hen, owl"),
        (4, ""),
    ]
    data_dir = write_tables(tmp_path, films=rows)
    assert_rows(
        films.film_similar_pairs(spark, data_dir, threshold=0.5),
        [(1, 3, 0.5), (2, 3, 2 / 10**0.5)],
    )
    assert_rows(
        films.film_similar_pairs(spark, data_dir, 0.7, ["owl", "the"]),
        [(1, 2, 0.5**0.5), (1, 3, 0.5**0.5)],
    )


def test_chart_matches_hand_computed_values(spark, tmp_path):
    # The mean rating is 6 and the median vote count is 20.
    votes = [
        (0.0, 3.0),
        (10.0, 6.0),
        (20.0, 9.0),
        (60.0, 6.0),
        (80.0, None),
        (NAN, 6.0),
    ]
    data_dir = write_tables(
        tmp_path, films=[(i, "T", "", *vote) for i, vote in enumerate(votes)]
    )
    chart_df = films.film_chart(spark, data_dir, {50: 5}).select(
        "place", "film_id", "score"
    )
    assert_rows(chart_df, [(1, 2, 7.5), (2, 3, 6.0), (3, 4, None)])


def test_stop_words_titles_and_length_are_configurable(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        films=[
            (1, "a", "the fox"),
            (2, "b", "the hen"),
            (3, "A", "fox"),
            (4, "a", "x"),
        ],
    )
    result_df = films.film_recommendations(
        spark, data_dir, length=1, stop_words=["fox"]
    )
    assert [row[:3] for row in sorted_rows(result_df)] == [(1, 1, 2), (2, 1, 1)]
    result_df = films.title_recommendations(spark, data_dir, titles=["a", "unknown"])
    assert [row[:5] for row in sorted_rows(result_df)] == [(1, 1, "a", 3, "A")]


def test_samples_have_exact_sizes_and_ignore_storage_order(spark, tiny, tmp_path):
    catalogue = read_rows(tiny, "films")
    rows = sorted_rows(films.film_sample(spark, tiny))
    assert [row[:2] for row in rows] == [(False, n) for n in range(1, 6)] + [
        (True, n) for n in range(1, 17)
    ]
    assert len({row[2] for row in rows[:5]}) == 5
    assert {row[2:] for row in rows} <= {
        (film["film_id"], film["title"]) for film in catalogue
    }
    assert (
        sorted_rows(
            films.film_sample(
                spark, write_tables(tmp_path / "reversed", films=catalogue[::-1])
            )
        )
        == rows
    )
    assert (
        films.film_sample(
            spark, write_tables(tmp_path / "two", films=catalogue[:2])
        ).count()
        == 2 + 16
    )
