import numpy as np
import pytest
from pyspark.sql.functions import count

from tests.llm.support import with_clashing_columns, write_corpus
from tests.support import INF, NAN, assert_matches_sql, assert_rows, sorted_rows
from tidemill.llm import voronoi_search
from tidemill.llm.queries import nearest_embeddings
from tidemill.llm.queries_sql import NEAREST_EMBEDDINGS
from tidemill.llm.voronoi_search import TILE_KEYS, plan_tiles, top_inner_products
from tidemill.workspace import create_small_dataframe

RNG = np.random.default_rng(8)
CENTRES = RNG.normal(size=(12, 6))
CENTRES = np.rint(
    1000 * CENTRES / np.linalg.norm(CENTRES, axis=1, keepdims=True)
).astype(int)
CLUSTERED_VECTORS = CENTRES[np.arange(1200) % 12] + RNG.integers(-20, 21, (1200, 6))
VECTOR_DATASETS = {
    "clusters": CLUSTERED_VECTORS,
    "a hot vector among ties": np.where(
        np.arange(600)[:, None] % 3, RNG.integers(-2, 3, (600, 4)), 2
    ),
    "lengths far apart": RNG.normal(size=(500, 3)) * RNG.lognormal(0, 2, (500, 1)),
    "scores beyond doubles": 2**30 + RNG.integers(0, 3, (200, 3)),
}


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(voronoi_search, "QUERIES_PER_GROUP", 20)
    monkeypatch.setattr(voronoi_search, "VECTORS_PER_PART", 50)


def vectors(spark, matrix):
    element_type = "bigint" if matrix.dtype.kind == "i" else "double"
    return create_small_dataframe(
        spark,
        enumerate(matrix.tolist()),
        f"vec_id bigint, embedding array<{element_type}>",
    )


@pytest.mark.parametrize("layout", VECTOR_DATASETS)
def test_top_inner_products_match_brute_force(spark, small_tiles, layout):
    matrix, expected = VECTOR_DATASETS[layout], []
    for query_id in range(0, len(matrix), 5):
        scores = (matrix @ matrix[query_id]).tolist()
        top_ids = sorted(
            (i for i in range(len(matrix)) if i != query_id),
            key=scores.__getitem__,
            reverse=True,
        )[:7]
        expected += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)
        ]
    vectors_df = vectors(spark, matrix)
    assert_rows(
        top_inner_products(
            vectors_df.where("vec_id % 5 = 0"), vectors_df, 7, pivots=16
        ),
        expected,
    )


def test_plan_tiles_bounds_replication_and_tile_size(spark, small_tiles):
    vectors_df = vectors(spark, CLUSTERED_VECTORS).toDF("id", "vector")
    tiled_dfs = plan_tiles(
        vectors_df.where("id % 5 = 0"), vectors_df, CENTRES.astype(float), 5
    )
    query_counts_df, candidate_counts_df = (
        df.groupBy(*TILE_KEYS).agg(count("*").alias(name))
        for df, name in zip(tiled_dfs, "qd", strict=True)
    )
    n_pairs, max_queries, max_candidates = (
        query_counts_df.join(candidate_counts_df, list(TILE_KEYS))
        .selectExpr("sum(q * d)", "max(q)", "max(d)")
        .first()
    )
    assert n_pairs <= 240 * 1200 / 10 and max_queries <= 40 and max_candidates <= 100


def test_sample_embeddings_match_sql(spark, small):
    assert_matches_sql(nearest_embeddings(spark, small), small, NEAREST_EMBEDDINGS)


def test_edge_case_vectors_match_sql(spark, tmp_path):
    rows = [
        (0, [0.5, -0.001]),
        (-50, [0.0, -0.0]),
        (100, None),
        (150, [NAN, 1.0]),
        (200, []),
        (1, [1.0, None]),
    ]
    folder = write_corpus(
        spark,
        tmp_path,
        embeddings=[*rows, (2, [-INF, 0.0]), (3, [-1.0]), (2**62, [0.5, 0.0, 9.0])],
    )
    result_df = nearest_embeddings(spark, folder)
    assert_matches_sql(result_df, folder, NEAREST_EMBEDDINGS)
    assert [row[2:] for row in sorted_rows(result_df) if row[0] == 0] == [
        (2**62, 16384),
        (-50, 0),
        (200, 0),
        (3, -32768),
    ]


def test_handles_duplicates_null_ids_extra_columns_and_empty_results(spark):
    rows = [(1, [1, 0]), (1, [1, 0]), (2, [3, 3]), (2, [3, 3]), (None, [9, 9])]
    df = with_clashing_columns(
        create_small_dataframe(spark, rows, "vec_id bigint, embedding array<int>")
    )
    assert sorted_rows(top_inner_products(df, df, 5)) == [(1, 1, 2, 3), (2, 1, 1, 3)]
    single_id_df = df.where("vec_id = 1")
    for queries_df, candidates_df in (
        (df.limit(0), df),
        (df, df.limit(0)),
        (single_id_df, single_id_df),
    ):
        assert top_inner_products(queries_df, candidates_df, 5).count() == 0
