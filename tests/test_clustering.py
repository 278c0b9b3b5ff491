import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    read_rows,
    sorted_rows,
    write_tables,
)
from tidemill.clustering import (
    complete_linkage,
    components,
    links,
    merging,
    single_linkage,
)
from tidemill.plans import settlements, settlements_sql
from tidemill.sources.store import FolderStore
from tidemill.sources.tables import read_table


def make_point_datasets():
    rng = np.random.default_rng(4)
    gaussian_blobs = rng.uniform(-50, 50, (12, 2))[
        rng.integers(0, 12, 400)
    ] + rng.normal(0, 0.6, (400, 2))
    lattice = (
        np.array(
            [(x, y) for x in range(-9, 9) for y in range(-9, 9) if (7 * x + y * y) % 5]
        )
        / 2
    )
    dense_clusters = [
        rng.uniform(0, 0.3, (300, 2)) + corner
        for corner in ((0, 0), (0.79, 0.02), (0.05, 0.82))
    ]
    return {
        "villages": np.vstack(
            [gaussian_blobs, gaussian_blobs[:9], [(1e9, -1e9), (NAN, 0), (0, INF)]]
        ),
        "uniform": rng.uniform(0, 12, (500, 2)),
        "lattice": rng.permutation(lattice),
        "line": np.column_stack(
            [np.zeros(250), rng.permutation(np.cumsum(rng.uniform(0.05, 0.6, 250)))]
        ),
        "cities": np.vstack(
            [*dense_clusters, np.full((300, 2), 0.1), rng.uniform(-2, 3, (25, 2))]
        ),
        "three positions": np.array([(1.0, 1), (0, -0.0), (5, 5), (-0.0, 0)])[
            rng.integers(0, 4, 70)
        ],
        "one position": np.ones((9, 2)),
        "four points": rng.normal(size=(4, 2)),
    }


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory, small):
    dataset_paths = {"small": small}
    for name, xy in make_point_datasets().items():
        rows = [
            ((i - 20) * 2**50, i % 7 // 5 if i % 50 else None, *point)
            for i, point in enumerate(xy.tolist())
        ]
        dataset_paths[name] = write_tables(
            tmp_path_factory.mktemp("points"), house_tracts=rows[::-1]
        )
    return dataset_paths


@pytest.fixture(params=["small", *make_point_datasets()])
def folder(request, folders):
    return folders[request.param]


@pytest.fixture
def small_tasks(monkeypatch, no_broadcast):
    """Lower the size limits so that a few hundred points exercise the code paths meant for billions."""
    monkeypatch.setattr(components, "EDGES_PER_TASK", 400)
    monkeypatch.setattr(links, "MAX_COMPARISONS", 64)
    monkeypatch.setattr(single_linkage, "FEW_ISLANDS", 10)
    monkeypatch.setattr(single_linkage, "MAX_SORTED_LINKS", 60)
    monkeypatch.setattr(complete_linkage, "CLUSTERS_PER_MATRIX", 40)
    monkeypatch.setattr(complete_linkage, "CLUSTERS_PER_TASK", 45)
    monkeypatch.setattr(complete_linkage, "CLUSTERS_PER_TILE", 40)


def points(folder, predicate=lambda row: True):
    rows = sorted(
        (row["tract_id"], row["x"], row["y"])
        for row in read_rows(folder, "house_tracts")
        if predicate(row)
    )
    xy = np.array([row[1:] for row in rows], dtype=float).reshape(-1, 2)
    is_finite = np.isfinite(xy).all(axis=1)
    return np.array([row[0] for row in rows], dtype=int)[is_finite], xy[is_finite]


def check_density(spark, folder):
    ids, xy = points(folder)
    roles, labels = brute_force.density_clusters(xy, 0.5, 4)
    expected = zip(ids, roles, np.where(labels < 0, -1, ids[labels]), strict=True)
    assert sorted_rows(settlements.dbscan(spark, folder)) == list(expected)


def check_single_linkage(spark, folder):
    ids, xy = points(folder)
    labels = brute_force.single_linkage(xy, 5)
    expected = zip(ids, ids[labels], np.bincount(labels)[labels], strict=True)
    assert sorted_rows(settlements.single_linkage(spark, folder)) == list(expected)


def check_complete_linkage_per_group(spark, folder):
    expected = []
    for survey_id in {row["survey_id"] for row in read_rows(folder, "house_tracts")} - {
        None
    }:
        ids, xy = points(
            folder, lambda row, survey_id=survey_id: row["survey_id"] == survey_id
        )
        expected += [
            (tract_id, survey_id, ids[root])
            for tract_id, root in zip(
                ids, brute_force.complete_linkage(xy, 5), strict=True
            )
        ]
    assert sorted_rows(settlements.complete_linkage_by_survey(spark, folder)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "check", [check_density, check_single_linkage, check_complete_linkage_per_group]
)
def test_exact_methods_match_brute_force(spark, folder, check):
    check(spark, folder)


@pytest.mark.parametrize(
    ("check", "layout"),
    [
        (check_density, "cities"),
        (check_density, "uniform"),
        (check_single_linkage, "uniform"),
        (check_single_linkage, "lattice"),
        *(
            (check_complete_linkage_per_group, name)
            for name in ("villages", "lattice", "line", "three positions")
        ),
    ],
)
def test_exact_methods_match_brute_force_across_many_tasks(
    spark, folders, small_tasks, check, layout
):
    check(spark, folders[layout])


def test_tiled_global_complete_linkage_matches_brute_force(spark, small, monkeypatch):
    for name, value in {
        "CLUSTERS_PER_MATRIX": 150,
        "CLUSTERS_PER_TASK": 200,
        "CLUSTERS_PER_TILE": 150,
    }.items():
        monkeypatch.setattr(complete_linkage, name, value)
    ids, xy = points(small)
    result_df = complete_linkage.complete_linkage_of_all(
        settlements.tracts_to_points(read_table(spark, small, "house_tracts")), 5
    )
    assert sorted_rows(result_df) == list(
        zip(ids, ids[brute_force.complete_linkage(xy, 5)], strict=True)
    )


@pytest.mark.parametrize("layout", [*make_point_datasets(), "grid"])
def test_matrix_free_linkage_matches_brute_force(layout):
    xy = make_point_datasets().get(
        layout, np.indices((25, 25), float).reshape(2, -1).T
    )[:700]
    xy = xy[np.isfinite(xy).all(axis=1)]
    assert (
        merging.cut_without_matrix(xy, np.arange(len(xy)), 5)
        == brute_force.complete_linkage(xy, 5)
    ).all()


def test_regular_grid_is_clustered_exactly_with_bounded_distance_matrix(
    spark, tmp_path, monkeypatch
):
    def bounded_distances(left, right):
        assert len(left) * len(right) <= 10_000
        return original_distances(left, right)

    # With ids in row-major order, the first merges on a 100x100 grid form 2x2 blocks of points.
    xy = np.indices((100, 100), float).reshape(2, -1).T
    original_distances = merging.distances_between
    block_ids = (xy // 2 @ (50, 1)).astype(int)
    roots = merging.cut(
        merging.farthest_distances(
            xy[np.argsort(block_ids, kind="stable")], np.arange(0, 10_000, 4)
        ),
        5,
    )
    folder = write_tables(
        tmp_path, house_tracts=[(i, 1, *point) for i, point in enumerate(xy.tolist())]
    )
    monkeypatch.setattr(merging, "distances_between", bounded_distances)
    actual_labels = [
        row[2]
        for row in sorted_rows(settlements.complete_linkage_by_survey(spark, folder))
    ]
    assert actual_labels == (roots // 50 * 200 + roots % 50 * 2)[block_ids].tolist()


def test_approximate_linkage_diameter_is_close_to_exact(spark, folder, caplog):
    ids, xy = points(folder)
    with caplog.at_level("INFO", logger="tidemill"):
        actual_ids, labels = np.array(
            sorted_rows(settlements.complete_linkage_approx(spark, folder))
        ).T
    distances = brute_force.pairwise_distances(xy)
    exact_labels = brute_force.complete_linkage(xy, 5)
    assert (actual_ids == ids).all() and len(set(labels)) == min(
        5, len(np.unique(xy + 0.0, axis=0))
    )
    assert all(ids[labels == label].min() == label for label in set(labels))
    assert (labels[:, None] == labels)[distances == 0].all()
    assert (
        distances[labels[:, None] == labels].max()
        <= 1.5 * distances[exact_labels[:, None] == exact_labels].max()
    )
    for ratio_bound, _ in (record.args for record in caplog.records):
        assert (
            distances[labels[:, None] == labels].max()
            <= 1.000001
            * ratio_bound
            * distances[exact_labels[:, None] == exact_labels].max()
        )
    assert caplog.records or len(np.unique(xy + 0.0, axis=0)) <= 5


def test_connected_components_on_chain_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 100)
    chain_edges_df = (
        spark.range(3000).where("id % 1000 != 999").selectExpr("id + 1 AS a", "id AS b")
    )
    star_edges_df = spark.range(3000, 4500).selectExpr("4499L AS a", "id AS b")
    expected = [(node, min(node // 1000, 3) * 1000) for node in range(4500)]
    assert (
        sorted_rows(
            components.connected_components(chain_edges_df.union(star_edges_df))
        )
        == expected
    )


def test_queries_match_sql(spark, folders):
    for folder in (folders["small"], folders["villages"], folders["lattice"]):
        assert_matches_sql(
            settlements.assign_clusters(spark, folder),
            folder,
            settlements_sql.NEAREST_QUADRANT,
        )
    assert_matches_sql(
        settlements.dbscan(spark, folders["small"]),
        folders["small"],
        settlements_sql.DENSITY_CLUSTERS,
    )


def test_lloyd_initialises_from_first_distinct_points(spark, folder):
    _, xy = points(folder)
    initial_centroids = list(dict.fromkeys(map(tuple, xy)))[:4]
    expected = []
    if len(initial_centroids) == 4:
        centroids, sizes, cost = brute_force.lloyd(xy, initial_centroids)
        expected = [
            (i, *initial_centroids[i], *centroids[i], sizes[i], cost) for i in range(4)
        ]
    assert_rows(settlements.kmeans_lloyd(spark, folder), expected)


def test_empty_cluster_keeps_its_centroid(spark, folders):
    rows = sorted_rows(
        settlements.kmeans_lloyd(
            spark, folders["uniform"], centroids=[(0.0, 0.0), (999.0, 999.0)]
        )
    )
    assert rows[1][1:6] == (999.0, 999.0, 999.0, 999.0, 0)


@pytest.mark.parametrize("layout", ["small", "cities"])
def test_each_kmeans_restart_matches_reference_lloyd(spark, folders, layout, tmp_path):
    ids, xy = points(folders[layout])
    store = FolderStore(spark, str(tmp_path))
    tracts_df = read_table(spark, folders[layout], "house_tracts")
    rows = sorted_rows(
        settlements.run_kmeans_restarts(settlements.tracts_to_points(tracts_df), store)
    )
    runs = [rows[i : i + 4] for i in range(0, 400, 4)]
    for run in runs:
        initial_centroids = xy[np.searchsorted(ids, [row[2] for row in run])]
        centroids, sizes, cost = brute_force.lloyd(xy, initial_centroids)
        assert len(np.unique(initial_centroids, axis=0)) == 4
        np.testing.assert_allclose(
            [row[3:7] for row in run],
            np.column_stack([centroids, sizes, [cost] * 4]),
            1e-9,
        )
    best_run = min(runs, key=lambda run: run[0][6])
    assert [row for row in rows if row[7]] == best_run and len(
        {row[2] for row in rows}
    ) > 300
    labels = brute_force.nearest(xy, [row[3:5] for row in best_run])[0]
    assert sorted_rows(store.read("point_clusters")) == list(
        zip(ids, labels, strict=True)
    )


def assert_converged(xy, centroids):
    labels, squared_distances = brute_force.nearest(xy, centroids)
    assert set(labels) == set(range(len(centroids)))
    assert (
        sum(
            xy[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )
        >= 0.99 * squared_distances.sum()
    )
    return labels, squared_distances.sum()


def test_kmeans_converges(spark, folder):
    ids, xy = points(folder)
    rows = sorted_rows(settlements.kmeans_fit(spark, folder))
    centroids = [row[1:] for row in sorted({row[1:] for row in rows})]
    assert len(centroids) == min(5, len(np.unique(xy + 0.0, axis=0)))
    assert [row[:2] for row in rows] == list(
        zip(ids, assert_converged(xy, centroids)[0], strict=True)
    )


def test_elbow_curve(spark, folder):
    _, xy = points(folder)
    rows = sorted_rows(settlements.elbow_curve(spark, folder))
    assert [row[0] for row in rows] == list(
        range(1, min(10, len(np.unique(xy + 0.0, axis=0))) + 1)
    )
    assert rows[0][3][0] == pytest.approx(xy.mean(axis=0))
    for k, n_points, inertia, centroids in rows:
        assert (k, n_points, inertia) == (
            len(centroids),
            len(xy),
            pytest.approx(assert_converged(xy, centroids)[1]),
        )


def test_comparison_summary_matches_stored_labels(spark, tiny, tmp_path):
    store, (_, xy) = FolderStore(spark, str(tmp_path)), points(tiny)
    summary_df = settlements.compare_clusterings(
        settlements.tracts_to_points(read_table(spark, tiny, "house_tracts")), store
    )
    expected = []
    for method in ("complete_linkage_approx", "dbscan", "kmeans_fit", "single_linkage"):
        labels = np.array(
            [
                row[2]
                for row in sorted_rows(
                    store.read("cluster_labels").where(col("method") == method)
                )
            ]
        )
        clusters = [xy[labels == label] for label in set(labels) - {None}]
        sizes = list(map(len, clusters))
        inertia = sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)
        expected.append(
            (method, len(xy), len(clusters), len(xy) - sum(sizes), max(sizes), inertia)
        )
    assert_rows(summary_df, expected)
    assert store.read("elbow_curve").count() == 10


@pytest.mark.parametrize(
    "query", [settlements.elbow_curve, settlements.complete_linkage_approx]
)
def test_coordinate_overflow_fails_fast(spark, tmp_path, query):
    folder = write_tables(
        tmp_path, house_tracts=[(1, 1, 1.7e308, 0.0), (2, 1, -1.7e308, 0.0)]
    )
    with pytest.raises(OverflowError):
        query(spark, folder)
