import time
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from tests.support import (
    INF,
    NAN,
    another_cluster,
    assert_matches_sql,
    read_rows,
    sorted_rows,
    traffic,
    write_tables,
)
from tidemill.models import forest, forest_grid
from tidemill.plans import passengers, passengers_sql
from tidemill.sources.store import FolderStore
from tidemill.sources.tables import read_table

EDGE_CASE_PASSENGERS = [
    (1, 0, 3, "male", 20.0, 0, 0, 7.0, "b", None, "S"),
    (2, 1, 3, "female", NAN, 2**31 - 1, 5, -1.0, "", "", " S"),
    (3, 1, 3, "", 41.0, None, 0, INF, "\U0001f600", "é", "s"),
    (4, 0, 3, None, None, 1, 1, -0.0, "\uffee", "e", None),
    (5, None, 1, "Female", 90.0, 0, 0, 900.0, "b", None, "S"),
    (6, 2, None, "male", -INF, 0, 0, 0.0, "new", None, "S"),
    (7, 1, 3, "female", 30.0, 1, 0, 0.0, None, 'a "b",\nc', "S"),
    (8, None, 2, "", None, 0, 0, None, "B", None, "S"),
]

QUERIES = [
    (passengers.passenger_features, passengers_sql.PASSENGER_FEATURES),
    (passengers.null_profile, passengers_sql.COLUMN_PROFILE),
    (passengers.value_counts, passengers_sql.VALUE_COUNTS),
    (passengers.survival_rate_by_family, passengers_sql.SURVIVAL_RATE_BY_FAMILY),
    (passengers.label_encode, passengers_sql.LABEL_CODES),
]
parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("passengers"), passengers=EDGE_CASE_PASSENGERS
    )


@pytest.fixture(scope="module")
def xor(spark):
    """Return a DataFrame labelled by the XOR of two thresholded features, with a noise and a constant feature."""
    values = np.random.default_rng(3).random((2000, 3)).tolist()
    rows = [
        (a, b, noise, 1.0, int((a > 0.3) != (b > 0.7)), i % 2)
        for i, (a, b, noise) in enumerate(values)
    ]
    return spark.createDataFrame(
        rows, "a double, b double, noise double, constant double, y int, fold int"
    ).cache()


@parametrize_queries
def test_query_matches_sql(spark, small, query, sql):
    assert_matches_sql(query(spark, small), small, sql)


@parametrize_queries
def test_query_matches_sql_on_edge_cases_with_salted_joins(
    spark, odd, no_broadcast, query, sql
):
    assert_matches_sql(query(spark, odd), odd, sql)


def test_survival_predictions_are_consistent_and_accurate(spark, small):
    labels = {
        row["passenger_id"]: row["survived"] for row in read_rows(small, "passengers")
    }
    features = {
        row[0]: row[2:]
        for row in sorted_rows(passengers.passenger_features(spark, small))
    }
    rows = sorted_rows(passengers.survival_prediction(spark, small))
    assert [row[0] for row in rows] == sorted(labels)
    for passenger_id, is_training, is_rejected, probability, prediction in rows:
        assert (is_training, is_rejected) == (
            labels[passenger_id] in (0, 1),
            None in features[passenger_id],
        )
        assert (
            (probability, prediction) == (None, None)
            if is_rejected
            else 0 <= probability <= 1 and prediction == (probability > 0.5)
        )
    assert (
        np.mean([row[4] == labels[row[0]] for row in rows if row[1] and not row[2]])
        >= 0.78
    )
    assert len({(features[row[0]], row[3]) for row in rows}) == len(
        set(features.values())
    )


def test_unlabelled_rows_are_stored_and_do_not_affect_training(spark, odd, tmp_path):
    baseline = sorted_rows(passengers.survival_prediction(spark, odd))
    assert [row[0] for row in baseline if row[2]] == [2, 3, 4, 5, 6]
    store = FolderStore(spark, str(tmp_path))
    subset_df = read_table(spark, odd, "passengers").where("passenger_id != 5")
    assert sorted_rows(passengers.predict_survival(subset_df, store)) == [
        row for row in baseline if row[0] != 5
    ]
    assert [row[0] for row in sorted_rows(store.read("survival_predictions"))] == [6, 8]


def test_grid_search(spark, small):
    rows = sorted_rows(passengers.forest_grid_search(spark, small))
    train_size = (
        passengers.passenger_features(spark, small)
        .where("is_training")
        .dropna()
        .count()
    )
    grid = [
        (num_trees, depth, train_size)
        for num_trees in passengers.GRID_TREES
        for depth in passengers.GRID_DEPTHS
    ]
    assert [row[:3] for row in rows] == grid
    best = min(rows, key=lambda row: (-row[3], row[1], row[0]))
    assert [row for row in rows if row[4]] == [best]
    assert min(row[3] for row in rows) >= 0.7 and best[3] >= 0.75


def test_sex_has_high_feature_importance(spark, small):
    importances = dict(sorted_rows(passengers.feature_importance(spark, small)))
    assert (
        sum(importances.values()) == pytest.approx(1)
        and min(importances.values()) >= 0
        and importances["sex"] >= 0.25
    )


def test_forest_learns_interaction_and_is_deterministic_across_clusters(spark, xor):
    features = ["a", "b", "noise", "constant"]
    train_df = xor.where("fold = 0")
    test_df = xor.where("fold = 1")
    model = forest.fit_forest(
        train_df, "noise", features, "y", trees=60, max_depth=8, seed=0
    )
    assert (
        min(model.importances[:2]) > 3 * model.importances[2]
        and model.importances[3] == 0
    )
    assert model.score(test_df).where("prediction = y").count() >= 950
    with another_cluster(spark):
        refit_model = forest.fit_forest(
            train_df.repartition(5),
            "noise",
            features,
            "y",
            trees=60,
            max_depth=8,
            seed=0,
        )
    assert refit_model.importances == model.importances


@pytest.mark.parametrize("trees", [1, 11])
def test_forest_averages_distinct_trees_across_subforests(xor, trees):
    features = ["a", "b", "noise"]
    model = forest.fit_forest(xor, "noise", features, "y", trees, max_depth=4, seed=0)
    tree_models = [tree for subforest in model.groves for tree in subforest.model.trees]
    assert len({tree.toDebugString.split("\n", 1)[1] for tree in tree_models}) == trees
    for *values, probability in sorted_rows(
        model.score(xor.limit(5)).select(*features, "probability")
    ):
        tree_probabilities = [
            tree.predictProbability(Vectors.dense(values))[1] for tree in tree_models
        ]
        assert probability == pytest.approx(np.mean(tree_probabilities))


def test_large_table_fit_skips_node_id_cache_and_is_deterministic_across_clusters(
    spark,
):
    def fit(df):
        return forest.fit_forest(
            df, "id", ["a", "noise"], "y", trees=2, max_depth=3, seed=0
        )

    df = spark.range(100_001).selectExpr(
        "id", "id % 10 a", "hash(id) noise", "int(id % 10 > 6 OR id % 37 = 0) y"
    )
    model = fit(df)
    assert model.importances[0] > 0.99 and not any(
        subforest.model.getCacheNodeIds() for subforest in model.groves
    )
    with another_cluster(spark):
        assert fit(df.repartition(5)).importances == model.importances


def test_large_table_fit_limits_subforest_concurrency(spark):
    running, concurrency_levels = set(), []

    def fake_grow(train, rows, features, label, trees, max_depth, seed):
        running.add(trees)
        concurrency_levels.append(len(running))
        time.sleep(0.3)
        running.remove(trees)
        return trees

    df = spark.range(spark.sparkContext.defaultParallelism * 10**6).selectExpr(
        "id", "id % 7 a", "id % 2 y"
    )
    with patch.object(forest, "_grow", fake_grow):
        model = forest.fit_forest(df, "id", ["a"], "y", trees=300, max_depth=10, seed=0)
    assert max(concurrency_levels) == 2 and sorted(
        tree for subforest in model.groves for tree in subforest
    ) == [*range(300)]


def test_limiting_concurrency_does_not_change_the_forest(xor, monkeypatch):
    concurrent_model = forest.fit_forest(
        xor, "noise", ["a", "b", "noise"], "y", trees=5, max_depth=3, seed=0
    )
    monkeypatch.setattr(forest, "CACHED_ROWS_PER_CORE", 1)
    throttled_model = forest.fit_forest(
        xor, "noise", ["a", "b", "noise"], "y", trees=5, max_depth=3, seed=0
    )
    assert throttled_model.importances == concurrent_model.importances


def test_grid_scores_from_shared_forest_match_separately_fitted_forests(xor):
    features = ["a", "b", "noise"]
    grid = sorted_rows(
        forest.cross_validate_forests(
            xor, "noise", features, "y", [60, 1], [1, 6], seed=0
        )
    )
    assert [row[:4] for row in grid] == [
        (n, depth, fold, 1000) for n in (1, 60) for depth in (1, 6) for fold in (0, 1)
    ]
    for num_trees, depth, fold, fold_size, accuracy in grid[4:]:
        model = forest.fit_forest(
            xor.where(xor.fold != fold),
            "noise",
            features,
            "y",
            num_trees,
            depth,
            seed=1,
        )
        num_correct = (
            model.score(xor.where(xor.fold == fold)).where("prediction = y").count()
        )
        assert accuracy == pytest.approx(
            num_correct / fold_size, abs=0.1 if depth == 1 else 0.03
        )


def test_deep_candidates_are_scored_without_collecting_their_nodes(spark):
    noise_df = spark.range(4000).selectExpr(
        "id", "hash(id, 1) a", "hash(id, 2) b", "hash(id, 3) & 1 y", "id % 2 fold"
    )
    with traffic(spark) as io_metrics:
        grid = sorted_rows(
            forest.cross_validate_forests(
                noise_df, "id", ["a", "b"], "y", [40], [20], seed=0
            )
        )
    assert [row[4] for row in grid] == pytest.approx(
        [0.5, 0.5], abs=0.05
    ) and 0 < io_metrics["collected"] < 1_500_000


def test_grid_scores_match_for_distributed_and_task_local_splits(
    spark, xor, monkeypatch
):
    def cross_validate(df):
        return sorted_rows(
            forest.cross_validate_forests(
                df, "noise", ["a", "b", "noise"], "y", [1, 5], [0, 2, 4], 0
            )
        )

    monkeypatch.setattr(forest_grid, "CELLS_PER_BLOCK", 500)
    task_local_scores = cross_validate(xor)
    monkeypatch.setattr(forest_grid, "CELLS_PER_BRANCH", 30)
    with another_cluster(spark):
        assert cross_validate(xor.repartition(5)) == task_local_scores


def test_grid_scores_match_hand_computed_values(spark):
    # The label is "a AND b", true for a quarter of the rows, so a tree needs a depth of at least two to learn it.
    df = spark.range(1600).selectExpr(
        "id", "id % 2 a", "id DIV 2 % 2 b", "int(id % 4 = 3) y", "id DIV 800 fold"
    )
    grid = sorted_rows(
        forest.cross_validate_forests(df, "id", ["a", "b"], "y", [3], [0, 2, 9], seed=0)
    )
    assert [row[4] for row in grid] == [0.75, 0.75, 1.0, 1.0, 1.0, 1.0]


def test_model_selection_refits_best_candidate_and_predicts(spark, small, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    rows = sorted_rows(
        passengers.survival_model_selection(
            spark, small, sizes=[2, 15], depths=[1, 5], target=store
        )
    )
    candidates = sorted_rows(
        store.read("forest_candidates").select("trees", "max_depth", "mean_accuracy")
    )
    best = min(candidates, key=lambda row: (-row[2], row[1], row[0]))
    assert (
        len(candidates) == 4
        and {row[3:6] for row in rows} == {best}
        and best[2] >= 0.75
    )
    assert sorted_rows(store.read("survival_predictions")) == [
        (row[0], row[2], *row[6:]) for row in rows if not row[1]
    ]
    expected_df = passengers.survival_prediction(
        spark, small, trees=best[0], max_depth=best[1]
    )
    assert [(*row[:3], *row[6:]) for row in rows] == sorted_rows(expected_df)


def test_model_selection_prepares_features_once(spark, tmp_path):
    rows = [(i, i % 2, 3, ("male", "female")[i % 2], 20.0, 0, 0, 7.0) for i in range(4)]
    with patch.object(
        passengers, "prepare_features", wraps=passengers.prepare_features
    ) as prepare_spy:
        predictions_df = passengers.survival_model_selection(
            spark, write_tables(tmp_path, passengers=rows), [2], [1]
        )
    assert predictions_df.count() == 4 and prepare_spy.call_count == 1


def test_model_selection_with_single_fold_returns_no_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, passengers=[EDGE_CASE_PASSENGERS[0], EDGE_CASE_PASSENGERS[6]]
    )
    assert passengers.survival_model_selection(spark, data_dir).count() == 0
