import math
from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    INF,
    NAN,
    another_cluster,
    assert_rows,
    held_out,
    read_rows,
    sorted_rows,
    write_tables,
)
from tidemill.plans import specimens
from tidemill.plans.specimens import SIZE_COLUMNS
from tidemill.sources.store import FolderStore
from tidemill.sources.tables import read_table


def read_valid_samples(folder, label_col, classes, num_features):
    rows = []
    for row in sorted(
        read_rows(folder, "specimens"), key=lambda row: row["specimen_id"]
    ):
        values = np.array(
            (
                row["features"] or []
                if num_features == 30
                else [row[name] for name in SIZE_COLUMNS]
            ),
            dtype=float,
        )
        if (
            row[label_col] in classes
            and len(values) == num_features
            and np.isfinite(values).all()
        ):
            rows.append((row["specimen_id"], values, row[label_col]))
    return tuple(map(np.array, zip(*rows, strict=True)))


def entropy(labels):
    probs = np.bincount(labels) / max(len(labels), 1)
    return -sum(p * math.log2(p) for p in probs if p)


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    """Write specimens with a constant feature, very large ids, malformed feature arrays and invalid labels."""
    rng, rows = np.random.default_rng(2), []
    for i in range(90):
        features = [7.0, *(rng.normal(i % 2, 1, 29) * np.logspace(-3, 3, 29))]
        sizes = rng.normal(i % 3, 0.8, 4).tolist()
        rows.append([2**63 - 1 - 3 * i, features[::-1], i % 2, *sizes, i % 3])
    rows[0][1], rows[1][1][3], rows[2][1][4], rows[3][1][5], rows[4][1] = (
        None,
        None,
        NAN,
        -INF,
        rows[4][1][:29],
    )
    rows[5][2], rows[6][2], rows[7][3], rows[8][4], rows[9][7], rows[10][7] = (
        None,
        2,
        NAN,
        None,
        None,
        9,
    )
    return write_tables(tmp_path_factory.mktemp("specimens"), specimens=rows)


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_binary_probabilities_match_reference_solver(spark, folder):
    ids, x, y = read_valid_samples(folder, "malignant", (0, 1), 30)
    is_test = np.isin(
        ids,
        [key for label in (0, 1) for key in held_out(ids[y == label].tolist(), 2026)],
    )
    x = x / np.where(x[~is_test].std(axis=0) > 0, x[~is_test].std(axis=0), 1)
    probs = brute_force.logistic(x[~is_test], y[~is_test], c=0.5)(x[is_test])[:, 1]
    expected = list(zip(ids[is_test], y[is_test], probs, probs > 0.5, strict=True))
    assert_rows(specimens.logistic_binary(spark, folder), expected, 1e-5)


def test_class_pair_metrics(spark, folder):
    ids, x, y = read_valid_samples(folder, "tissue", (1, 2), 4)
    is_test = np.isin(ids, list(held_out(ids.tolist(), 42)))
    predicted_positive = (
        brute_force.logistic(x[~is_test], y[~is_test])(x[is_test]).argmax(axis=1) == 0
    )
    confusion = Counter(zip(y[is_test] == 1, predicted_positive, strict=True))
    tp = confusion[True, True]
    fp = confusion[False, True]
    fn = confusion[True, False]
    tn = confusion[False, False]
    metrics = (
        (tp + tn) / is_test.sum(),
        tp / (tp + fp),
        tp / (tp + fn),
        2 * tp / (2 * tp + fp + fn),
    )
    assert_rows(
        specimens.logistic_class_pair(spark, folder),
        [(is_test.sum(), tp, fp, fn, tn, *metrics)],
    )


def test_confusion_matrix(spark, folder):
    ids, x, y = read_valid_samples(folder, "tissue", (0, 1, 2), 4)
    is_test = np.isin(ids, list(held_out(ids.tolist(), 42)))
    confusion = Counter(
        zip(
            y[is_test],
            brute_force.logistic(x[~is_test], y[~is_test])(x[is_test]).argmax(axis=1),
            strict=True,
        )
    )
    expected = [
        (label, pred, confusion[label, pred], (y[is_test] == label).sum())
        for label in range(3)
        for pred in range(3)
    ]
    assert_rows(specimens.logistic_multiclass(spark, folder), expected)


@pytest.mark.parametrize(
    ("query", "classes"),
    [
        (specimens.logistic_cross_validation, (0, 1, 2)),
        (specimens.class_pair_cross_validation, (1, 2)),
    ],
)
def test_cross_validation(spark, folder, query, classes):
    _, x, y = read_valid_samples(folder, "tissue", classes, 4)
    folds, expected = np.zeros(len(y), dtype=int), []
    for label in classes:
        folds[y == label] = 5 * np.arange((y == label).sum()) // (y == label).sum()
    for fold in range(5):
        is_test = folds == fold
        y_pred = np.array(classes)[
            brute_force.logistic(x[~is_test], y[~is_test])(x[is_test]).argmax(axis=1)
        ]
        expected.append(
            (
                fold,
                (~is_test).sum(),
                is_test.sum(),
                (y_pred == y[is_test]).sum(),
                (y_pred == y[is_test]).mean(),
            )
        )
    assert_rows(query(spark, folder), expected)


def test_cross_validation_with_empty_or_single_class_training_set(spark, tmp_path):
    def write_specimens(name, *tissues):
        rows = [
            (i, None, None, 1.0 * i, 1.0, 1.0, 1.0, tissue)
            for i, tissue in enumerate(tissues)
        ]
        return write_tables(tmp_path / name, specimens=rows)

    assert_rows(
        specimens.logistic_cross_validation(spark, write_specimens("one fold", 0, 1)),
        [(0, 0, 2, 0, 0.0)],
    )
    actual = sorted_rows(
        specimens.logistic_cross_validation(
            spark, write_specimens("two folds", 2, 2, 1)
        )
    )
    assert actual[0] == (0, 1, 2, 1, 0.5) and actual[1][:3] == (2, 2, 1)


def test_single_class_input_produces_no_binary_model(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        specimens=[(i, [1.0 * i] * 30, 1, 1.0, 1.0, 1.0, 1.0, 1) for i in range(9)],
    )
    for query in (
        specimens.logistic_binary,
        specimens.logistic_class_pair,
        specimens.decision_grid,
    ):
        assert query(spark, folder).count() == 0
    assert (1, 1, 3, 3) in sorted_rows(specimens.logistic_multiclass(spark, folder))
    assert_rows(
        specimens.decision_tree_nodes(spark, folder), [(1, None, None, 6, 6, 0.0, 1)]
    )


def test_decision_grid(spark, folder):
    _, x, y = read_valid_samples(folder, "malignant", (0, 1), 30)
    x = x[:, :2]
    actual = np.array(sorted_rows(specimens.decision_grid(spark, folder)))
    axes = np.linspace(x.min(axis=0) - 1, x.max(axis=0) + 1, 300)
    grid = np.column_stack([np.repeat(axes[:, 0], 300), np.tile(axes[:, 1], 300)])
    probs = brute_force.logistic(x / x.std(axis=0), y, c=0.5)(grid / x.std(axis=0))
    margins = np.log(probs[:, 1] / probs[:, 0])
    np.testing.assert_allclose(actual[:, 2:4], grid, atol=1e-9)
    np.testing.assert_allclose(actual[:, 4], margins, atol=1e-4)
    np.testing.assert_allclose(
        actual[:, 5], (margins - margins.min()) / np.ptp(margins), atol=1e-5
    )


def test_stratified_split_preserves_class_proportions(spark, folder):
    rows = sorted_rows(specimens.stratified_split(spark, folder))
    class_counts = Counter(row[1] for row in rows)
    test_counts = Counter(row[1] for row in rows if row[2] == "test")
    assert len(rows) == sum(
        row["tissue"] is not None for row in read_rows(folder, "specimens")
    )
    assert test_counts.total() == math.ceil(len(rows) / 4)
    assert all(
        abs(test_counts[label] - test_counts.total() * n / len(rows)) < 1
        for label, n in class_counts.items()
    )
    assert sorted_rows(specimens.stratified_split(spark, folder, seed=1)) != rows


def assert_valid_tree(folder, nodes_df):
    ids, x, y = read_valid_samples(folder, "malignant", (0, 1), 30)
    is_train = ~np.isin(ids, list(held_out(ids.tolist(), 0)))
    x, y = x[is_train], y[is_train]
    nodes = sorted_rows(nodes_df)
    node_masks = {1: np.full(len(y), True)}
    for node_id, feature, threshold, *summary in nodes:
        labels = y[node_masks[node_id]]
        assert summary == pytest.approx(
            [len(labels), labels.sum(), entropy(labels), int(labels.mean() > 0.5)]
        )
        if feature is not None:
            assert node_id < 8 and entropy(labels) > 0
            is_left = x[:, feature] <= threshold
            node_masks |= {
                2 * node_id: node_masks[node_id] & is_left,
                2 * node_id + 1: node_masks[node_id] & ~is_left,
            }
    assert sorted(node_masks) == [node[0] for node in nodes]

    def information_gain(is_left):
        return (
            entropy(y)
            - is_left.mean() * entropy(y[is_left])
            - (~is_left).mean() * entropy(y[~is_left])
        )

    assert information_gain(node_masks[2]) >= 0.9 * max(
        information_gain(column <= value)
        for column in x.T
        for value in np.unique(column)
    )


def test_tree_node_row_counts_are_exact(spark, folder):
    assert_valid_tree(folder, specimens.decision_tree_nodes(spark, folder))


def test_tree_splits_on_minority_class_when_all_leaves_predict_zero(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(1)
    x = rng.integers(-1, 2, (3000, 30)) * rng.choice([-1.0, 1.0], (3000, 30))
    y = rng.random(3000) < np.where(x[:, 7] > 0, 0.24, 0.03)
    folder = write_tables(
        tmp_path, specimens=[(i, x[i].tolist(), int(y[i])) for i in range(3000)]
    )
    nodes_df = specimens.decision_tree_nodes(spark, folder)
    assert_valid_tree(folder, nodes_df)
    assert (
        sorted_rows(nodes_df)[0][1] == 7
        and [node[6] for node in sorted_rows(nodes_df)] == [0] * 15
    )
    monkeypatch.setattr(specimens, "tree_estimators", dict)
    store = FolderStore(spark, f"{tmp_path}/store")
    specimens.tree_model_comparison(spark, folder, store)
    assert sorted_rows(store.read("tree_nodes")) == sorted_rows(nodes_df)


@pytest.mark.parametrize(
    "query",
    [
        specimens.specimen_perceptron,
        specimens.random_forest_scores,
        specimens.gradient_boosting_scores,
    ],
)
def test_scores_are_accurate_on_held_out_rows(spark, small, query):
    ids, x, y = read_valid_samples(small, "malignant", (0, 1), 30)
    actual_ids, split, labels, probs, y_pred = map(
        np.array, zip(*sorted_rows(query(spark, small)), strict=True)
    )
    assert (
        (actual_ids == ids).all()
        and (labels == y).all()
        and (y_pred == (probs > 0.5)).all()
    )
    assert (split == "test").sum() == math.ceil(
        len(ids) / 4
    ) and 0 <= probs.min() <= probs.max() <= 1
    assert (y_pred == y)[split == "test"].mean() >= 0.83
    assert len(np.unique(np.column_stack([x, probs]), axis=0)) == len(
        np.unique(x, axis=0)
    )


def test_random_forest_is_independent_of_cluster_config_row_order_and_held_out_rows(
    spark, tiny, tmp_path
):
    train_rows = [
        row
        for row in sorted_rows(specimens.random_forest_scores(spark, tiny))
        if row[1] == "train"
    ]
    rows = read_rows(tiny, "specimens")[::-1]
    for row in rows:
        if row["malignant"] in (0, 1) and row["specimen_id"] not in {
            train_row[0] for train_row in train_rows
        }:
            row["malignant"] = 1 - row["malignant"]
    with another_cluster(spark):
        actual = sorted_rows(
            specimens.random_forest_scores(
                spark, write_tables(tmp_path, specimens=rows)
            )
        )
    assert [row for row in actual if row[1] == "train"] == train_rows


def test_tree_models_are_compared_on_same_split(spark, small, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    rows = sorted_rows(
        specimens.compare_tree_models(read_table(spark, small, "specimens"), store)
    )
    assert len(rows) == 8 and len({row[1:3] for row in rows}) == 2
    assert all(row[4] >= (0.8 if row[0] == "tree" else 0.83) for row in rows)
    leaves = [node for node in sorted_rows(store.read("tree_nodes")) if node[1] is None]
    assert rows[-1][:2] == ("tree", "train") and rows[-1][3] == sum(
        max(leaf[4], leaf[3] - leaf[4]) for leaf in leaves
    )
