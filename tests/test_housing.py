import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    held_out,
    read_rows,
    sorted_rows,
    write_tables,
)
from tidemill.models.linear import (
    LinearModel,
    cost_and_gradient,
    descend,
    regression_moments,
)
from tidemill.plans import housing, housing_sql
from tidemill.plans.housing import FEATURES, NUMERIC_COLUMNS, TARGET
from tidemill.sources.store import FolderStore
from tidemill.sources.tables import read_table

QUERIES = [
    (housing.train_test_split, housing_sql.TRAIN_TEST_SPLIT),
    (housing.standard_scale, housing_sql.STANDARDISED_FEATURES),
    (housing.numeric_describe, housing_sql.NUMERIC_SUMMARY),
    (housing.linear_cost_gradient, housing_sql.COST_AND_GRADIENT),
    (housing.value_correlations, housing_sql.VALUE_CORRELATIONS),
]


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    """Write edge-case tracts with a constant feature, a collinear feature, non-finite values and no coordinates."""
    rng, rows = np.random.default_rng(1), []
    for i in range(61):
        row = dict(
            zip([*FEATURES, TARGET], rng.normal(50, 9, 14).tolist(), strict=True)
        )
        rows.append(
            row
            | {
                "tract_id": (i - 30) * 2**56,
                "riverside": 0.5,
                "tax_rate": 4 * row["rooms"],
            }
        )
    rows[0]["rooms"], rows[1]["old_share"], rows[2][TARGET], rows[3]["crime_rate"] = (
        NAN,
        -INF,
        None,
        None,
    )
    return write_tables(tmp_path_factory.mktemp("housing"), house_tracts=rows)


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_complete_rows(data_dir, features):
    rows = read_rows(data_dir, "house_tracts")
    values = np.array(
        [[row[name] for name in (*features, TARGET)] for row in rows], dtype=float
    )
    is_complete = np.isfinite(values).all(axis=1)
    return (
        np.array([row["tract_id"] for row in rows])[is_complete],
        values[is_complete, :-1],
        values[is_complete, -1],
    )


def reference_gradient_descent(x, y, learning_rate, tolerance):
    design_matrix = np.column_stack([np.ones(len(x)), x])
    params = np.zeros(x.shape[1] + 1)
    history = []
    while len(history) < 2 or abs(history[-1][-1] - history[-2][-1]) >= tolerance:
        params = params - learning_rate * design_matrix.T @ (
            design_matrix @ params - y
        ) / len(y)
        history.append(
            (len(history) + 1, *params, np.mean((design_matrix @ params - y) ** 2) / 2)
        )
    return history


def fit_min_norm(x, y):
    weights = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-10)[0]
    return y.mean() - x.mean(axis=0) @ weights, *weights


@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), folder, sql)


@pytest.mark.parametrize(
    ("query", "features", "rate", "tolerance"),
    [
        (housing.house_value_regression, FEATURES, 0.1, 1e-5),
        (housing.rooms_value_regression, ["rooms"], 0.01, 1e-8),
    ],
)
def test_regression_study_matches_numpy_reference(
    spark, folder, query, features, rate, tolerance
):
    ids, x, y = read_complete_rows(folder, features)
    is_train = ~np.isin(ids, list(held_out(ids.tolist(), 2018)))
    std = x[is_train].std(axis=0)
    x = (x - x[is_train].mean(axis=0)) / np.where(std > 0, std, 1)
    fits = {
        "descent": reference_gradient_descent(
            x[is_train], y[is_train], rate, tolerance
        )[-1][1:-1],
        "least_squares": fit_min_norm(x[is_train], y[is_train]),
    }
    expected = []
    for method, (intercept, *weights) in fits.items():
        squared_errors = (x @ weights + intercept - y) ** 2
        terms = dict(
            zip(features, weights, strict=True),
            intercept=intercept,
            cost=squared_errors[is_train].mean() / 2,
        )
        terms["r2_train"], terms["r2_test"] = (
            1 - squared_errors[mask].mean() / y[mask].var()
            for mask in (is_train, ~is_train)
        )
        expected += [(method, term, value) for term, value in terms.items()]
    assert_rows(query(spark, folder), sorted(expected), 1e-8)


def test_gradient_descent_history_matches_numpy_reference(spark, folder):
    _, x, y = read_complete_rows(folder, ["rooms"])
    assert_rows(
        housing.linear_descent_history(spark, folder),
        reference_gradient_descent((x - x.mean()) / x.std(), y, 0.01, 1e-8),
    )


def test_gradient_descent_costs_are_stored_and_non_increasing(spark, tiny, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    terms_df = housing.run_regression_study(
        read_table(spark, tiny, "house_tracts"), store
    )
    costs = [cost for _, cost in sorted_rows(store.read("descent_costs"))]
    assert costs == sorted(costs, reverse=True)
    assert terms_df.where("method = 'descent' AND term = 'cost'").first()[
        "value"
    ] == pytest.approx(costs[-1])


def test_batch_predict_returns_a_row_for_every_tract(spark, folder):
    ids, x, y = read_complete_rows(folder, FEATURES)
    intercept, *weights = fit_min_norm(x, y)
    expected = []
    for row in read_rows(folder, "house_tracts"):
        features = np.array([row[name] for name in FEATURES], dtype=float)
        prediction = (
            features @ weights + intercept if np.isfinite(features).all() else None
        )
        expected.append((row["tract_id"], row["tract_id"] in ids, prediction))
    assert_rows(housing.linear_batch_predict(spark, folder), sorted(expected), 1e-8)


def test_gradient_descent_fails_fast_on_overflow(spark, tmp_path):
    rows = [{"tract_id": n, "rooms": 1e200 * n, TARGET: 1.0} for n in range(3)]
    with pytest.raises(OverflowError):
        housing.linear_descent_history(spark, write_tables(tmp_path, house_tracts=rows))


def test_approximate_quartiles_have_bounded_rank_error(spark, folder):
    rows = read_rows(folder, "house_tracts")
    summary = sorted_rows(housing.numeric_describe_approx(spark, folder))
    assert [row[0] for row in summary] == sorted(NUMERIC_COLUMNS)
    for name, n, min_value, *quartiles, max_value in summary:
        values = sorted(
            row[name]
            for row in rows
            if row[name] is not None and math.isfinite(row[name])
        )
        assert (n, min_value, max_value) == (
            len(values),
            min(values, default=None),
            max(values, default=None),
        )
        for p, actual in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            min_rank = max(1, math.floor((p - 0.001) * n))
            max_rank = min(n, math.ceil((p + 0.001) * n) + 1)
            assert (
                values[min_rank - 1] <= actual <= values[max_rank - 1]
                if n
                else actual is None
            )


# The next four tests check known gradients, predictions and gradient descent results for seeded standard normal inputs.
def test_cost_and_gradient_match_known_values(spark):
    rng = np.random.RandomState(2020)
    x = rng.randn(10)
    y = rng.randn(10)
    intercept = rng.randn()
    weight = rng.randn(1)
    df = spark.createDataFrame(
        zip(x.tolist(), y.tolist(), strict=True), "x double, y double"
    )
    cost = np.mean((x * weight + intercept - y) ** 2) / 2
    actual = cost_and_gradient(df, LinearModel(intercept, weight), ["x"], "y")
    assert_rows(actual, [(cost, 2.1904608819958713, -1.4328426209410612, 10)])


def test_cost_and_gradient_use_supplied_parameters(spark, tmp_path):
    rng = np.random.RandomState(2020)
    x = rng.randn(10)
    y = rng.randn(10)
    intercept = rng.randn()
    weight = rng.randn()
    tracts = [
        dict.fromkeys(FEATURES, 0.0) | {FEATURES[0]: a, TARGET: b}
        for a, b in zip(x, y, strict=True)
    ]
    data_dir = write_tables(tmp_path, house_tracts=tracts * 2)
    actual = {
        row[0]: row[1:]
        for row in sorted_rows(
            housing.linear_cost_gradient(spark, data_dir, intercept, [weight] * 13)
        )
    }
    assert actual["intercept"] == pytest.approx((2.1904608819958713, 20))
    assert actual[FEATURES[0]] == pytest.approx((-1.4328426209410612, 20))
    with pytest.raises(ValueError, match="13 features"):
        housing.linear_cost_gradient(spark, data_dir, weights=[1.0])


def test_predictions_match_known_values(spark):
    rng = np.random.RandomState(2018)
    model = LinearModel(rng.randn(), rng.randn(1))
    df = spark.createDataFrame(
        list(enumerate(rng.randn(3).tolist())), "id int, x double"
    )
    predictions_df = df.select("id", model.predict([col("x")]))
    assert_rows(
        predictions_df, [(0, 0.97328067), (1, -1.02123839), (2, 0.01548272)], 1e-8
    )


def test_gradient_descent_on_unscaled_data_matches_known_values(spark):
    rng = np.random.RandomState(2021)
    df = spark.createDataFrame(rng.randn(2, 10).T.tolist(), "x double, y double")
    *_, (model, cost) = descend(
        regression_moments(df, ["x"], "y"), rate=1, tolerance=0, max_steps=7
    )
    assert [model.intercept, *model.weights, cost] == pytest.approx(
        [-0.18798089, -0.58309057, 0.3239391853771439]
    )
