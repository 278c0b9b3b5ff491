"""House values: profile the tracts, split and scale them, and fit linear models of their median value."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tidemill.functions.numeric import all_finite
from tidemill.models.linear import (
    LinearModel,
    cost_and_gradient,
    descend,
    least_squares,
    regression_moments,
    standardise_moments,
    standardised_columns,
)
from tidemill.operators.features import fit_standard_scaling
from tidemill.operators.metrics import regression_scores
from tidemill.operators.profiling import correlations, describe, describe_approx
from tidemill.operators.sampling import TRAIN, split_rows
from tidemill.sources.store import TableStore, Target, open_store
from tidemill.sources.tables import read_table
from tidemill.workspace import create_small_dataframe

FEATURES = (
    "crime_rate",
    "large_lot_share",
    "industry_share",
    "riverside",
    "air_pollution",
    "rooms",
    "old_share",
    "job_distance",
    "road_access",
    "tax_rate",
    "pupils_per_teacher",
    "green_share",
    "low_income_share",
)
TARGET = "median_value"
NUMERIC_COLUMNS = ("x", "y", *FEATURES, TARGET)
SEED = 2018
TRIAL_WEIGHTS = tuple(i / 100 for i in range(1, len(FEATURES) + 1))

TERMS_SCHEMA = "method string, term string, value double"


def run_regression_study(
    tracts: DataFrame,
    store: TableStore,
    features: Sequence[str] = FEATURES,
    *,
    rate: float = 0.1,
    tolerance: float = 1e-5,
    seed: int = SEED,
) -> DataFrame:
    """Fit linear models by gradient descent and least squares on standardised training data, and evaluate both.

    Returns each method's weights, intercept, training cost and R-squared on the train and test splits. The cost after
    each gradient descent step is written to ``descent_costs``.
    """
    spark = tracts.sparkSession
    split = split_rows(
        tracts.where(all_finite([*features, TARGET])), ["tract_id"], seed
    )
    moments = regression_moments(split.train, features, TARGET)
    history = (
        list(descend(standardise_moments(moments), rate, tolerance)) if moments else []
    )
    costs = [(step, cost) for step, (_, cost) in enumerate(history, start=1)]
    store.replace(
        "descent_costs", create_small_dataframe(spark, costs, "step int, cost double")
    )
    if moments is None:
        return create_small_dataframe(spark, [], TERMS_SCHEMA)

    models = {
        "descent": history[-1][0],
        "least_squares": least_squares(standardise_moments(moments)),
    }
    scaled_features = standardised_columns(moments, features)
    scored_df = split.rows.select(
        "split",
        TARGET,
        *(model.predict(scaled_features).alias(name) for name, model in models.items()),
    )
    predictions = scored_df.unpivot(
        ["split", TARGET], list(models), "method", "prediction"
    )
    result_rows = [
        (method, term, float(value))
        for method, model in models.items()
        for term, value in zip(
            [*features, "intercept"], [*model.weights, model.intercept], strict=True
        )
    ]
    for method, split_name, cost, r2 in regression_scores(
        predictions, TARGET, by=["method", "split"]
    ).collect():
        result_rows.append((method, f"r2_{split_name}", r2))
        if split_name == TRAIN:
            result_rows.append((method, "cost", cost))
    return create_small_dataframe(spark, result_rows, TERMS_SCHEMA)


def _read_tracts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "house_tracts")


def house_value_regression(
    spark: SparkSession, folder: str, target: Target = None
) -> DataFrame:
    """Run the regression study on all 13 features to compare gradient descent with the least-squares solution."""
    return run_regression_study(_read_tracts(spark, folder), open_store(spark, target))


def rooms_value_regression(
    spark: SparkSession, folder: str, target: Target = None
) -> DataFrame:
    """Run the regression study on the ``rooms`` feature only, as a baseline for the full model."""
    store = open_store(spark, target)
    return run_regression_study(
        _read_tracts(spark, folder), store, ["rooms"], rate=0.01, tolerance=1e-8
    )


def linear_descent_history(spark: SparkSession, folder: str) -> DataFrame:
    """Regress value on standardised ``rooms`` and return the intercept, weight and cost per gradient descent step."""
    moments = regression_moments(
        _read_tracts(spark, folder).where(all_finite(["rooms", TARGET])),
        ["rooms"],
        TARGET,
    )
    history = (
        descend(standardise_moments(moments), rate=0.01, tolerance=1e-8)
        if moments
        else []
    )
    steps = [
        (step, model.intercept, model.weights[0], cost)
        for step, (model, cost) in enumerate(history, start=1)
    ]
    return create_small_dataframe(
        spark, steps, "step int, intercept double, weight double, cost double"
    )


def linear_cost_gradient(
    spark: SparkSession,
    folder: str,
    intercept: float = 1.0,
    weights: Sequence[float] = TRIAL_WEIGHTS,
) -> DataFrame:
    """Compute a linear model's cost (half the MSE) and gradient over tracts with finite features and target."""
    valid_tracts = _read_tracts(spark, folder).where(all_finite([*FEATURES, TARGET]))
    cost_gradient_df = cost_and_gradient(
        valid_tracts, LinearModel(intercept, np.array(weights, float)), FEATURES, TARGET
    )
    return (
        cost_gradient_df.where("n > 0")
        .unpivot("n", None, "term", "value")
        .select("term", "value", "n")
    )


def linear_batch_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Fit least squares on tracts with finite features and target, then predict for all tracts with finite features."""
    tracts = _read_tracts(spark, folder)
    is_valid = all_finite([*FEATURES, TARGET])
    moments = regression_moments(tracts.where(is_valid), FEATURES, TARGET)
    prediction = (
        least_squares(moments).predict([col(name) for name in FEATURES])
        if moments
        else lit(None)
    )
    return tracts.select(
        "tract_id",
        is_valid.eqNullSafe(True).alias("used_in_fit"),
        when(all_finite(FEATURES), prediction).cast("double").alias("prediction"),
    )


def train_test_split(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Hold out a random 25% of tracts as the test set. The split is exact in size and deterministic for a seed."""
    return split_rows(
        _read_tracts(spark, folder).select("tract_id"), ["tract_id"], seed
    ).rows


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise all tracts' features using the mean and standard deviation of the training set only."""
    split = split_rows(_read_tracts(spark, folder), ["tract_id"], SEED)
    return (
        fit_standard_scaling(split.train, FEATURES)
        .apply(split.rows)
        .select("tract_id", "split", *FEATURES)
    )


def numeric_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation, min, max and quartiles of each numeric tract column."""
    return describe(_read_tracts(spark, folder), NUMERIC_COLUMNS)


def numeric_describe_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each numeric tract column in a single pass, with approximate quartiles."""
    return describe_approx(_read_tracts(spark, folder), NUMERIC_COLUMNS)


def value_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's correlation with median house value, for feature selection."""
    return correlations(_read_tracts(spark, folder), FEATURES, TARGET)
