"""Linear regression by least squares and by gradient descent.

The means and covariances of the features and target are sufficient to compute any linear model's squared error and
its gradient. A single pass over the table therefore supports any number of gradient descent steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count

from tidemill.functions.numeric import sum_columns
from tidemill.models.moments import Moments, compute_moments

# Eigenvalues of the standardised feature covariance up to this value are treated as exact collinearity.
COLLINEARITY_THRESHOLD = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature."""

    intercept: float
    weights: np.ndarray

    def predict(self, features: Sequence[Column]) -> Column:
        """Return the prediction for each row."""
        terms = (
            feature * weight
            for feature, weight in zip(features, self.weights.tolist(), strict=True)
        )
        return sum_columns(terms) + self.intercept


def regression_moments(
    df: DataFrame, features: Sequence[str], target: str
) -> Moments | None:
    """Compute the moments of the features and the target, in that order. Return ``None`` if ``df`` is empty."""
    return compute_moments(df, array(*features, target).cast("array<double>"))


def standardise_moments(moments: Moments) -> Moments:
    """Return the moments with the features standardised and the target unchanged."""
    scale = np.append(moments.scale[:-1], 1.0)
    mean = np.append(np.zeros(len(scale) - 1), moments.mean[-1])
    return Moments(moments.n, mean, moments.covariance / np.outer(scale, scale))


def standardised_columns(moments: Moments, features: Sequence[str]) -> list[Column]:
    """Return the feature columns, standardised to match :func:`standardise_moments`."""
    return [
        (col(name) - moments.mean[i].item()) / moments.scale[i].item()
        for i, name in enumerate(features)
    ]


def least_squares(moments: Moments) -> LinearModel:
    """Fit by ordinary least squares, returning the minimum-norm solution if the features are collinear."""
    scale = moments.scale[:-1]
    scaled_cov = standardise_moments(moments).covariance
    eigenvalues, eigenvectors = np.linalg.eigh(scaled_cov[:-1, :-1])
    is_nonzero = eigenvalues > COLLINEARITY_THRESHOLD
    basis = eigenvectors[:, is_nonzero]
    weights = basis @ (basis.T @ scaled_cov[:-1, -1] / eigenvalues[is_nonzero]) / scale
    null_space, _ = np.linalg.qr(eigenvectors[:, ~is_nonzero] / scale[:, None])
    weights -= null_space @ (null_space.T @ weights)
    return LinearModel(float(moments.mean[-1] - moments.mean[:-1] @ weights), weights)


def descend(
    moments: Moments, rate: float, tolerance: float, max_steps: int = 100_000
) -> Iterator[tuple[LinearModel, float]]:
    """Run full-batch gradient descent from zero, yielding the model and its cost (half the MSE) after each step.

    Stop once two successive costs differ by less than ``tolerance``, or after ``max_steps`` steps.
    """

    def evaluate(model: LinearModel) -> tuple[float, float, np.ndarray]:
        error_coefs = np.append(model.weights, -1.0)
        mean_error = model.intercept + moments.mean @ error_coefs
        covariances = moments.covariance @ error_coefs
        cost = (max(error_coefs @ covariances, 0.0) + mean_error * mean_error) / 2
        return (
            float(cost),
            float(mean_error),
            covariances[:-1] + moments.mean[:-1] * mean_error,
        )

    model, previous_cost = LinearModel(0.0, np.zeros(len(moments.mean) - 1)), float(
        "inf"
    )
    _, intercept_gradient, weight_gradient = evaluate(model)
    for _ in range(max_steps):
        model = LinearModel(
            model.intercept - rate * intercept_gradient,
            model.weights - rate * weight_gradient,
        )
        cost, intercept_gradient, weight_gradient = evaluate(model)
        yield model, cost
        if abs(previous_cost - cost) < tolerance:
            return
        previous_cost = cost


def cost_and_gradient(
    df: DataFrame, model: LinearModel, features: Sequence[str], target: str
) -> DataFrame:
    """Return one row with the ``cost``, its gradient for the ``intercept`` and each weight, and the row count ``n``."""
    if len(model.weights) != len(features):
        raise ValueError(
            f"{len(features)} features need as many weights, not {len(model.weights)}"
        )
    error = col("_error")
    return df.withColumn(
        "_error", model.predict([col(name) for name in features]) - col(target)
    ).agg(
        (avg(error * error) / 2).alias("cost"),
        avg(error).alias("intercept"),
        *(avg(error * col(name)).alias(name) for name in features),
        count("*").alias("n"),
    )
