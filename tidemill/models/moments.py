"""Single-pass computation of column means and covariances."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame

from tidemill.models.blocks import map_blocks, tree_reduce


class Moments(NamedTuple):
    """Row count, column means and the population covariance matrix."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def scale(self) -> np.ndarray:
        """Population standard deviation of each column, or 1 for constant columns."""
        stddev = np.sqrt(np.diag(self.covariance))
        return np.where(stddev > 0, stddev, 1.0)


def block_moments(rows: np.ndarray) -> tuple:
    """Compute the moments of one block. Shifting by the first row keeps a constant column's variance exactly 0."""
    shifted = rows.astype(np.float64) - rows[0]
    mean = shifted.mean(axis=0)
    centred = shifted - mean
    return len(rows), rows[0] + mean, centred.T @ centred / len(rows)


def _merge(first: tuple, second: tuple) -> tuple:
    """Merge moments with the Chan-Golub-LeVeque update, which avoids catastrophic cancellation for large means."""
    (n_first, mean_first, cov_first), (n_second, mean_second, cov_second) = (
        first,
        second,
    )
    weight = n_second / (n_first + n_second)
    delta = mean_second - mean_first
    covariance = (
        (1 - weight) * cov_first
        + weight * cov_second
        + weight * (1 - weight) * np.outer(delta, delta)
    )
    return n_first + n_second, mean_first + weight * delta, covariance


def merge_moments(partial_moments: RDD[tuple]) -> Moments | None:
    """Merge per-block moments into overall moments. Return ``None`` for empty input."""
    merged = tree_reduce(partial_moments, _merge)
    if merged is None:
        return None
    if not np.isfinite(merged[-1]).all():
        raise OverflowError("some values are too large to square")
    return Moments(*merged)


def compute_moments(df: DataFrame, values: Column) -> Moments | None:
    """Compute the moments of an array column that contains no nulls. Return ``None`` for empty input."""
    values_df = df.select(values.alias("rows"))
    return merge_moments(
        map_blocks(
            values_df, lambda blocks: (block_moments(block["rows"]) for block in blocks)
        )
    )
