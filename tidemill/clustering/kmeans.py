"""Batched k-means: each pass over the cached points updates all runs that have not yet converged.

MLlib's k-means does not accept initial centroids and performs one run per fit, so a hundred restarts would need a
hundred times as many table scans.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, col, sqrt

from tidemill.functions.hashing import seeded_hash
from tidemill.functions.numeric import sum_columns
from tidemill.models.blocks import Block, sum_elementwise, cached_blocks, tree_reduce
from tidemill.models.optimisers import ConvergenceError
from tidemill.operators.partitioning import repartition_if_small

# A run has converged when updating its centroids would reduce its inertia by less than this fraction.
CONVERGENCE_TOLERANCE = 1e-4
MAX_PASSES = 300


class Run(NamedTuple):
    """State of a k-means run: centroids, per-cluster point counts and coordinate sums, and total squared distance."""

    centroids: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    inertia: float

    @property
    def cost(self) -> float:
        """The mean squared distance from each point to its nearest centroid."""
        return float(self.inertia / self.sizes.sum())

    @property
    def means(self) -> np.ndarray:
        """The centroids for the next iteration. An empty cluster keeps its current centroid."""
        sizes = self.sizes[:, None]
        return np.where(sizes > 0, self.sums / np.maximum(sizes, 1), self.centroids)


def cache_point_blocks(
    points: DataFrame, coordinates: Sequence[str] = ("x", "y"), seed: int = 0
) -> AbstractContextManager[RDD[Block]]:
    """Cache the points as blocks for repeated passes, adding a seeded random value to each point."""
    columns = (
        "id",
        seeded_hash(seed, "id").alias("noise"),
        array(*coordinates).alias("point"),
    )
    return cached_blocks(repartition_if_small(points, "id").select(*columns))


def nearest_centroid(
    coordinates: Sequence[str], centroids: Sequence[Sequence[float]]
) -> tuple[Column, Column]:
    """Return the index of the nearest centroid and the distance to it. Ties go to the lowest index."""

    def squared_distance(centroid: Sequence[float]) -> Column:
        deltas = [
            col(name) - float(value)
            for name, value in zip(coordinates, centroid, strict=True)
        ]
        return sum_columns(delta * delta for delta in deltas)

    sq_distances = array(*map(squared_distance, centroids))
    return (array_position(sq_distances, array_min(sq_distances)) - 1).cast(
        "int"
    ), sqrt(array_min(sq_distances))


def _assign_to_centroids(
    axes: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.zeros(axes.shape[1], dtype=np.int64)
    min_sq_distances = np.full(axes.shape[1], np.inf)
    for label, centroid in enumerate(centroids):
        sq_distances = sum(
            (axis - value) ** 2 for axis, value in zip(axes, centroid, strict=True)
        )
        np.maximum(labels, label * (sq_distances < min_sq_distances), out=labels)
        np.minimum(min_sq_distances, sq_distances, out=min_sq_distances)
    return labels, min_sq_distances


def _evaluate_centroids(blocks: RDD[Block], candidates: dict) -> dict:
    """Compute a :class:`Run` for each set of centroids in a single pass over the data."""

    def aggregate_block(block: Block) -> tuple:
        axes = np.ascontiguousarray(block["point"].T)
        stats = []
        for centroids in candidates.values():
            labels, sq_distances = _assign_to_centroids(axes, centroids)
            sums = np.column_stack(
                [np.bincount(labels, axis, len(centroids)) for axis in axes]
            )
            stats += [
                np.bincount(labels, minlength=len(centroids)),
                sums,
                sq_distances.sum(),
            ]
        return tuple(stats)

    stats = iter(sum_elementwise(blocks.map(aggregate_block)))
    return {
        run_id: Run(centroids, next(stats), next(stats), next(stats))
        for run_id, centroids in candidates.items()
    }


def lloyd(
    blocks: RDD[Block],
    initial_centroids: Sequence[np.ndarray],
    max_iterations: int = 20,
) -> list[Run]:
    """Run Lloyd's algorithm from each set of centroids until the cost stops decreasing, up to ``max_iterations``."""
    runs = active_runs = _evaluate_centroids(
        blocks,
        dict(
            enumerate(
                np.asarray(centroids, dtype=float) for centroids in initial_centroids
            )
        ),
    )
    for _ in range(max_iterations):
        next_centroids = {
            run_id: run.means
            for run_id, run in active_runs.items()
            if (run.means != run.centroids).any()
        }
        if not next_centroids:
            break
        updated_runs = _evaluate_centroids(blocks, next_centroids)
        active_runs = {
            run_id: run
            for run_id, run in updated_runs.items()
            if run.inertia < runs[run_id].inertia
        }
        runs = runs | updated_runs
    return list(runs.values())


def _draw_uniform(seeds: np.ndarray, stream: int) -> np.ndarray:
    """Draw an independent uniform value in (0, 1) for each point, using the SplitMix64 finaliser."""
    bits = seeds.view(np.uint64) + np.uint64((stream + 1) * 0x9E3779B97F4A7C15 % 2**64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (((bits ^ (bits >> 31)) >> 12) + 0.5) / 2**52


def _first_distinct(
    k: int, sort_key: np.ndarray, ids: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, ...]:
    remaining, selected = np.arange(len(ids)), []
    while len(remaining) and len(selected) < k:
        selected.append(remaining[sort_key[remaining].argmin()])
        remaining = remaining[
            np.logical_or.reduce(
                [axis[remaining] != axis[selected[-1]] for axis in points.T]
            )
        ]
    return sort_key[selected], ids[selected], points[selected]


def select_initial_centroids(
    blocks: RDD[Block], k: int, num_runs: int | None = None
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return sets of ``k`` distinct points as ids and coordinates, or an empty list if there are fewer than ``k``.

    If ``num_runs`` is given, sample that many random sets. Otherwise return one set: the first distinct points by id.
    """

    def select_candidates(block: Block) -> list[tuple]:
        sort_keys = (
            [block["id"]]
            if num_runs is None
            else (_draw_uniform(block["noise"], run_id) for run_id in range(num_runs))
        )
        return [
            _first_distinct(k, sort_key, block["id"], block["point"])
            for sort_key in sort_keys
        ]

    def merge_candidates(left: list[tuple], right: list[tuple]) -> list[tuple]:
        pairs = zip(left, right, strict=True)
        return [
            _first_distinct(k, *map(np.concatenate, zip(*pair, strict=True)))
            for pair in pairs
        ]

    return [
        (ids, points)
        for _, ids, points in tree_reduce(
            blocks.map(select_candidates), merge_candidates
        )
        or []
        if len(ids) == k
    ]


def _sample_next_centroids(
    blocks: RDD[Block], centroid_sets: Sequence[np.ndarray], stream: int
) -> list[np.ndarray]:
    """Sample a point per set, weighted by squared distance to its nearest centroid. Skip sets with no candidate."""

    def sample_block(block: Block) -> list[tuple]:
        axes = np.ascontiguousarray(block["point"].T)
        candidates = []
        for i, centroids in enumerate(centroid_sets):
            weights = (
                _assign_to_centroids(axes, centroids)[1] if len(centroids) else 1.0
            )
            priorities = weights / -np.log(
                _draw_uniform(block["noise"], stream * len(centroid_sets) + i)
            )
            candidates.append(
                (priorities.max(), tuple(block["point"][priorities.argmax()]))
            )
        return candidates

    samples = (
        tree_reduce(
            blocks.map(sample_block), lambda left, right: list(map(max, left, right))
        )
        or []
    )
    return [np.array(point) for priority, point in samples if priority > 0]


def fit_kmeans(
    blocks: RDD[Block], cluster_counts: Sequence[int], num_runs: int = 4
) -> dict[int, Run]:
    """For each cluster count, return the best converged run from ``num_runs`` k-means++ initialisations.

    Cluster counts are capped at the number of distinct points. No returned cluster is empty.
    """
    centroid_sets = [[] for _ in range(num_runs)]
    for stream in range(max(cluster_counts)):
        samples = _sample_next_centroids(
            blocks, [np.array(centroids) for centroids in centroid_sets], stream
        )
        if len(samples) < num_runs:
            break
        centroid_sets = [
            [*centroids, point]
            for centroids, point in zip(centroid_sets, samples, strict=True)
        ]
    k_values = sorted({min(k, len(centroid_sets[0])) for k in cluster_counts} - {0})

    runs, pending = {}, {
        (k, i): np.array(centroids[:k])
        for k in k_values
        for i, centroids in enumerate(centroid_sets)
    }
    for iteration in range(MAX_PASSES):
        if not pending:
            break
        updated_runs, pending = _evaluate_centroids(blocks, pending), {}
        if not np.isfinite([run.inertia for run in updated_runs.values()]).all():
            raise OverflowError("some coordinates are too large to square")
        runs |= updated_runs
        for run_id, run in updated_runs.items():
            means = run.means
            empty_clusters = np.flatnonzero(run.sizes == 0)
            gain = run.sizes @ ((means - run.centroids) ** 2).sum(axis=1)
            if len(empty_clusters):
                means[empty_clusters[0]] = _sample_next_centroids(
                    blocks, [means[run.sizes > 0]], iteration
                )[0]
            if len(empty_clusters) or (
                run.inertia > 0
                and (iteration == 0 or gain > CONVERGENCE_TOLERANCE * run.inertia)
            ):
                pending[run_id] = means
    if pending:
        raise ConvergenceError(
            f"{len(pending)} k-means runs have not settled within {MAX_PASSES} passes"
        )
    select_best = partial(min, key=lambda run: run.inertia)
    return {k: select_best(runs[k, i] for i in range(num_runs)) for k in k_values}
