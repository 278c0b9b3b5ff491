"""In-memory complete-linkage routines for the bounded set of clusters in a single Spark task."""

from __future__ import annotations

import numpy as np

from tidemill.clustering.components import label_components

CLUSTERS_PER_CHUNK = 64
SEARCH_STARTS = 32


def distances_between(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distance matrix between the points in ``first`` and ``second``."""
    dx, dy = (np.subtract.outer(first[:, axis], second[:, axis]) for axis in (0, 1))
    return np.sqrt(dx * dx + dy * dy)


def farthest_distances(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the complete-linkage distance matrix for the clusters whose points start at ``offsets``."""
    bounds, rows = np.append(offsets, len(points)), []
    for chunk_start in range(0, len(offsets), CLUSTERS_PER_CHUNK):
        chunk = bounds[chunk_start : chunk_start + CLUSTERS_PER_CHUNK + 1]
        distances = distances_between(points[chunk[0] : chunk[-1]], points)
        if len(points) > len(offsets):
            distances = np.maximum.reduceat(
                np.maximum.reduceat(distances, chunk[:-1] - chunk[0]), offsets, axis=1
            )
        rows.append(distances)
    return np.vstack(rows).clip(max=np.finfo(float).max)


def _merge_mutual_nearest(
    distances: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Repeatedly merge mutual nearest neighbours closer than both their thresholds. Modifies both inputs in place.

    Returns the lower and higher cluster index of each merge, in the order that sequential merging would produce.
    """
    np.fill_diagonal(distances, np.inf)
    indices = np.arange(len(distances))
    nearest = distances.argmin(axis=1)
    merges = []
    while True:
        min_distances = distances[indices, nearest]
        is_below_threshold = min_distances < np.minimum(thresholds, thresholds[nearest])
        low = np.flatnonzero(
            (nearest[nearest] == indices) & (indices < nearest) & is_below_threshold
        )
        high = nearest[low]
        merges.append((high, low, min_distances[low]))
        if not len(low):
            high, low, heights = (
                np.concatenate(column) for column in zip(*merges, strict=True)
            )
            order = np.lexsort((high, low, heights))
            return low[order], high[order]
        thresholds[low] = np.maximum(thresholds[low], thresholds[high])
        distances[low] = np.maximum(distances[low], distances[high])
        distances[:, low] = np.maximum(distances[:, low], distances[:, high])
        distances[high] = distances[:, high] = np.inf
        stale_indices = np.flatnonzero(distances[indices, nearest] != min_distances)
        nearest[stale_indices] = distances[stale_indices].argmin(axis=1)


def merge_below(distances: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return each cluster's root after applying all merges below the per-cluster distance ``thresholds``."""
    return label_components(
        *_merge_mutual_nearest(distances, thresholds), len(distances)
    )


def cut(distances: np.ndarray, clusters: int) -> np.ndarray:
    """Cut the dendrogram so that at most ``clusters`` remain, and return each input cluster's root."""
    low, high = _merge_mutual_nearest(distances, np.full(len(distances), np.inf))
    num_merges = max(0, len(distances) - clusters)
    return label_components(low[:num_merges], high[:num_merges], len(distances))


def cut_without_matrix(
    points: np.ndarray, offsets: np.ndarray, clusters: int
) -> np.ndarray:
    """Compute the same result as :func:`cut` in linear memory, using the nearest-neighbour chain algorithm."""
    hulls, (x, y) = np.split(points, offsets[1:]), points[offsets].T.copy()

    def find_nearest(index: int) -> tuple[int, float]:
        # The distance between two clusters' first points is a lower bound on their distance, and prunes most candidates.
        lower_bounds = np.sqrt((x - x[index]) ** 2 + (y - y[index]) ** 2)
        lower_bounds[index] = np.nan
        upper_bound = distances_between(
            hulls[index], hulls[np.argmax(lower_bounds == np.fmin.reduce(lower_bounds))]
        ).max()
        candidates = np.flatnonzero(lower_bounds <= upper_bound)
        sizes = [len(hulls[i]) for i in candidates]
        max_distances = distances_between(
            hulls[index], np.concatenate([hulls[i] for i in candidates])
        ).max(axis=0)
        distances = np.maximum.reduceat(max_distances, np.cumsum(sizes) - sizes)
        return int(candidates[distances.argmin()]), distances.min()

    chain, merges = [], []
    while len(merges) < len(offsets) - 1:
        chain = chain or [0]
        neighbour, distance = find_nearest(chain[-1])
        if chain[-2:-1] != [neighbour]:
            chain.append(neighbour)
            continue
        low, high = sorted((chain.pop(), chain.pop()))
        merges.append((distance, low, high))
        hulls[low], x[high] = convex_hull(np.vstack([hulls[low], hulls[high]])), np.nan
    merge_edges = np.array(
        [merge[1:] for merge in sorted(merges)[: max(0, len(offsets) - clusters)]], int
    ).reshape(-1, 2)
    return label_components(*merge_edges.T, len(offsets))


def convex_hull(points: np.ndarray) -> np.ndarray:
    """Return the convex hull vertices (Andrew's monotone chain). Only these can be the farthest from any point."""
    if len(points) <= 4:
        return points
    sorted_points = sorted(points.tolist())
    vertices = []
    for sweep in (sorted_points, sorted_points[::-1]):
        chain = []
        for x, y in sweep:
            while len(chain) > 1:
                (ax, ay), (bx, by) = chain[-2:]
                if (bx - ax) * (y - ay) > (by - ay) * (x - ax):
                    break
                chain.pop()
            chain.append((x, y))
        vertices += chain[:-1]
    return np.array(vertices)


def farthest_first(
    points: np.ndarray, n: int, start: int = 0
) -> tuple[list[int], float]:
    """Select ``n`` points by farthest-first traversal (Gonzalez, 1985). Return their indices and minimum separation."""
    selected = [start]
    min_separation = np.inf
    min_distances = np.full(len(points), np.inf)
    for _ in range(n - 1):
        min_distances = np.minimum(
            min_distances, distances_between(points[selected[-1:]], points)[0]
        )
        selected = [*selected, int(min_distances.argmax())]
        min_separation = min_distances.max()
    return selected, min_separation


def centred_partitions(points: np.ndarray, clusters: int) -> list[np.ndarray]:
    """Return candidate partitions of distinct points, moving farthest-first centres to their bounding box midpoints."""
    partitions = []
    for start in np.linspace(0, len(points) - 1, SEARCH_STARTS).astype(int):
        centres = points[farthest_first(points, clusters, start)[0]]
        for _ in range(10):
            new_labels = distances_between(points, centres).argmin(axis=1)
            if len(set(new_labels)) < clusters:
                break
            labels, cluster_points = new_labels, [
                points[new_labels == label] for label in range(clusters)
            ]
            centres = np.array(
                [
                    (members.min(axis=0) + members.max(axis=0)) / 2
                    for members in cluster_points
                ]
            )
        partitions.append(labels)
    return partitions
