"""Exact top-k maximum inner product search, implemented as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

1. Assign each query and data vector to the cell of its nearest pivot.
2. Compute per-cell statistics: the radius, the maximum vector norm, and the smallest distances to the pivot.
3. For a query ``q``, a vector at distance ``d`` from pivot ``p`` scores within ``dot(q, p) +/- |q| * d``. The
   statistics therefore give a lower bound on each query's k-th best score and, for each query group, a distance from
   each pivot below which vectors can be pruned.
4. Replicate only the remaining vectors to the group. Score each (group, cell) pair with a matrix product, then merge
   the local top-k results.

The choice of pivots affects performance only; the result is always exact. Skewed cells are split by id on both sides,
so task size is bounded even with many duplicate vectors. If the vectors have no cluster structure, the bounds prune
little and the join degrades to a block nested loop join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    get,
    inline,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tidemill.llm.frames import column
from tidemill.operators.ordering import top_rows_per_group
from tidemill.operators.partitioning import shuffle_partition_count
from tidemill.workspace import release_tables, materialize

SAMPLE_PER_PIVOT = 16
QUERIES_PER_GROUP = 4096
VECTORS_PER_PART = 8192
ROWS_PER_BATCH = 256
# Slack added to the pruning bounds, relative to the vector norms. Far larger than any floating-point error.
TOLERANCE = 1e-6
TILE_KEYS = ("group", "cell", "part")


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    values = vector.cast("array<double>")
    is_finite = forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(is_finite, transform(values, lambda x: floor(x * scale)))


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to ``width``."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _choose_pivots(data: DataFrame, max_pivots: int, width: int) -> np.ndarray:
    """Select pivots from a bounded sample by farthest-first traversal, ordered so that nearby pivots are adjacent."""
    sample = (
        data.orderBy(xxhash64("id"), "id")
        .limit(max_pivots * SAMPLE_PER_PIVOT)
        .toArrow()
    )
    points = _to_padded_matrix(sample["vector"], width).astype(float)
    pivot_indices = [0]
    min_distances = np.linalg.norm(points - points[0], axis=1)
    while len(pivot_indices) < max_pivots and min_distances.max() > 0:
        farthest = int(min_distances.argmax())
        distances = np.linalg.norm(points - points[farthest], axis=1)
        pivot_indices.insert(int(distances[pivot_indices].argmin()) + 1, farthest)
        min_distances = np.minimum(min_distances, distances)
    return points[pivot_indices]


def _assign_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Materialise the vectors with their ``cell``, ``distance`` to its pivot and L2 norm (``length``)."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                rows = batch.slice(start, ROWS_PER_BATCH)
                points = _to_padded_matrix(rows["vector"], pivots.shape[1]).astype(
                    float
                )
                cell = _distances(points, pivots).argmin(axis=1)
                new_columns = (
                    cell,
                    np.linalg.norm(points - pivots[cell], axis=1),
                    np.linalg.norm(points, axis=1),
                )
                yield pa.record_batch(
                    [*rows.columns, *new_columns],
                    ["id", "vector", "cell", "distance", "length"],
                )

    result_schema = f"id bigint, vector {dict(vectors.dtypes)['vector']}, cell bigint, distance double, length double"
    return materialize(vectors.mapInArrow(assign_batches, result_schema))


@dataclass(frozen=True)
class CellStats:
    """Per-cell statistics used for pruning. ``nearest`` holds the k + 1 smallest pivot distances, padded with NaN."""

    pivots: np.ndarray
    parts: np.ndarray
    radius: np.ndarray
    longest: np.ndarray
    nearest: np.ndarray

    @classmethod
    def summarise(cls, data: DataFrame, pivots: np.ndarray, k: int) -> CellStats:
        num_cells = len(pivots)
        stats = cls(
            pivots,
            np.zeros(num_cells, int),
            np.zeros(num_cells),
            np.zeros(num_cells),
            np.full((num_cells, k + 1), np.nan),
        )
        for cell, size, *maxima in (
            data.groupBy("cell")
            .agg(count("*"), F.max("distance"), F.max("length"))
            .collect()
        ):
            stats.parts[cell], stats.radius[cell], stats.longest[cell] = (
                math.ceil(size / VECTORS_PER_PART),
                *maxima,
            )
        nearest_df = top_rows_per_group(
            data.select("cell", "distance"), "cell", ["distance"], k + 1
        )
        for cell, distance, rank in nearest_df.collect():
            stats.nearest[cell, rank - 1] = distance
        return stats

    def needed_distances(self, queries: np.ndarray) -> np.ndarray:
        """Return, per query and cell, the minimum pivot distance at which a vector can still be in the top k."""
        norms = np.linalg.norm(queries, axis=1)[:, None]
        pivot_scores = queries @ self.pivots.T
        scale = norms + self.longest.max()
        # Use the (k + 1)-th best lower bound as the threshold, since the query itself may be among the candidates.
        lower_bounds = (
            pivot_scores[:, :, None] - norms[:, :, None] * self.nearest
        ).reshape(len(queries), -1)
        threshold = np.sort(
            np.where(np.isnan(lower_bounds), -np.inf, lower_bounds), axis=1
        )[:, [-self.nearest.shape[1]]]
        threshold -= TOLERANCE * norms * scale
        score_bound = np.divide(
            threshold - pivot_scores,
            norms,
            out=np.full_like(pivot_scores, -np.inf),
            where=norms > 0,
        )
        search_radius = np.sqrt(
            np.maximum(norms**2 + self.longest**2 - 2 * threshold, 0)
        )
        return (
            np.maximum(score_bound, _distances(queries, self.pivots) - search_radius)
            - TOLERANCE * scale
        )

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add a ``visits`` column listing each query's candidate cells and the minimum pivot distance in each."""
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                rows = batch.slice(start, ROWS_PER_BATCH)
                min_distances = self.needed_distances(
                    _to_padded_matrix(rows["vector"], self.pivots.shape[1]).astype(
                        float
                    )
                )
                query_idx, cell_idx = np.nonzero(
                    (min_distances <= self.radius) & (self.parts > 0)
                )
                fields = {
                    "cell": cell_idx,
                    "parts": self.parts[cell_idx],
                    "needed": min_distances[query_idx, cell_idx],
                }
                candidate_cells = pa.StructArray.from_arrays(
                    list(fields.values()), list(fields)
                )
                offsets = np.searchsorted(query_idx, np.arange(rows.num_rows + 1))
                yield rows.append_column(
                    "visits", pa.ListArray.from_arrays(offsets, candidate_cells)
                )


def _lookup_by_cell(values: np.ndarray) -> Column:
    return get(lit(values), col("cell").cast("int"))


def _query_group(queries: DataFrame, cells: int) -> Column:
    """Return each query's group id, merging neighbouring small cells and splitting large ones by id hash."""
    first_group = np.zeros(cells, int)
    group_counts = np.ones(cells, int)
    offset = 0
    for cell, size in sorted(queries.groupBy("cell").count().collect()):
        first_group[cell], group_counts[cell] = offset // QUERIES_PER_GROUP, math.ceil(
            size / QUERIES_PER_GROUP
        )
        offset += size
    return _lookup_by_cell(first_group) + pmod(
        xxhash64("id"), _lookup_by_cell(group_counts)
    )


def _top_k_in_tile(queries: pa.Table, data: pa.Table, k: int, width: int) -> pa.Table:
    """Return each query's top k matches in ``data``, breaking ties by the smaller id."""
    data = data.sort_by("id")
    query_ids = queries["id"].to_numpy()
    data_ids = data["id"].to_numpy()
    left, right = _to_padded_matrix(queries["vector"], width), _to_padded_matrix(
        data["vector"], width
    )
    score_type = left.dtype
    score_bound = math.prod(
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (left, right)
    )
    if score_type.kind == "i" and score_bound >= 2**63:
        raise OverflowError(
            "these vectors are too long for their inner products to fit 64 bits"
        )
    if score_bound < 2**52:
        # float64 represents integer sums in this range exactly, and its matrix multiplication is much faster.
        left, right = left.astype(float), right.astype(float)
    sentinel = -np.inf if left.dtype.kind == "f" else np.iinfo(np.int64).min

    matches = [(query_ids[:0], data_ids[:0], np.zeros(0, score_type))]
    for start in range(0, len(left), ROWS_PER_BATCH):
        ids = query_ids[start : start + ROWS_PER_BATCH]
        scores = left[start : start + ROWS_PER_BATCH] @ right.T
        scores[ids[:, None] == data_ids] = sentinel
        for _ in range(min(k, len(data_ids))):
            best = np.arange(len(ids)), scores.argmax(axis=1)
            is_valid = scores[best] != sentinel
            matches.append(
                (
                    ids[is_valid],
                    data_ids[best[1]][is_valid],
                    scores[best][is_valid].astype(score_type),
                )
            )
            scores[best] = sentinel
    return pa.table(
        [np.concatenate(values) for values in zip(*matches, strict=True)],
        ["query_id", "id", "score"],
    )


def _prepare_vectors(
    df: DataFrame, id_col: str, vector_col: str, element_type: str
) -> DataFrame:
    vector = column(vector_col).cast(f"array<{element_type}>")
    vectors = df.select(
        column(id_col).cast("bigint").alias("id"), vector.alias("vector")
    )
    is_finite = forall(
        "vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    return (
        vectors.where(col("id").isNotNull() & is_finite)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def plan_tiles(
    queries: DataFrame, data: DataFrame, pivots: np.ndarray, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the query rows and data rows of each tile, both as ``(group, cell, part, id, vector)``."""
    queries = _assign_cells(queries, pivots)
    data = _assign_cells(data, pivots)
    stats = CellStats.summarise(data, pivots, k)
    grouped = queries.select(
        _query_group(queries, len(pivots)).alias("group"), "id", "vector"
    )
    visits_ddl = "visits array<struct<cell: bigint, parts: bigint, needed: double>>"
    routed = materialize(
        grouped.mapInArrow(stats.route, f"{grouped.schema.toDDL()}, {visits_ddl}")
    )
    query_cells = routed.select("group", "id", "vector", inline("visits"))
    exploded_parts = explode(sequence(lit(0), col("parts") - 1))

    bounds = query_cells.groupBy("group", "cell", "parts").agg(
        F.min("needed").alias("needed")
    )
    replicas = (
        data.withColumn("part", pmod(xxhash64("id"), _lookup_by_cell(stats.parts)))
        .join(materialize(bounds.withColumn("part", exploded_parts)), ["cell", "part"])
        .where(col("distance") >= col("needed"))
    )
    return query_cells.withColumn("part", exploded_parts).select(
        *TILE_KEYS, "id", "vector"
    ), replicas.select(*TILE_KEYS, "id", "vector")


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    pivots: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` data vectors by inner product, as ``(query_id, rank, id, score)``.

    Ranks start at 1, and ties are broken by the smaller id. A query never matches the row with its own id, and has
    fewer results if there are fewer candidates. Integer vectors give exact 64-bit scores; others give doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1 or pivots < 1:
        raise ValueError("k and the number of pivots must be positive")
    spark = data.sparkSession
    element_type = (
        "bigint"
        if all(dict(df.dtypes)[vector_col].endswith("int>") for df in (queries, data))
        else "double"
    )
    result_schema = f"query_id bigint, id bigint, score {element_type}"
    queries, data = (
        materialize(_prepare_vectors(df, id_col, vector_col, element_type))
        for df in (queries, data)
    )
    if queries.isEmpty() or data.isEmpty():
        local_top_k = spark.createDataFrame([], result_schema)
    else:
        width = queries.union(data).agg(F.max(F.size("vector"))).first()[0]
        tile_dfs = plan_tiles(queries, data, _choose_pivots(data, pivots, width), k)
        release_tables(queries, data)
        query_tiles, data_tiles = (
            df.repartition(shuffle_partition_count(spark), *TILE_KEYS).groupBy(
                *TILE_KEYS
            )
            for df in tile_dfs
        )
        local_top_k = query_tiles.cogroup(data_tiles).applyInArrow(
            lambda left, right: _top_k_in_tile(left, right, k, width), result_schema
        )
    ranked = top_rows_per_group(
        local_top_k, "query_id", [desc("score"), "id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "id", "score")
