"""2D complete-linkage clustering: exact per group, or a fast approximation for a whole table.

The distance between two clusters is the maximum distance between their points. Merging never reduces the distance
to a third cluster, so mutual nearest neighbours always merge eventually and can be merged immediately. Tiles of a
large group can therefore be processed independently, as long as no cluster outside the tile could be nearer. The
number of clusters per task is bounded.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    desc,
    floor,
    get,
    least,
    lit,
    min_by,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tidemill.clustering.components import relabel_nodes
from tidemill.clustering.grid import bounding_box, with_cell
from tidemill.clustering.merging import (
    centred_partitions,
    convex_hull,
    cut,
    cut_without_matrix,
    farthest_distances,
    farthest_first,
    merge_below,
)
from tidemill.operators.joins import lookup_join
from tidemill.operators.ordering import number_rows_per_group, top_rows_per_group
from tidemill.operators.partitioning import distribute
from tidemill.reporting import log
from tidemill.workspace import (
    release_tables,
    materialize,
    materialize_result,
    create_small_dataframe,
    replace_materialized_table,
)

# Per-task limits: the number of clusters in a distance matrix (32 MB), and the number of cluster hulls in memory.
CLUSTERS_PER_MATRIX = 2000
CLUSTERS_PER_TASK = 50_000
MAX_IDLE_PASSES = 12
CLUSTERS_PER_TILE = 1000
MAX_SUMMARY_CELLS = 3000
# Rotating by the golden angle ensures that tile boundaries never repeat across passes.
GOLDEN_ANGLE = math.pi * (3 - math.sqrt(5))


def _unpack_hulls(clusters: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted cluster ids, their concatenated hull vertices, and the start offset of each hull."""
    clusters = clusters.sort_by("id").combine_chunks()
    hulls = clusters["outline"].chunk(0)
    return (
        clusters["id"].to_numpy(),
        hulls.values.to_numpy().reshape(-1, 2),
        hulls.offsets.to_numpy()[:-1] // 2,
    )


def _finish_group(wanted: int, clusters: pa.Table) -> pa.Table:
    """Merge one group's clusters until at most ``wanted`` remain."""
    ids, points, offsets = _unpack_hulls(clusters)
    if len(ids) <= CLUSTERS_PER_MATRIX:
        roots = cut(farthest_distances(points, offsets), wanted)
    else:
        roots = cut_without_matrix(points, offsets, wanted)
    return pa.table({"group": clusters["group"], "node": ids, "component": ids[roots]})


def _merge_tile(wanted: int, angle: float, clusters: pa.Table) -> pa.Table:
    """Apply the merges that other tiles cannot affect, and recompute the hull of each remaining cluster."""
    ids, points, offsets = _unpack_hulls(clusters)
    rotated = points @ np.array(
        [[math.cos(angle), -math.sin(angle)], [math.sin(angle), math.cos(angle)]]
    )
    # The first point of any cluster in another tile lies outside the bounding box of this tile's first points.
    margins = np.hstack(
        [rotated - rotated[offsets].min(axis=0), rotated[offsets].max(axis=0) - rotated]
    )
    min_margin = np.where(clusters["has_neighbour"][0].as_py(), margins, np.inf).min(
        axis=1
    )
    clearance = np.maximum.reduceat(min_margin, offsets) - 1e-12 * np.abs(points).max()
    # Merges below the minimum separation of `wanted` points leave at least that many clusters, so they precede the cut.
    min_separation = farthest_first(points, wanted)[1]
    roots = merge_below(
        farthest_distances(points, offsets), np.minimum(clearance, min_separation)
    )
    point_roots = np.repeat(roots, np.diff(offsets, append=len(points)))
    hulls = [
        convex_hull(points[point_roots == i]).ravel() if root == i else None
        for i, root in enumerate(roots)
    ]
    columns = (
        clusters["group"],
        ids,
        ids[roots],
        pa.array(hulls, pa.list_(pa.float64())),
    )
    return pa.table(columns, ["group", "node", "component", "outline"])


def _apply_per_group(
    clusters: DataFrame, keys: list[str], func: partial, *extra_fields: str
) -> DataFrame:
    """Group the clusters by ``keys`` and apply ``func``, which maps each ``node`` to its new ``component``."""
    fields = [
        f"group {clusters.schema['group'].dataType.simpleString()}",
        "node bigint",
        "component bigint",
        *extra_fields,
    ]
    return (
        distribute(clusters, *keys)
        .groupBy(*keys)
        .applyInArrow(lambda table: func(table), ", ".join(fields))
    )


def _to_singleton_clusters(points: DataFrame) -> DataFrame:
    """Convert each point to a singleton cluster. ``outline`` holds the hull vertices as interleaved x and y values."""
    return points.select("group", "id", array("x", "y").alias("outline"))


def _assign_tiles(clusters: DataFrame, angle: float) -> DataFrame:
    """Partition each group into slabs, then tiles, along rotated axes. Flag the tile sides that have neighbours."""
    x, y = get("outline", 0), get("outline", 1)
    rotated_x = x * math.cos(angle) + y * math.sin(angle)
    rotated_y = y * math.cos(angle) - x * math.sin(angle)
    tile = floor(col("place") / CLUSTERS_PER_TILE)
    num_tiles = ceil(col("group_rows") / CLUSTERS_PER_TILE)
    tiles_per_slab = ceil(sqrt(num_tiles))
    slab = col("slab")
    ranked_by_x = number_rows_per_group(clusters, "group", [rotated_x, "id"], "place")
    slabs = ranked_by_x.select(
        *clusters.columns, floor(tile / tiles_per_slab).alias("slab")
    )
    slab_end = least((slab + 1) * tiles_per_slab, num_tiles)
    has_neighbour = array(
        slab > 0,
        tile > slab * tiles_per_slab,
        slab_end < num_tiles,
        tile + 1 < slab_end,
    )
    ranked_by_slab = number_rows_per_group(
        slabs, "group", ["slab", rotated_y, "id"], "place"
    )
    return ranked_by_slab.withColumns({"tile": tile, "has_neighbour": has_neighbour})


def _merge_in_tiles(clusters: DataFrame, wanted: int, angle: float) -> DataFrame:
    merge = partial(_merge_tile, wanted, angle)
    return _apply_per_group(
        _assign_tiles(clusters, angle),
        ["group", "tile"],
        merge,
        "outline array<double>",
    )


def _merge_duplicate_points(points: DataFrame, wanted: int) -> DataFrame:
    """Add ``component``, the minimum id at each position. The last ``wanted - 1`` duplicates per group stay unmerged."""
    keyed_points = points.withColumn("site", xxhash64("group", "x", "y"))
    position = struct("group", "x", "y")
    sites = keyed_points.groupBy("site", "group", "x", "y").agg(
        F.min("id").alias("lowest")
    )
    sites = sites.select("site", position.alias("position"), "lowest")
    joined = materialize(
        lookup_join(keyed_points, sites, "site", row_id="id").where(
            position == col("position")
        )
    )
    duplicates = joined.where(col("id") != col("lowest"))
    deferred = top_rows_per_group(
        duplicates, "group", [desc("lowest"), desc("id")], wanted - 1
    ).select("id", "place")
    component = when(col("place").isNull(), col("lowest")).otherwise(col("id"))
    return materialize(
        joined.join(deferred, "id", "left").select(
            *points.columns, component.alias("component")
        )
    )


def _cluster_large_groups(points: DataFrame, wanted: int) -> DataFrame:
    """Merge within tiles until each group can finish in one task, then propagate the labels back to the points."""
    points = _merge_duplicate_points(points, wanted)
    clusters = _to_singleton_clusters(points.where(col("id") == col("component")))
    passes, max_group_sizes = [], []
    for angle in count(GOLDEN_ANGLE, GOLDEN_ANGLE):
        max_group_sizes.append(
            clusters.groupBy("group").count().agg(F.max("count")).first()[0]
        )
        if max_group_sizes[-1] <= CLUSTERS_PER_TASK:
            break
        if max_group_sizes.count(max_group_sizes[-1]) > MAX_IDLE_PASSES:
            raise RuntimeError(
                f"a group is stuck at {max_group_sizes[-1]} clusters; use the approximate linkage for it"
            )
        passes.append(
            materialize_result(
                points.sparkSession, partial(_merge_in_tiles, clusters, wanted, angle)
            )
        )
        clusters = (
            passes[-1]
            .dropna(subset="outline")
            .select("group", col("node").alias("id"), "outline")
        )

    labels = materialize(
        _apply_per_group(clusters, ["group"], partial(_finish_group, wanted))
    )
    for merged in reversed(passes):
        labels = replace_materialized_table(
            labels,
            relabel_nodes(
                merged.select("node", "component"), "component", labels, row_id="node"
            ),
        )
        release_tables(merged)
    return relabel_nodes(
        points.select("group", "id", "component"), "component", labels, row_id="id"
    )


def complete_linkage(points: DataFrame, clusters: int) -> DataFrame:
    """Run exact complete linkage within each non-null ``group`` and return ``(group, id, cluster_id)`` rows.

    Each cluster is labelled with its minimum point id. Distance ties go to the pair with the lowest ids.
    """
    large_groups = materialize(
        points.groupBy("group")
        .count()
        .where(col("count") > CLUSTERS_PER_MATRIX)
        .select("group")
    )
    small_group_clusters = _to_singleton_clusters(
        lookup_join(points, large_groups, "group", "left_anti", row_id="id")
    )
    labels = _apply_per_group(
        small_group_clusters, ["group"], partial(_finish_group, clusters)
    )
    if not large_groups.isEmpty():
        labels = labels.union(
            _cluster_large_groups(
                lookup_join(points, large_groups, "group", "left_semi", row_id="id"),
                clusters,
            )
        )
    return labels.toDF("group", "id", "cluster_id")


def complete_linkage_of_all(points: DataFrame, clusters: int) -> DataFrame:
    """Run :func:`complete_linkage` on all points as a single group and return ``(id, cluster_id)`` rows."""
    # Materialize first, or the optimiser would detect the constant join key and plan nested loop joins.
    return complete_linkage(
        materialize(points.withColumn("group", lit(0))), clusters
    ).drop("group")


def _summarise_cells(points: DataFrame) -> tuple[pa.Table, float]:
    """Refine the grid as far as ``MAX_SUMMARY_CELLS`` allows, and return the occupied cells and the cell size."""
    x0, x1, y0, y1 = points.agg(*bounding_box()).first()
    max_extent = (0.0 if x0 is None else max(x1 - x0, y1 - y0)) or 1.0
    num_occupied = 1
    if math.isinf(max_extent * max_extent):
        raise OverflowError("some coordinates are too large to square")
    first_point_aggs = [
        F.min("id").alias("id"),
        min_by("x", "id").alias("x"),
        min_by("y", "id").alias("y"),
    ]
    # The points of one cell span at most (num_splits + 1) ** 2 cells of the next grid.
    while (
        max_extent
        and (num_splits := math.isqrt(MAX_SUMMARY_CELLS // num_occupied) - 1) > 1
    ):
        side = max_extent / num_splits
        cells = (
            with_cell(points, side)
            .groupBy("cx", "cy")
            .agg(*bounding_box(), *first_point_aggs)
            .toArrow()
            .sort_by("id")
        )
        x0, x1, y0, y1 = (cells[name].to_numpy() for name in ("x0", "x1", "y0", "y1"))
        max_extent = float(np.maximum(x1 - x0, y1 - y0).max(initial=0.0))
        num_occupied = cells.num_rows
    return cells, side


def _cluster_cells(cells: pa.Table, clusters: int, target_ratio: float) -> np.ndarray:
    """Return a cluster label per cell, using the maximum distance between bounding boxes as the cell distance."""
    span_x, span_y = (
        np.subtract.outer(cells[f"{axis}1"].to_numpy(), cells[f"{axis}0"].to_numpy())
        for axis in "xy"
    )
    max_distances = np.hypot(np.maximum(span_x, span_x.T), np.maximum(span_y, span_y.T))

    def max_diameter(labels: np.ndarray) -> float:
        return max_distances[labels[:, None] == labels].max()

    best_labels = cut(max_distances.copy(), clusters)
    samples = np.column_stack([cells["x"], cells["y"]])
    lower_bound = max(
        farthest_first(samples, clusters + 1, start)[1]
        for start in range(0, len(samples), 8)
    )
    if max_diameter(best_labels) > target_ratio * lower_bound:
        best_labels = min(
            best_labels, *centred_partitions(samples, clusters), key=max_diameter
        )
    ratio = max_diameter(best_labels) / lower_bound
    log_func = log.info if ratio <= target_ratio else log.warning
    log_func(
        "the largest diameter is certified to be at most %.3f times the best possible; %s was asked for",
        ratio,
        target_ratio,
    )
    return best_labels


def approximate_complete_linkage(
    points: DataFrame, clusters: int, target_ratio: float = 1.5
) -> DataFrame:
    """Return ``(id, cluster_id)`` rows from complete linkage over grid cells, in a few scans without shuffling points.

    The minimum separation of ``clusters + 1`` points is a lower bound on the maximum cluster diameter. If the result
    exceeds ``target_ratio`` times that bound, other partitions are tried and the one with the smallest diameter is kept.
    The guaranteed approximation ratio is logged, as a warning if it exceeds ``target_ratio``.
    """
    cells, side = _summarise_cells(points)
    ids = cells["id"].to_numpy()
    labels = (
        _cluster_cells(cells, clusters, target_ratio)
        if len(ids) > clusters
        else np.arange(len(ids))
    )
    cluster_ids = {label: int(ids[labels == label].min()) for label in set(labels)}
    rows = zip(
        cells["cx"].to_pylist(),
        cells["cy"].to_pylist(),
        map(cluster_ids.get, labels),
        strict=True,
    )
    lookup = create_small_dataframe(
        points.sparkSession, rows, "cx double, cy double, cluster_id bigint"
    )
    return (
        with_cell(points, side)
        .join(broadcast(lookup), ["cx", "cy"])
        .select("id", "cluster_id")
    )
