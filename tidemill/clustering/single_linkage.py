"""Exact single-linkage clustering of 2D points without building the full minimum spanning tree.

Only the last few merges determine the result. A multi-resolution grid search finds a distance below which every pair
is guaranteed to merge, and adjacent cells at that resolution are grouped into connected components. Exact closest
pairs are then computed only between components and merged with Kruskal's algorithm.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    xxhash64,
)

from tidemill.clustering.complete_linkage import complete_linkage_of_all
from tidemill.clustering.components import (
    connected_components,
    cross_component_edges,
    relabel_nodes,
)
from tidemill.clustering.grid import (
    bounding_box,
    cell_index,
    replicate_to_neighbours,
    with_cell,
)
from tidemill.clustering.links import LINK_ORDER, find_closest_links
from tidemill.operators.joins import lookup_join
from tidemill.operators.ordering import number_rows
from tidemill.workspace import materialize, create_small_dataframe

GRIDS_PER_PASS = 7
# With at most this many components, links are searched at the maximum radius in a single pass.
FEW_ISLANDS = 500
# Maximum number of links collected to the driver.
MAX_SORTED_LINKS = 100_000


def _label_grids(points: DataFrame, max_cell_size: float) -> DataFrame:
    """Label occupied cells with their connected component at several grid levels, halving the cell size per level."""
    finest_cells = (
        with_cell(points, max_cell_size / 2 ** (GRIDS_PER_PASS - 1))
        .select("cx", "cy")
        .distinct()
    )
    scale_factor = F.pow(lit(2), GRIDS_PER_PASS - 1 - col("level"))
    cells = materialize(
        finest_cells.withColumn(
            "level", explode(sequence(lit(0), lit(GRIDS_PER_PASS - 1)))
        )
        .withColumns(
            {axis: cell_index(col(axis), scale_factor) for axis in ("cx", "cy")}
        )
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )
    replicated_cells = replicate_to_neighbours(
        cells.withColumnRenamed("node", "a"), reach=1
    )
    adjacent_pairs = replicated_cells.join(
        cells.withColumnRenamed("node", "b"), ["level", "cx", "cy"]
    )
    return cells.join(connected_components(adjacent_pairs), "node")


def _find_grid_components(
    points: DataFrame, extent: float, clusters: int
) -> tuple[DataFrame, int, float]:
    """Return the points labelled by component (``owner``), the component count and a lower bound on the cut distance.

    Components are more than one cell width apart, so if a grid has at least ``clusters`` components, every pair
    closer than that width is merged. On a grid four times finer, adjacent cells contain only such pairs.
    """
    max_cell_size = 2.0 ** (math.frexp(extent)[1] - 3)
    while True:
        cells = _label_grids(points, max_cell_size)
        component_counts = dict(
            cells.where(col("node") == col("component"))
            .groupBy("level")
            .count()
            .collect()
        )
        level = next(
            (
                i + 2
                for i in range(GRIDS_PER_PASS - 2)
                if component_counts[i] >= clusters
            ),
            None,
        )
        if level is not None:
            break
        max_cell_size /= 2 ** (GRIDS_PER_PASS - 2)

    cell_size = max_cell_size / 2**level
    cell_key = xxhash64("cx", "cy").alias("cell")
    cell_components = cells.where(col("level") == level).select(
        cell_key, "cx", "cy", "component"
    )
    labelled = lookup_join(
        with_cell(points, cell_size).select("*", cell_key),
        materialize(cell_components.toDF("cell", "at_x", "at_y", "owner")),
        "cell",
        row_id="id",
    )
    same_cell = (col("cx") == col("at_x")) & (col("cy") == col("at_y"))
    return (
        materialize(labelled.where(same_cell).select("id", "x", "y", "owner")),
        component_counts[level],
        4 * cell_size,
    )


def _spanning_forest_edges(
    edges: Iterable[tuple[int, int]],
) -> Iterator[tuple[int, int]]:
    """Yield, in input order, the edges whose endpoints are not already connected, using union-find."""
    parent = {}

    def find_root(node: int) -> int:
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    for a, b in edges:
        if find_root(a) != find_root(b):
            parent[find_root(a)] = find_root(b)
            yield a, b


def _kruskal_merge_edges(links: DataFrame, num_merges: int) -> DataFrame:
    """Return edges that form the same components as running Kruskal's algorithm for up to ``num_merges`` merges.

    While there are too many links to collect to the driver, they are bisected by distance: the shorter half is
    either merged entirely or contains all the remaining merges.
    """
    accepted_edges = []
    while num_merges and (num_links := links.count()) > MAX_SORTED_LINKS:
        ranked = number_rows(links, LINK_ORDER, "rank")
        shorter_links = ranked.where(col("rank") < num_links // 2).drop("rank")
        components = connected_components(shorter_links)
        candidate_merges = components.where(col("node") != col("component")).count()
        if candidate_merges > num_merges:
            links = shorter_links
        else:
            accepted_edges.append(components.toDF("a", "b"))
            links = materialize(
                cross_component_edges(
                    ranked.where(col("rank") >= num_links // 2).drop("rank"), components
                )
            )
            num_merges -= candidate_merges

    sorted_links = (
        links.orderBy(*LINK_ORDER).select("a", "b").take(MAX_SORTED_LINKS)
        if num_merges
        else []
    )
    final_edges = create_small_dataframe(
        links.sparkSession,
        islice(_spanning_forest_edges(sorted_links), num_merges),
        "a bigint, b bigint",
    )
    return reduce(DataFrame.unionByName, accepted_edges, final_edges)


def _assign_clusters(points: DataFrame, clusters: int) -> DataFrame:
    """Return ``(id, owner)`` rows, where ``owner`` identifies the point's final cluster."""
    *bbox, approx_distinct = points.agg(
        *bounding_box(), approx_count_distinct(xxhash64("x", "y"))
    ).first()
    if (
        approx_distinct <= 2 * clusters + 10
        and points.select("x", "y").distinct().count() <= clusters
    ):
        # Only duplicate points are merged in this case, and all linkage criteria merge them in the same order.
        return complete_linkage_of_all(points, clusters).withColumnRenamed(
            "cluster_id", "owner"
        )

    points, num_components, radius = _find_grid_components(
        points, max(bbox[1] - bbox[0], bbox[3] - bbox[2]), clusters
    )
    # The next coarser grid had too few components, so the cut distance is below six cell widths. With many
    # components, double the radius iteratively instead, so that each is linked to only a few others.
    radius *= 6 if num_components <= FEW_ISLANDS else 1
    while num_components > clusters:
        merged = connected_components(
            _kruskal_merge_edges(
                materialize(find_closest_links(points, radius)),
                num_components - clusters,
            )
        )
        num_components -= merged.where(col("node") != col("component")).count()
        points = materialize(relabel_nodes(points, "owner", merged, row_id="id"))
        radius = 2 * radius
    return points


def single_linkage_clusters(points: DataFrame, clusters: int) -> DataFrame:
    """Return ``(id, cluster_id, cluster_size)`` rows, where ``cluster_id`` is the lowest id in the cluster.

    Pairs are merged by ascending distance until ``clusters`` remain. Ties are broken by lower id, then higher id.
    """
    assignments = _assign_clusters(points, clusters).select("id", "owner")
    cluster_stats = assignments.groupBy("owner").agg(
        F.min("id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return assignments.join(broadcast(cluster_stats.limit(clusters)), "owner").drop(
        "owner"
    )
