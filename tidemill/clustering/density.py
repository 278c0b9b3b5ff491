"""Exact 2D DBSCAN with linear cost regardless of point density (based on Gunawan, 2013).

Grid cells are small enough that any two points in a cell are neighbours. A cell with at least ``min_points`` points
therefore holds only core points and is treated as one *unit*. Only points in sparse cells need a neighbour count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    when,
    xxhash64,
)

from tidemill.clustering.components import connected_components
from tidemill.clustering.grid import cell_index, length, with_cell
from tidemill.clustering.links import find_adjacent_owners
from tidemill.operators.joins import lookup_join
from tidemill.workspace import run_concurrently, materialize

NOISE = -1
# Just under 1 / sqrt(2), so that a cell's diagonal stays below the radius despite rounding.
CELL_SIDE_FACTOR = 0.707


def _with_units(points: DataFrame, side: float, min_points: int) -> DataFrame:
    """Add a ``dense`` flag and a ``unit`` id: the cell's minimum id if it is dense, otherwise the point's own id."""
    keyed_points = with_cell(points, side).withColumn("cell", xxhash64("cx", "cy"))
    cells = keyed_points.groupBy(
        "cell", col("cx").alias("at_x"), col("cy").alias("at_y")
    ).agg((count("*") >= min_points).alias("dense"), F.min("id").alias("lowest"))
    return (
        lookup_join(keyed_points, cells, "cell", row_id="id")
        .where((col("cx") == col("at_x")) & (col("cy") == col("at_y")))
        .select(
            "id",
            "x",
            "y",
            "dense",
            when(col("dense"), col("lowest")).otherwise(col("id")).alias("unit"),
        )
    )


def _summarise_neighbourhoods(points: DataFrame, radius: float) -> DataFrame:
    """For each point ``a`` in a sparse cell, count its neighbours and collect the small set of units they belong to."""
    padded_radius = radius * 1.001
    side = radius * 2.01
    x, y = col("x"), col("y")
    block_keys = (
        xxhash64(cell_index(x + dx, side), cell_index(y + dy, side))
        for dx in (-padded_radius, padded_radius)
        for dy in (-padded_radius, padded_radius)
    )
    probes = points.where(~col("dense")).select(
        explode(array_distinct(array(*block_keys))).alias("block"),
        col("id").alias("a"),
        x.alias("ax"),
        y.alias("ay"),
    )
    keyed_points = points.withColumn(
        "block", xxhash64(cell_index(x, side), cell_index(y, side))
    )
    return (
        lookup_join(keyed_points, probes, "block", row_id="id")
        .where(length(x - col("ax"), y - col("ay")) <= radius)
        .groupBy("a")
        .agg(count("*").alias("neighbours"), collect_set("unit").alias("units"))
    )


def density_clusters(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Run DBSCAN and return ``(id, role, cluster_id)`` rows, where ``role`` is ``core``, ``border`` or ``noise``.

    A core point has at least ``min_points`` points within ``radius``, including itself. Connected core points form a
    cluster, labelled with its minimum core id. A border point takes the minimum cluster id among its core neighbours.
    """
    side = radius * CELL_SIDE_FACTOR
    points = materialize(_with_units(points, side, min_points))
    dense_points = points.where("dense").withColumnRenamed("unit", "owner")
    neighbourhoods, dense_edges = run_concurrently(
        points.sparkSession,
        lambda: materialize(_summarise_neighbourhoods(points, radius)),
        lambda: find_adjacent_owners(dense_points, radius, side),
    )
    is_core = col("neighbours") >= min_points
    candidate_edges = neighbourhoods.where(is_core).select(
        "a", explode("units").alias("b")
    )
    sparse_edges = candidate_edges.join(
        neighbourhoods.where(~is_core).select(col("a").alias("b")), "b", "left_anti"
    )
    dense_self_loops = dense_points.where(col("id") == col("owner")).select(
        col("id").alias("a"), col("id").alias("b")
    )
    core_labels = connected_components(
        sparse_edges.unionByName(dense_edges).unionByName(dense_self_loops)
    )

    border_labels = (
        neighbourhoods.where(~is_core)
        .select("a", explode("units").alias("node"))
        .join(core_labels, "node")
        .groupBy("a")
        .agg(F.min("component"))
    )
    roles = core_labels.withColumn("role", lit("core")).union(
        border_labels.withColumn("role", lit("border"))
    )
    labelled = lookup_join(
        points, roles.withColumnRenamed("node", "unit"), "unit", "left", row_id="id"
    )
    role = coalesce("role", lit("noise"))
    cluster_id = coalesce("component", lit(NOISE))
    return labelled.select("id", role.alias("role"), cluster_id.alias("cluster_id"))
