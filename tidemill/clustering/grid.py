"""2D square grid helpers for expressing proximity searches as equi-joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, sqrt, when

# Doubles of this magnitude or more are already integral, and can overflow a 64-bit integer.
INTEGRAL_DOUBLE_THRESHOLD = float(1 << 52)


def length(dx: Column, dy: Column) -> Column:
    """Return the Euclidean norm of the vector ``(dx, dy)``."""
    return sqrt(dx * dx + dy * dy)


def cell_index(coordinate: Column, side: float | Column) -> Column:
    """Return the cell index ``floor(coordinate / side)``, as a double to avoid integer overflow."""
    scaled = coordinate / side
    return when(
        F.abs(scaled) < INTEGRAL_DOUBLE_THRESHOLD, floor(scaled).cast("double")
    ).otherwise(scaled)


def with_cell(points: DataFrame, side: float) -> DataFrame:
    """Add each point's grid cell indices as ``cx`` and ``cy``."""
    return points.withColumns(
        {"cx": cell_index(col("x"), side), "cy": cell_index(col("y"), side)}
    )


def bounding_box() -> list[Column]:
    """Return the aggregate expressions ``x0``, ``x1``, ``y0`` and ``y1`` for a group's bounding box."""
    return [
        F.min("x").alias("x0"),
        F.max("x").alias("x1"),
        F.min("y").alias("y0"),
        F.max("y").alias("y1"),
    ]


def replicate_to_neighbours(cells: DataFrame, reach: int) -> DataFrame:
    """Replicate each row to its own cell and half of the cells within ``reach``, so each cell pair is joined once."""
    steps = range(-reach, reach + 1)
    offsets = ", ".join(
        f"({dx} AS dx, {dy} AS dy)"
        for dx in steps
        for dy in steps
        if (dx, dy) >= (0, 0)
    )
    shifted_indices = {"cx": col("cx") + col("dx"), "cy": col("cy") + col("dy")}
    return (
        cells.selectExpr("*", f"inline(array({offsets}))")
        .withColumns(shifted_indices)
        .drop("dx", "dy")
    )
