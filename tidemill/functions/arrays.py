"""Column expressions for vectors and small tensors stored as arrays."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_size,
    exists,
    expr,
    lit,
    transform,
    zip_with,
)

from tidemill.functions.numeric import is_finite


def has_nulls(values: Column) -> Column:
    """Check whether any array element is null."""
    return exists(values, lambda value: value.isNull())


def is_finite_vector(values: Column, size: int) -> Column:
    """Check whether the array has exactly ``size`` elements, all finite and non-null."""
    extremes_finite = is_finite(array_min(values)) & is_finite(array_max(values))
    return (array_size(values) == size) & extremes_finite & ~has_nulls(values)


def scale_down(values: Column, divisor: float) -> Column:
    """Divide each element by ``divisor`` and cast it to single precision."""
    return transform(values, lambda value: (value / divisor).cast("float"))


def reshape(values: Column, num_rows: int, num_cols: int) -> Column:
    """Reshape a vector into a matrix in row-major order."""
    return array(
        *(F.slice(values, row * num_cols + 1, num_cols) for row in range(num_rows))
    )


def argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def constant_array(values: Iterable[float]) -> Column:
    """Build an array literal of doubles from a single expression, avoiding one JVM call per element."""
    elements = ", ".join(f"'{float(value)!r}'" for value in values)
    return expr(f"array({elements})").cast("array<double>")


def dot(values: Column, weights: Iterable[float]) -> Column:
    """Compute the dot product of an array column and constant ``weights``."""
    products = zip_with(
        values, constant_array(weights), lambda value, weight: value * weight
    )
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def standardise(
    values: Column, centre: Iterable[float], scale: Iterable[float]
) -> Column:
    """Compute ``(value - centre) / scale`` element-wise."""
    centred = zip_with(values, constant_array(centre), lambda value, mean: value - mean)
    return zip_with(
        centred, constant_array(scale), lambda value, stddev: value / stddev
    )
