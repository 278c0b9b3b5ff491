"""Numeric expressions: finiteness checks, lenient parsing and null-aware arithmetic."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    isnan,
    lit,
    stddev_pop,
    try_divide,
    when,
)

DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def all_finite(values: Iterable[Column | str]) -> Column:
    """Check whether all of ``values`` are finite."""
    return reduce(operator.and_, map(is_finite, values))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), value)


def non_negative_or_null(value: Column) -> Column:
    """Replace negative values and NaN with null. Zero is preserved."""
    return when((value >= 0) & ~isnan(value), value)


def to_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double, returning null for invalid or non-finite input."""
    return finite_or_null(when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))


def to_long(text: Column) -> Column:
    """Parse a 64-bit integer, returning null for invalid input."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def sum_columns(values: Iterable[Column]) -> Column:
    """Sum columns row-wise, from left to right."""
    return reduce(operator.add, values)


def row_mean(columns: Iterable[str]) -> Column:
    """Return the row-wise mean of the non-null values in ``columns``, or null if there are none."""
    values = [col(name) for name in columns]
    return try_divide(
        sum_columns(coalesce(value, lit(0.0)) for value in values),
        sum_columns(value.isNotNull().cast("int") for value in values),
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0.0))


def correlation(col1: Column, col2: Column) -> Column:
    """Aggregate function: return the Pearson correlation of non-null pairs, or null if either column is constant."""
    x = when(col2.isNotNull(), col1)
    y = when(col1.isNotNull(), col2)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
