"""Feature preprocessing. Each transformation is fitted on training data and then applied unchanged to any data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_pop

from tidemill.functions.numeric import finite_or_null
from tidemill.operators.joins import lookup_join
from tidemill.operators.ordering import number_rows
from tidemill.operators.quantiles import finite_values, quantiles


@dataclass(frozen=True)
class Scaling:
    """Per-column scaling as ``(value - offset) / scale``. Columns with no finite training values become null."""

    columns: Sequence[str]
    offsets_and_scales: Mapping[str, tuple[float, float]]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their scaled values, without clipping. NaN and infinite values become null."""
        scaled_cols = {name: lit(None).cast("double") for name in self.columns}
        for name, (offset, scale) in self.offsets_and_scales.items():
            scaled_cols[name] = (
                finite_or_null(col(name).cast("double")) - offset
            ) / scale
        return df.withColumns(scaled_cols)


def _fit_scaling(
    train_df: DataFrame, columns: Sequence[str], offset_expr: Column, scale_expr: Column
) -> Scaling:
    stats = (
        finite_values(train_df, columns)
        .groupBy("series")
        .agg(offset_expr, scale_expr, F.min("value"))
        .collect()
    )
    return Scaling(
        columns,
        {
            name: (offset, scale) if scale else (minimum, 1.0)
            for name, offset, scale, minimum in stats
        },
    )


def fit_standard_scaling(train_df: DataFrame, columns: Sequence[str]) -> Scaling:
    """Fit z-score scaling from the mean and population standard deviation. Constant columns scale to 0."""
    return _fit_scaling(train_df, columns, avg("value"), stddev_pop("value"))


def fit_min_max_scaling(train_df: DataFrame, columns: Sequence[str]) -> Scaling:
    """Fit min-max scaling that maps the training range to [0, 1]. Constant columns scale to 0."""
    return _fit_scaling(
        train_df, columns, F.min("value"), F.max("value") - F.min("value")
    )


def fit_medians(train_df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the exact median of each column's finite values."""
    return {
        name: median for name, (median,) in quantiles(train_df, columns, [0.5]).items()
    }


def impute(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace null, NaN and infinite values with the column's entry in ``fill_values``."""
    return df.withColumns(
        {
            name: coalesce(finite_or_null(col(name)), lit(value))
            for name, value in fill_values.items()
        }
    )


def fit_label_encoding(train_df: DataFrame, column: str) -> DataFrame:
    """Return a ``(column, <column>_code)`` mapping that indexes distinct non-null values from 0 in code point order.

    The mapping is a DataFrame, so the column's cardinality can be as high as the row count.
    """
    return number_rows(
        train_df.select(column).dropna().distinct(), [column], f"{column}_code"
    )


def encode(df: DataFrame, codes_df: DataFrame, *, row_id: str) -> DataFrame:
    """Add the code column from ``codes_df``. Nulls and values not seen in training get a null code."""
    return lookup_join(df, codes_df, codes_df.columns[0], "left", row_id=row_id)
