"""Data profiling: summary statistics, missing values and value frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    isnan,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    when,
)

from tidemill.functions.numeric import correlation, finite_or_null
from tidemill.operators.ordering import number_rows_per_group
from tidemill.operators.quantiles import Extent, finite_values, quantiles
from tidemill.workspace import create_small_dataframe

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values."""
    agg_funcs = (count, avg, stddev_samp, F.min, F.max)
    stats_df = (
        finite_values(df, columns)
        .groupBy("series")
        .agg(*(agg_func("value") for agg_func in agg_funcs))
    )
    summaries = {name: stats for name, *stats in stats_df.collect()}
    extents = {
        name: Extent(n, low, high) for name, (n, _, _, low, high) in summaries.items()
    }
    quartiles = quantiles(df, columns, list(QUARTILES.values()), extents)
    rows = []
    for name in columns:
        n, mean, stddev, low, high = summaries.get(name, (0, None, None, None, None))
        rows.append((name, n, mean, stddev, low, *quartiles[name], high))
    stats_schema = ", ".join(
        f"{name} double" for name in ("mean", "std", "minimum", *QUARTILES, "maximum")
    )
    return create_small_dataframe(
        df.sparkSession, rows, f"column_name string, n bigint, {stats_schema}"
    )


def describe_approx(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Return each column's exact count, min and max, plus approximate quartiles, in a single pass.

    The relative rank error of each quartile is at most ``rank_error``.
    """
    quartiles = percentile_approx(
        "value", list(QUARTILES.values()), round(1 / rank_error)
    )
    placeholders = create_small_dataframe(
        df.sparkSession,
        [(name, None) for name in columns],
        "series string, value double",
    )
    return (
        finite_values(df, columns)
        .unionByName(placeholders)
        .groupBy(col("series").alias("column_name"))
        .agg(
            count("value").alias("n"),
            F.min("value").alias("minimum"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
            F.max("value").alias("maximum"),
        )
    )


def _normalise_value(name: str, data_type: str) -> Column:
    """Convert NaN to null and -0.0 to 0.0 in a floating-point column. Other types are unchanged."""
    return (
        when(~isnan(name), col(name) + 0.0)
        if data_type in ("float", "double")
        else col(name)
    )


def count_missing_values(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Count the null or NaN values in each column, grouped by ``by``."""
    dtypes = dict(df.dtypes)
    counts = df.groupBy(by).agg(
        *(
            count_if(_normalise_value(name, dtypes[name]).isNull()).alias(name)
            for name in columns
        )
    )
    return counts.unpivot(by, list(columns), "column_name", "missing")


def profile_columns(df: DataFrame, by: str) -> DataFrame:
    """Group by ``by`` and return each remaining column's data type and exact row, non-null and distinct counts."""
    column_structs = (
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            _normalise_value(name, data_type).cast("string").alias("value"),
        )
        for name, data_type in df.dtypes
        if name != by
    )
    return (
        df.select(by, inline(array(*column_structs)))
        .groupBy(by, "column_name", "data_type", "value")
        .agg(count("*").alias("rows"), count("value").alias("values"))
        .groupBy(by, "column_name", "data_type")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum("values").alias("non_null"),
            count("value").alias("distinct_values"),
        )
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count ``n`` and rank ``place`` (1 is most frequent) of each string column's non-null values."""
    values = df.unpivot([], list(columns), "column_name", "value").where(
        col("value").isNotNull()
    )
    counts = values.groupBy("column_name", "value").agg(count("*").alias("n"))
    return number_rows_per_group(
        counts, "column_name", [desc("n"), "value"], "place", start=1
    ).drop("group_rows")


def label_rate(df: DataFrame, feature: str, label: str, output_col: str) -> DataFrame:
    """Return the row count and mean label for each non-null value of a feature."""
    non_null_df = df.where(col(feature).isNotNull())
    return non_null_df.groupBy(feature).agg(
        count("*").alias("n"), avg(label).alias(output_col)
    )


def correlations(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Compute each column's Pearson correlation with ``target`` over the ``n`` rows where both are finite."""
    pairs = df.unpivot(target, list(columns), "column_name", "value")
    value = finite_or_null(col("value"))
    target_value = finite_or_null(col(target))
    return pairs.groupBy("column_name").agg(
        count(value + target_value).alias("n"),
        correlation(value, target_value).alias("correlation"),
    )
