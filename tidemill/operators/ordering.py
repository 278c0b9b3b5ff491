"""Exact row numbering and top-N selection without moving a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
)

from tidemill.operators.joins import lookup_join
from tidemill.workspace import materialize

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID in the upper bits.
ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Assign consecutive row numbers beginning at ``start``. ``order_by`` must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the total size of the
    preceding partitions. Only one count per partition is collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, ROW_BITS).cast("int")
    partition_sizes = dict(numbered_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
        initial=start,
    )
    offset = get(expr(f"array({', '.join(f'{n}L' for n in offsets)})"), partition_id)
    return numbered_df.withColumn(
        output_col, offset + col(output_col).bitwiseAND((1 << ROW_BITS) - 1)
    )


def number_rows_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Number each non-null group's rows from ``start`` and add a ``group_rows`` count. Groups may span partitions."""
    numbered_df = number_rows(df, [group_col, *order_by], output_col)
    groups_df = numbered_df.groupBy(group_col).agg(
        F.min(output_col).alias("_first"), count("*").alias("group_rows")
    )
    return (
        lookup_join(numbered_df, materialize(groups_df), group_col, row_id=output_col)
        .withColumn(output_col, col(output_col) - col("_first") + start)
        .drop("_first")
    )


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, ranked from 1. Each partition emits at most ``n`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_rows_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    n: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1. Spark applies the group limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(output_col, row_number).where(col(output_col) <= n)
