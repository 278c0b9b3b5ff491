"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftright

# Row limit for broadcasting a narrow table: up to 64 MB as a hash table.
MAX_BROADCAST_ROWS = 400_000


def unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in base_names):
        prefix += "_"
    return [prefix + name for name in base_names]


def is_broadcastable(spark: SparkSession, rows: int) -> bool:
    """Return whether a narrow table with this many rows can be broadcast."""
    return spark._jconf.autoBroadcastJoinThreshold() >= 0 and rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is small enough, to avoid shuffling the corpus."""
    return broadcast(df) if is_broadcastable(df.sparkSession, df.count()) else df


def with_exclusive_prefix_sum(
    df: DataFrame,
    group: str,
    shuffle_key: Column,
    tiebreaker: Column,
    weight: Column,
    output: str,
    *,
    runs: int,
    total: str | None = None,
) -> DataFrame:
    """Add ``output``, the sum of ``weight`` over preceding rows in ``group``, ordered by ``(shuffle_key, tiebreaker)``.

    ``shuffle_key`` must be a 64-bit hash and ``group`` must not be null. The leading bits of the key split each group
    into at least ``runs`` buckets that are summed separately, so no task has to process a whole group. The result does
    not depend on ``runs``. If ``total`` is given, the group's total weight is added as a column of that name.
    """
    bucket_col, offset_col = unused_column_names(df, "run", "earlier_runs")
    bucketed = df.withColumn(
        bucket_col, shiftright(shuffle_key, 64 - max(1, (runs - 1).bit_length()))
    )
    bucket_sums = bucketed.groupBy(group, bucket_col).agg(
        F.sum(weight).alias(offset_col)
    )
    if total:
        bucket_sums = bucket_sums.withColumn(
            total, F.sum(offset_col).over(Window.partitionBy(group))
        )
    running_total = F.sum(offset_col).over(
        Window.partitionBy(group).orderBy(bucket_col)
    )
    bucket_offsets = bucket_sums.withColumn(offset_col, running_total - col(offset_col))
    window = (
        Window.partitionBy(group, bucket_col)
        .orderBy(shuffle_key, tiebreaker)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(bucket_offsets, [group, bucket_col])
        .withColumn(output, col(offset_col) + F.sum(weight).over(window) - weight)
        .drop(bucket_col, offset_col)
    )


def column(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots are not parsed as field access."""
    return col("`" + name.replace("`", "``") + "`")
