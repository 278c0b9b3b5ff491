"""Choose partition counts based on data size and cluster size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

SMALL_TASK_BYTES = 1 << 20
FULL_TASK_BYTES = 64 << 20
LAYOUT_ROWS = 100_000


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the source tables in the logical plan of ``df``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimiser's conservative size estimate for ``df`` is within the broadcast join threshold."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def cores(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    return max(cores(spark), spark._jconf.numShufflePartitions())


def task_count(df: DataFrame) -> int:
    """Return the number of tasks for an expensive operation on ``df``.

    The count scales with input size, from one task per core up to :func:`shuffle_partition_count`.
    """
    spark = df.sparkSession
    return max(
        cores(spark),
        min(shuffle_partition_count(spark), input_bytes(df) // SMALL_TASK_BYTES),
    )


def distribute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before an expensive per-key operation.

    Spark would otherwise size the shuffle by bytes alone and create too few tasks.
    """
    return df.repartition(task_count(df), *keys)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before an expensive per-row operation.

    A large input already has enough partitions and is returned unchanged.
    """
    num_cores = cores(df.sparkSession)
    if input_bytes(df) >= num_cores * FULL_TASK_BYTES:
        return df
    return df.repartition(num_cores, *keys).sortWithinPartitions(*keys)


def repartition_deterministically(
    df: DataFrame, row_count: int, *keys: str, min_partitions: int = 4
) -> DataFrame:
    """Partition and sort by ``keys`` so that row placement is independent of file layout and cluster size.

    MLlib's random sampling depends on each row's partition and position. This layout makes a seeded model
    reproducible on any cluster, and preserves row order when a partition is recomputed after a failure.
    """
    num_partitions = max(min_partitions, math.ceil(row_count / LAYOUT_ROWS))
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
