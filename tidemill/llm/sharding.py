"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only built-in Spark expressions.

Each key seeds an increasing pseudorandom sequence of shard numbers and is assigned to the last one below the shard
count, so no hash ring or lookup table is needed. Growing from ``n`` to ``n + 1`` shards moves ``1 / (n + 1)`` of the
keys, all to the new shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    coalesce,
    col,
    floor,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tidemill.llm.frames import column, unused_column_names, with_exclusive_prefix_sum
from tidemill.operators.partitioning import shuffle_partition_count

# Multiplier of the paper's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757
LOW_32_MASK = (1 << 32) - 1
# A key jumps ln(num_shards) times on average; the probability of exceeding this limit is below 1e-50.
MAX_JUMPS = 128
RUNS_PER_TASK = 16


def _next_state(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``state * LCG_MULTIPLIER + 1`` modulo 2**64 on 32-bit halves, because Spark raises on long overflow."""
    # Treating the multiplier's low half as negative keeps every partial product within 63 bits.
    multiplier_high = (LCG_MULTIPLIER >> 32) + 1
    multiplier_low = (LCG_MULTIPLIER & LOW_32_MASK) - (1 << 32)
    next_low = low * multiplier_low + 1
    next_high = (
        (high * multiplier_low).bitwiseAND(LOW_32_MASK)
        + low * multiplier_high
        + shiftright(next_low, 32)
    )
    return next_high.bitwiseAND(LOW_32_MASK), next_low.bitwiseAND(LOW_32_MASK)


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit integer ``key`` to a shard from 0 to ``num_shards - 1``. A null key is treated as 0."""
    if not 1 <= num_shards < 1 << 31:
        raise ValueError("the number of shards must be between 1 and 2**31 - 1")

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        return struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            target.alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_state(state["high"], state["low"])
        target = floor(
            (state["target"] + 1) * (lit(float(1 << 31)) / (shiftright(high, 1) + 1))
        )
        return when(
            state["target"] < num_shards, make_state(high, low, state["target"], target)
        ).otherwise(state)

    zero = lit(0).cast("long")
    seed = coalesce(key.cast("long"), zero)
    initial = make_state(
        shiftrightunsigned(seed, 32), seed.bitwiseAND(LOW_32_MASK), zero, zero
    )
    return aggregate(
        array_repeat(zero, min(num_shards, MAX_JUMPS)),
        initial,
        jump,
        lambda state: state["shard"].cast("int"),
    )


def shard_for_key(df: DataFrame, key: str, num_shards: int) -> Column:
    """Return the shard of each row of ``df``. Integer keys are used directly; other types are hashed first."""
    is_integer = isinstance(df.schema[key].dataType, IntegralType)
    return jump_hash(column(key) if is_integer else xxhash64(column(key)), num_shards)


def _round_robin_position(
    position: Column, num_rows: Column, num_buckets: int
) -> Column:
    """Return a row's position after distributing the rows round-robin into buckets and concatenating the buckets."""
    bucket = position % num_buckets
    offset = call_function("div", position, lit(num_buckets))
    return (
        bucket * call_function("div", num_rows, lit(num_buckets))
        + least(bucket, num_rows % num_buckets)
        + offset
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    row_id: str | None = None,
    *,
    repeats: int = 1,
) -> DataFrame:
    """Add ``shard``, which depends only on ``key`` and the shard count, and ``slot``, the 0-based index in the shard.

    Slots are ordered by a hash of ``row_id`` (the key by default), giving each shard a shuffled order that is
    reproducible on any cluster. Pass a ``row_id`` if the key is skewed, so that numbering is spread across tasks.

    Duplicate rows get consecutive slots. If a data mix contains up to ``repeats`` copies of a row, pass that number
    to space the copies evenly within their shard and keep them out of the same training batch.

    All rows are kept. Null keys go to the same shard, empty input gives empty output, and existing ``shard`` and
    ``slot`` columns are replaced.
    """
    if repeats < 1:
        raise ValueError("repeats must be positive")
    shard_col, slot_col, count_col = unused_column_names(df, "shard", "slot", "rows")
    row_key = column(row_id or key)
    runs = math.ceil(
        RUNS_PER_TASK * shuffle_partition_count(df.sparkSession) / max(num_shards, 1)
    )
    sharded = df.withColumn(shard_col, shard_for_key(df, key, num_shards))
    numbered = with_exclusive_prefix_sum(
        sharded,
        shard_col,
        xxhash64(row_key),
        row_key,
        lit(1),
        slot_col,
        runs=runs,
        total=count_col,
    )
    other_cols = [column(name) for name in df.drop("shard", "slot").columns]
    position = (
        _round_robin_position(col(slot_col), col(count_col), repeats)
        if repeats > 1
        else col(slot_col)
    )
    return numbered.select(
        *other_cols, col(shard_col).alias("shard"), position.alias("slot")
    )


def find_moved_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with ``from_shard`` and ``to_shard``. Does not shuffle."""
    assigned = df.withColumns(
        {
            "from_shard": shard_for_key(df, key, num_shards),
            "to_shard": shard_for_key(df, key, new_num_shards),
        }
    )
    return assigned.where(col("from_shard") != col("to_shard"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new ``path``, partitioned by shard and sorted by slot."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
