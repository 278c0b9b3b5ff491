"""Joins that keep partitions balanced when the join key is skewed."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    grouping_id,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    when,
    xxhash64,
)

from tidemill.operators.partitioning import (
    fits_broadcast,
    input_bytes,
    shuffle_partition_count,
)

PROBE_BYTES_PER_TASK = 256 << 10
MIN_PROBE_FRACTION = 1e-4


def find_hot_keys(df: DataFrame, key: str) -> dict:
    """Map each value of ``key`` that would overload a task to its number of salt buckets.

    Key frequencies are estimated from a sample. The number of hot keys is less than twice the shuffle partition count,
    so it is bounded by cluster size rather than data size. The mapping only affects partitioning, never join results.
    """
    target_partitions = 2 * shuffle_partition_count(df.sparkSession)
    fraction = min(
        1.0,
        max(
            MIN_PROBE_FRACTION,
            target_partitions * PROBE_BYTES_PER_TASK / max(1, input_bytes(df)),
        ),
    )
    sample_df = df.select(key).sample(fraction, seed=0)
    counts_df = sample_df.rollup(key).agg(
        count("*").alias("n"), grouping_id().alias("total")
    )
    top_counts = counts_df.orderBy(desc("total"), desc("n")).take(target_partitions + 1)
    splits_per_key = {
        row[0]: math.ceil(target_partitions * row["n"] / top_counts[0]["n"])
        for row in top_counts[1:]
    }
    return {value: 4 * n for value, n in splits_per_key.items() if n > 1}


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    row_id: str | Column,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join a large fact table to a lookup table with few rows per key.

    The lookup table is broadcast if it fits the session's broadcast threshold. Otherwise, hot keys are salted with a
    hash of ``row_id`` and their lookup rows are replicated to every salt bucket. ``probe`` is an optional DataFrame
    that is cheaper to sample and has the same key distribution as ``fact_df``, such as its source scan.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched lookup rows")
    if fits_broadcast(lookup_df):
        return fact_df.join(broadcast(lookup_df), key, how)
    hot_keys = find_hot_keys(fact_df if probe is None else probe, key)
    if not hot_keys:
        return fact_df.join(lookup_df, key, how)
    num_buckets = _salt_buckets_per_key(col(key), hot_keys)
    salted_df = fact_df.withColumn(
        "_salt", pmod(xxhash64(row_id), num_buckets).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def _salt_buckets_per_key(key: Column, hot: dict) -> Column:
    num_buckets = when(key.isNull(), hot.get(None, 1))
    non_null_keys = [value for value in hot if value is not None]
    if non_null_keys:
        buckets_by_key = map_from_arrays(
            lit(non_null_keys), lit([hot[value] for value in non_null_keys])
        )
        num_buckets = num_buckets.when(
            key.isin(non_null_keys), try_element_at(buckets_by_key, key)
        )
    return num_buckets.otherwise(1)


def prefilter_lookup(lookup_df: DataFrame, fact_df: DataFrame, key: str) -> DataFrame:
    """Filter a large lookup table to a small fact table's keys with a broadcast semi join, avoiding a full shuffle."""
    keys_df = fact_df.select(key)
    if fits_broadcast(keys_df) and not fits_broadcast(lookup_df):
        return lookup_df.join(broadcast(keys_df), key, "left_semi")
    return lookup_df


def flag_parent_exists(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: str,
    flag_col: str,
    *,
    row_id: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add ``flag_col``: true if the key exists in ``parent_df``, otherwise null. Child rows are never duplicated."""
    parent_keys_df = (
        parent_df.select(key)
        .where(col(key).isNotNull())
        .distinct()
        .withColumn(flag_col, lit(True))
    )
    return lookup_join(
        child_df, parent_keys_df, key, "left", row_id=row_id, probe=probe
    )


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, key: str, *, row_id: str
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no match in ``parent_df``."""
    non_null_df = child_df.where(col(key).isNotNull())
    return lookup_join(
        non_null_df, parent_df.select(key).distinct(), key, "left_anti", row_id=row_id
    )
