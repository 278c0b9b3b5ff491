"""Deduplication by key, and data quality rules for cleaning rows and counting violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tidemill.workspace import materialize

VERSION_COUNT_COL = "versions"
# Maximum number of duplicate keys to broadcast (64 MB for 64-bit keys).
MAX_REPEATED_KEYS = 4_000_000


def latest_precedence(
    time_col: str, position: str, *, undated_wins: bool = True
) -> Column:
    """Build a precedence for :func:`deduplicate_by_precedence` that prefers the latest time, then the highest position.

    Null timestamps rank as the latest unless ``undated_wins`` is false.
    """
    return struct(col(time_col).isNull() == undated_wins, col(time_col), col(position))


def earliest_precedence(position: str) -> Column:
    """Build a precedence for :func:`deduplicate_by_precedence` that prefers the lowest position."""
    return bitwise_not(position)


def deduplicate_by_precedence(
    df: DataFrame, key: str, precedence: Column, count_as: str = VERSION_COUNT_COL
) -> DataFrame:
    """Keep the highest-precedence row for each key, including the null key. ``precedence`` must have no ties per key.

    The ``count_as`` column holds each key's input row count. Using an aggregation reduces hot keys before the
    shuffle and also supports streaming DataFrames.
    """
    value_cols = df.drop(key).columns
    version_count = count("*").alias(count_as)
    if isinstance(df.select(precedence).schema[0].dataType, StructType):
        deduplicated_df = df.groupBy(key).agg(
            max_by(struct(*value_cols), precedence).alias("_winner"), version_count
        )
        return deduplicated_df.select(key, "_winner.*", count_as)
    # With a numeric precedence, per-column aggregates allow column pruning and, if all are numeric, hash aggregation.
    return df.groupBy(key).agg(
        *(max_by(name, precedence).alias(name) for name in value_cols), version_count
    )


def drop_exact_duplicates(scan_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null key of a Parquet scan in which rows sharing a key are identical.

    Duplicates are detected from the key column alone to avoid shuffling large payloads. Falls back to
    ``dropDuplicates`` if more than ``MAX_REPEATED_KEYS`` keys are duplicated.
    """
    row_id = xxhash64("_metadata.file_path", "_metadata.row_index")
    key_counts_df = scan_df.groupBy(key).agg(
        F.min(row_id).alias("_chosen"), count("*").alias(VERSION_COUNT_COL)
    )
    duplicate_keys_df = materialize(
        key_counts_df.where(col(VERSION_COUNT_COL) > 1).drop(VERSION_COUNT_COL)
    )
    if duplicate_keys_df.count() > MAX_REPEATED_KEYS:
        return scan_df.dropDuplicates([key])
    joined_df = scan_df.withColumn("_address", row_id).join(
        broadcast(duplicate_keys_df), key, "left"
    )
    return joined_df.where(col("_address") == coalesce("_chosen", "_address")).select(
        scan_df.columns
    )


@dataclass(frozen=True)
class Rule:
    """A named data quality check. Failing rows are dropped, repaired or, if neither option is set, only counted."""

    name: str
    violated: Column
    drop: bool = False
    repair: Mapping[str, Column] = field(default_factory=dict)


def missing_id(columns: Sequence[str]) -> Rule:
    """Build a rule that drops rows with a null in any column whose name ends in ``_id``."""
    has_null_id = lit(False)
    for name in columns:
        if name.endswith("_id"):
            has_null_id |= col(name).isNull()
    return Rule("missing_id", has_null_id, drop=True)


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply the rules in order."""
    for rule in rules:
        df = (
            df.where(~rule.violated.eqNullSafe(True))
            if rule.drop
            else df.withColumns(dict(rule.repair))
        )
    return df


def count_violations(deduplicated_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count rule violations in the output of :func:`deduplicate_by_precedence`, returning ``(rule, n)`` rows.

    Each rule is evaluated on the output of the preceding rules. The counts start with ``rows_in`` and
    ``duplicate_key``, end with ``rows_out``, and are computed in a single pass.
    """
    flagged_df = deduplicated_df.withColumn("_kept", lit(True))
    for rule in rules:
        flagged_df = flagged_df.withColumn(
            f"_{rule.name}", col("_kept") & rule.violated.eqNullSafe(True)
        )
        drop_update = {"_kept": col("_kept") & ~col(f"_{rule.name}")}
        flagged_df = flagged_df.withColumns(
            drop_update if rule.drop else dict(rule.repair)
        )
    rows_in = coalesce(F.sum(VERSION_COUNT_COL), lit(0))
    counts_df = flagged_df.agg(
        rows_in.alias("rows_in"),
        (rows_in - count("*")).alias("duplicate_key"),
        *(count_if(f"_{rule.name}").alias(rule.name) for rule in rules),
        count_if("_kept").alias("rows_out"),
    )
    return counts_df.unpivot([], counts_df.columns, "rule", "n")
