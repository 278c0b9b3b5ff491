"""Deduplicate a stream of record versions into a changelog of inserts and retractions.

Spark's streaming aggregation keeps the latest version per key but does not emit the row it replaced, so the latest
versions are kept in custom state. Each state row holds a bucket (``page``) of consecutive keys. Its size is bounded,
a batch reads only the buckets for its own keys regardless of history size, and sequential ids need few Python calls.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, shiftright, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

KEY_BUCKET_BITS = 10
CHANGELOG_SCHEMA = "sign bigint, row string"


def _deduplicate_within_partition(
    frames: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Keep the highest-precedence row per key in each pandas batch to reduce shuffle volume for hot keys."""
    for pdf in frames:
        yield pdf.sort_values(list(pdf.columns[:-1])).drop_duplicates(
            "key", keep="last"
        )


def _update_bucket_state(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    stored_versions = dict(json.loads(state.get[0])) if state.exists else {}
    updates = {}
    for pdf in frames:
        for _, key, *version in zip(
            *(pdf[name].tolist() for name in pdf.columns), strict=True
        ):
            if version > updates.get(key, stored_versions.get(key, [])):
                updates[key] = version
    if updates:
        state.update((json.dumps(list((stored_versions | updates).items())),))
        retractions = [
            (-1, stored_versions[key][-1]) for key in updates if key in stored_versions
        ]
        yield pd.DataFrame(
            [*retractions, *((1, version[-1]) for version in updates.values())],
            columns=["sign", "row"],
        )


def deduplicate_to_changelog(
    versions: DataFrame, key: str, precedence: Sequence[Column], columns: Sequence[str]
) -> DataFrame:
    """Return a changelog of ``sign`` and ``columns``: +1 inserts a key's new version, -1 retracts the one it replaces.

    ``key`` names an integer column; rows with a null key are ignored. The version with the highest ``precedence``, a
    tuple of non-null integers, is kept. There is no watermark, so late data is always processed.
    """
    rank_columns = (rank.alias(f"rank_{i}") for i, rank in enumerate(precedence))
    keyed_versions = versions.where(col(key).isNotNull()).select(
        shiftright(key, KEY_BUCKET_BITS).alias("page"),
        col(key).alias("key"),
        *rank_columns,
        to_json(struct(*columns)).alias("row"),
    )
    buckets = keyed_versions.mapInPandas(
        _deduplicate_within_partition, keyed_versions.schema
    ).groupBy("page")
    changes = buckets.applyInPandasWithState(
        _update_bucket_state,
        CHANGELOG_SCHEMA,
        "page string",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return changes.withColumn(
        "row", from_json("row", versions.select(*columns).schema)
    ).select("sign", "row.*")
