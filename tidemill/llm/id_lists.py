"""Filter documents against a materialized id list while shuffling as little text as possible.

Small lists are broadcast. Larger lists need a shuffle join, so rows are prefiltered with a Bloom filter. Rows that the
filter rejects are definitely not in the list and skip the shuffle. The join checks the remaining rows exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tidemill.llm.bloom import MAX_BITS, BloomFilter
from tidemill.llm.frames import column, is_broadcastable, unused_column_names

BITS_PER_ID = 10
# Above this many ids, even the largest filter would have a false positive rate of about 40%.
MAX_FILTERED_IDS = MAX_BITS // 2


def might_contain_id(id_col: str, ids: DataFrame) -> Column:
    """Build a Bloom filter predicate for ``ids``, with about 1% false positives if ``BITS_PER_ID`` fits the filter."""

    def hash_id(name: str) -> Column:
        return xxhash64(column(name).cast("bigint"))

    bloom = BloomFilter.build(
        ids.select(hash_id(ids.columns[0]).alias("hash")), ids.count(), BITS_PER_ID
    )
    broadcast_bloom = ids.sparkSession.sparkContext.broadcast(bloom)

    def might_contain(hashes: pa.Array) -> pa.Array:
        mask = np.zeros(len(hashes), bool)
        mask[broadcast_bloom.value.passing(hashes.to_numpy())] = True
        return pa.array(mask)

    # Mark the UDF nondeterministic so the optimiser cannot move the join, and its shuffle, ahead of this filter.
    return arrow_udf(might_contain, "boolean").asNondeterministic()(hash_id(id_col))


def _join_ids(df: DataFrame, id_col: str, ids: DataFrame, how: str) -> DataFrame:
    (join_key,) = unused_column_names(df, "listed")
    ids, join_condition, id_count = (
        ids.toDF(join_key),
        column(id_col).cast("bigint") == col(join_key),
        ids.count(),
    )
    if is_broadcastable(df.sparkSession, id_count):
        return df.join(broadcast(ids), join_condition, how)
    if id_count > MAX_FILTERED_IDS:
        return df.join(ids, join_condition, how)
    is_candidate = might_contain_id(id_col, ids)
    joined = df.where(is_candidate).join(ids, join_condition, how)
    return joined if how == "left_semi" else joined.union(df.where(~is_candidate))


def listed_rows(df: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Semi-join ``df`` on its integer id with the materialized single-column table ``ids``. Null ids never match."""
    return _join_ids(df, id_col, ids, "left_semi")


def unlisted_rows(df: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Return the rows that :func:`listed_rows` excludes (an anti-join). ``df`` may be scanned twice."""
    return _join_ids(df, id_col, ids, "left_anti")
