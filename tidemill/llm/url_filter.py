"""URL allowlist and blocklist filtering with Bloom filter cascades.

Each URL has a lookup key for every entry that could match it: a host suffix followed by a path prefix. The keys of
all URLs form the universe over which one cascade gives an exact membership test for listed keys. Two more cascades,
built over the listed keys only, encode each key's action. Pages are then classified during the scan, without a join
or shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    length,
    lit,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    substring,
    to_json,
    transform,
    translate,
    when,
)

from tidemill.llm.bloom import BloomCascade
from tidemill.llm.frames import column, unused_column_names
from tidemill.operators.joins import lookup_join
from tidemill.workspace import run_concurrently, materialize

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"
# Entry actions. When entries share a key, the highest value takes precedence.
BLOCKED_SITE, ALLOW_RULE, BLOCK_RULE = 0, 1, 2
# Cascades for this many entries take under 100 MB. Longer lists are joined instead of broadcast.
MAX_CASCADE_ENTRIES = 25_000_000


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased.

    Returns an empty string if there is no host.
    """
    return translate(
        regexp_extract(coalesce(url, lit("")), HOST_AND_PATH, 1), UPPER, LOWER
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``, or an empty string if there is none."""
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH, 2)


def _build_rule_entries(rules: DataFrame, blocked_sites: DataFrame | None) -> DataFrame:
    """Return one ``(key, labels, path_length, action)`` row per listed key, dropping entries no URL can match."""
    verdict_error = raise_error(
        concat(lit("a rule must allow or block, not "), "verdict")
    )
    action = when(col("verdict") == "allow", ALLOW_RULE).when(
        col("verdict") == "block", BLOCK_RULE
    )
    entries = (
        rules.select("host", "path", "verdict")
        .dropna()
        .withColumn("verdict", action.otherwise(verdict_error))
    )
    if blocked_sites is not None:
        entries = entries.union(
            blocked_sites.select("host", lit(""), lit(BLOCKED_SITE))
        )
    valid_entries = entries.where(
        col("host").rlike(r"\A[^/?#]+\z") & col("path").rlike(r"\A(/|\z)")
    )
    return valid_entries.groupBy(
        concat(translate("host", UPPER, LOWER), "path").alias("key"),
        size(split("host", r"\.")).alias("labels"),
        length("path").alias("path_length"),
    ).agg(F.max("verdict").alias("action"))


def _build_lookup_keys(host: str, path: str, entries: DataFrame) -> Column:
    """Build a URL's lookup keys, one per distinct host label count and path length pair in ``entries``."""
    key_shapes = [
        list(row)
        for row in entries.select("labels", "path_length").distinct().collect()
    ]

    def build_key(shape: Column) -> Column:
        host_suffix = call_function("substring_index", col(host), lit("."), -shape[0])
        return concat(host_suffix, substring(col(path), lit(1), shape[1]))

    return array_distinct(
        transform(lit(key_shapes).cast("array<array<int>>"), build_key)
    )


def _match_by_cascade(
    keyed_df: DataFrame, keys_col: str, entries: DataFrame, bits_per_key: float
) -> DataFrame:
    """Replace the lookup keys in ``keys_col`` with the matching ``(key, action)`` entries, using broadcast cascades."""
    spark = keyed_df.sparkSession
    action = col("action")
    cascades = run_concurrently(
        spark,
        lambda: BloomCascade.build(
            entries, keyed_df.select(explode(keys_col).alias("key")), bits_per_key
        ),
        lambda: BloomCascade.build(
            entries.where(action == ALLOW_RULE), entries, bits_per_key
        ),
        lambda: BloomCascade.build(
            entries.where(action == BLOCK_RULE), entries, bits_per_key
        ),
    )
    broadcast_cascades = spark.sparkContext.broadcast(cascades)

    def match_keys(key_lists: pa.Array) -> pa.Array:
        entry_cascade, allow_cascade, block_cascade = broadcast_cascades.value
        all_keys = key_lists.flatten()
        hit_indices = np.flatnonzero(entry_cascade.contains(all_keys))
        hit_keys = all_keys.take(hit_indices)
        row_indices = pc.list_parent_indices(key_lists).to_numpy()[hit_indices]
        actions = np.select(
            [allow_cascade.contains(hit_keys), block_cascade.contains(hit_keys)],
            [ALLOW_RULE, BLOCK_RULE],
            BLOCKED_SITE,
        )
        pairs = pa.StructArray.from_arrays(
            [hit_keys, actions.astype(np.int32)], ["key", "action"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row_indices, np.arange(len(key_lists) + 1)), pairs
        )

    return keyed_df.withColumn(
        keys_col,
        arrow_udf(match_keys, "array<struct<key: string, action: int>>")(keys_col),
    )


def _match_by_join(
    keyed_df: DataFrame, keys_col: str, entries: DataFrame, url: Column
) -> DataFrame:
    """Match keys like :func:`_match_by_cascade`, but with joins, for lists too large to broadcast."""
    (matches_col,) = unused_column_names(keyed_df, "matches")
    lookup_keys = (
        keyed_df.select(keys_col).distinct().withColumn("key", explode(keys_col))
    )
    matches = lookup_join(lookup_keys, entries, "key", row_id=keys_col)
    matches = matches.groupBy(to_json(keys_col).alias("asked")).agg(
        collect_list(struct("key", "action"))
    )
    matches = materialize(matches.toDF(keys_col, matches_col))
    joined = lookup_join(
        keyed_df.withColumn(keys_col, to_json(keys_col)),
        matches,
        keys_col,
        "left",
        row_id=url,
    )
    return joined.withColumn(keys_col, col(matches_col)).drop(matches_col)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_sites: DataFrame | None = None,
    *,
    url_col: str = "url",
    bits_per_key: float = 10,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) columns to every page.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest matching rule wins and is reported as its host and path concatenated;
    block rules win ties. If no rule matches, a page is blocked when its host is a ``host`` in ``blocked_sites`` or a
    subdomain of one, and allowed otherwise.

    A URL that is null or has no ``://`` has an empty host and path, and is allowed. Entries with a null field are
    ignored. Rows are classified independently, including duplicates. Existing columns with any of the four output
    names are replaced.
    """
    entries = materialize(_build_rule_entries(rules, blocked_sites))
    host_col, path_col, keys_col, best_match_col = unused_column_names(
        pages, "host", "path", "keys", "best"
    )
    url = column(url_col)
    keyed_df = pages.withColumns(
        {host_col: url_host(url), path_col: url_path(url)}
    ).withColumn(keys_col, _build_lookup_keys(host_col, path_col, entries))
    if entries.count() <= MAX_CASCADE_ENTRIES:
        matched_df = _match_by_cascade(keyed_df, keys_col, entries, bits_per_key)
    else:
        matched_df = _match_by_join(keyed_df, keys_col, entries, url)

    def precedence(entry: Column) -> Column:
        is_rule = (entry["action"] != BLOCKED_SITE).alias("is_rule")
        return struct(
            is_rule,
            length(entry["key"]),
            entry["action"].alias("action"),
            entry["key"].alias("key"),
        )

    output_cols = {
        "host": col(host_col),
        "path": col(path_col),
        "rule": when(col(best_match_col)["is_rule"], col(best_match_col)["key"]),
        "verdict": when(col(best_match_col)["action"] != ALLOW_RULE, "block").otherwise(
            "allow"
        ),
    }
    best_match_df = matched_df.withColumn(
        best_match_col, array_max(transform(keys_col, precedence))
    )
    return best_match_df.withColumns(output_cols).drop(
        host_col, path_col, keys_col, best_match_col
    )
