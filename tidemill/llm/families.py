"""Split large families (clusters of near-duplicate candidates) by their rare shingles without losing any match.

Pages built from one template form a single family, even if each only matches a few versions of itself. A shingle is
*rare* if its document frequency is low, and *common* otherwise. The overlap of two documents is at most their shared
rare shingles plus the smaller of their common shingle counts. The *core* of a family consists of the members that could
match on common shingles alone. Any other member can only match the few documents that share one of its rare shingles,
so it does not need to be grouped with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    row_number,
    sort_array,
    struct,
)

from tidemill.clustering.components import connected_components
from tidemill.llm.arrays import expand_counts, is_run_start
from tidemill.llm.confirmation import blocks_needed
from tidemill.llm.frames import broadcast_if_small
from tidemill.llm.shingles import shingle_sets
from tidemill.llm.texts import iter_batch_slices
from tidemill.operators.joins import lookup_join
from tidemill.workspace import materialize

RARE_HOLDERS = 32
ROUNDING_TOLERANCE = 1e-6


def meets_jaccard_threshold(
    overlap: Column, size: str, other_size: str, threshold: float
) -> Column:
    """Return whether two sets of the given sizes that share ``overlap`` shingles meet the Jaccard ``threshold``."""
    return overlap * (1 + threshold) + ROUNDING_TOLERANCE >= threshold * (
        col(size) + col(other_size)
    )


def _count_shingles_by_posting_list(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``(holders, shingles)`` rows: a posting list and the number of rare shingles with exactly that list."""
    # One posting over the limit proves a shingle is common, so there is no need to emit more.
    max_postings = RARE_HOLDERS + 1

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                sets = shingle_sets(batch["text"][batch_slice], shingle_words)
                shingles = np.concatenate(sets).view(np.int64)
                ids = np.repeat(
                    batch["id"][batch_slice].to_numpy(),
                    [len(shingle_set) for shingle_set in sets],
                )
                order = np.argsort(shingles)
                _, rank = expand_counts(
                    np.diff(
                        np.flatnonzero(is_run_start(shingles[order])), append=len(order)
                    )
                )
                selected = order[rank < max_postings]
                yield pa.record_batch(
                    {"shingle": shingles[selected], "id": ids[selected]}
                )

    postings = texts.mapInArrow(emit_postings, "shingle bigint, id bigint")
    postings = postings.withColumn(
        "place", row_number().over(Window.partitionBy("shingle").orderBy("id"))
    )
    index = (
        postings.where(col("place") <= max_postings)
        .groupBy("shingle")
        .agg(collect_list("id").alias("holders"))
    )
    rare_shingles = index.where(F.size("holders") < max_postings)
    return rare_shingles.groupBy(sort_array("holders").alias("holders")).agg(
        count("*").alias("shingles")
    )


def _candidate_edges(
    members: DataFrame, postings: DataFrame, threshold: float
) -> DataFrame:
    """Return edges ``(a, b)`` that put every potentially matching pair in the same connected component."""
    hubs = materialize(
        members.groupBy("family").agg(F.max(struct("surplus", "id")).alias("hub"))
    )
    members = lookup_join(members, hubs, "family", row_id="id")
    margin = least(
        col("surplus") + col("hub.surplus"), col("common") - threshold * col("size")
    )
    in_core = margin + ROUNDING_TOLERANCE >= 0
    core_edges = members.where(in_core).select("hub.id", "id")

    non_core = members.where(~in_core).select(col("id").alias("a"))
    pairs = (
        postings.withColumn("a", explode("holders"))
        .join(non_core, "a")
        .withColumn("b", explode("holders"))
    )
    pairs = pairs.groupBy("a", "b").agg(F.sum("shingles").alias("rare"))
    for side in ("a", "b"):
        pairs = pairs.join(
            members.select("id", "size", "common").toDF(
                side, f"{side}_size", f"{side}_common"
            ),
            side,
        )
    pairs = pairs.where(
        meets_jaccard_threshold(
            col("rare") + least("a_common", "b_common"), "a_size", "b_size", threshold
        )
    )
    return pairs.select("a", "b").union(core_edges).where("a != b")


def split_large_families(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Regroup the ``members`` ``(family, id, size, n_shingles)`` of families that do not fit in a single tile.

    Adds a ``surplus`` column, which is null for all other families. Two members can match on common shingles alone only
    if their surpluses sum to at least zero. Members that cannot match any other are dropped. ``texts`` must contain
    ``(id, text)`` for every member. For duplicate ids, ``size`` is the minimum set size and ``n_shingles`` is the sum.
    """
    block_counts = materialize(
        members.groupBy("family").agg(blocks_needed(lit(True)).alias("blocks"))
    )
    if block_counts.where("blocks > 1").isEmpty():
        return members.withColumn("surplus", lit(None).cast("double"))
    with_blocks = materialize(lookup_join(members, block_counts, "family", row_id="id"))
    small, large = (
        with_blocks.where(condition).drop("blocks")
        for condition in ("blocks = 1", "blocks > 1")
    )

    postings = materialize(
        _count_shingles_by_posting_list(
            texts.join(broadcast_if_small(large), "id", "left_semi"), shingle_words
        )
    )
    rare_counts = (
        postings.withColumn("id", explode("holders"))
        .groupBy("id")
        .agg(F.sum("shingles").alias("rare"))
    )
    large = large.join(rare_counts, "id", "left").withColumn(
        "common", expr("n_shingles - coalesce(rare, 0)")
    )
    large = materialize(
        large.withColumn(
            "surplus", col("common") * (1 + threshold) / 2 - threshold * col("size")
        )
    )
    components = connected_components(
        _candidate_edges(large, postings, threshold)
    ).toDF("id", "family")
    regrouped = large.drop("family", "rare", "common").join(components, "id")
    return materialize(regrouped.unionByName(small, allowMissingColumns=True))
