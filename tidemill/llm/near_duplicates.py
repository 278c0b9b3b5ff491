"""Cluster near-duplicate documents using MinHash and an LSH forest.

1. Deduplicate documents with identical shingle sets, so exact duplicates cost no more than a single document.
2. Generate candidate pairs with the LSH forest (``lsh_forest``).
3. Handle oversized buckets, which the forest splits without generating every pair. An exact bound prunes members
   with too many unique shingles to reach the threshold, clearing buckets caused by a shared passage or template.
   The remaining members of each bucket stay connected.
4. Group candidates into connected components, or families. Split large ones where shingle counts prove that no
   match can cross the split (``families``).
5. Verify matches within each family against the full shingle sets (``confirmation``).

Documents therefore share a cluster only if a chain of verified matches connects them. The false negative probability
for a pair exactly at the threshold is below one in 100,000, regardless of how many other documents are similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
)

from tidemill.clustering.components import connected_components, relabel_nodes
from tidemill.llm.confirmation import JaccardVerifier, confirmed_classes
from tidemill.llm.families import (
    ROUNDING_TOLERANCE,
    meets_jaccard_threshold,
    split_large_families,
)
from tidemill.llm.frames import broadcast_if_small, column
from tidemill.llm.id_lists import listed_rows, unlisted_rows
from tidemill.llm.lsh_forest import LSHForest, find_candidates
from tidemill.llm.shingles import shingle_sets
from tidemill.llm.texts import iter_batch_slices
from tidemill.operators.joins import lookup_join
from tidemill.workspace import release_tables, materialize, materialize_result

# Lower thresholds would require hundreds of trees in the LSH forest.
MIN_THRESHOLD = 0.5


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return ``(id, original)`` for each document with the same shingle set as a document with a smaller id."""
    groups = sketches.groupBy("fingerprint").agg(
        F.min("id").alias("original"), count("*").alias("rows")
    )
    duplicate_groups = materialize(groups.where("rows > 1").drop("rows"))
    duplicates = lookup_join(
        sketches.select("id", "fingerprint"),
        duplicate_groups,
        "fingerprint",
        row_id="id",
    )
    return (
        duplicates.where("id != original")
        .groupBy("id")
        .agg(F.min("original").alias("original"))
    )


def _count_shared_shingles(
    docs: DataFrame, sizes: DataFrame, forest: LSHForest
) -> DataFrame:
    """Return ``(id, size, shared)``, counting the shingles each ``(id, text)`` row shares with any other row."""

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                sets = shingle_sets(batch["text"][batch_slice], forest.shingle_words)
                shingles, first_idx, doc_freqs = np.unique(
                    np.concatenate(sets), return_index=True, return_counts=True
                )
                ids = np.repeat(
                    batch["id"][batch_slice].to_numpy(),
                    [len(shingle_set) for shingle_set in sets],
                )
                yield pa.record_batch(
                    {
                        "shingle": shingles.view(np.int64),
                        "holders": doc_freqs,
                        "id": ids[first_idx],
                    }
                )

    by_shingle = docs.mapInArrow(
        build_postings, "shingle bigint, holders bigint, id bigint"
    ).groupBy("shingle")
    unshared = by_shingle.agg(
        F.sum("holders").alias("holders"), F.min("id").alias("id")
    ).where("holders = 1")
    counts = sizes.join(docs.select("id"), "id", "left_semi").join(
        unshared.groupBy("id").count(), "id", "left"
    )
    return counts.selectExpr("id", "size", "n_shingles - coalesce(count, 0) AS shared")


def _family_edges(
    pairs: DataFrame, oversized_buckets: DataFrame, counts: DataFrame, threshold: float
) -> DataFrame:
    """Return candidate ``pairs`` plus edges connecting each split bucket, pruned using shared shingle ``counts``."""
    for side in ("a", "b"):
        pairs = pairs.join(
            counts.toDF(side, f"{side}_size", f"{side}_shared"), side, "left"
        )
    can_match = meets_jaccard_threshold(
        least("a_shared", "b_shared"), "a_size", "b_size", threshold
    )
    pairs = pairs.where(coalesce(can_match, lit(True)))

    members = materialize(
        oversized_buckets.join(
            counts.where(col("shared") + ROUNDING_TOLERANCE >= threshold * col("size")),
            "id",
        )
    )
    smallest_members = members.groupBy("region").agg(
        F.min(struct("size", "id")).alias("smallest")
    )
    bucket_edges = lookup_join(
        members, materialize(smallest_members), "region", row_id="id"
    )
    bucket_edges = bucket_edges.where(
        meets_jaccard_threshold(col("shared"), "size", "smallest.size", threshold)
    ).select("smallest.id", "id")
    return pairs.select("a", "b").union(bucket_edges).where("a != b").distinct()


def _classify(docs: DataFrame, forest: LSHForest) -> DataFrame:
    sketches = materialize(
        docs.select("id", forest.sketch("text").alias("sketch")).select(
            "id", "sketch.*"
        )
    )
    valid_sketches = sketches.where("n_shingles > 0 and id is not null")
    exact_duplicates = materialize(_find_exact_duplicates(valid_sketches))
    pairs, oversized_buckets = find_candidates(
        valid_sketches.join(broadcast_if_small(exact_duplicates), "id", "left_anti"),
        forest,
    )
    pairs = materialize(pairs)

    candidates = pairs.select(explode(array("a", "b")).alias("id")).unionByName(
        oversized_buckets, allowMissingColumns=True
    )
    candidates = materialize(
        candidates.groupBy("id").agg((count("region") > 0).alias("crowded"))
    )
    texts = materialize(listed_rows(docs, "id", candidates.select("id")))
    sizes = valid_sketches.groupBy("id").agg(
        F.min("n_shingles").alias("size"), F.sum("n_shingles").alias("n_shingles")
    )
    oversized_bucket_docs = listed_rows(
        texts, "id", candidates.where("crowded").select("id")
    )
    shared_counts = materialize(
        _count_shared_shingles(oversized_bucket_docs, sizes, forest)
    )
    families = connected_components(
        _family_edges(pairs, oversized_buckets, shared_counts, forest.threshold)
    )
    members = materialize(families.toDF("id", "family").join(sizes, "id"))
    members = split_large_families(
        members, texts, forest.shingle_words, forest.threshold
    )
    verifier = JaccardVerifier(
        forest.shingle_words, Fraction(forest.threshold).limit_denominator(1_000_000)
    )
    clusters = confirmed_classes(members, texts, verifier)

    labels = clusters.union(
        relabel_nodes(exact_duplicates, "original", clusters, row_id="id")
    ).toDF("id", "component_id")
    result = sketches.select("id", "n_shingles").join(labels, "id", "left")
    result = result.withColumn("component_id", coalesce("component_id", "id"))
    return result.withColumn("kept", col("id").eqNullSafe(col("component_id")))


def near_duplicate_classes(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning ``(id_col, n_shingles, component_id, kept)`` for each row of ``docs``.

    Ids must be integers. Text is split on whitespace and ASCII letters are lowercased. A document's shingles are its
    distinct n-grams of ``shingle_words`` words, or its full word sequence if it is shorter. Two documents match if the
    Jaccard similarity of their shingle sets is at least ``threshold``. ``component_id`` is the smallest id in the
    connected component, and ``kept`` is true for that document.

    Rows with a null id, null text or no words match nothing and are kept. Rows with the same id are treated as one
    document and assigned to the same cluster. Other columns are ignored, and empty input produces an empty result.
    """
    if shingle_words < 1 or not MIN_THRESHOLD <= threshold <= 1:
        raise ValueError(
            f"shingles need a word at least, and the threshold must be from {MIN_THRESHOLD} to 1"
        )
    texts = docs.select(
        column(id_col).cast("bigint").alias("id"), column(text_col).alias("text")
    )
    clusters = materialize_result(
        docs.sparkSession, lambda: _classify(texts, LSHForest(shingle_words, threshold))
    )
    return clusters.withColumnRenamed("id", id_col)


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", **options
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unmodified row per near-duplicate cluster.

    ``options`` are passed to :func:`near_duplicate_classes`. If several rows share a retained id, only one is kept.
    All rows with a null id are kept.
    """
    clusters = near_duplicate_classes(docs, id_col=id_col, **options).toDF(
        "id", "size", "component", "kept"
    )
    by_id = (
        clusters.dropna(subset="id")
        .groupBy("id")
        .agg(bool_and("kept").alias("kept"), count("*").alias("rows"))
    )
    duplicates = materialize(by_id.where("not kept or rows > 1"))
    excluded_ids, repeated_ids = (
        materialize(df.select("id")) for df in (duplicates, duplicates.where("kept"))
    )
    release_tables(duplicates)
    unique_docs = unlisted_rows(docs, id_col, excluded_ids)
    return (
        unique_docs
        if repeated_ids.isEmpty()
        else unique_docs.union(
            listed_rows(docs, id_col, repeated_ids).dropDuplicates([id_col])
        )
    )
