"""Exact verification of near-duplicate candidate groups (families) using full shingle sets.

Each text is shuffled once per tile rather than once per pair, and a tile emits one spanning link per document rather
than all matching pairs. A family too large for one tile is hash-partitioned into tiles twice, with different seeds,
which connects most of it into one component (class). Its most representative member, the hub, is replicated to every
tile, since edited copies may match their original but not each other. Only the documents outside that component are
then compared with the whole family, tile by tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
    xxhash64,
)

from tidemill.clustering.components import connected_components, label_components
from tidemill.llm.frames import broadcast_if_small
from tidemill.llm.shingles import intersection_sizes, shingle_sets
from tidemill.llm.texts import iter_batch_slices
from tidemill.operators.joins import lookup_join
from tidemill.operators.partitioning import distribute
from tidemill.workspace import materialize

# Target number of shingles per block. A fixed per-document overhead also bounds the size of the intersection matrix.
BLOCK_SHINGLES = 1 << 20
SHINGLES_PER_DOCUMENT = 1 << 10
LINKS_PER_BATCH = 1 << 16


def blocks_needed(condition: Column) -> Column:
    """Aggregate function: return the number of blocks needed for the documents matching ``condition``."""
    weight = when(condition, F.col("n_shingles") + SHINGLES_PER_DOCUMENT).otherwise(0)
    return ceil(F.sum(weight) / BLOCK_SHINGLES)


def _block_id(num_blocks_col: str, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "id"), F.col(num_blocks_col))


def _tile_id(row: Column, col: Column) -> Column:
    return shiftleft(row.cast("long"), 32) + col


@dataclass(frozen=True)
class JaccardVerifier:
    """Links two texts if the Jaccard similarity of their shingle sets is at least ``threshold``."""

    shingle_words: int
    threshold: Fraction

    def _documents(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                keys = (
                    batch[name][batch_slice].to_pylist()
                    for name in ("family", "tile", "id")
                )
                yield from zip(
                    *keys,
                    shingle_sets(batch["text"][batch_slice], self.shingle_words),
                    strict=True,
                )

    def _spanning_links(
        self, ids: np.ndarray, doc_shingles: tuple[np.ndarray, ...]
    ) -> np.ndarray:
        sizes = np.array([len(shingles) for shingles in doc_shingles])
        intersections = intersection_sizes(doc_shingles)
        numerator, denominator = self.threshold.as_integer_ratio()
        is_match = (
            intersections * np.int64(numerator + denominator) - numerator * sizes
            >= numerator * sizes[:, None]
        )
        roots = ids[label_components(*np.nonzero(np.triu(is_match, 1)), len(ids))]
        return np.stack([roots, ids])[:, roots != ids]

    def solve_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield spanning links ``(a, b)`` from ``(family, tile, id, text)`` rows, which must be grouped by tile."""
        links, num_buffered = [], 0
        for _, documents in groupby(self._documents(batches), key=itemgetter(0, 1)):
            _, _, ids, doc_shingles = zip(*documents, strict=True)
            links.append(self._spanning_links(np.array(ids), doc_shingles))
            num_buffered += len(ids)
            if num_buffered >= LINKS_PER_BATCH:
                yield pa.record_batch(list(np.hstack(links)), ["a", "b"])
                links, num_buffered = [], 0
        if links:
            yield pa.record_batch(list(np.hstack(links)), ["a", "b"])


def _replicate_members(
    members: DataFrame, tiles: Column, texts: DataFrame
) -> DataFrame:
    """Replicate each member to its ``tiles``, returning ``(family, tile, id, text)`` rows."""
    member_texts = texts.join(broadcast_if_small(materialize(members)), "id")
    return member_texts.select("family", explode(tiles).alias("tile"), "id", "text")


def _replicate_hubs(
    hubs: DataFrame, members: DataFrame, tiles: Column, texts: DataFrame
) -> DataFrame:
    """Replicate each hub ``(family, id)`` to all its family's ``tiles``, returning ``(family, tile, id, text)`` rows."""
    family_tiles = members.select("family", explode(tiles).alias("tile")).distinct()
    return lookup_join(
        family_tiles,
        materialize(texts.join(broadcast_if_small(hubs), "id")),
        "family",
        row_id="tile",
    )


def _links_in_tiles(dealt: DataFrame, check: JaccardVerifier) -> DataFrame:
    sorted_docs = distribute(dealt, "family", "tile").sortWithinPartitions(
        "family", "tile", "id"
    )
    return materialize(sorted_docs.mapInArrow(check.solve_tiles, "a bigint, b bigint"))


def _find_links_outside_largest_class(
    members: DataFrame, classes: DataFrame, texts: DataFrame, check: JaccardVerifier
) -> DataFrame:
    """Compare the documents outside each family's largest class with one another and with that class."""
    members = members.join(classes.toDF("id", "class"), "id", "left")
    members = materialize(members.withColumn("class", coalesce("class", "id")))
    class_sizes = members.groupBy("family", "class").count()
    largest_classes = class_sizes.groupBy("family").agg(
        F.max(struct("count", "class"))["class"].alias("largest")
    )
    members = lookup_join(members, materialize(largest_classes), "family", row_id="id")
    in_largest = F.col("class") == F.col("largest")
    outer_blocks = blocks_needed(~in_largest).alias("outer")
    inner_blocks = blocks_needed(in_largest).alias("inner")
    block_counts = members.groupBy("family").agg(outer_blocks, inner_blocks)
    members = lookup_join(
        members,
        materialize(block_counts.where(F.col("outer") > 0)),
        "family",
        row_id="id",
    )

    # Outer blocks (outside the largest class) are numbered first and paired with every other block. Inner blocks
    # are already connected, so they need not be paired with each other.
    block = when(in_largest, F.col("outer") + _block_id("inner", 0)).otherwise(
        _block_id("outer", 0)
    )
    num_blocks = when(in_largest, F.col("outer")).otherwise(
        F.col("outer") + F.col("inner")
    )
    paired_blocks = array_remove(sequence(lit(0), num_blocks - 1), block)
    tiles = transform(
        paired_blocks,
        lambda other: _tile_id(least(block, other), greatest(block, other)),
    )
    return _links_in_tiles(_replicate_members(members, tiles, texts), check)


def confirmed_classes(
    members: DataFrame, texts: DataFrame, check: JaccardVerifier
) -> DataFrame:
    """Return ``(node, component)`` rows for the ``members`` with a verified near duplicate in their family.

    ``members`` has columns ``family``, ``id``, ``n_shingles`` and ``surplus``. In a large family, the member with
    the highest ``surplus`` is the hub. ``texts`` must contain ``(id, text)`` for all members.
    """
    hub_id = F.max(struct("surplus", "id"))["id"].alias("id")
    families = materialize(
        members.groupBy("family").agg(blocks_needed(lit(True)).alias("blocks"), hub_id)
    )
    members = lookup_join(
        members.select("family", "id", "n_shingles"),
        families.drop("id"),
        "family",
        row_id="id",
    )
    seeded_tiles = array(
        *(_tile_id(lit(seed), _block_id("blocks", seed)) for seed in (0, 1))
    )
    tiles = when(F.col("blocks") > 1, seeded_tiles).otherwise(
        F.slice(seeded_tiles, 1, 1)
    )
    tiled_docs = _replicate_members(members, tiles, texts)
    hubs = families.where("blocks > 1").drop("blocks")
    if hubs.isEmpty():
        return connected_components(_links_in_tiles(tiled_docs, check))
    large_family_members = members.where("blocks > 1")
    classes = connected_components(
        _links_in_tiles(
            tiled_docs.unionByName(
                _replicate_hubs(hubs, large_family_members, tiles, texts)
            ),
            check,
        )
    )
    additional_links = _find_links_outside_largest_class(
        large_family_members, classes, texts, check
    )
    return connected_components(
        additional_links.union(classes.select("component", "node"))
    )
