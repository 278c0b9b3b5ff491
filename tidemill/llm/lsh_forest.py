"""Generate near-duplicate candidates with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree gives a document a label of eight MinHash digits. Sorting the labels orders the tree's leaves, so documents
with the longest common prefix are adjacent. A *region* is a run of labels that share a prefix of at least four digits.
Its depth adapts to its density: it is split one digit at a time until each leaf is small enough to compare pairwise.
All trees are built in a single range-partitioned sort, so a skewed region simply spans several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, explode, get, greatest, least, lit

from tidemill.llm.arrays import lengths_to_offsets, splitmix64
from tidemill.llm.shingles import shingle_sets
from tidemill.llm.texts import map_texts
from tidemill.workspace import materialize

# Each digit is 16 bits, so a label fits in two longs: the region and the branch within it.
REGION_DIGITS, LABEL_DIGITS = 4, 8
LEAF_SIZE = 6
# Accepted probability of missing a pair exactly at the threshold. It is much lower for more similar pairs.
FALSE_NEGATIVE_RATE = 4e-6
SKETCH_TYPE = (
    "n_shingles bigint, fingerprint string, labels array<bigint>, bits array<bigint>"
)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel().astype(np.int64)
    )


def _common_prefix_lengths(
    region: np.ndarray, branch: np.ndarray, tree: np.ndarray
) -> np.ndarray:
    """Return each sorted label's common prefix length with its predecessor, or 0 for the first label of a region."""
    diff_bits = (branch[1:] ^ branch[:-1]).view(np.uint64)
    lengths = REGION_DIGITS + sum(diff_bits >> shift == 0 for shift in (48, 32, 16, 0))
    return np.append(
        0, lengths * ((region[1:] == region[:-1]) & (tree[1:] == tree[:-1]))
    )


def _walk_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``(a, b)`` for neighbours and ``(a, region)`` for members of regions that may span leaves or batches."""
    for batch in batches:
        tree, region, branch, ids = (
            batch[name].to_numpy() for name in ("tree", "region", "branch", "id")
        )
        prefix_lengths = _common_prefix_lengths(region, branch, tree)
        depth = np.full(len(ids), LABEL_DIGITS)
        for digits in reversed(range(REGION_DIGITS, LABEL_DIGITS)):
            run_ids = np.cumsum(prefix_lengths < digits)
            depth[np.bincount(run_ids)[run_ids] <= LEAF_SIZE] = digits

        right_idx = np.flatnonzero(prefix_lengths)
        shared_digits = prefix_lengths[right_idx]
        for lag in range(1, LEAF_SIZE):
            pairs = np.sort([ids[right_idx - lag], ids[right_idx]], axis=0)
            yield pa.record_batch(
                {
                    "a": pairs[0],
                    "b": pairs[1],
                    "region": pa.nulls(len(right_idx), pa.int64()),
                }
            )
            shared_digits = np.minimum(shared_digits, prefix_lengths[right_idx - lag])
            in_leaf = shared_digits >= depth[right_idx]
            right_idx = right_idx[in_leaf]
            shared_digits = shared_digits[in_leaf]

        run_ids = np.cumsum(prefix_lengths == 0)
        is_split = (
            (depth > REGION_DIGITS) | (run_ids == run_ids[0]) | (run_ids == run_ids[-1])
        )
        region_ids = region[is_split] ^ splitmix64(tree[is_split]).view(np.int64)
        yield pa.record_batch(
            {
                "a": ids[is_split],
                "b": pa.nulls(len(region_ids), pa.int64()),
                "region": region_ids,
            }
        )


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest with enough trees that sets with Jaccard similarity ``threshold`` almost always share a region."""

    shingle_words: int
    threshold: float

    @property
    def trees(self) -> int:
        miss_prob = 1 - self.threshold**REGION_DIGITS
        min_trees = (
            math.log(FALSE_NEGATIVE_RATE) / math.log(miss_prob) if miss_prob else 1
        )
        return 8 * math.ceil(min_trees / 8)

    @property
    def max_differing_bits(self) -> int:
        """The maximum Hamming distance between the bit sketches (one bit per digit) of a candidate pair.

        A pair exactly at the threshold exceeds it with probability at most ``FALSE_NEGATIVE_RATE``.
        """
        n_bits = self.trees * LABEL_DIGITS
        diff_prob = (1 - self.threshold) / 2
        if not diff_prob:
            return 0
        pmf = (
            math.exp(
                math.log(math.comb(n_bits, k))
                + k * math.log(diff_prob)
                + (n_bits - k) * math.log1p(-diff_prob)
            )
            for k in range(n_bits + 1)
        )
        return next(
            (
                k
                for k, cdf in enumerate(accumulate(pmf))
                if cdf >= 1 - FALSE_NEGATIVE_RATE
            ),
            n_bits,
        )

    def _sketch(self, texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, self.shingle_words)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        # Shingles are already uniform hashes, so multiplying by an odd number is a sufficient permutation.
        hashes32 = shingles.astype(np.uint32) | 1
        permutations = (
            splitmix64(np.arange(self.trees * LABEL_DIGITS)).astype(np.uint32) | 1
        )
        minhashes = np.zeros((len(sets), len(permutations)), np.uint32)
        sums = np.zeros((len(sets), 2), np.uint64)
        minhashes[sizes > 0] = np.transpose(
            [np.minimum.reduceat(hashes32 * factor, starts) for factor in permutations]
        )
        sums[sizes > 0] = np.transpose(
            [
                np.add.reduceat(values, starts)
                for values in (shingles, splitmix64(shingles))
            ]
        )
        rehashed = splitmix64(minhashes)
        fields = {
            "n_shingles": sizes,
            "fingerprint": [f"{high:016x}{low:016x}" for high, low in sums.tolist()],
            "labels": _to_list_array(rehashed.astype("<u2").view("<i8")),
            "bits": _to_list_array(
                np.packbits(rehashed >> 63 == 1, axis=1).view("<i8")
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the text's shingle count, 128-bit set fingerprint, labels and one extra bit per digit."""
        return map_texts(text, self._sketch, SKETCH_TYPE)


def find_candidates(
    sketches: DataFrame, forest: LSHForest
) -> tuple[DataFrame, DataFrame]:
    """Return candidate near-duplicate pairs ``(a, b)`` and the members ``(region, id)`` of split regions.

    Each document is paired with its neighbours in sort order and the few other documents in its leaf, so its pair count
    is bounded by the number of trees. Pairs whose sizes or sketch bits rule out a match are dropped. Two documents in a
    split region may be similar without being paired, so the caller must check those separately.
    """
    trees = sketches.select(
        "id", "labels", explode(lit(list(range(forest.trees)))).alias("tree")
    )
    region, branch = (get("labels", 2 * col("tree") + offset) for offset in (0, 1))
    labels = trees.select(region.alias("region"), "tree", branch.alias("branch"), "id")
    sorted_labels = labels.repartitionByRange(*labels.columns).sortWithinPartitions(
        *labels.columns
    )
    leaf_rows = materialize(
        sorted_labels.mapInArrow(_walk_leaves, "a bigint, b bigint, region bigint")
    )

    pairs = leaf_rows.where("a < b").select("a", "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(
            sketches.select("id", "n_shingles", "bits").toDF(
                side, f"{side}_size", f"{side}_bits"
            ),
            side,
        )
    word_indices = range(forest.trees * LABEL_DIGITS // 64)
    hamming_distance = sum(
        bit_count(col("a_bits")[i].bitwiseXOR(col("b_bits")[i])) for i in word_indices
    )
    sizes_compatible = least("a_size", "b_size") + 1 > forest.threshold * greatest(
        "a_size", "b_size"
    )
    candidates = pairs.where(
        sizes_compatible & (hamming_distance <= forest.max_differing_bits)
    ).select("a", "b")
    return candidates, leaf_rows.where(col("region").isNotNull()).select(
        "region", col("a").alias("id")
    )
