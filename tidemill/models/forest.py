"""MLlib random forests for a binary (0/1) label, with cross-validation over tree count and depth."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, least, lit

from tidemill.models.forest_grid import Grid, bin_edges, count_cells
from tidemill.models.logistic import with_decision
from tidemill.models.trees import TreeModel, fit_trees
from tidemill.operators.partitioning import (
    LAYOUT_ROWS,
    cores,
    repartition_deterministically,
)
from tidemill.workspace import cached, run_concurrently, create_small_dataframe

FOLD_SCORES_SCHEMA = "trees int, max_depth int, fold int, n bigint, accuracy double"
# MLlib parallelises over rows only. Trees are independent, so a forest is trained as this many concurrent subforests.
NUM_SUBFORESTS = 8
# Each running fit caches its own copy of the rows, and anything spilled to disk is re-read at every tree level.
# Concurrency is therefore capped at this many cached rows per core, but two fits may always run to reduce idle time.
CACHED_ROWS_PER_CORE, MIN_FITS = 750_000, 2
# MLlib's depth limit, which therefore also applies to the cross-validation grid.
MAX_TREE_DEPTH = 30
# Each partition emits statistics for every node of every tree, so large tables use a few large partitions.
ROWS_PER_PARTITION, MIN_PARTITIONS = 500_000, 3
# Trees up to this depth are small enough to resend to the tasks at every level.
SHALLOW_TREE_DEPTH = 10


@dataclass(frozen=True)
class Forest:
    """A random forest of fitted subforests (``groves``), each weighted by its fraction of the trees (``shares``)."""

    groves: Sequence[TreeModel]
    shares: Sequence[float]

    @property
    def importances(self) -> list[float]:
        """Normalised feature importances, measured as the mean decrease in impurity over all trees."""
        mean = np.dot(self.shares, [subforest.importances for subforest in self.groves])
        return (mean / (mean.sum() or 1)).tolist()

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of class 1, averaged over all trees, and the ``prediction``."""
        scored = df.withColumn("_votes", lit(0.0))
        for subforest, weight in zip(self.groves, self.shares, strict=True):
            votes = col("_votes") + weight * col("probability")
            scored = subforest.score(scored).select(*df.columns, votes.alias("_votes"))
        return with_decision(
            scored.select(*df.columns, least("_votes", lit(1.0)).alias("probability"))
        )


def _laid_out(
    train: DataFrame, rows: int, key: str, features: Sequence[str]
) -> DataFrame:
    """Repartition the training data deterministically, so the layout depends only on the rows.

    Large tables are sorted by features within each partition. Adjacent rows then reach the same tree nodes, which
    keeps those nodes' counts in the CPU cache.
    """
    if rows <= LAYOUT_ROWS:
        return repartition_deterministically(train, rows, key, min_partitions=1)
    num_partitions = MIN_PARTITIONS * math.ceil(
        rows / (MIN_PARTITIONS * ROWS_PER_PARTITION)
    )
    return train.repartition(num_partitions, key).sortWithinPartitions(*features, key)


def _grow(
    train: DataFrame,
    rows: int,
    features: Sequence[str],
    label: str,
    trees: range,
    max_depth: int,
    seed: int,
) -> TreeModel:
    """Fit the subforest for the tree indices in ``trees``, deriving its seed from the forest's ``seed``."""
    # MLlib adds the partition index to the seed, so the seeds of different fits must be far apart.
    params = {
        "numTrees": len(trees),
        "maxDepth": max_depth,
        "seed": seed + (trees.start << 32),
    }
    # Caching each row's node id per tree avoids resending the trees at every level. It does not affect the model.
    cache_node_ids = rows <= LAYOUT_ROWS or max_depth > SHALLOW_TREE_DEPTH
    estimator = RandomForestClassifier(
        **params, featureSubsetStrategy="sqrt", cacheNodeIds=cache_node_ids
    )
    return fit_trees(estimator, train, array(*features), label)


def fit_forest(
    train: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    trees: int,
    max_depth: int,
    seed: int,
) -> Forest | None:
    """Fit a random forest on non-null features, reproducibly on any cluster. Return ``None`` if ``train`` is empty."""
    row_count = train.count()
    if not row_count:
        return None
    partitioned = _laid_out(
        train.select(key, *features, label), row_count, key, features
    )
    tree_ranges = [
        range(start, trees, NUM_SUBFORESTS)
        for start in range(min(max(trees, 1), NUM_SUBFORESTS))
    ]
    fits = (
        partial(
            _grow, partitioned, row_count, features, label, tree_ids, max_depth, seed
        )
        for tree_ids in tree_ranges
    )
    parallelism = max(
        MIN_FITS, cores(train.sparkSession) * CACHED_ROWS_PER_CORE // row_count
    )
    with cached(partitioned):
        return Forest(
            run_concurrently(train.sparkSession, *fits, at_once=parallelism),
            [len(tree_ids) / trees for tree_ids in tree_ranges],
        )


def cross_validate_forests(
    train: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    sizes: Sequence[int],
    depths: Sequence[int],
    seed: int,
) -> DataFrame:
    """Return the held-out accuracy of every forest size and depth on each ``fold`` of ``train``.

    A smaller forest is a prefix of a larger one, and a shallower tree is a truncation of a deeper one. Only the
    largest, deepest forest is therefore trained per fold, and the whole grid is evaluated from it; see
    :mod:`tidemill.models.forest_grid`. Feature bins are shared across folds and do not depend on labels. With only
    one fold, accuracy is 0. Rows are only counted, so neither their order nor their ``key`` affects the result.
    """
    spark, sizes, depths = train.sparkSession, sorted(set(sizes)), sorted(set(depths))
    if sizes[0] < 1 or depths[0] < 0 or depths[-1] > MAX_TREE_DEPTH:
        raise ValueError(
            f"a forest needs at least one tree, and a depth from 0 to {MAX_TREE_DEPTH}"
        )
    fold_sizes = dict(sorted(train.groupBy("fold").count().collect()))
    correct_counts = [np.zeros((len(sizes), len(depths)))] * len(fold_sizes)
    if len(fold_sizes) > 1:
        edges = bin_edges(train, features)
        cells = count_cells(train, edges, label, list(fold_sizes))
        num_bins = [len(splits) + 1 for splits in edges.values()]
        grids = (
            Grid(sizes, depths, num_bins, fold, seed) for fold in range(len(fold_sizes))
        )
        correct_counts = run_concurrently(
            spark, *(partial(grid.count_right, cells) for grid in grids)
        )
    scores = [
        (sizes[size_idx], depths[depth_idx], fold, n, count / n)
        for (fold, n), counts in zip(fold_sizes.items(), correct_counts, strict=True)
        for (size_idx, depth_idx), count in np.ndenumerate(counts)
    ]
    return create_small_dataframe(spark, scores, FOLD_SCORES_SCHEMA)
