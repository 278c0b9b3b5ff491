"""Evaluate a random forest parameter grid on held-out rows from aggregated counts, without materialising a forest.

Trees split on binned features, so rows with identical bins (a *cell*) follow the same path through every tree. One
aggregation counts the rows per cell. Bootstrapping samples each row Poisson(1) times, so a cell of ``n`` rows gets a
Poisson(``n``) weight. The counts are thus sufficient statistics, and more rows in the same cells add no training cost.

Trees are trained as in PLANET (Panda et al., 2009). Spark aggregates histograms for roots and other large nodes, level
by level. Cells are then shuffled by tree and node, each bounded subtree is built in one task, and its votes are summed
per cell. Held-out rows are included with zero weight, so the subtrees never need to be stored or collected.
"""

from __future__ import annotations

import math
import pickle
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, pmod, when, xxhash64

from tidemill.models.blocks import to_matrix
from tidemill.operators.quantiles import quantiles
from tidemill.workspace import run_concurrently_by_name, materialize

# Matches MLlib's default maxBins.
BINS = 32
# Nodes with more cells are split by a distributed job first. This affects only the execution plan, never the trees.
CELLS_PER_BRANCH = 8192
CELLS_PER_BLOCK = 4096
CELLS_PER_PARTITION = 1 << 21
# Votes are fixed-point integers with this scale, so that summation order cannot affect ties.
VOTE_SCALE = 1 << 30


class Node(NamedTuple):
    """A tree node with a heap-style ``number``: the root is 1, and the children of ``n`` are ``2n`` and ``2n + 1``.

    ``above`` holds the votes of the node's ancestors, so its length is the node's depth.
    """

    tree: int
    number: int = 1
    above: tuple[int, ...] = ()


class Cells(NamedTuple):
    """A block's cells at indices ``places``, one per column, with bins and per-label bootstrap weights (``drawn``)."""

    block: int
    places: np.ndarray
    bins: np.ndarray
    drawn: np.ndarray

    def where(self, keep: np.ndarray) -> Cells:
        """Filter the cells by the boolean mask ``keep``."""
        return Cells(
            self.block, *(values.compress(keep, axis=-1) for values in self[1:])
        )


def bin_edges(df: DataFrame, features: Sequence[str]) -> dict[str, list[float]]:
    """Return each feature's split thresholds: distinct values for low-cardinality features, quantiles otherwise."""
    distinct_values = run_concurrently_by_name(
        df.sparkSession,
        features,
        lambda name: df.select(name).distinct().take(BINS + 1),
    )
    edges = {
        name: sorted(row[0] for row in distinct_values[name])[:-1] for name in features
    }
    if high_cardinality := [
        name for name in features if len(distinct_values[name]) > BINS
    ]:
        edges |= quantiles(df, high_cardinality, [i / BINS for i in range(1, BINS)])
    return {name: sorted(set(edges[name])) for name in features}


def _bin_index(value: Column, edges: Sequence[float], offset: int = 0) -> Column:
    if not edges:
        return lit(offset)
    mid = len(edges) // 2
    lower = _bin_index(value, edges[:mid], offset)
    upper = _bin_index(value, edges[mid + 1 :], offset + mid + 1)
    return when(value <= edges[mid], lower).otherwise(upper)


def count_cells(
    df: DataFrame,
    edges: Mapping[str, Sequence[float]],
    label: str,
    folds: Sequence[int],
) -> DataFrame:
    """Count rows per cell, ``fold`` and label; pack bins and counts into bounded blocks ``(block, cells, arrays)``."""

    def serialise_block(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([(name, "ascending") for name in bin_cols])
        bins = np.array([cells[name].to_numpy() for name in bin_cols], np.uint8)
        counts = to_matrix(cells["counts"].combine_chunks()).T.reshape(
            len(folds), 2, -1
        )
        return pa.table(
            {
                "block": cells["block"][:1],
                "cells": [len(cells)],
                "arrays": [pickle.dumps((bins, counts))],
            }
        )

    bin_cols = [f"bin_{i}" for i in range(len(edges))]
    binned = df.select(
        "fold",
        label,
        *(_bin_index(col(name), splits) for name, splits in edges.items()),
    )
    count_exprs = (
        count_if((col("fold") == fold) & (col("y") == y))
        for fold in folds
        for y in (0, 1)
    )
    cell_counts = materialize(
        binned.toDF("fold", "y", *bin_cols)
        .groupBy(bin_cols)
        .agg(array(*count_exprs).alias("counts"))
    )
    block_id = pmod(
        xxhash64(*bin_cols), lit(math.ceil(cell_counts.count() / CELLS_PER_BLOCK))
    )
    blocks = cell_counts.withColumn("block", block_id).groupBy("block")
    return materialize(
        blocks.applyInArrow(
            serialise_block, "block bigint, cells bigint, arrays binary"
        )
    )


@dataclass(frozen=True)
class Grid:
    """A parameter grid of ascending forest ``sizes`` and ``depths``, evaluated on the held-out fold at index ``fold``.

    ``widths`` holds the number of bins per feature.
    """

    sizes: Sequence[int]
    depths: Sequence[int]
    widths: Sequence[int]
    fold: int
    seed: int

    def count_right(self, blocks_df: DataFrame) -> np.ndarray:
        """Count the correct held-out predictions for each size and depth, given the output of :func:`count_cells`."""
        sc = blocks_df.sparkSession.sparkContext
        num_trees = self.sizes[-1]
        num_cells, max_block_size = blocks_df.agg(
            F.sum("cells"), F.max("cells")
        ).first()
        num_tasks = max(
            min(sc.defaultParallelism, num_trees),
            num_trees * num_cells // CELLS_PER_PARTITION,
        )
        blocks = blocks_df.drop("cells").rdd
        tree_ids = sc.parallelize(
            list(range(num_trees)),
            min(num_trees, math.ceil(num_tasks / blocks.getNumPartitions())),
        )
        branches = self._split_crowded(
            blocks.cartesian(tree_ids).flatMap(self._draw)
        ).groupByKey(num_tasks)
        zero_votes = np.zeros(
            (len(self.sizes), max_block_size, len(self.depths)), np.int64
        )
        votes = branches.flatMap(self._finish).aggregateByKey(
            zero_votes, _add_votes, np.add, blocks.getNumPartitions()
        )
        return votes.join(blocks).values().map(self._judge).reduce(np.add)

    def _draw(self, block_and_tree: tuple) -> Iterator[tuple[Node, Cells]]:
        """Bootstrap one block for one tree, keeping the cells that have sampled or held-out rows."""
        (block_id, payload), tree_id = block_and_tree
        bins, counts = pickle.loads(payload)
        rng = np.random.default_rng([self.seed % 2**64, self.fold, tree_id, block_id])
        weights = rng.poisson(counts.sum(axis=0) - counts[self.fold])
        indices, weights = (
            arr.astype(np.min_scalar_type(arr.max()))
            for arr in (np.arange(bins.shape[1]), weights)
        )
        if (has_rows := (weights + counts[self.fold]).any(axis=0)).any():
            yield Node(tree_id), Cells(block_id, indices, bins, weights).where(has_rows)

    def _histogram(
        self,
        bins: np.ndarray,
        weights: np.ndarray,
        node: np.ndarray | int = 0,
        num_nodes: int = 1,
    ) -> np.ndarray:
        """Sum the bootstrap weights by label, bin and ``node``, with all features concatenated along the bin axis."""
        feature_slots = list(
            zip(bins * np.int64(num_nodes) + node, self.widths, strict=True)
        )
        counts = [
            np.bincount(slots, label_weights, num_bins * num_nodes)
            for label_weights in weights
            for slots, num_bins in feature_slots
        ]
        return np.concatenate(counts).reshape(2, -1, num_nodes)

    def _decide(
        self, tree_id: int, node_ids: np.ndarray, histogram: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return, per node, whether it splits, the split feature, the threshold bin and the node's vote.

        Each node samples ``ceil(sqrt(n))`` of the ``n`` features and picks the split that lowers Gini impurity most.
        """
        gains, thresholds = [], []
        for counts in np.split(histogram, np.cumsum(self.widths)[:-1], axis=1):
            negatives, positives = counts.cumsum(axis=1)
            left = negatives + positives
            gain = (
                positives * negatives[-1] - negatives * positives[-1]
            ) ** 2 / np.maximum(left * (left[-1] - left), 1)
            gains.append(gain.max(axis=0))
            thresholds.append(gain.argmax(axis=0))
        salts = np.random.SeedSequence(
            [self.seed % 2**64, self.fold, tree_id]
        ).generate_state(len(gains), np.uint64)
        hashes = pd.util.hash_array(
            (salts[:, None] + node_ids.astype(np.uint64)).ravel()
        ).reshape(len(gains), -1)
        gains = np.array(gains) * (
            hashes <= np.sort(hashes, axis=0)[math.ceil(math.sqrt(len(gains))) - 1]
        )
        feature = gains.argmax(axis=0)
        vote = np.rint(VOTE_SCALE * positives[-1] / np.maximum(left[-1], 1)).astype(
            np.int64
        )
        return (
            gains.any(axis=0),
            feature,
            np.array(thresholds)[feature, np.arange(len(node_ids))],
            vote,
        )

    def _split_crowded(self, parts: RDD[tuple[Node, Cells]]) -> RDD[tuple[Node, Cells]]:
        """Split nodes from the roots down, one Spark job per level, until each is small enough for a single task."""
        max_cells = CELLS_PER_BRANCH

        def find_best_split(node: Node, histogram: np.ndarray) -> tuple:
            return node, [
                arr.item()
                for arr in self._decide(node.tree, np.array([node.number]), histogram)
            ]

        for depth in range(self.depths[-1] + 1):
            splits = (
                parts.filter(lambda part, depth=depth: len(part[0].above) == depth)
                .mapValues(
                    lambda cells: (
                        len(cells.places),
                        self._histogram(cells.bins, cells.drawn),
                    )
                )
                .reduceByKey(
                    lambda a, b: (a[0] + b[0], a[1] + b[1]),
                    math.ceil(parts.getNumPartitions() / 8),
                )
                .filter(
                    lambda node_stats, depth=depth: not depth
                    or node_stats[1][0] > max_cells
                )
                .map(
                    lambda node_stats: find_best_split(node_stats[0], node_stats[1][1])
                )
                .collectAsMap()
            )
            if not splits:
                break
            parts = parts.flatMap(partial(self._descend, splits))
        return parts

    def _descend(
        self, splits: Mapping[Node, Sequence[int]], part: tuple[Node, Cells]
    ) -> Iterator[tuple[Node, Cells]]:
        node, cells = part
        if node not in splits:
            yield part
            return
        is_split, feature, threshold, vote = splits[node]
        if not is_split or len(node.above) == self.depths[-1]:
            # A leaf's vote applies at all greater depths, so its blocks need not be shuffled to the same task.
            yield Node(
                node.tree,
                -cells.block,
                node.above + (vote,) * (self.depths[-1] + 1 - len(node.above)),
            ), cells
            return
        for side in (0, 1):
            if (in_child := (cells.bins[feature] > threshold) == side).any():
                yield Node(
                    node.tree, 2 * node.number + side, (*node.above, vote)
                ), cells.where(in_child)

    def _finish(
        self, branch: tuple[Node, Iterable[Cells]]
    ) -> Iterator[tuple[int, tuple]]:
        """Build one subtree locally and yield its votes, keyed by block.

        Each value holds the index of the smallest forest containing this tree, the cell indices and the votes by depth.
        """
        root, parts = branch[0], list(branch[1])
        bins, weights = np.hstack([part.bins for part in parts]), np.hstack(
            [part.drawn for part in parts]
        ).astype(float)
        cell_idx, node_idx, node_ids = (
            np.arange(bins.shape[1]),
            np.zeros(bins.shape[1], np.int64),
            np.array([root.number]),
        )
        votes = [np.full(len(cell_idx), vote, np.int32) for vote in root.above]
        while len(cell_idx) and len(votes) <= self.depths[-1]:
            histogram = self._histogram(bins, weights, node_idx, len(node_ids))
            is_split, feature, threshold, vote = self._decide(
                root.tree, node_ids, histogram
            )
            votes.append(votes[-1].copy())
            votes[-1][cell_idx] = vote[node_idx]
            active = np.flatnonzero(is_split[node_idx])
            cell_idx, node_idx, bins, weights = (
                values.take(active, axis=-1)
                for values in (cell_idx, node_idx, bins, weights)
            )
            node_idx = 2 * (np.cumsum(is_split) - 1)[node_idx] + (
                bins[feature[node_idx], np.arange(len(cell_idx))] > threshold[node_idx]
            )
            node_ids = (2 * node_ids[is_split, None] + [0, 1]).ravel()
        grid_votes = np.stack(
            [votes[min(depth, len(votes) - 1)] for depth in self.depths], axis=1
        )
        end_offsets = np.cumsum([len(part.places) for part in parts])
        for part, part_votes in zip(
            parts, np.split(grid_votes, end_offsets[:-1]), strict=True
        ):
            yield part.block, (
                bisect_right(self.sizes, root.tree),
                part.places,
                part_votes,
            )

    def _judge(self, block: tuple[np.ndarray, bytes]) -> np.ndarray:
        negatives, positives = pickle.loads(block[1])[1][self.fold, :, :, None]
        predicts_positive = (
            2 * block[0][:, : len(positives)].cumsum(axis=0)
            > VOTE_SCALE * np.array(self.sizes)[:, None, None]
        )
        return np.where(predicts_positive, positives, negatives).sum(axis=1)


def _add_votes(
    totals: np.ndarray, cast: tuple[int, np.ndarray, np.ndarray]
) -> np.ndarray:
    size_idx, cell_idx, votes = cast
    totals[size_idx, cell_idx] += votes
    return totals
