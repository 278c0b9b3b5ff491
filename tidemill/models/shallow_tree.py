"""A shallow, interpretable decision tree for a binary label, trained level by level from aggregated counts.

MLlib merges sibling leaves that predict the same class. On imbalanced data this can prune every split, even though
the splits show where the minority class is concentrated. This tree keeps every split with positive information gain.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    flatten,
    lit,
    log2,
    percentile_approx,
    posexplode,
    when,
)

from tidemill.models.logistic import with_decision
from tidemill.operators.ordering import top_rows_per_group
from tidemill.workspace import cached, create_small_dataframe

NODE_SCHEMA = "node_id int, feature_index int, threshold double, n bigint, positives bigint, entropy double, prediction int"
QUANTILES_PER_CLASS = 128
# Minimum information gain in bits per row. Anything smaller is floating-point noise.
MIN_GAIN = 1e-12


@dataclass(frozen=True)
class ShallowTree:
    """A fitted decision tree rooted at node 1.

    Rows at node ``k`` go to ``2k`` if their feature value is at most the threshold, otherwise to ``2k + 1``.
    ``splits`` maps each internal node to its feature index and threshold. ``counts`` maps every node to its total and
    positive training row counts.
    """

    features: Column
    splits: Mapping[int, tuple[int, float]]
    counts: Mapping[int, tuple[int, int]]

    def _at_leaf(self, values: Mapping[int, object], node: int = 1) -> Column:
        if node not in self.splits:
            return lit(values[node])
        feature, threshold = self.splits[node]
        left, right = (
            self._at_leaf(values, child) for child in (2 * node, 2 * node + 1)
        )
        return when(self.features[feature] <= threshold, left).otherwise(right)

    def leaf(self) -> Column:
        """Return an expression for each row's leaf node ID."""
        return self._at_leaf({node: node for node in self.counts})

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` (of class 1) and ``prediction`` columns."""
        positive_rates = {
            node: positives / n for node, (n, positives) in self.counts.items()
        }
        return with_decision(
            df.withColumn("probability", self._at_leaf(positive_rates))
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per node, matching ``NODE_SCHEMA``."""

        def build_row(node: int, n: int, positives: int) -> tuple:
            entropy = sum(
                count / n * math.log2(n / count)
                for count in (positives, n - positives)
                if count
            )
            return (
                node,
                *self.splits.get(node, (None, None)),
                n,
                positives,
                entropy,
                int(2 * positives > n),
            )

        return create_small_dataframe(
            spark,
            [build_row(node, *self.counts[node]) for node in sorted(self.counts)],
            NODE_SCHEMA,
        )


def _candidate_thresholds(
    train_df: DataFrame, features: Column, label: str
) -> list[np.ndarray]:
    """Return each feature's candidate split thresholds, one on either side of every per-class quantile.

    Computing quantiles per class gives the minority class the same resolution as the majority class.
    """
    probabilities = np.linspace(0, 1, QUANTILES_PER_CLASS + 1).tolist()
    values_df = train_df.select(label, posexplode(features).alias("feature", "value"))
    per_class_df = values_df.groupBy("feature", label).agg(
        percentile_approx("value", probabilities).alias("cuts")
    )
    quantiles = (
        row[1]
        for row in sorted(
            per_class_df.groupBy("feature").agg(flatten(collect_list("cuts"))).collect()
        )
    )
    return [np.union1d(values, np.nextafter(values, -np.inf)) for values in quantiles]


def _bin_features(
    train_df: DataFrame, features: Column, thresholds: list[np.ndarray]
) -> DataFrame:
    """Add a ``_bins`` array of bin indices: for each feature, the number of thresholds below the row's value."""
    input_cols = [f"_value_{i}" for i in range(len(thresholds))]
    bin_edges = [
        [-math.inf, *np.nextafter(cut_points[:-1], np.inf) + 0.0, math.inf]
        for cut_points in thresholds
    ]
    bucketizer = Bucketizer(
        splitsArray=bin_edges,
        inputCols=input_cols,
        outputCols=[f"{name}_bin" for name in input_cols],
    )
    # Adding zero normalises -0.0 to 0.0, which Bucketizer would otherwise treat as different values.
    binned_df = bucketizer.transform(
        train_df.withColumns(
            {name: features[i] + 0.0 for i, name in enumerate(input_cols)}
        )
    )
    return binned_df.select(
        *train_df.columns,
        array(*bucketizer.getOutputCols()).cast("array<int>").alias("_bins"),
    )


def _bits(n: Column, positives: Column) -> Column:
    """Return a group's label entropy in bits, multiplied by its row count."""
    return sum(
        when(count > 0, count * log2(n / count)).otherwise(0.0)
        for count in (positives, n - positives)
    )


def _find_best_splits(
    binned_df: DataFrame, node: Column, label: str, first_node: int
) -> list:
    """Return the best split for each node from ``first_node`` onwards whose gain exceeds ``MIN_GAIN``.

    Each row holds the node, the split's feature and bin, and the left child's total and positive row counts.
    """
    exploded_df = binned_df.select(
        node.alias("node"), label, posexplode("_bins").alias("feature", "bin")
    )
    by_bin = exploded_df.where(col("node") >= first_node).groupBy(
        "node", "feature", "bin"
    )
    window = Window.partitionBy("node", "feature")
    n, positives = (F.sum(name).over(window) for name in ("n", "positives"))
    left_n, left_positives = (
        F.sum(name).over(window.orderBy("bin")) for name in ("n", "positives")
    )
    gain = (
        _bits(n, positives)
        - _bits(left_n, left_positives)
        - _bits(n - left_n, positives - left_positives)
    ) / n
    splits_df = by_bin.agg(
        F.count("*").alias("n"), F.sum(label).alias("positives")
    ).select(
        "node",
        "feature",
        "bin",
        left_n.alias("n"),
        left_positives.alias("positives"),
        gain.alias("gain"),
    )
    best_df = top_rows_per_group(
        splits_df.where(col("gain") > MIN_GAIN),
        "node",
        [desc("gain"), "feature", "bin"],
        1,
    )
    return best_df.drop("gain", "place").collect()


def fit_shallow_tree(
    train_df: DataFrame, features: Column, label: str, max_depth: int
) -> ShallowTree:
    """Fit a tree by information gain, using one aggregation per level.

    ``train_df`` must be non-empty and its feature values must be finite.
    """
    thresholds = _candidate_thresholds(train_df, features, label)
    binned_df = _bin_features(train_df, features, thresholds)
    with cached(binned_df):
        splits = {}
        counts = {1: tuple(binned_df.agg(F.count("*"), F.sum(label)).first())}
        for depth in range(max_depth):
            leaf = ShallowTree(features, splits, counts).leaf()
            for node, feature, last_bin, n, positives in _find_best_splits(
                binned_df, leaf, label, first_node=1 << depth
            ):
                splits[node] = feature, float(thresholds[feature][last_bin])
                counts[2 * node] = n, positives
                counts[2 * node + 1] = counts[node][0] - n, counts[node][1] - positives
    return ShallowTree(features, splits, counts)
