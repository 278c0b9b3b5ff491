"""Deterministic train/test splits, folds, samples and mini-batches.

Every assignment depends only on the seed and the row keys, so results are stable across task retries and
independent of row order and storage layout.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    explode,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    substring,
    when,
)

from tidemill.functions.hashing import seeded_digest, seeded_hash
from tidemill.functions.numeric import sum_columns
from tidemill.operators.joins import lookup_join
from tidemill.operators.ordering import number_rows, number_rows_per_group, top_rows
from tidemill.operators.quantiles import compute_extents, values_at_ranks
from tidemill.workspace import materialize

TRAIN, TEST = "train", "test"
DIGITS_PER_PASS = 3
DIGEST_LENGTH = 32
# Above this many candidate rows, several more passes are needed, so materialize them to avoid rescanning the table.
SET_ASIDE_FROM = 1000


@dataclass(frozen=True)
class Split:
    """A DataFrame with a ``split`` column, plus train and test row counts per class (class 0 if unlabelled)."""

    rows: DataFrame
    train_sizes: dict[Any, int]
    test_sizes: dict[Any, int]

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.where(col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        """The held-out rows."""
        return self.rows.where(col("split") == TEST)

    @property
    def train_size(self) -> int:
        """The number of training rows."""
        return sum(self.train_sizes.values())

    def trains_on(self, classes: Sequence) -> bool:
        """Return whether every class in ``classes`` has at least one training row."""
        return all(self.train_sizes.get(class_id, 0) > 0 for class_id in classes)


def _test_size(row_count: int, share: float) -> int:
    return math.ceil(row_count * Fraction(str(share)))


def _per_class(label: Column, class_values: dict) -> Column:
    return coalesce(
        *(when(label == class_id, value) for class_id, value in class_values.items()),
        lit(None),
    )


def _prefix_counts(digests: DataFrame, length: int) -> dict[Any, dict[str, int]]:
    """Count rows per class and digest prefix, in prefix order.

    Callers must filter ``digests`` so that at most ``DIGITS_PER_PASS`` prefix digits vary within a class.
    """
    counts = digests.groupBy("class", substring("digest", 1, length)).count().toArrow()
    histograms = defaultdict(dict)
    for class_id, prefix, n in sorted(zip(*counts.to_pydict().values(), strict=True)):
        histograms[class_id][prefix] = n
    return histograms


def _locate_rank(histogram: dict[str, int], rank: int) -> tuple[str, int]:
    """Return the prefix containing the row at the one-based ``rank``, and the row's rank within that prefix."""
    for prefix, n in histogram.items():
        if rank <= n:
            return prefix, rank
        rank -= n
    raise RuntimeError("the table changed while it was being split")


def _digests_at_ranks(
    digests: DataFrame, histograms: dict, ranks: dict[Any, int]
) -> dict[Any, str]:
    """Refine the initial histograms to find a cutoff digest per class with exactly ``rank`` rows at or below it."""
    cutoffs, length = {}, DIGITS_PER_PASS
    while True:
        prefixes, pending_ranks = {}, {}
        for class_id, rank in ranks.items():
            prefix, rank_in_prefix = _locate_rank(histograms[class_id], rank)
            if (
                rank_in_prefix == histograms[class_id][prefix]
                or length >= DIGEST_LENGTH
            ):
                cutoffs[class_id] = prefix.ljust(DIGEST_LENGTH, "f")
            else:
                prefixes[class_id], pending_ranks[class_id] = prefix, rank_in_prefix
        if not prefixes:
            return cutoffs
        digests = digests.where(
            col("digest").startswith(_per_class(col("class"), prefixes))
        )
        if (
            max(histograms[class_id][prefix] for class_id, prefix in prefixes.items())
            > SET_ASIDE_FROM
        ):
            digests = materialize(digests)
        ranks = pending_ranks
        length = length + DIGITS_PER_PASS
        histograms = _prefix_counts(digests, length)


def split_rows(
    df: DataFrame,
    keys: Sequence[str],
    seed: int,
    test_fraction: float = 0.25,
    label: str | None = None,
    classes: Sequence = (0,),
) -> Split:
    """Hold out exactly ``ceil(test_fraction * n)`` rows: those whose keys have the lowest seeded digests.

    If ``label`` is given, the split is stratified over ``classes`` and rows of other classes are dropped. The cutoff
    digest is found by counting progressively longer digest prefixes. Each row is then compared with the cutoff, so
    the rows themselves are never sorted or shuffled.
    """
    digest = seeded_digest(seed, *keys)
    stratum = col(label) if label else lit(0)
    df = df.where(stratum.isin(*classes))
    digests = df.select(stratum.alias("class"), digest.alias("digest"))
    histograms = _prefix_counts(digests, DIGITS_PER_PASS)
    class_sizes = {
        class_id: sum(histogram.values()) for class_id, histogram in histograms.items()
    }
    test_sizes = {
        class_id: _test_size(n, test_fraction) for class_id, n in class_sizes.items()
    }
    cutoffs = _digests_at_ranks(
        digests, histograms, {class_id: n for class_id, n in test_sizes.items() if n}
    )
    split_df = df.withColumn(
        "split", when(digest <= _per_class(stratum, cutoffs), TEST).otherwise(TRAIN)
    )
    return Split(
        split_df,
        {class_id: n - test_sizes[class_id] for class_id, n in class_sizes.items()},
        test_sizes,
    )


def split_stratified(
    df: DataFrame, key: str, label: str, seed: int, test_fraction: float = 0.25
) -> DataFrame:
    """Return the labelled rows with a stratified ``split`` column, for any number of classes.

    Exactly ``ceil(test_fraction * n)`` rows are held out in total, allocated proportionally across classes using
    the largest remainder method.
    """
    ranked = number_rows_per_group(
        df.where(col(label).isNotNull()), label, [seeded_hash(seed, key), key], "_rank"
    )
    row_count = df.where(col(label).isNotNull()).count()
    test_count = _test_size(row_count, test_fraction)
    numerator = f"CAST(group_rows AS DECIMAL(18, 0)) * {test_count}"
    allocations = ranked.where(col("_rank") == 0).selectExpr(
        label,
        f"{numerator} DIV {row_count or 1} AS quota",
        f"{numerator} % {row_count or 1} AS remainder",
    )
    allocations = number_rows(
        allocations, [desc("remainder"), seeded_hash(seed, label), label], "turn"
    )
    shortfall = test_count - (allocations.agg(F.sum("quota")).first()[0] or 0)
    quotas = allocations.select(
        label, (col("quota") + (col("turn") < shortfall).cast("int")).alias("_quota")
    )
    split = when(col("_rank") < col("_quota"), TEST).otherwise(TRAIN)
    return lookup_join(ranked, quotas, label, row_id=key).select(
        *df.columns, split.alias("split")
    )


def assign_folds(
    df: DataFrame, key: str, label: str, classes: Sequence, num_folds: int = 5
) -> DataFrame:
    """Add a ``fold`` column, stratified over ``classes``.

    Within each class, row ``i`` of ``n`` in key order is assigned to fold ``num_folds * i // n``. Only the fold
    boundary keys are looked up, so the rows are not shuffled.
    """
    df = df.where(col(label).isin(*classes))
    keys_df = df.select(col(label).alias("series"), col(key).alias("value"))
    extents = compute_extents(keys_df)
    boundary_ranks = {
        class_id: [
            rank
            for fold in range(num_folds)
            if (rank := -(-fold * extent.n // num_folds)) < extent.n
        ]
        for class_id, extent in extents.items()
    }
    boundary_keys = values_at_ranks(keys_df, extents, boundary_ranks)
    fold_numbers = {
        class_id: sum_columns(
            (col(key) >= boundary_keys[class_id, rank]).cast("int") for rank in ranks
        )
        for class_id, ranks in boundary_ranks.items()
    }
    return df.withColumn("fold", _per_class(col(label), fold_numbers).cast("int") - 1)


def sample_rows(
    df: DataFrame, key: str, n: int, seed: int, *, replace: bool = False
) -> DataFrame:
    """Sample exactly ``n`` rows in one pass, numbered in the ``draw`` column.

    When sampling without replacement, all rows are returned if there are fewer than ``n``.
    """
    if not replace:
        return top_rows(df, [seeded_hash(seed, key), key], n, "draw")
    row = struct(*df.columns)
    samples = array(
        *(min_by(row, seeded_hash(seed, lit(draw), key)) for draw in range(n))
    )
    sampled_df = df.agg(samples.alias("rows")).select(
        posexplode(array_compact("rows")).alias("draw", "row")
    )
    return sampled_df.select("row.*", (col("draw") + 1).alias("draw"))


def shuffle_order(seed: int, epoch: Column, *keys: str) -> Column:
    """Return a row's pseudorandom sort key for the given epoch."""
    return seeded_hash(seed, epoch, *keys)


def shard_index(sort_key: Column, shards: int) -> Column:
    """Map a row's sort key to a shard index."""
    return pmod(sort_key, lit(shards)).cast("int")


def assign_batches(
    df: DataFrame, key: str, epochs: int, shards: int, batch_size: int, seed: int
) -> DataFrame:
    """Return ``(epoch, key, shard, batch, slot)`` rows, reshuffling each epoch and splitting shards into batches."""
    sort_key = shuffle_order(seed, col("epoch"), key)
    position = (
        row_number().over(Window.partitionBy("epoch", "shard").orderBy(sort_key, key))
        - 1
    )
    return (
        df.select(explode(sequence(lit(1), lit(epochs))).alias("epoch"), key)
        .withColumn("shard", shard_index(sort_key, shards))
        .withColumn("place", position)
        .selectExpr(
            "epoch",
            key,
            "shard",
            f"place DIV {batch_size} AS batch",
            f"place % {batch_size} AS slot",
        )
    )
