"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source is treated as a stream of documents in seeded random order, repeated until it reaches its target and
split into blocks of words. This gives an exact block quota per source. The tree allocates the quotas to output
shards: each node assigns a multivariate hypergeometric sample of its blocks to its left child and the remainder to
its right child, matching the distribution of a global shuffle. Each leaf receives a disjoint range of every source's
permuted blocks and shuffles their documents locally.

Every node has its own seed, so a task can compute its shards from the root without coordinating with other tasks,
and the mix is deterministic across reruns and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    col,
    explode,
    expr,
    least,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tidemill.llm.arrays import expand_counts
from tidemill.llm.frames import (
    broadcast_if_small,
    column,
    unused_column_names,
    with_exclusive_prefix_sum,
)
from tidemill.llm.texts import WHITESPACE_TOKEN_PATTERN, TokenisedTexts, map_texts
from tidemill.operators.partitioning import shuffle_partition_count
from tidemill.workspace import materialize, create_small_dataframe

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

MAX_SOURCES = 200_000
# NumPy's hypergeometric sampler requires a population below one billion.
MAX_BLOCKS = 900_000_000
RUNS_PER_TASK = 4
SHARDS_PER_TASK = 512


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], share: float, max_epochs: float
) -> list[float]:
    """Allocate ``share`` of all words by weight, capping sources at ``max_epochs`` and redistributing the excess."""
    if min(weights, default=0) < 0 or share < 0 or max_epochs <= 0:
        raise ValueError(
            "weights and share must not be negative, and max_epochs must be positive"
        )
    words_left = Fraction(share) * sum(sizes)
    weight_left = sum(map(Fraction, weights))
    targets = [0.0] * len(sizes)
    size_weight_ratios = [
        (size / Fraction(weights[i]), i) for i, size in enumerate(sizes) if weights[i]
    ]
    for _, i in sorted(size_weight_ratios):
        target = min(
            Fraction(max_epochs) * sizes[i],
            words_left * Fraction(weights[i]) / weight_left,
        )
        targets[i], words_left, weight_left = (
            float(target),
            words_left - target,
            weight_left - Fraction(weights[i]),
        )
    return targets


@dataclass(frozen=True)
class SplittingTree:
    """Assigns ``quotas[s]`` blocks from each source ``s`` to shards that differ in size by at most one block."""

    quotas: np.ndarray
    shards: int
    seed: int

    def _blocks_before(self, shard: int) -> int:
        return shard * int(self.quotas.sum()) // self.shards

    def leaves(
        self, shard_range: range
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each requested shard's id, its sources, and the start and length of its block range per source."""
        stack = [
            (
                0,
                self.shards,
                np.arange(len(self.quotas)),
                np.zeros_like(self.quotas),
                self.quotas,
            )
        ]
        while stack:
            low, high, sources, starts, counts = stack.pop()
            if high <= shard_range.start or shard_range.stop <= low:
                continue
            sources = sources[counts > 0]
            starts = starts[counts > 0]
            counts = counts[counts > 0]
            if high - low == 1:
                yield low, sources, starts, counts
                continue
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left = rng.multivariate_hypergeometric(
                counts, self._blocks_before(middle) - self._blocks_before(low)
            )
            stack += (middle, high, sources, starts + left, counts - left), (
                low,
                middle,
                sources,
                starts,
                left,
            )

    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a stride and shift per source such that ``(stride * i + shift) % quota`` permutes its blocks."""
        sizes = np.maximum(self.quotas, 1)
        strides, shifts = np.random.default_rng(self.seed).integers(
            sizes, size=(2, len(sizes))
        )
        while (not_coprime := np.gcd(strides, sizes) > 1).any():
            strides += not_coprime
        return strides, shifts

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``(source_no, block, shard)`` assignments for batches of consecutive shard ids."""
        strides, shifts = self._permutations()
        for batch in batches:
            first_shard = batch["id"][0].as_py()
            for shard, sources, starts, counts in self.leaves(
                range(first_shard, first_shard + batch.num_rows)
            ):
                source_idx, offsets = expand_counts(counts)
                source = sources[source_idx]
                block = (
                    strides[source] * (starts[source_idx] + offsets) + shifts[source]
                ) % self.quotas[source]
                yield pa.record_batch(
                    {
                        "source_no": source,
                        "block": block,
                        "shard": np.full(len(block), shard),
                    }
                )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a weighted mix of sources.

    ``documents`` has one ``(id, source, size, source_size, target)`` row per document. ``draws`` has one
    ``(id, source, size, epoch, words, shard, position)`` row each time a document is sampled. ``words`` is less than
    ``size`` only for the sample that completes a source's target.
    """

    documents: DataFrame
    draws: DataFrame

    def words_taken(self) -> DataFrame:
        """Return ``documents`` with a ``taken`` column counting the words sampled from each across all epochs."""
        join_key = struct("id", "source").alias("key")
        word_counts = self.draws.groupBy(join_key).agg(F.sum("words").alias("taken"))
        return (
            self.documents.select("*", join_key)
            .join(word_counts, "key", "left")
            .drop("key")
            .fillna(0, "taken")
        )


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(TokenisedTexts.split(texts, WHITESPACE_TOKEN_PATTERN).counts())


def _source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], list[int]]:
    """Collect the sources and their word counts, sorted by code point with nulls last."""
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"a mix weighs at most {MAX_SOURCES} sources; group them first"
        )
    return [row[0] for row in totals], [row[1] for row in totals]


def _stream_order(key: Column, seed: int) -> tuple[Column, Column]:
    """Return the sort keys for a source's stream: a seeded hash, then ``key`` as the tiebreaker."""
    return xxhash64(lit(seed), key), key


def _sample_streams(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Sample each source's stream up to its word ``quota``, assigning each sample to the block of its first word."""
    num_runs = RUNS_PER_TASK * shuffle_partition_count(documents.sparkSession)
    sort_keys = _stream_order(col("id"), seed)
    streams = with_exclusive_prefix_sum(
        documents.where("size > 0"),
        "source_no",
        *sort_keys,
        col("size"),
        "start",
        runs=num_runs,
    )
    return (
        streams.where("start < quota")
        .withColumn(
            "epoch",
            explode(sequence(lit(0), expr("(quota - 1 - start) div source_size"))),
        )
        .withColumn("start", col("start") + col("epoch") * col("source_size"))
        .withColumn("words", least("size", col("quota") - col("start")))
        .withColumn("block", expr(f"start div {block_words}"))
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 512,
    shard_blocks: int = 128,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, meeting each source's target to the nearest word.

    ``weights`` is either a mapping from source to weight (default 0) or a function that returns weights for the
    sorted sources. Each shard holds about ``shard_blocks`` blocks of ``block_words`` words. The block size grows if
    the block count would exceed ``MAX_BLOCKS``, which affects only sample placement. The text column is scanned once
    and never shuffled.

    A null source is treated as a separate source. Null and empty texts have size 0 and are never sampled. Rows with
    the same id (including null) and source are aggregated into one document. Other columns are ignored, and empty
    input produces an empty mix.
    """
    spark = docs.sparkSession
    word_count = map_texts(column(text_col), _count_words, "bigint")
    row_sizes = docs.select(
        column(id_col).alias("id"),
        column(source_col).alias("source"),
        word_count.alias("size"),
    )
    doc_sizes = materialize(
        row_sizes.groupBy("id", "source").agg(F.sum("size").alias("size"))
    )

    sources, source_sizes = _source_sizes(doc_sizes)
    source_weights = (
        weights(sources)
        if callable(weights)
        else [weights.get(source, 0) for source in sources]
    )
    targets = capped_targets(source_sizes, source_weights, share, max_epochs)
    quotas = [round(target) for target in targets]
    source_targets = create_small_dataframe(
        spark,
        zip(range(len(sources)), sources, source_sizes, targets, quotas, strict=True),
        "source_no bigint, name string, source_size bigint, target double, quota bigint",
    )
    documents = doc_sizes.join(
        broadcast(source_targets), col("source").eqNullSafe(col("name"))
    )

    block_words = max(block_words, math.ceil(sum(quotas) / MAX_BLOCKS))
    block_quotas = -(-np.array(quotas, np.int64) // block_words)
    tree = SplittingTree(
        block_quotas, math.ceil(block_quotas.sum() / shard_blocks), seed
    )
    num_partitions = min(
        shuffle_partition_count(spark), tree.shards // SHARDS_PER_TASK + 1
    )
    shard_ids = spark.range(tree.shards, numPartitions=num_partitions)
    blocks = shard_ids.mapInArrow(
        tree.deal, "source_no bigint, block bigint, shard bigint"
    )

    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "epoch", "id"), "source_no", "start"
    )
    # Force a sort-merge join: the optimiser estimates the size of blocks from shard_ids and would broadcast it.
    samples = _sample_streams(documents, block_words, seed).join(
        blocks.hint("merge"), ["source_no", "block"]
    )
    samples = samples.withColumn("position", row_number().over(shard_window) - 1)
    return MixPlan(
        documents.select("id", "source", "size", "source_size", "target"),
        samples.select("id", "source", "size", "epoch", "words", "shard", "position"),
    )


def _replicate_sampled_rows(
    docs: DataFrame, samples: DataFrame, seed: int, id_col: str, source_col: str
) -> DataFrame:
    """Emit each row once per sample. Samples are a prefix of a source's stream, so the last determines all counts."""

    def build_sort_key(key: Column) -> Column:
        shuffle_key, tiebreaker = _stream_order(key, seed)
        return struct(shuffle_key.alias("shuffle_key"), tiebreaker.alias("tie"))

    key_col, last_col, copy_col = unused_column_names(docs, "source", "last", "copy")
    last_samples = samples.groupBy("source").agg(
        F.max(struct("epoch", build_sort_key(col("id")).alias("place")))
    )
    # Safe to broadcast: one row per source, so at most MAX_SOURCES rows.
    last_samples = broadcast(materialize(last_samples.toDF(key_col, last_col)))
    num_copies = col(last_col)["epoch"].cast("int") + (
        build_sort_key(column(id_col)) <= col(last_col)["place"]
    ).cast("int")
    return (
        docs.join(last_samples, column(source_col).eqNullSafe(col(key_col)))
        .withColumn(copy_col, explode(array_repeat(lit(0), num_copies)))
        .drop(key_col, last_col, copy_col)
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    *,
    output: str | None = "draw",
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    **options,
) -> DataFrame:
    """Return one row of ``docs`` per sample, with an ``(epoch, shard, position)`` struct in ``output`` if it is set.

    With ``output=None``, the same rows are returned and the text is never shuffled, regardless of corpus size.

    Documents are never truncated: the one that completes a target is included if at least half of it is needed. An
    existing ``output`` column is overwritten and all other columns are preserved. See :func:`plan_mix` for
    ``options`` and the handling of nulls, empty texts and duplicate ids.
    """
    plan = plan_mix(
        docs,
        weights,
        seed=seed,
        id_col=id_col,
        text_col=text_col,
        source_col=source_col,
        **options,
    )
    samples = plan.draws.where("2 * words >= size")
    non_empty_docs = docs.where(column(text_col).rlike(WHITESPACE_TOKEN_PATTERN))
    if not output:
        return _replicate_sampled_rows(
            non_empty_docs, samples, seed, id_col, source_col
        )
    key_col, sample_col = unused_column_names(docs, "key", "draw")
    placement = struct("epoch", "shard", "position")
    samples = materialize(
        samples.select(
            struct("id", "source").alias(key_col), placement.alias(sample_col)
        )
    )
    keyed = non_empty_docs.withColumn(
        key_col, struct(column(id_col).alias("id"), column(source_col).alias("source"))
    )
    return (
        keyed.join(broadcast_if_small(samples), key_col)
        .withColumn(output, col(sample_col))
        .drop(key_col, sample_col)
    )
