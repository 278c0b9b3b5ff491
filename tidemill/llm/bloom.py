"""Bloom filters built with Spark, and filter cascades that are exact over a known universe (Larisch et al., 2017)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from tidemill.llm.arrays import GOLDEN_RATIO, hash_ranges, splitmix64
from tidemill.llm.texts import map_texts, to_utf8_buffers
from tidemill.workspace import materialize, short_lived_tables

# Filters are capped at 32 MB. Exceeding capacity raises the false positive rate but never causes false negatives.
MAX_BITS = 1 << 28


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes whose membership tests may return false positives."""

    words: np.ndarray
    probes: int

    @classmethod
    def build(
        cls, hashes: DataFrame, num_keys: int, bits_per_key: float
    ) -> BloomFilter:
        """Build a filter from a single-column DataFrame of ``num_keys`` hashes by ORing per-partition filters."""
        num_words = math.ceil(min(MAX_BITS, max(num_keys, 1) * bits_per_key) / 64)
        num_probes = min(
            max(round(math.log(2) * 64 * num_words / max(num_keys, 1)), 1), 12
        )

        def build_partial_filter(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_filter = cls(np.zeros(num_words, np.uint64), num_probes)
            for batch in batches:
                for probe in range(num_probes):
                    np.bitwise_or.at(
                        partial_filter.words,
                        *partial_filter._place(batch.column(0).to_numpy(), probe),
                    )
            nonzero_idx = np.flatnonzero(partial_filter.words)
            yield pa.record_batch(
                {
                    "word": nonzero_idx,
                    "bits": partial_filter.words[nonzero_idx].view(np.int64),
                }
            )

        partial_words = hashes.mapInArrow(
            build_partial_filter, "word bigint, bits bigint"
        )
        merged = (
            partial_words.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
        return cls(words.view(np.uint64), num_probes)

    def _place(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's word index and bit mask for the given probe."""
        mixed = splitmix64(
            hashes.view(np.uint64) + np.array([probe], np.uint64) * GOLDEN_RATIO
        )
        return ((mixed >> 32) * len(self.words) >> 32).view(np.int64), np.uint64(1) << (
            mixed & 63
        )

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        candidates = np.arange(len(hashes))
        for probe in range(self.probes):
            word_idx, bit_mask = self._place(hashes[candidates], probe)
            candidates = candidates.compress(self.words[word_idx] & bit_mask != 0)
        return candidates


def _hash_keys(keys: pa.Array, level: int) -> np.ndarray:
    """Hash keys with a per-level seed, so keys that collide at one level can be distinguished at another."""
    data, offsets = to_utf8_buffers(keys)
    return (
        hash_ranges(data, offsets[:-1], offsets[1:], seed=level).view(np.int64) + level
    )


def _build_level_filter(
    keys: DataFrame, num_keys: int, level: int, bits_per_key: float
) -> BloomFilter:
    hashes = map_texts(
        "key", lambda batch: pa.array(_hash_keys(batch, level)), "bigint"
    )
    return BloomFilter.build(keys.select(hashes.alias("hash")), num_keys, bits_per_key)


def _filter_by_level(keys: DataFrame, bloom: BloomFilter, level: int) -> DataFrame:
    broadcast_bloom = keys.sparkSession.sparkContext.broadcast(bloom)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                broadcast_bloom.value.passing(_hash_keys(batch["key"], level))
            )

    return keys.mapInArrow(filter_batches, "key string")


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade for exact membership tests over a known universe, using a few bits per member.

    Level 0 encodes the members. Level 1 encodes level 0's false positives from the rest of the universe, level 2
    encodes level 1's false positives among the members, and so on until a level has no false positives. A key is a
    member if it passes an odd number of levels.
    """

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, bits_per_key: float = 10
    ) -> BloomCascade:
        """Build a cascade from two DataFrames, each with a non-null string column ``key``.

        ``universe`` is scanned once and may contain duplicates.
        """
        if bits_per_key < 1:
            raise ValueError("a cascade needs at least one bit per key")
        levels: list[BloomFilter] = []
        with short_lived_tables(members.sparkSession):
            included, excluded = materialize(
                members.select("key").distinct()
            ), universe.select("key")
            while count := included.count():
                if count > MAX_BITS:
                    raise ValueError(
                        f"a level of {count} keys does not fit a filter of {MAX_BITS} bits"
                    )
                level = len(levels)
                levels.append(_build_level_filter(included, count, level, bits_per_key))
                false_positives = _filter_by_level(excluded, levels[-1], level)
                if level == 0:
                    false_positives = false_positives.distinct().join(
                        included, "key", "left_anti"
                    )
                included, excluded = materialize(false_positives), included
        return cls(tuple(levels))

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Test each key for membership. Results are exact for members and for keys in the universe."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level, bloom in enumerate(self.levels):
            candidates = candidates[
                bloom.passing(_hash_keys(keys.take(candidates), level))
            ]
            is_member[candidates] = level % 2 == 0
        return is_member
