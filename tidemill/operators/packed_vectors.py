"""Compact TF-IDF vector encoding (two or three bytes per term) for searches that shuffle a vector once per term.

Term IDs are assigned in descending order of document frequency. A packed vector stores its ascending term IDs as
deltas, each followed by the term count unless that is 1. All values are varints with seven data bits per byte. A
vector's tail (a given term and all more common ones) is therefore a prefix of its bytes.
The encoding is lossless: weights are reconstructed exactly from the counts, the terms' IDF and the vector's ``norm``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The high bit of each byte is the varint continuation bit. The low bit of a value marks it as a count, not a delta.
BITS, GOES_ON = 7, 0x80


class Entries(NamedTuple):
    """Decoded vector entries, rarest term first. ``tails`` holds the prefix length in bytes through each entry."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    tails: np.ndarray


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes))


def pack(terms: pa.Array, counts: pa.Array) -> pa.Array:
    """Encode arrays of ascending term IDs and their counts as packed binary vectors."""
    offsets = _offsets(terms.value_lengths().to_numpy())
    term_ids, counts = (
        array.flatten().to_numpy().astype(np.int64) for array in (terms, counts)
    )
    deltas = np.diff(term_ids, prepend=0)
    vector_starts = offsets[offsets < len(term_ids)]
    deltas[vector_starts] = term_ids[vector_starts]
    values = np.stack([2 * deltas, 2 * counts + 1], axis=1).ravel()
    sizes = 1 + np.searchsorted(1 << np.arange(BITS, 63, BITS), values, side="right")
    sizes[1::2] *= counts != 1
    starts = _offsets(sizes)
    byte_idx = np.arange(starts[-1]) - np.repeat(starts[:-1], sizes)
    data = (np.repeat(values, sizes) >> BITS * byte_idx) % GOES_ON + GOES_ON * (
        byte_idx + 1 < np.repeat(sizes, sizes)
    )
    buffers = starts[2 * offsets].astype(np.int32), data.astype(np.uint8)
    return pa.Array.from_buffers(
        pa.binary(), len(terms), [None, *map(pa.py_buffer, buffers)]
    )


@dataclass(frozen=True)
class Rarities:
    """A run-length encoded lookup from term ID to ``idf``. ``firsts`` holds the first term ID of each run.

    There is one run per distinct document frequency, so at most ``sqrt(2 * n)`` runs for a corpus with ``n`` entries.
    """

    firsts: np.ndarray
    idf: np.ndarray

    @classmethod
    def of(cls, vocab_df: DataFrame) -> Rarities:
        """Build the lookup from ``(number, idf)`` rows numbered in descending order of document frequency."""
        runs = (
            vocab_df.groupBy("idf")
            .agg(F.min("number").alias("first"))
            .toArrow()
            .sort_by("first")
        )
        return cls(runs["first"].to_numpy(), runs["idf"].to_numpy())

    def unpack(self, rows: pa.RecordBatch) -> Entries:
        """Decode full vectors or tails from the ``packed`` and ``norm`` columns."""
        packed = rows["packed"].cast(pa.large_binary())
        bounds = np.frombuffer(
            packed.buffers()[1], np.int64, len(packed) + 1, 8 * packed.offset
        )
        data = np.frombuffer(packed.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        ends = np.flatnonzero(data < GOES_ON) + 1
        values = data[ends - 1].astype(np.int64)
        sizes = np.diff(ends, prepend=0)
        for bytes_from_end in range(2, sizes.max(initial=0) + 1):
            pending = np.flatnonzero(sizes >= bytes_from_end)
            values[pending] = (
                values[pending] << BITS | data[ends[pending] - bytes_from_end] - GOES_ON
            )
        delta_idx = np.flatnonzero(values & 1 == 0)
        next_values = np.append(values, 0)[delta_idx + 1]
        counts = np.where(next_values & 1, next_values >> 1, 1)
        ends = ends[delta_idx + (next_values & 1)]
        offsets = np.searchsorted(ends, bounds, side="right")
        delta_sums = _offsets(values[delta_idx] >> 1)
        row_idx = np.repeat(np.arange(len(packed)), np.diff(offsets))
        reversed_idx = (offsets[:-1] + offsets[1:] - 1)[row_idx] - np.arange(
            len(row_idx)
        )
        terms = delta_sums[reversed_idx + 1] - delta_sums[offsets][row_idx]
        weights = (
            counts[reversed_idx]
            * self.idf[np.searchsorted(self.firsts, terms, side="right") - 1]
        )
        return Entries(
            offsets,
            terms,
            weights / rows["norm"].to_numpy()[row_idx],
            ends[reversed_idx] - bounds[row_idx],
        )
