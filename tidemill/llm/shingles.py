"""Word shingle sets and their exact pairwise intersection sizes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tidemill.llm.arrays import GOLDEN_RATIO, distinct, is_run_start, splitmix64
from tidemill.llm.texts import WHITESPACE_TOKEN_PATTERN, TokenisedTexts

# Shingles that occur in at most this many sets are counted pairwise; more frequent ones use a matrix product.
RARE_SHINGLE_THRESHOLD = 16
CELLS_PER_STEP = 1 << 22


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words = TokenisedTexts.split(texts, WHITESPACE_TOKEN_PATTERN)
    counts = words.counts()
    starts = words.first + np.arange(len(words.first)) * (width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(words.starts)) + words.owners() * (width - 1)] = words.hashes()
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_RATIO
        hashes += padded[offset : offset + len(hashes)]
    hashes = splitmix64(hashes)
    ends = starts[:-1] + np.maximum(counts - width + 1, counts > 0)
    return [
        distinct(hashes[start:end])
        for start, end in zip(starts[:-1].tolist(), ends.tolist(), strict=True)
    ]


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Values on the diagonal are unspecified."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(shingle_set) for shingle_set in sets]
    )[order]
    shingle_ids = np.cumsum(is_run_start(shingles[order]), dtype=np.int32)
    doc_freqs = np.bincount(shingle_ids).astype(np.int32)[shingle_ids]
    sizes = np.zeros((len(sets), len(sets)), np.int32)

    rare_indices = np.flatnonzero(
        (doc_freqs > 1) & (doc_freqs <= RARE_SHINGLE_THRESHOLD)
    )
    padded = np.append(shingle_ids, np.int32(0))
    offset = 1
    while len(
        rare_indices := rare_indices[
            padded[rare_indices + offset] == shingle_ids[rare_indices]
        ]
    ):
        np.add.at(
            sizes.ravel(),
            set_ids[rare_indices] * len(sets) + set_ids[rare_indices + offset],
            np.int32(1),
        )
        offset += 1
    sizes = sizes + sizes.T

    set_ids = set_ids[doc_freqs > RARE_SHINGLE_THRESHOLD]
    col_indices = (
        np.cumsum(is_run_start(shingle_ids[doc_freqs > RARE_SHINGLE_THRESHOLD])) - 1
    )
    num_cols = col_indices.max(initial=-1) + 1
    chunk_size = max(1, CELLS_PER_STEP // len(sets))
    for start in range(0, num_cols, chunk_size):
        chunk = slice(*np.searchsorted(col_indices, [start, start + chunk_size]))
        incidence = np.zeros((len(sets), min(chunk_size, num_cols - start)), np.float32)
        incidence[set_ids[chunk], col_indices[chunk] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int32)
    return sizes
