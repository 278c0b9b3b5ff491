"""NumPy helpers for code that runs on executors."""

from __future__ import annotations

import numpy as np

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijection on 64-bit values in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and position within its group, given ``counts[i]`` items in group ``i``."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - lengths_to_offsets(counts)[group_idx]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range ``data[starts[i]:ends[i]]``, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunk_counts = np.maximum((ends - starts + 7) >> 3, 1)
    range_idx, chunk_idx = expand_counts(chunk_counts)
    byte_offsets = starts[range_idx] + 8 * chunk_idx
    remaining_bytes = ends[range_idx] - byte_offsets
    values = uint64_view[byte_offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    values += remaining_bytes.view(np.uint64) * (splitmix64(np.array([seed])) | 1)
    return np.add.reduceat(splitmix64(values), lengths_to_offsets(chunk_counts)[:-1])
