"""An FM-index (Ferragina and Manzini, 2000) over the word ids of one shard, with batched phrase search."""

from __future__ import annotations

import numpy as np

from tidemill.llm.arrays import lengths_to_offsets, expand_counts, is_run_start

PADDING = -1
_LOW_BIT_MASKS = np.array([(1 << n) - 1 for n in range(64)], np.uint64)


class RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self.before = lengths_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - self.before[-1]

    def get(self, pos: np.ndarray) -> np.ndarray:
        return (self.words[pos >> 6] >> (pos & 63).astype(np.uint64) & 1).astype(bool)

    def rank(self, pos: np.ndarray) -> np.ndarray:
        return self.before[pos >> 6] + np.bitwise_count(
            self.words[pos >> 6] & _LOW_BIT_MASKS[pos & 63]
        )


class WaveletTree:
    """A wavelet tree in the matrix layout (Claude and Navarro, 2012), with one bit vector per symbol bit.

    Levels start at the least significant bit, so the leaves are in symbol order. Descending from position ``i`` with
    symbol ``c`` therefore returns the number of smaller symbols plus the rank of ``c`` before ``i``.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self.levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(self, pos: np.ndarray, symbols: np.ndarray | None = None) -> np.ndarray:
        """Map ``pos`` to leaf positions by following ``symbols``, which default to the symbols stored at ``pos``."""
        for bit, level in enumerate(self.levels):
            ones_before = level.rank(pos)
            is_set = level.get(pos) if symbols is None else symbols >> bit & 1
            pos = np.where(is_set, level.zeros + ones_before, pos - ones_before)
        return pos


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``symbols`` must end with a 0 sentinel and contain no other 0."""
    size = len(symbols)
    width = max(1, int(symbols.max()).bit_length())
    prefix_length = min(63 // width, 4)
    padded = np.concatenate([symbols, np.zeros(prefix_length, np.int64)])
    keys = sum(
        padded[n : n + size] << width * (prefix_length - 1 - n)
        for n in range(prefix_length)
    )
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_new_key = is_run_start(keys[key_order])
        order[slots] = suffixes
        rank[suffixes] = np.maximum.accumulate(slots * is_new_key)
        tied = np.flatnonzero(~(is_new_key & np.append(is_new_key[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


class FMIndex:
    """The Burrows-Wheeler transform of positive ``symbols``, with every ``sample_rate``-th suffix position stored."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_rate == 0
        self.size = len(text)
        self.preceding = WaveletTree(text[suffixes - 1])
        self.sampled = RankBitVector(is_sampled)
        self.samples = suffixes.compress(is_sampled)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range that matches each row of ``phrases``, using backward search.

        Phrases may only contain indexed symbols. Shorter phrases must be padded with ``PADDING``.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size)
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((low < high) & (symbols != PADDING))
            low[active], high[active] = self.preceding.descend(
                np.stack([low[active], high[active]]), symbols[active]
            )
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of suffix array ``rows`` by applying LF-mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self.sampled.get(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self.preceding.descend(rows[~is_sampled])
            steps = steps + 1
        return positions

    def occurrences(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range index and start position of every occurrence in the ranges from :meth:`search`."""
        phrase_idx, offsets = expand_counts(high - low)
        return phrase_idx, self.locate(low[phrase_idx] + offsets)
