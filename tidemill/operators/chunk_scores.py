"""Executor-side scoring for :mod:`tidemill.operators.similarity`: dot products of vector tails in bounded chunks.

Each row holds a document's ``packed`` tail at one term (or its full vector if ``whole`` is set) and the vector's
``norm``. Rows marked ``indexed`` are the chunk's candidates, and rows with a ``floor`` (minimum similarity) are probes.
Input must be sorted by ``TASK_KEYS``, with the indexed rows first and ordered by ``doc``. Many small tasks are scored
in one vectorised pass.

Searches with a single global threshold send tiles instead, which this module splits into chunks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tidemill.operators.packed_vectors import Entries, Rarities

TASK_KEYS = ("term", "chunk", "block")
TILE_KEYS = ("term", "low", "high")
SCORES_SCHEMA = "doc bigint, other bigint, similarity double"
SCORES_AT_ONCE = 1 << 17
ROWS_PER_BATCH = 1 << 13
# Sentinel gap value for when a vector has no rarer term.
RAREST = -1

# Similarities are compared after rounding to nine decimals, so floating-point summation order cannot break ties.
SIMILARITY_SCALE = 1e9


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


class _Tails:
    """Each tail's ``leading`` weight and remaining entries, with a ``(task, term)`` inverted index of chunk entries."""

    def __init__(
        self, entries: Entries, whole: bool, task_ids: np.ndarray, indexed: np.ndarray
    ):
        leading_offsets = [] if whole else entries.offsets[:-1]
        self.leading = (
            np.zeros(len(task_ids)) if whole else entries.weights[leading_offsets]
        )
        self.sizes = np.diff(entries.offsets) - (not whole)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.weights = np.delete(entries.weights, leading_offsets)
        self.row = np.repeat(np.arange(len(task_ids)), self.sizes)
        terms = np.delete(entries.terms, leading_offsets)
        self.key = (
            pa.array(terms * len(task_ids) + task_ids[self.row])
            .dictionary_encode()
            .indices.to_numpy()
        )
        indexed_entries = np.flatnonzero(indexed[self.row])
        self.by_key = indexed_entries[np.argsort(self.key[indexed_entries])]
        self.matches = np.bincount(self.key[indexed_entries], minlength=len(self.key))
        self.first_match = np.cumsum(self.matches) - self.matches

    def products(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the weight product for each term that a probe shares with a candidate in its chunk.

        Return parallel arrays of indices into ``probes``, candidate row indices and products.
        """
        probe_entries = _concat_ranges(self.starts[probes], self.sizes[probes])
        match_counts = self.matches[self.key[probe_entries]]
        matched_entries = self.by_key[
            _concat_ranges(self.first_match[self.key[probe_entries]], match_counts)
        ]
        probe_idx = np.repeat(np.arange(len(probes)), self.sizes[probes])
        return (
            np.repeat(probe_idx, match_counts),
            self.row[matched_entries],
            np.repeat(self.weights[probe_entries], match_counts)
            * self.weights[matched_entries],
        )


def _score(
    k: int | None,
    rarities: Rarities,
    whole: bool,
    rows: pa.RecordBatch,
    task_ids: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    doc_ids, thresholds, indexed = (
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("doc", "floor", "indexed")
    )
    tails = _Tails(rarities.unpack(rows), whole, task_ids, indexed)
    leading_weights = tails.leading
    chunk_starts = np.searchsorted(task_ids, task_ids)
    chunk_sizes = np.bincount(task_ids, indexed).astype(int)[task_ids]
    pending = np.flatnonzero(~np.isnan(thresholds))
    pending = pending[np.argsort(-chunk_sizes[pending], kind="stable")]
    while len(pending):
        columns = np.arange(chunk_sizes[pending[0]])
        probes, pending = np.split(pending, [max(1, SCORES_AT_ONCE // len(columns))])
        candidates = np.minimum(chunk_starts[probes, None] + columns, len(doc_ids) - 1)
        scores = (
            leading_weights[probes, None]
            * leading_weights[candidates]
            * (columns < chunk_sizes[probes, None])
        )
        probe_idx, candidate_idx, products = tails.products(probes)
        flat_idx = (
            probe_idx * len(columns) + candidate_idx - chunk_starts[candidate_idx]
        )
        scores += np.bincount(flat_idx, products, scores.size).reshape(scores.shape)

        is_match = (scores > 0) & (scores >= thresholds[probes, None])
        if k is not None and len(
            over_limit := np.flatnonzero(is_match.sum(axis=1) > k)
        ):
            sort_key = (
                np.rint(scores[over_limit] * SIMILARITY_SCALE) * len(columns) - columns
            )
            is_match[over_limit] &= (
                sort_key >= np.partition(sort_key, -k, axis=1)[:, -k, None]
            )
        probe_doc_ids = np.repeat(doc_ids[probes], is_match.sum(axis=1))
        yield pa.record_batch(
            {
                "doc": probe_doc_ids,
                "other": doc_ids[candidates[is_match]],
                "similarity": scores[is_match],
            }
        )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by ``keys`` so that no group spans batches. Yield each batch with its per-row group IDs."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        key_changed = np.logical_or.reduce(
            [np.diff(rows[name].to_numpy()) != 0 for name in keys]
        )
        group_ids = np.append(0, np.cumsum(key_changed))
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        if last_group_start:
            yield rows.slice(0, last_group_start), group_ids[:last_group_start]
        buffered = [rows.slice(last_group_start)]
    for rows in buffered:
        yield rows, np.zeros(rows.num_rows, dtype=int)


def score_chunks(
    k: int | None, rarities: Rarities, whole: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's top ``k`` scores that meet its similarity threshold, breaking ties by lowest ``doc``."""
    for rows, task_ids in _rebatch_by_group(batches, TASK_KEYS):
        yield from _score(k, rarities, whole, rows, task_ids)


def _candidate_ranges(
    floor: float, chunk: int, rows: pa.RecordBatch, tile: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of two row ranges per chunk.

    The first covers the chunk's own rows, and the second the later rows that could score at least ``floor`` against it.
    """
    reach, piece, low, high = (
        rows[name].to_numpy() for name in ("reach", "piece", "low", "high")
    )
    side = 2 * tile + (piece != low)
    starts = np.flatnonzero(
        (piece == low)
        & ((np.arange(len(side)) - np.searchsorted(side, side)) % chunk == 0)
    )
    side_ends = np.searchsorted(side, side[starts], "right")
    is_diagonal = (low == high)[starts]
    min_reach = np.clip(floor / reach[starts].astype(float), 0, 1)
    # Within each side of a tile, reach is descending and below 2, so one ascending search key covers all sides.
    ends = np.searchsorted(
        2.0 * side - reach, 2.0 * (side[starts] + ~is_diagonal) - min_reach, "right"
    )
    chunk_ends = np.clip(ends, starts, np.minimum(starts + chunk, side_ends))
    probe_starts = np.where(is_diagonal, chunk_ends, side_ends)
    has_probes = ends > np.where(is_diagonal, starts, side_ends)
    return (
        np.column_stack([starts, probe_starts])[has_probes],
        np.column_stack([chunk_ends - starts, ends - probe_starts])[has_probes],
    )


def score_tiles(
    floor: float, chunk: int, rarities: Rarities, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield scores of at least ``floor`` between a term's ``low`` and ``high`` pieces, or within one if they are equal.

    Input must be sorted by ``TILE_KEYS``, ``piece`` and descending ``reach``. Each row is matched against itself and
    earlier rows. Two rows with the same ``gap`` to their next rarer term also share that term and score higher there,
    so the pair is skipped here. Otherwise, near-duplicates would be emitted once for almost every term.
    """
    for rows, tile in _rebatch_by_group(batches, TILE_KEYS):
        doc_ids, gaps = (
            rows[name].to_numpy(zero_copy_only=False) for name in ("doc", "gap")
        )
        thresholds = np.where(
            rows["piece"].to_numpy() == rows["high"].to_numpy(), floor, np.nan
        )
        starts, sizes = _candidate_ranges(floor, chunk, rows, tile)
        batch_ids = np.cumsum(sizes.sum(axis=1)) // ROWS_PER_BATCH
        for batch_id in np.unique(batch_ids):
            lengths = sizes[batch_ids == batch_id].ravel()
            row_idx, range_ids = _concat_ranges(
                starts[batch_ids == batch_id].ravel(), lengths
            ), np.repeat(np.arange(len(lengths)), lengths)
            tails = {name: rows[name].take(row_idx) for name in ("norm", "packed")}
            task_batch = pa.record_batch(
                {
                    "doc": row_idx,
                    "floor": thresholds[row_idx],
                    "indexed": range_ids % 2 == 0,
                    **tails,
                }
            )
            for scores in _score(None, rarities, False, task_batch, range_ids // 2):
                probe, candidate, similarity = (
                    column.to_numpy() for column in scores.columns
                )
                pairs = pa.record_batch(
                    {
                        "doc": doc_ids[probe],
                        "other": doc_ids[candidate],
                        "similarity": similarity,
                    }
                )
                yield pairs.filter(
                    (probe >= candidate)
                    & ((gaps[probe] != gaps[candidate]) | (gaps[probe] == RAREST))
                )
