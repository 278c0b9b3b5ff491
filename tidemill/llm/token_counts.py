"""Token counting under a unigram model, using dynamic programming over a trie of pre-tokens.

A unigram tokenizer (Kudo, 2018) segments a text into the pieces with the highest total log-probability. The forward
score of a prefix, the best total over its segmentations, is independent of what follows. Each task therefore inserts
the distinct pre-tokens of its texts into a trie, scores every node once regardless of how many pre-tokens share it,
and stores the token count at each terminal node. A text's count is the sum of its pre-tokens' counts. No shuffle is
needed.

Texts are split into pre-tokens only between two bytes that are never adjacent in any piece, such as before a word's
leading space. No piece can span such a boundary, so the result matches the best segmentation of the whole text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tidemill.llm.arrays import lengths_to_offsets, expand_counts
from tidemill.llm.frames import column
from tidemill.llm.texts import from_byte_buffers, map_texts, to_utf8_buffers
from tidemill.workspace import resolve_hadoop_path

WORD_BOUNDARY_MARKER = "▁"
TRIE_BYTES = 4 << 20
# Pre-tokens longer than this would form unshared trie branches, so they are scored individually.
MAX_TRIE_DEPTH = 128
# Byte-fallback penalty for out-of-vocabulary characters, in nats below the least likely piece.
FALLBACK_PENALTY = 10.0
# Costs are packed into one integer: the negative log-probability in units of 2**-20 nats in the high bits, and the
# token count in the low 24. Sums are exact, and the minimum is the most likely segmentation with the fewest tokens.
LOG_PROB_SCALE = 1 << 20
COUNT_BITS = 24
INFINITE_COST = 1 << 62


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary compiled to a byte-level automaton, where ``moves[n]`` is the transition into state ``n + 1``."""

    costs: Mapping[bytes, int]
    moves: np.ndarray
    state_costs: np.ndarray
    never_adjacent: np.ndarray

    @classmethod
    def from_scores(cls, log_probabilities: Mapping[str, float]) -> UnigramModel:
        """Compile pieces written with plain spaces. Out-of-vocabulary characters fall back to one token per byte."""
        fallback = min(log_probabilities.values(), default=0.0) - FALLBACK_PENALTY
        scores = {bytes([byte]): fallback for byte in range(256)}
        scores |= {
            piece.encode(): score for piece, score in log_probabilities.items() if piece
        }
        costs = {
            piece: round(-score * LOG_PROB_SCALE) for piece, score in scores.items()
        }

        prefixes = sorted(
            {piece[:length] for piece in costs for length in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        transitions = np.array(
            [states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        state_costs = [
            (costs[prefix] << COUNT_BITS) + 1 if prefix in costs else INFINITE_COST
            for prefix in prefixes
        ]
        never_adjacent = np.ones(1 << 16, bool)
        never_adjacent[
            [prefix[-2] << 8 | prefix[-1] for prefix in prefixes if len(prefix) > 1]
        ] = False
        return cls(costs, transitions, np.array(state_costs), never_adjacent)

    def _score_trie(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the minimum cost of each pre-token ``data[starts[i]:ends[i]]``.

        The trie is built and scored level by level. Each node tracks its partial matches: the automaton state of
        each piece prefix ending there, with the forward cost at the start of that match.
        """
        transitions = pd.Index(self.moves)
        terminal_costs = np.zeros(len(starts), np.int64)
        active_ids = np.arange(len(starts))
        positions = starts
        node = np.zeros(len(starts), np.int64)
        match_offsets = np.array([0, 1])
        match_state = np.zeros(1, np.int64)
        match_cost = np.zeros(1, np.int64)
        while len(active_ids):
            node, edges = pd.factorize(node << 8 | data[positions])
            parent = edges >> 8
            child, local_index = expand_counts(np.diff(match_offsets)[parent])
            match = match_offsets[parent[child]] + local_index
            state = (
                transitions.get_indexer(match_state[match] << 8 | edges[child] & 255)
                + 1
            )
            valid_indices = np.flatnonzero(state)
            child = child[valid_indices]
            state = state[valid_indices]
            start_cost = match_cost[match[valid_indices]]

            match_offsets = lengths_to_offsets(np.bincount(child))
            forward_cost = np.minimum.reduceat(
                start_cost + self.state_costs[state], match_offsets[:-1]
            )
            match_state = np.insert(state, match_offsets[1:], 0)
            match_cost = np.insert(start_cost, match_offsets[1:], forward_cost)
            match_offsets += np.arange(len(match_offsets))

            is_terminal = positions + 1 == ends[active_ids]
            terminal_costs[active_ids[is_terminal]] = forward_cost[node[is_terminal]]
            active_ids = active_ids[~is_terminal]
            positions = positions[~is_terminal] + 1
            node = node[~is_terminal]
        return terminal_costs

    def _score_branch(self, pre_token: bytes, max_piece_length: int) -> tuple[int, int]:
        """Return the fixed-point cost and token count of one long pre-token, using the same recurrence as the trie."""
        window = [(0, 0)]
        for end in range(1, len(pre_token) + 1):
            piece_costs = (
                self.costs.get(pre_token[end - length : end])
                for length in range(1, len(window) + 1)
            )
            candidates = zip(piece_costs, window, strict=True)
            best = min(
                (cost + piece_cost, count + 1)
                for piece_cost, (cost, count) in candidates
                if piece_cost is not None
            )
            window = [best, *window[: max_piece_length - 1]]
        return window[0]

    def _score(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the fixed-point cost and token count of each of the distinct ``pre_tokens``."""
        data, offsets = to_utf8_buffers(pre_tokens)
        is_long = np.diff(offsets) > MAX_TRIE_DEPTH
        packed_costs = np.zeros(len(pre_tokens), np.int64)
        packed_costs[~is_long] = self._score_trie(
            data, offsets[:-1][~is_long], offsets[1:][~is_long]
        )
        costs, counts = np.divmod(packed_costs, 1 << COUNT_BITS)
        max_piece_length = max(map(len, self.costs))
        for i in np.flatnonzero(is_long):
            costs[i], counts[i] = self._score_branch(
                pre_tokens[i].as_py(), max_piece_length
            )
        return costs, counts

    def count(self, texts: pa.Array) -> pa.Array:
        """Return ``(n_pre_tokens, n_tokens, log_probability)`` per text, prepending a space to non-empty texts."""
        raw = texts.cast(pa.binary())
        prefixed = pc.if_else(
            pc.equal(raw, b""), raw, pc.binary_join_element_wise(b"", raw, b" ")
        )
        data, text_starts = to_utf8_buffers(prefixed)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.never_adjacent[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = from_byte_buffers(data, boundaries).dictionary_encode()
        first_indices = np.searchsorted(boundaries, text_starts)
        costs, counts = (
            np.diff(
                lengths_to_offsets(values[encoded.indices.to_numpy()])[first_indices]
            )
            for values in self._score(encoded.dictionary)
        )
        fields = {
            "n_pre_tokens": np.diff(first_indices),
            "n_tokens": counts,
            "log_probability": -costs / LOG_PROB_SCALE,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def read_piece_scores(spark: SparkSession, path: str) -> dict[str, float]:
    """Read the pieces and their log-probabilities from a pretrained SentencePiece model file.

    Unigram models store log-probabilities directly. BPE models store only merge ranks, which are converted to
    probabilities using Zipf's law, so the resulting counts only approximate those of the BPE tokenizer.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        model = sentencepiece.SentencePieceProcessor(
            model_proto=bytes(stream.readAllBytes())
        )
    finally:
        stream.close()
    special_checks = model.is_control, model.is_unknown, model.is_byte, model.is_unused
    scores = {
        model.id_to_piece(piece_id).replace(WORD_BOUNDARY_MARKER, " "): model.get_score(
            piece_id
        )
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked = sorted(scores, key=scores.get, reverse=True)
    return {piece: -math.log(rank * harmonic) for rank, piece in enumerate(ranked, 1)}


def count_tokens(
    docs: DataFrame,
    log_probabilities: Mapping[str, float],
    *,
    text_col: str = "text",
    output: str = "tokens",
) -> DataFrame:
    """Add an ``output`` struct ``(n_pre_tokens, n_tokens, log_probability)`` for each text's most likely segmentation.

    Texts are neither truncated nor normalised. Ties go to the segmentation with the fewest tokens. Null and empty
    texts have no tokens. Rows are counted independently, including duplicates. An existing ``output`` column is
    replaced and all other columns are preserved.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        UnigramModel.from_scores(log_probabilities)
    )
    result_type = "n_pre_tokens bigint, n_tokens bigint, log_probability double"
    counts = map_texts(
        column(text_col),
        lambda texts: model.value.count(texts),
        result_type,
        TRIE_BYTES,
    )
    return docs.withColumn(output, counts)
