"""Benchmark decontamination with an FM-index per training shard.

Each task splits its documents into shards and indexes each shard's words. Every benchmark window (word n-gram) is
looked up by backward search, its matches are located using the sampled suffix array, and overlapping or adjacent
matches are merged into removal spans. Words are compared exactly, never by hash, and the corpus is not shuffled.

Consecutive windows of an item are searched together as a *run*. The words common to all of them, the *core*, act as
a prefilter: if a shard does not contain the core, which is almost always the case, the whole run is skipped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tidemill.llm.arrays import lengths_to_offsets, distinct, expand_counts
from tidemill.llm.fm_index import PADDING, FMIndex
from tidemill.llm.frames import column, unused_column_names
from tidemill.llm.texts import (
    WORD_TOKEN_PATTERN,
    TokenisedTexts,
    map_texts,
    replace_spans,
)
from tidemill.workspace import materialize, replace_materialized_table

# Minimum shard size. Each shard is searched for the whole benchmark, so shards grow to a quarter of a large
# benchmark's size.
SHARD_BYTES = 1 << 20
# Target size of each benchmark broadcast. Larger benchmarks are searched one part at a time.
BENCHMARK_PART_BYTES = 32 << 20
RUNS_PER_STEP = 1 << 15

Pairs = tuple[np.ndarray, np.ndarray]

DOCUMENT_END, FIRST_WORD = 1, 2
SPAN_FIELDS = ("first_word", "end_word", "start", "end")
SPANS_TYPE = f"array<struct<{', '.join(f'{field}: bigint' for field in SPAN_FIELDS)}>>"


@dataclass(frozen=True)
class WindowIndex:
    """The word windows of a set of benchmark items, dictionary-encoded at four bytes per word.

    Item ``i`` is ``words[first_word[i]:first_word[i + 1]]``, stored as indices into ``vocabulary``. Its runs are
    numbered from ``first_run[i]`` and contain ``run_length`` windows each, although the last may be shorter.
    """

    width: int
    run_length: int
    vocabulary: pa.Array
    words: np.ndarray
    first_word: np.ndarray
    first_run: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, benchmark: pa.Table, width: int) -> WindowIndex:
        tokens = TokenisedTexts.split(
            benchmark["text"].combine_chunks(), WORD_TOKEN_PATTERN
        )
        encoded = tokens.encoded()
        word_counts = tokens.counts()
        run_length = width // 2 + 1
        run_counts = -(
            -np.maximum(word_counts - width + 1, word_counts > 0) // run_length
        )
        word_ids = encoded.indices.to_numpy()
        item_ids = benchmark["item_id"].combine_chunks()
        return cls(
            width,
            run_length,
            encoded.dictionary,
            word_ids,
            tokens.first,
            lengths_to_offsets(run_counts),
            item_ids,
        )

    def _matches(self, index: FMIndex, word_to_symbol: np.ndarray) -> np.ndarray:
        """Return a 4 x N array with one column per matching window: FM-index range (low, high), length and item."""

        def search(
            starts: np.ndarray, lengths: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            offsets = np.arange(lengths.max(initial=0))
            symbols = word_to_symbol[
                self.words.take(starts[:, None] + offsets, mode="clip")
            ]
            phrases = np.where(offsets < lengths[:, None], symbols, PADDING)
            candidates = np.flatnonzero(phrases.all(axis=1))
            low, high = index.search(phrases[candidates])
            return candidates[low < high], low[low < high], high[low < high]

        matches = [np.zeros((4, 0), np.int64)]
        for batch_start in range(0, self.first_run[-1], RUNS_PER_STEP):
            runs = np.arange(
                batch_start, min(batch_start + RUNS_PER_STEP, self.first_run[-1])
            )
            item_idx = np.searchsorted(self.first_run, runs, "right") - 1
            start = (
                self.first_word[item_idx]
                + (runs - self.first_run[item_idx]) * self.run_length
            )
            remaining_words = self.first_word[item_idx + 1] - start
            length = np.minimum(remaining_words, self.width)
            core_length = np.minimum(length, self.width - self.run_length + 1)
            candidate_runs, _, _ = search(start + length - core_length, core_length)

            candidate_idx, shift = expand_counts(
                np.minimum(remaining_words - length + 1, self.run_length)[
                    candidate_runs
                ]
            )
            run_idx = candidate_runs[candidate_idx]
            matched, low, high = search(start[run_idx] + shift, length[run_idx])
            matches.append(
                np.stack(
                    [low, high, length[run_idx[matched]], item_idx[run_idx[matched]]]
                )
            )
        return np.hstack(matches)

    def find(self, shard: pa.Array) -> pa.Array:
        """Index a shard and return the word count, merged spans and matching item ids for each text."""
        tokens = TokenisedTexts.split(shard, WORD_TOKEN_PATTERN)
        encoded = tokens.encoded()
        text_starts = tokens.first + np.arange(len(tokens.first))
        symbols = np.full(text_starts[-1], DOCUMENT_END, np.int32)
        symbols[np.arange(len(encoded)) + tokens.owners()] = (
            encoded.indices.to_numpy() + FIRST_WORD
        )
        index = FMIndex(symbols)

        # Benchmark words missing from the shard map to symbol 0.
        word_to_symbol = (
            pc.index_in(self.vocabulary, encoded.dictionary)
            .fill_null(-FIRST_WORD)
            .to_numpy()
            + FIRST_WORD
        )
        low, high, length, item_idx = self._matches(index, word_to_symbol)
        # Deduplicate windows by range and length, so a window shared by many items is located only once.
        _, unique_idx, inverse_idx = np.unique(
            low * (self.width + 1) + length, return_index=True, return_inverse=True
        )
        window_idx, position = index.occurrences(low[unique_idx], high[unique_idx])
        text_idx = np.searchsorted(text_starts, position, "right") - 1
        first_word = position - text_idx
        spans = _removal_spans(
            tokens, text_idx, first_word, first_word + length[unique_idx][window_idx]
        )
        item_ids = self._items_per_text(
            len(shard), (window_idx, text_idx), (inverse_idx, item_idx)
        )
        return pa.StructArray.from_arrays(
            [tokens.counts(), spans, item_ids], ["n_words", "spans", "item_ids"]
        )

    def _items_per_text(
        self, num_texts: int, text_pairs: Pairs, item_pairs: Pairs
    ) -> pa.Array:
        """Join ``(window, text)`` and ``(window, item)`` pairs on window, and collect the item ids for each text."""
        (text_window, text_idx), (item_window, item_idx) = _distinct_pairs(
            *text_pairs
        ), _distinct_pairs(*item_pairs)
        starts = np.searchsorted(item_window, text_window)
        pair_idx, offsets = expand_counts(
            np.searchsorted(item_window, text_window, "right") - starts
        )
        text_idx, item_idx = _distinct_pairs(
            text_idx[pair_idx], item_idx[starts[pair_idx] + offsets]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(num_texts + 1)),
            self.item_ids.take(item_idx),
        )


def _distinct_pairs(left: np.ndarray, right: np.ndarray) -> Pairs:
    base = right.max(initial=0) + 1
    return np.divmod(distinct(left * base + right), base)


def _removal_spans(
    tokens: TokenisedTexts,
    text: np.ndarray,
    first_word: np.ndarray,
    end_word: np.ndarray,
) -> pa.Array:
    """Merge overlapping or adjacent matches within each text and return a list of spans per text."""
    order = np.argsort(first_word)
    text = text[order]
    first_word = first_word[order]
    max_end = np.maximum.accumulate(end_word[order])
    is_span_start = np.ones(len(text), bool)
    is_span_start[1:] = (first_word[1:] > max_end[:-1]) | (text[1:] != text[:-1])
    text = text[is_span_start]
    first_word = first_word[is_span_start]
    end_word = max_end[np.roll(is_span_start, -1)]
    word_spans = first_word - tokens.first[text], end_word - tokens.first[text]
    spans = pa.StructArray.from_arrays(
        [*word_spans, *tokens.character_spans(first_word, end_word - 1)], SPAN_FIELDS
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text, np.arange(len(tokens.first))), spans
    )


def _combined(previous: Column, current: Column) -> Column:
    """Merge the overlap results from two benchmark parts."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        merged_span = last_span
        for field in ("end_word", "end"):
            merged_span = merged_span.withField(
                field, greatest(last_span[field], span[field])
            )
        extended = array_append(F.slice(acc, 1, size(acc) - 1), merged_span)
        return when(span["first_word"] <= last_span["end_word"], extended).otherwise(
            array_append(acc, span)
        )

    spans = aggregate(
        sort_array(concat(previous["spans"], current["spans"])),
        array().cast(SPANS_TYPE),
        merge_span,
    )
    return previous.withField("spans", spans).withField(
        "item_ids", concat(previous["item_ids"], current["item_ids"])
    )


def _match_windows(text: Column, items: DataFrame, window: int) -> Column:
    table = items.toArrow()
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        WindowIndex.of(table, window)
    )
    result_type = f"n_words bigint, spans {SPANS_TYPE}, item_ids array<{dict(items.dtypes)['item_id']}>"
    return map_texts(
        text,
        lambda shard: broadcast_index.value.find(shard),
        result_type,
        max(SHARD_BYTES, table.nbytes // 4),
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    text_col: str = "text",
    output: str = "overlap",
) -> DataFrame:
    """Add each document's benchmark overlap as ``output``, a struct of ``(n_words, n_hit, spans, item_ids)``.

    ``benchmark`` has columns ``item_id`` and ``text``. Words are runs of letters, digits and non-ASCII characters,
    with A-Z lower-cased. A window is ``window`` consecutive words of an item, or the whole item if it is shorter.
    ``spans`` holds the merged matches as end-exclusive word offsets (``first_word``, ``end_word``) and code point
    offsets (``start``, ``end``), and ``n_hit`` counts the words they cover. ``item_ids`` holds the sorted, distinct
    ids of the matching items.

    Null and empty texts in either input have no words. Items with a null id are matched but omitted from
    ``item_ids``. Each row, including duplicates, is evaluated independently and in full. An existing ``output``
    column is overwritten; all other columns are preserved.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select("item_id", "text").distinct()
    benchmark_bytes = (
        items.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 1
    )
    num_parts = math.ceil(benchmark_bytes / BENCHMARK_PART_BYTES)
    match_exprs = (
        _match_windows(
            column(text_col),
            items.where(pmod(xxhash64("item_id", "text"), lit(num_parts)) == part),
            window,
        )
        for part in range(num_parts)
    )
    matches_col, part_col = unused_column_names(docs, "found", "latest")
    annotated = docs.withColumn(matches_col, next(match_exprs))
    materialized = None
    for match_expr in match_exprs:
        materialized = (
            materialize(annotated)
            if materialized is None
            else replace_materialized_table(materialized, annotated)
        )
        annotated = materialized.withColumn(part_col, match_expr).withColumn(
            matches_col, _combined(col(matches_col), col(part_col))
        )
        annotated = annotated.drop(part_col)

    spans = col(matches_col)["spans"]
    n_hit = aggregate(
        spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    overlap = struct(
        col(matches_col)["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        sort_array(array_distinct(array_compact(col(matches_col)["item_ids"]))).alias(
            "item_ids"
        ),
    )
    return annotated.withColumn(output, overlap).drop(matches_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, text_col: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that have no benchmark overlap, unchanged. See :func:`find_overlaps`."""
    (overlap_col,) = unused_column_names(docs, "overlap")
    annotated = find_overlaps(
        docs, benchmark, window=window, text_col=text_col, output=overlap_col
    )
    return annotated.where(col(overlap_col)["n_hit"] == 0).drop(overlap_col)


def replace_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    text_col: str = "text",
    replacement: str = "",
) -> DataFrame:
    """Replace every span found by :func:`find_overlaps` with ``replacement``, keeping all rows of ``docs``."""
    (overlap_col,) = unused_column_names(docs, "overlap")
    annotated = find_overlaps(
        docs, benchmark, window=window, text_col=text_col, output=overlap_col
    )
    edits = transform(
        col(overlap_col)["spans"],
        lambda span: span.withField("replacement", lit(replacement)),
    )
    return annotated.withColumn(text_col, replace_spans(column(text_col), edits)).drop(
        overlap_col
    )
