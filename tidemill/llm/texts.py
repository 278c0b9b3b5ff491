"""Vectorised text processing on flat byte and word arrays, avoiding per-word Python loops in tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tidemill.llm.arrays import lengths_to_offsets, hash_ranges

SLICE_BYTES = 1 << 20

# Token patterns, applied after lower-casing A-Z. The first splits on whitespace, the second also on ASCII punctuation.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def iter_batch_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield slices of whole texts to bound task memory. A text larger than ``max_bytes`` gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def map_texts(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to size-bounded slices of ``text`` in an Arrow UDF, producing one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[batch_slice])
                for batch_slice in iter_batch_slices(texts, max_bytes)
            ]
        )

    # Mark the UDF nondeterministic so the optimiser does not copy it into a filter on its result and run it twice.
    return arrow_udf(apply, result_type).asNondeterministic()(text)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode the texts to Python strings. Nulls become empty strings and invalid bytes become U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the ranges of ``data`` between consecutive ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


@dataclass(frozen=True)
class TokenisedTexts:
    """A tokenised batch of texts, with A-Z lower-cased. Text ``t`` has words ``first[t]`` to ``first[t + 1] - 1``."""

    data: np.ndarray
    in_word: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, pattern: str) -> TokenisedTexts:
        """Tokenise with ``pattern``, which must be a repeated character class matching all non-ASCII characters."""
        data, text_starts = to_utf8_buffers(pc.ascii_lower(texts))
        match = re.compile(pattern).match
        in_word = np.frombuffer(
            data.tobytes().translate(
                bytes(bool(match(chr(byte))) for byte in range(256))
            ),
            bool,
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_starts] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return cls(
            data,
            in_word,
            text_starts,
            starts,
            ends,
            np.searchsorted(starts, text_starts),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)

    def encoded(self) -> pa.DictionaryArray:
        """Return the words as a dictionary-encoded array."""
        return from_byte_buffers(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()

    def character_spans(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end of each word range, as code point offsets within its text."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.text_starts[
            np.searchsorted(self.first, first_words, "right") - 1
        ]
        origin, start, end = (
            byte_offsets - np.searchsorted(continuations, byte_offsets)
            for byte_offsets in (
                text_starts,
                self.starts[first_words],
                self.ends[last_words],
            )
        )
        return start - origin, end - origin


def replace_spans(text: Column | str, edits: Column) -> Column:
    """Apply ``edits``, an array of ``(start, end, replacement)`` with code point offsets, to ``text``.

    When edits overlap, all their spans are removed and only the first replacement is inserted. A null text stays
    null, and null edits leave the text unchanged.
    """

    def apply_edits(original: str, text_edits: list[dict]) -> str:
        pieces, cursor = [], 0
        for edit in sorted(text_edits, key=lambda edit: edit["start"]):
            if edit["start"] >= cursor:
                pieces += original[cursor : edit["start"]], edit["replacement"]
            cursor = max(cursor, edit["end"])
        return "".join([*pieces, original[cursor:]])

    def apply(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
        has_edits = pc.greater(pc.list_value_length(edit_lists), 0).fill_null(False)
        rewritten = map(
            apply_edits,
            to_python_strings(texts.filter(has_edits)),
            edit_lists.filter(has_edits).to_pylist(),
        )
        return pc.replace_with_mask(texts, has_edits, pa.array(rewritten, texts.type))

    return arrow_udf(apply, "string")(text, edits)
