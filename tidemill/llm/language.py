"""Language identification using hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random bipolar (+1/-1) vector. A trigram is bound into a single vector by rotating the first
letter's vector twice and the second's once, then multiplying all three elementwise. A text's profile is the sum
(bundle) of its trigram vectors, and a language's prototype is the sum of the profiles of its labelled texts. Each text
is assigned the language whose prototype has the highest cosine similarity to its profile.

Letter vectors are derived from code points, so any script is supported and tasks do not need a shared alphabet. All
sums are integers, so results do not depend on partitioning. Only prototypes are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tidemill.llm.arrays import is_run_start, splitmix64
from tidemill.llm.frames import column, unused_column_names
from tidemill.llm.texts import map_texts, iter_batch_slices, to_python_strings

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
TRIGRAMS_PER_STEP = 1024
# For trigrams in less than this fraction of the profiles, per-profile addition is cheaper than a dense matrix product.
RARE_SHARE = 0.1
# Maximum number of bipolar vectors that can be summed in int8 without overflow.
VECTORS_PER_BYTE = 127
# The cosine similarity of unrelated vectors has mean 0 and standard deviation 1 / sqrt(dimensions). A match must be
# this many standard deviations above the mean.
NOISE_STD_DEVS = 3


def letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a deterministic pseudorandom bipolar vector for each code point."""
    hashes = splitmix64(
        (code_points.astype(np.int64)[:, None] << 32) + np.arange(dimensions // 64)
    )
    return (
        np.unpackbits(hashes.astype("<u8").view(np.uint8), axis=1).view(np.int8) * 2 - 1
    )


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet, the padded texts as alphabet indices (0 for non-letters) and each character's text index."""
    padded = [f" {text.lower()} " for text in to_python_strings(texts)]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    unique_codes = np.flatnonzero(np.bincount(codes))
    alphabet = np.array(
        [ord(" "), *(code for code in unique_codes if chr(code).isalpha())]
    )
    code_to_idx = np.zeros(unique_codes[-1] + 1, np.int64)
    code_to_idx[alphabet] = np.arange(len(alphabet))
    return (
        alphabet,
        code_to_idx[codes],
        np.repeat(np.arange(len(padded)), [len(text) for text in padded]),
    )


def compute_profiles(
    texts: pa.Array, dimensions: int, groups: np.ndarray | None = None
) -> np.ndarray:
    """Compute each text's profile, or the sum of profiles per group if ``groups`` gives a group index for each text.

    One trigram is centred on each letter. Trigrams are weighted by the rounded square root of their count in the text,
    so that a frequently repeated line does not dominate the profile.
    """
    alphabet, letters, text_idx = _encode_letters(texts)
    radix = len(alphabet)
    shift = len(texts).bit_length()
    keys = (
        (letters[:-2] * radix + letters[1:-1]) * radix + letters[2:]
    ) << shift | text_idx[1:-1]
    keys, counts = np.unique(keys[letters[1:-1] > 0], return_counts=True)
    is_new_trigram = is_run_start(keys >> shift)
    trigrams, trigram_idx = keys[is_new_trigram] >> shift, np.cumsum(is_new_trigram) - 1
    groups = np.arange(len(texts)) if groups is None else groups
    rows, weights = groups[keys & ((1 << shift) - 1)], np.rint(np.sqrt(counts))

    third = letter_vectors(alphabet, dimensions)
    first = np.roll(third, 2, axis=1)
    second = np.roll(third, 1, axis=1)

    def bind_trigrams(codes: np.ndarray) -> np.ndarray:
        return (
            first[codes // radix**2]
            * second[codes // radix % radix]
            * third[codes % radix]
        )

    profiles = np.zeros((groups.max() + 1, dimensions))
    is_rare = np.bincount(trigram_idx, weights) < RARE_SHARE * len(profiles)
    rare = np.flatnonzero(is_rare[trigram_idx])
    rare = np.repeat(rare, weights[rare].astype(int))
    rare = rare[np.argsort(rows[rare])]
    for profile, indices in zip(
        profiles,
        np.split(rare, rows[rare].searchsorted(range(1, len(profiles)))),
        strict=True,
    ):
        for start in range(0, len(indices), VECTORS_PER_BYTE):
            profile += bind_trigrams(
                keys[indices[start : start + VECTORS_PER_BYTE]] >> shift
            ).sum(axis=0, dtype=np.int8)

    rows, weights, trigram_idx = (
        values[~is_rare[trigram_idx]] for values in (rows, weights, trigram_idx)
    )
    trigrams, trigram_idx = trigrams[~is_rare], np.cumsum(~is_rare)[trigram_idx] - 1
    for start in range(0, len(trigrams), TRIGRAMS_PER_STEP):
        chunk = trigrams[start : start + TRIGRAMS_PER_STEP]
        chunk_slice = slice(*np.searchsorted(trigram_idx, [start, start + len(chunk)]))
        flat_idx = rows[chunk_slice] * len(chunk) + trigram_idx[chunk_slice] - start
        matrix = np.bincount(
            flat_idx, weights[chunk_slice], len(profiles) * len(chunk)
        ).reshape(len(profiles), -1)
        profiles += matrix.astype(np.float32) @ bind_trigrams(chunk).astype(np.float32)
    return profiles


def _sum_profiles_by_language(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            labels = batch["lang"][batch_slice].dictionary_encode()
            profiles = compute_profiles(
                batch["text"][batch_slice],
                dimensions,
                labels.indices.to_numpy().astype(np.int64),
            )
            for language, profile in zip(
                labels.dictionary.to_pylist(), profiles, strict=True
            ):
                sums[language] = sums.get(language, 0) + profile.astype(np.int64)
    for language, profile in sums.items():
        yield pa.record_batch(
            {
                "lang": [language] * dimensions,
                "dimension": np.arange(dimensions),
                "sum": profile,
            }
        )


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype vector per language, in the same order as ``languages``."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        dimensions: int = 2048,
    ) -> LanguageProfiles:
        """Fit prototypes on the full text of every row with a language label. Texts without letters are ignored."""
        if dimensions <= 0 or dimensions % 64:
            raise ValueError("dimensions must be a positive multiple of 64")
        labelled = docs.select(
            column(text_col).alias("text"), column(lang_col).alias("lang")
        ).dropna(subset="lang")
        languages = sorted(
            row[0] for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"{lang_col} names more than {MAX_LANGUAGES} languages")
        partial_sums = labelled.mapInArrow(
            partial(_sum_profiles_by_language, dimensions=dimensions),
            "lang string, dimension bigint, sum bigint",
        )
        sums = (
            partial_sums.groupBy("lang", "dimension")
            .agg(F.sum("sum").alias("sum"))
            .toArrow()
        )
        sorted_sums = sums.sort_by([("lang", "ascending"), ("dimension", "ascending")])[
            "sum"
        ]
        prototypes = (
            sorted_sums.to_numpy().reshape(len(languages), dimensions).astype(float)
        )
        nonzero_idx = np.flatnonzero(prototypes.any(axis=1))
        return cls(tuple(languages[i] for i in nonzero_idx), prototypes[nonzero_idx])

    @property
    def chance_score(self) -> float:
        """The score that a text in none of the fitted languages can reach by chance."""
        return NOISE_STD_DEVS / math.sqrt(self.prototypes.shape[1])

    def _classify(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            profiles = compute_profiles(texts, self.prototypes.shape[1])
            norms = np.linalg.norm(profiles, axis=1)
            is_nonzero = norms > 0
            similarities = (
                profiles[is_nonzero]
                @ self.prototypes.T
                / np.linalg.norm(self.prototypes, axis=1)
            )
            labels[is_nonzero] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[is_nonzero] = np.clip(
                similarities.max(axis=1) / norms[is_nonzero], 0, 1
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang", "score"]
        )

    def identify(self, text: Column | str) -> Column:
        """Return a ``(lang, score)`` struct with the nearest language and its cosine similarity, clipped to [0, 1].

        Ties are broken by language name. Null texts and texts without letters get ``und`` with score 0, as do all
        texts if no language was fitted.
        """
        return map_texts(text, self._classify, "lang string, score double")


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    min_score: float | None = None,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Keep documents in one of the fitted languages, filling nulls in ``lang_col`` with the predicted language.

    A document is dropped if it is classified as ``und`` or scores below ``min_score``, which defaults to the chance
    level. Rows are evaluated independently, including duplicates, and all other columns are unchanged.
    """
    (prediction_col,) = unused_column_names(docs, "guess")
    lang = col(prediction_col)["lang"]
    score = col(prediction_col)["score"]
    return (
        docs.withColumn(prediction_col, profiles.identify(column(text_col)))
        .where(
            (lang != UNDETERMINED)
            & (score >= (profiles.chance_score if min_score is None else min_score))
        )
        .withColumn(lang_col, coalesce(column(lang_col), lang))
        .drop(prediction_col)
    )
