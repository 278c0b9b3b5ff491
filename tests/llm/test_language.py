import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_rows, read_rows, sorted_rows
from tidemill.llm import language
from tidemill.llm.language import (
    LanguageProfiles,
    compute_profiles,
    filter_by_language,
    letter_vectors,
)
from tidemill.llm.queries import document_languages

# These sentences are synthetic test data.
TRAINING_DOCS = [
    (1, "The weather was fine, and they walked through the old town together.", "en"),
    (2, "Погода була гарна, і вони разом гуляли старим містом.", "uk"),
    (3, "今天天气很好，他们一起在老城里散步。", "zh"),
    (4, "12345", "digits"),
    (5, None, "none"),
    (6, "Unlabelled zzz zzz zzz", None),
]


def reference_profile(text, dimensions):
    letters = (
        " "
        + "".join(
            letter if letter.isalpha() else " " for letter in (text or "").lower()
        )
        + " "
    )
    profile = np.zeros(dimensions)
    for trigram, count in Counter(
        letters[n : n + 3] for n in range(len(letters) - 2)
    ).items():
        if trigram[1] != " ":
            first, second, third = letter_vectors(
                np.array([ord(letter) for letter in trigram]), dimensions
            )
            profile += (
                np.roll(first, 2)
                * np.roll(second, 1)
                * third
                * float(round(count**0.5))
            )
    return profile


@pytest.mark.parametrize("rare_share", [0, 0.2, 100])
def test_profiles_match_per_trigram_reference(monkeypatch, rare_share):
    monkeypatch.setattr(language, "TRIGRAMS_PER_STEP", 7)
    monkeypatch.setattr(language, "RARE_SHARE", rare_share)
    texts = [row[1] for row in TRAINING_DOCS] + [
        "",
        "İß 😀 a",
        "ab" * 500,
        "z" * 90_000,
    ]
    np.testing.assert_array_equal(
        compute_profiles(pa.array(texts), 128),
        [reference_profile(text, 128) for text in texts],
    )


def test_held_out_sample_documents_are_identified(spark, small):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(small, "documents")}
    rows = sorted_rows(document_languages(spark, small))
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                predicted == labels[doc_id]
                for doc_id, held_out, predicted, _ in rows
                if held_out
            ]
        )
        >= 0.97
    )
    assert all(0 <= row[3] <= 1 for row in rows)


def test_held_out_labels_and_sources_do_not_affect_predictions(spark, tiny, tmp_path):
    rows = sorted_rows(document_languages(spark, tiny))
    held_out_ids = {row[0] for row in rows if row[1]}
    relabelled_docs = [
        (
            doc["doc_id"],
            doc["text"],
            "xx" if doc["doc_id"] in held_out_ids else doc["lang"],
        )
        for doc in reversed(read_rows(tiny, "documents"))
    ]
    assert_rows(
        document_languages(
            spark, write_corpus(spark, tmp_path, documents=relabelled_docs)
        ),
        rows,
    )


def test_identify_handles_edge_case_texts(spark):
    profiles = LanguageProfiles.fit(documents(spark, TRAINING_DOCS))
    assert profiles.languages == ("en", "uk", "zh")
    texts = [
        None,
        "",
        "12 😀 _",
        "THEY WALKED",
        "天气很好",
        "the " + "." * 3_000_000 + TRAINING_DOCS[1][1],
    ]
    predictions = documents(spark, enumerate(texts)).select(
        "doc_id", profiles.identify("text").alias("guess")
    )
    rows = sorted_rows(predictions.select("doc_id", "guess.*"))
    assert [row[1] for row in rows] == ["und", "und", "und", "en", "zh", "uk"]
    assert [row[2] for row in rows[:3]] == [0, 0, 0]


def test_ties_break_alphabetically_and_empty_training_set_gives_und(spark):
    tied_df = documents(spark, [(1, "same words", "nb"), (2, "same words", "da")])
    assert tied_df.select(LanguageProfiles.fit(tied_df).identify("text")).first()[
        0
    ] == ("da", pytest.approx(1))
    assert tied_df.select(
        LanguageProfiles.fit(tied_df.limit(0)).identify("text")
    ).first()[0] == ("und", 0)


def test_drops_unidentified_documents_and_fills_missing_labels(spark):
    rows = [
        (1, "they walked"),
        (1, "they walked"),
        (None, "гуляли", "own"),
        (2, "καλημέρα κόσμε"),
        (3, "1"),
        (4, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    filtered_df = filter_by_language(
        docs, LanguageProfiles.fit(documents(spark, TRAINING_DOCS))
    )
    assert sorted_rows(filtered_df.select("doc_id", "lang")) == [
        (None, "own"),
        (1, "en"),
        (1, "en"),
    ]
    assert filtered_df.columns == docs.columns
    assert_clashing_columns_kept(filtered_df)
