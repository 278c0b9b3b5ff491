import hashlib
import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    with_clashing_columns,
)
from tests.support import read_rows, sorted_rows
from tidemill.llm import bloom
from tidemill.llm.identifiers import find_identifiers
from tidemill.llm.queries import personal_data
from tidemill.llm.sanitising import RedactionPolicy, find_personal_data, sanitise

# All names, addresses and numbers in this file are synthetic test data.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_identifiers(text):
    """Return ``(kind, start, end)`` identifier spans sorted by start offset, using conventional regexes."""
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in reversed(re.findall("[0-9]", match[0]))]
            luhn_sum = sum(
                digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
                for i, digit in enumerate(digits)
            )
            is_valid = {
                "email": True,
                "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }
            spans += [(kind, *match.span())] * is_valid[kind]
    return sorted(spans, key=lambda span: span[1])


def reference_spans(texts, policy):
    """Compute the redaction spans of each text by brute force, using corpus-wide co-occurrence counts."""
    words_by_doc = [
        list(
            re.finditer(
                r"[a-z0-9\x80-\U0010ffff]+", (text or "").encode().lower().decode()
            )
        )
        for text in texts
    ]
    term_counts = Counter()
    entity_counts = Counter()
    pair_counts = Counter()
    term_indices_by_doc = []
    for text, words in zip(texts, words_by_doc, strict=True):
        entity_indices = {
            (kind, value, start): [
                i
                for i, word in enumerate(words)
                if word.start() < end and start < word.end()
            ]
            for kind, start, end, value in find_identifiers(text or "")
        }
        term_indices_by_doc.append(
            set(range(len(words))).difference(*entity_indices.values())
        )
        term_counts.update({word[0] for word in words})
        entity_counts.update({entity[:2] for entity in entity_indices})
        gaps = (
            (entity, i, abs(i - j))
            for entity, indices in entity_indices.items()
            for j in indices
            for i in term_indices_by_doc[-1]
        )
        pair_counts.update(
            {
                (entity[:2], words[i][0])
                for entity, i, gap in gaps
                if gap <= policy.context_words
            }
        )
    disclosure = Counter()
    for (entity, term), count in pair_counts.items():
        if count >= policy.min_support:
            pmi = math.log(
                count * len(texts) / entity_counts[entity] / term_counts[term]
            )
            disclosure[term] = max(
                disclosure[term],
                pmi / math.log(len(texts) / entity_counts[entity]) + 1e-9,
            )

    def find_spans(text, words, term_indices):
        risky_words = (
            words[i]
            for i in term_indices
            if disclosure[words[i][0]] >= policy.generalise_from
        )
        terms = [
            (
                "removed" if disclosure[w[0]] >= policy.remove_from else "generalised",
                *w.span(),
            )
            for w in risky_words
        ]
        identifiers = reference_identifiers(text)
        return (
            sorted(identifiers + terms, key=lambda span: span[1])
            if identifiers or policy.everywhere
            else []
        )

    return list(map(find_spans, texts, words_by_doc, term_indices_by_doc))


def listed(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


@settings(database=None, deadline=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.+- (é1",
                "b.c",
                "256",
                "1.2",
                "007",
                "4111 1111 1111 1111",
                "555-0100",
            ]
        )
    )
)
def test_identifiers_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert sorted(
        (match[:3] for match in find_identifiers(text)), key=lambda span: span[1]
    ) == reference_identifiers(text)


def test_long_character_runs_are_scanned_in_linear_time():
    assert (
        list(find_identifiers("a" * 10**6 + " @ " + "1" * 10**6 + " +1" + "-" * 10**6))
        == []
    )


def test_sample_documents_match_brute_force(spark, small):
    docs = sorted((doc["doc_id"], doc["text"]) for doc in read_rows(small, "documents"))
    expected = []
    for (doc_id, text), spans in zip(
        docs,
        reference_spans([text for _, text in docs], RedactionPolicy()),
        strict=True,
    ):
        identifiers = reference_identifiers(text)
        counts = (sum(span[0] == kind for span in identifiers) for kind in PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(listed(identifiers).encode()).hexdigest(),
                listed(spans),
            )
        )
    assert sorted_rows(personal_data(spark, small)) == expected
    assert all(sum(row[1:5]) for row in expected if row[6])


def test_thresholds_hold_with_entity_skew_and_saturated_bloom_filter(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(bloom, "MAX_BITS", 64)
    rng = random.Random(2)
    policy = RedactionPolicy(
        context_words=2, min_support=2, generalise_from=0.3, remove_from=0.6
    )
    vocabulary = (
        [f"té{n}" for n in range(150)]
        + ["help@desk.example"] * 9
        + [f"10.0.0.{n}" for n in range(9)]
    )
    texts = [", ".join(rng.choices(vocabulary, k=8)) for _ in range(200)]
    actual = (
        find_personal_data(documents(spark, enumerate(texts)), policy)
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row["spans"])) for row in actual] == reference_spans(
        texts, policy
    )
    assert {span["kind"] for row in actual for span in row["spans"]} == {
        "email",
        "ip",
        "removed",
        "generalised",
    }


def test_sanitise_redacts_text_including_edge_cases(spark):
    common_text = "Ask for the doctor at home or call on us. "
    rows = [
        (1, "😀 Ask Quibblewick at q.w@mail.example or call +1 (555) 010-0199."),
        (2, "Zorvane for the gout at Elmsby"),
        (3, "Ask for zorvane at Elmsby"),
        (4, common_text * 30_000 + "10.0.0.1"),
        (5, None),
        (6, ""),
        *[(None, "call 4111-1111-1111-1111")] * 2,
        *[(7, f"😀 {common_text}")] * 60,
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    policy = RedactionPolicy(
        ("Gout",),
        generalise_from=0.8,
        broader={"zorvane": "a medicine"},
        everywhere=True,
    )
    result_df = sanitise(docs_df, policy)
    assert sorted_rows(result_df.select("doc_id", "text")) == [
        *[(None, "call [CARD]")] * 2,
        (1, "😀 Ask  at [EMAIL] or call [PHONE]."),
        (2, "a medicine for the [PROTECTED] at [NAME]"),
        (3, "Ask for a medicine at [NAME]"),
        (4, common_text * 30_000 + "[IP]"),
        *rows[4:6],
        *rows[8:],
    ]
    assert result_df.columns == docs_df.columns
    assert_clashing_columns_kept(result_df)


@pytest.mark.parametrize(
    "rows", [[], [(1, "only a@b.example here")]], ids=["empty", "one row"]
)
def test_trivial_corpus_yields_only_identifier_spans(spark, rows):
    actual = find_personal_data(documents(spark, rows)).collect()
    assert [list(map(tuple, row["spans"])) for row in actual] == [
        [("email", 5, 16)]
    ] * len(rows)
