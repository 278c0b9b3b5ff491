import os

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    with_clashing_columns,
)
from tests.support import physical_plan, read_rows, sorted_rows
from tidemill.llm.queries import VOCABULARY_FILE, document_tokens
from tidemill.llm.token_counts import (
    FALLBACK_PENALTY,
    UnigramModel,
    count_tokens,
    read_piece_scores,
)

PIECE_SCORES = {
    " ": -2.0,
    "a": -3.0,
    "b": -3.0,
    "ab": -6.0,
    " a": -4.0,
    "aaa": -1.0,
    "é": -5.0,
}


def reference_segmentation(text, scores):
    """Return the token count and log-probability of the best segmentation, trying every piece at every byte offset."""
    encoded = f" {text}".encode() if text else b""
    fallback_score = min(scores.values(), default=0) - FALLBACK_PENALTY
    pieces = {bytes([n]): fallback_score for n in range(256)} | {
        piece.encode(): score for piece, score in scores.items()
    }
    best = [(0.0, 0)]
    for end in range(1, len(encoded) + 1):
        starts = (
            start
            for start in range(max(0, end - 20), end)
            if encoded[start:end] in pieces
        )
        best.append(
            min(
                (best[start][0] - pieces[encoded[start:end]], best[start][1] + 1)
                for start in starts
            )
        )
    return best[-1][1], -best[-1][0]


def compute_token_counts(texts, scores):
    rows = (
        UnigramModel.from_scores(scores).count(pa.array(texts, pa.string())).to_pylist()
    )
    return [(row["n_tokens"], row["log_probability"]) for row in rows]


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(st.none() | st.text("ab é\n😀", max_size=30), min_size=1, max_size=8),
    st.dictionaries(
        st.text("ab é", min_size=1, max_size=4),
        st.integers(-9, -1).map(float),
        max_size=25,
    ),
)
def test_counts_match_reference_segmentation(texts, scores):
    assert compute_token_counts(texts, scores) == [
        reference_segmentation(text, scores) for text in texts
    ]


def test_tie_break_prefers_fewer_tokens_at_any_length():
    texts = ["bab", *("b" + "ab" * n for n in (62, 63, 64, 65, 2000))]
    assert compute_token_counts(texts, PIECE_SCORES) == [
        reference_segmentation(text, PIECE_SCORES) for text in texts
    ]
    assert compute_token_counts(["bab"], PIECE_SCORES) == [(3, -11.0)]


def test_count_tokens_handles_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "😀"),
        (4, "ab " * 1_500_000),
        (5, "a" * 90_000),
        (None, "é"),
        (None, "é"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "0 AS tokens"
    )
    result_df = count_tokens(docs_df, PIECE_SCORES)
    assert [
        row[1] for row in sorted_rows(result_df.select("doc_id", "tokens.n_tokens"))
    ] == [2, 2, 0, 0, 5, 3_000_001, 30_001]
    assert_clashing_columns_kept(result_df.drop("tokens"))
    assert count_tokens(docs_df.limit(0), PIECE_SCORES).count() == 0


def test_sample_documents_match_independent_unigram_tokenizer(spark, tiny):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    scores = read_piece_scores(spark, path)
    vocabulary = [
        ("<unk>", 0.0),
        *scores.items(),
        *((f"<0x{n:02X}>", -99.0) for n in range(256)),
    ]
    unigram = tokenizers.models.Unigram(vocabulary, 0, True)
    texts = [
        doc["text"]
        for doc in sorted(read_rows(tiny, "documents"), key=lambda doc: doc["doc_id"])
    ]
    actual_counts = [row[2] for row in sorted_rows(document_tokens(spark, tiny))]
    assert actual_counts == [
        len(unigram.tokenize(f" {text}")) if text else 0 for text in texts
    ]
    sentencepiece_ids = sentencepiece.SentencePieceProcessor(model_file=path).encode(
        [text or "" for text in texts]
    )
    assert sum(actual_counts) == pytest.approx(
        sum(map(len, sentencepiece_ids)), rel=0.05
    )
    assert "Exchange" not in physical_plan(document_tokens(spark, tiny))
