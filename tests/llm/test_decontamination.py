from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    random_words,
    table,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_matches_sql, physical_plan, sorted_rows
from tidemill.llm import decontamination
from tidemill.llm.decontamination import (
    WindowIndex,
    replace_overlaps,
    drop_contaminated,
    find_overlaps,
)
from tidemill.llm.fm_index import PADDING, FMIndex, suffix_array
from tidemill.llm.queries import benchmark_overlap
from tidemill.llm.queries_sql import BENCHMARK_OVERLAP

BENCHMARK_WORDS = random_words(1, 14)
EDGE_CASE_ITEMS = [
    (10, " ".join(BENCHMARK_WORDS)),
    (9, " ".join(BENCHMARK_WORDS[:10])),
    (9, "Été, x"),
    (None, "nameless"),
    (3, None),
    (4, "?!"),
]
EDGE_CASE_DOCS = [
    (1, "😀 " + "_".join(BENCHMARK_WORDS).upper() + " end"),
    (2, " ".join(BENCHMARK_WORDS[:9])),
    (3, " ".join(BENCHMARK_WORDS[9:])),
    (4, "Été x; Été\nX and été x, nameless"),
    (5, None),
    (6, ""),
]
LETTER_TEXTS = st.lists(st.text("ab", max_size=40), min_size=1, max_size=6)


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from([1, 2, 3, 70_000]), min_size=1, max_size=150),
    st.integers(1, 40),
)
def test_fm_index_matches_linear_scan(symbols, sample_rate):
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    phrases = [
        symbols[start : start + 1 + start % 4][::step]
        for start in range(len(symbols))
        for step in (1, -1)
    ]
    padded = np.array([phrase + [PADDING] * (4 - len(phrase)) for phrase in phrases])
    index = FMIndex(np.array(symbols), sample_rate)
    matches = sorted(zip(*index.occurrences(*index.search(padded)), strict=True))
    candidates = (
        (n, phrase, pos)
        for n, phrase in enumerate(phrases)
        for pos in range(len(symbols))
    )
    assert matches == [
        (n, pos)
        for n, phrase, pos in candidates
        if text[pos : pos + len(phrase)] == phrase
    ]


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(LETTER_TEXTS, LETTER_TEXTS, st.integers(1, 11), st.integers(1, 9))
def test_window_index_finds_all_matching_windows(texts, items, width, runs_per_step):
    benchmark = pa.table(
        {"item_id": range(len(items)), "text": [" ".join(item) for item in items]}
    )
    with patch.object(decontamination, "RUNS_PER_STEP", runs_per_step):
        results = (
            WindowIndex.of(benchmark, width)
            .find(pa.array([" ".join(text) for text in texts]))
            .to_pylist()
        )
    starts = (
        (n, pos)
        for n, item in enumerate(items)
        for pos in range(max(len(item) - width + 1, bool(item)))
    )
    windows = [(n, items[n][pos : pos + width]) for n, pos in starts]
    for text, result in zip(texts, results, strict=True):
        hits = [
            (n, pos, len(window))
            for n, window in windows
            for pos in range(len(text))
            if text.startswith(window, pos)
        ]
        covered = [
            word
            for span in result["spans"]
            for word in range(span["first_word"], span["end_word"])
        ]
        assert covered == sorted(
            {pos + offset for _, pos, length in hits for offset in range(length)}
        )
        assert result["item_ids"] == sorted({n for n, _, _ in hits})


def test_sample_documents_match_sql_without_a_shuffle(spark, small):
    overlap_df = benchmark_overlap(spark, small)
    assert_matches_sql(overlap_df, small, BENCHMARK_OVERLAP)
    assert overlap_df.where(
        "contaminated"
    ).count() > 0 and "Exchange" not in physical_plan(overlap_df)


def test_edge_cases_match_sql_across_shards_and_benchmark_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 700)
    monkeypatch.setattr(decontamination, "BENCHMARK_PART_BYTES", 400)
    docs = EDGE_CASE_DOCS + [
        (n, " ".join(random_words(n, n, vocabulary=2))) for n in range(10, 90)
    ]
    items = EDGE_CASE_ITEMS * 2 + [
        (n, " ".join(random_words(-n, n % 13 + 4, vocabulary=2)))
        for n in range(100, 115)
    ]
    corpus_dir = write_corpus(spark, tmp_path, documents=docs, benchmark=items)
    assert_matches_sql(
        benchmark_overlap(spark, corpus_dir), corpus_dir, BENCHMARK_OVERLAP
    )


def test_overlap_spans_are_merged_and_replaced(spark):
    docs = documents(spark, EDGE_CASE_DOCS).coalesce(1)
    items = table(spark, "benchmark", EDGE_CASE_ITEMS)
    overlaps = {
        row["doc_id"]: row["overlap"] for row in find_overlaps(docs, items).collect()
    }
    assert overlaps[4] == (8, 5, [(0, 4, 0, 12), (7, 8, 24, 32)], [9]) and overlaps[1][
        "item_ids"
    ] == [9, 10]
    replaced = sorted_rows(
        replace_overlaps(docs, items, replacement="…").select("doc_id", "text")
    )
    assert replaced == [
        (1, "😀 … end"),
        *EDGE_CASE_DOCS[1:3],
        (4, "… and été x, …"),
        *EDGE_CASE_DOCS[4:],
    ]


def test_drops_only_contaminated_rows(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (7, "la " * 500_000 + " ".join(BENCHMARK_WORDS[4:])),
        (None, "nameless"),
        (None, "fine"),
        (None, "fine"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    items = table(spark, "benchmark", EDGE_CASE_ITEMS)
    clean_df = drop_contaminated(docs, with_clashing_columns(items))
    assert [row[0] for row in sorted_rows(clean_df)] == [
        None,
        None,
        2,
        3,
        5,
        6,
    ] and clean_df.columns == docs.columns
    assert_clashing_columns_kept(clean_df)
    assert drop_contaminated(docs, items.limit(0)).count() == len(rows)
    assert drop_contaminated(docs.limit(0), items).count() == 0
