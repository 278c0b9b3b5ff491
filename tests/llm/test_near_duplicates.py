import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    random_words,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_matches_sql, sorted_rows, settings
from tidemill.llm import confirmation, families, near_duplicates, shingles
from tidemill.llm.lsh_forest import LEAF_SIZE, LSHForest, find_candidates
from tidemill.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tidemill.llm.queries import duplicate_classes
from tidemill.llm.queries_sql import DUPLICATE_CLASSES
from tidemill.workspace import materialize, create_small_dataframe


def replace_random_words(words, n_edits, seed):
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return [
        f"edit{seed}x{n}" if n in positions else word for n, word in enumerate(words)
    ]


def make_near_threshold_texts():
    """Build ``(id, text)`` rows that mix near-duplicate pairs with many pairs just below the similarity threshold."""
    base = random_words(1, 150)
    omitted_base = random_words(2, 150)
    passage = random_words(3, 60)
    chain = random_words(4, 400)
    texts = [replace_random_words(base, 1 + n % 6, n) for n in range(200)] + [base]
    texts += [
        omitted_base[: 3 * n] + omitted_base[3 * n + 16 + n % 9 :] for n in range(40)
    ]
    texts += [passage + random_words(100 + n, 4 + n % 40) for n in range(150)]
    texts += [chain[start : start + 100] for start in range(0, 300, 10)]
    for n in range(100):
        # Sharing 40 of 50 shingles is exactly at the threshold; one extra shingle puts the pair below it.
        words = random_words(1000 + n, 54)
        texts += [words[:43], words[: 53 + n % 2]]
    random.Random(0).shuffle(texts)
    return [
        (7 * n - 50, " ".join(words)) for n, words in enumerate(texts + texts[:5] * 30)
    ]


def test_sample_documents_match_sql(spark, small):
    assert_matches_sql(duplicate_classes(spark, small), small, DUPLICATE_CLASSES)


def test_near_threshold_texts_match_sql_across_tiles_and_batches(
    spark, tmp_path, monkeypatch, no_broadcast
):
    monkeypatch.setattr(confirmation, "BLOCK_SHINGLES", 30_000)
    corpus_dir = write_corpus(spark, tmp_path, documents=make_near_threshold_texts())
    with settings(spark, execution_arrow_maxRecordsPerBatch=97):
        assert_matches_sql(
            duplicate_classes(spark, corpus_dir), corpus_dir, DUPLICATE_CLASSES
        )


def test_candidate_pairs_grow_linearly_with_group_size(spark):
    forest = LSHForest(4, 0.8)
    base = random_words(1, 200)
    docs = documents(
        spark, [(n, " ".join(replace_random_words(base, 1, n))) for n in range(2000)]
    )
    sketches = docs.select(
        docs.doc_id.alias("id"), forest.sketch("text").alias("sketch")
    ).select("id", "sketch.*")
    pairs, _ = find_candidates(materialize(sketches), forest)
    assert 2000 <= pairs.count() <= 2000 * forest.trees * (LEAF_SIZE - 1)


def test_templated_pages_are_pruned_before_exact_comparison(spark, monkeypatch):
    def spy_confirmed_classes(members, *args):
        member_counts.append(members.count())
        return confirmation.confirmed_classes(members, *args)

    # Any two of these pages have a Jaccard similarity of 0.75.
    member_counts, template = [], random_words(1, 124)
    monkeypatch.setattr(near_duplicates, "confirmed_classes", spy_confirmed_classes)
    pages = [
        (n, " ".join([*template, *(f"own{n}x{i}" for i in range(20))]))
        for n in range(3000)
    ]
    classes = near_duplicate_classes(
        documents(spark, [*pages, (3000, f"{pages[7][1]} more")])
    )
    assert (
        sorted_rows(classes.where("not kept")) == [(3000, 141, 7, False)]
        and member_counts[0] < 30
    )


def test_large_families_are_resolved_without_cross_block_comparisons(
    spark, monkeypatch
):
    def spy_links_in_tiles(tiled_df, check):
        tiled_row_counts.append(tiled_df.count())
        return links_in_tiles(tiled_df, check)

    tiled_row_counts = []
    links_in_tiles = confirmation._links_in_tiles
    monkeypatch.setattr(confirmation, "_links_in_tiles", spy_links_in_tiles)
    monkeypatch.setattr(confirmation, "BLOCK_SHINGLES", 60_000)
    # Templated pages with three versions each, then near duplicates of one original that do not match each other.
    template = random_words(1, 124)
    original = random_words(2, 200)
    texts = [
        [*template, *(f"own{n // 3}x{i}" for i in range(20)), f"visit{n}"]
        for n in range(1500)
    ]
    texts += [
        [*original, *(f"added{n}x{i}" for i in range(40))] for n in range(1500)
    ] + [original]
    classes = near_duplicate_classes(
        documents(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    )
    assert [row[2] for row in sorted_rows(classes)] == [
        n - n % 3 for n in range(1500)
    ] + [1500] * 1501
    assert sum(tiled_row_counts) <= 2 * len(texts)


@pytest.mark.parametrize("rare_holders", [2, 32])
def test_splitting_families_keeps_near_duplicates_together(
    spark, monkeypatch, rare_holders
):
    monkeypatch.setattr(confirmation, "BLOCK_SHINGLES", 30_000)
    monkeypatch.setattr(families, "RARE_HOLDERS", rare_holders)
    sets = {
        doc_id: set(zip(*(text.split()[n:] for n in range(4)), strict=False))
        for doc_id, text in make_near_threshold_texts()
    }
    member_rows = [
        (0, doc_id, len(shingle_set), len(shingle_set))
        for doc_id, shingle_set in sets.items()
    ]
    members = create_small_dataframe(
        spark, member_rows, "family bigint, id bigint, size bigint, n_shingles bigint"
    )
    split_df = families.split_large_families(
        members,
        create_small_dataframe(
            spark, make_near_threshold_texts(), "id bigint, text string"
        ),
        4,
        0.8,
    )
    family_by_id = dict(sorted_rows(split_df.select("id", "family")))
    duplicate_pairs = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    assert all(family_by_id[a] == family_by_id[b] for a, b in duplicate_pairs)
    # Each of the 50 pairs at the threshold forms a family, unless it includes one of the five heavily duplicated texts.
    assert len(set(family_by_id.values())) > 45


def test_duplicate_classes_handle_edge_case_rows(spark):
    long_text = random_words(5, 300_000)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "Ab  C",
        "aB\x0bc",
        "É c",
        "é c",
        "ab c d",
        "x " * 9,
        "X " * 5,
    ]
    rows = [
        *enumerate(texts),
        (20, " ".join(long_text)),
        (-21, " ".join(long_text[9000:])),
        (None, "ab c"),
    ]
    assert sorted_rows(
        near_duplicate_classes(with_clashing_columns(documents(spark, rows)))
    ) == [
        (None, 1, None, True),
        (-21, 290_996, -21, True),
        *((n, 0, n, True) for n in range(4)),
        (4, 1, 4, True),
        (5, 1, 4, False),
        *((n, 1, n, True) for n in range(6, 10)),
        (10, 1, 9, False),
        (20, 299_996, -21, False),
    ]


def test_keeps_one_row_per_duplicate_class(spark):
    words = random_words(6, 100)
    text = " ".join(words)
    variant = " ".join(replace_random_words(words, 1, 0))
    rows = [
        (3, variant),
        (2, text),
        (2, text),
        (9, text),
        (4, "other"),
        (5, None),
        (None, text),
        (None, text),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert [row[0] for row in sorted_rows(deduped_df)] == [
        None,
        None,
        2,
        4,
        5,
    ] and deduped_df.columns == docs.columns
    assert_clashing_columns_kept(deduped_df)


def test_intersection_sizes_match_numpy(monkeypatch):
    monkeypatch.setattr(shingles, "CELLS_PER_STEP", 500)
    sets = shingles.shingle_sets(
        pa.array([" ".join(random_words(n, 5 + 3 * n, 20)) for n in range(60)]), 2
    )
    sizes = shingles.intersection_sizes(sets)
    assert all(
        sizes[a, b] == len(np.intersect1d(sets[a], sets[b]))
        for a, b in combinations(range(60), 2)
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_forest_is_sized_by_the_threshold(threshold):
    forest = LSHForest(5, threshold)
    assert (1 - threshold**4) ** forest.trees <= 4e-6
    assert (
        (1 - threshold) * 4 * forest.trees
        <= forest.max_differing_bits
        < 3 * forest.trees
    )
