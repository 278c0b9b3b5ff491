import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    with_clashing_columns,
)
from tests.support import assert_rows, physical_plan, read_rows, sorted_rows, settings
from tidemill.llm.mixing import SplittingTree, capped_targets, mix_documents, plan_mix
from tidemill.llm.queries import cycling_weights, source_mix


def reference_capped_targets(sizes, weights):
    """Compute targets by repeatedly capping sources at three times their size and redistributing the remainder."""
    capped = set()
    while True:
        remaining_words = sum(sizes) - sum(3 * sizes[n] for n in capped)
        remaining_weight = sum(
            weight for n, weight in enumerate(weights) if n not in capped
        )
        targets = [
            3 * size if n in capped else remaining_words * weights[n] / remaining_weight
            for n, size in enumerate(sizes)
        ]
        over_cap = {n for n, size in enumerate(sizes) if targets[n] > 3 * size}
        if not over_cap:
            return targets
        capped |= over_cap


def allocate_shard_rows(tree, *ranges):
    return sorted_rows(
        pa.Table.from_batches(
            tree.deal(pa.record_batch({"id": list(shards)}) for shards in ranges)
        )
    )


def test_capped_targets_match_iterative_reference():
    for seed in range(200):
        sizes = (
            (np.random.default_rng(seed).pareto(0.7, 1 + seed % 12) * 5)
            .astype(int)
            .tolist()
        )
        weights = cycling_weights(sizes)
        assert capped_targets(sizes, weights, 1.0, 3) == pytest.approx(
            reference_capped_targets(sizes, weights)
        )


def test_each_block_is_assigned_to_one_shard_regardless_of_batching():
    tree = SplittingTree(np.array([500, 0, 1, 96, 403]), shards=13, seed=4)
    blocks = allocate_shard_rows(tree, range(13))
    assert [row[:2] for row in blocks] == [
        (source, block) for source, n in enumerate(tree.quotas) for block in range(n)
    ]
    assert set(Counter(row[2] for row in blocks).values()) == {76, 77}
    assert allocate_shard_rows(tree, range(9, 13), range(1), range(1, 9)) == blocks


def test_source_block_count_per_shard_is_hypergeometric():
    draws = [
        next(SplittingTree(np.array([300, 700]), 5, seed).leaves(range(3, 4)))[3][0]
        for seed in range(2000)
    ]
    assert np.mean(draws) == pytest.approx(60, abs=0.5)
    assert np.var(draws) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


def test_sample_sources_meet_targets_regardless_of_spark_config(spark, small):
    rows = sorted_rows(source_mix(spark, small))
    sizes = Counter()
    sampled_words = Counter()
    docs = sorted(
        (doc["doc_id"], doc["text"] or "", doc["source"])
        for doc in read_rows(small, "documents")
    )
    for (doc_id, text, source), row in zip(docs, rows, strict=True):
        assert (
            row[:2] == (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text)))
            and 0 <= row[4] <= 3 * row[1]
        )
        sizes[source] += row[1]
        sampled_words[source] += row[4]
    sources = sorted(sizes)
    targets = reference_capped_targets(
        [sizes[source] for source in sources], cycling_weights(sources)
    )
    expected = [
        (source, sizes[source], pytest.approx(target))
        for source, target in zip(sources, targets, strict=True)
    ]
    assert sorted({(row[5], *row[2:4]) for row in rows}) == expected
    assert [sampled_words[source] for source in sources] == pytest.approx(
        targets, abs=0.5
    )
    with settings(spark, shuffle_partitions=29, autoBroadcastJoinThreshold=-1):
        assert sorted_rows(source_mix(spark, small)) == rows


def test_shards_are_balanced_mixed_and_shuffled(spark):
    docs = documents(
        spark, [(n, "a b c d", None, "hot" if n % 4 else "rare") for n in range(2000)]
    )
    mixed_df = mix_documents(
        docs, {"hot": 1, "rare": 1}, block_words=8, shard_blocks=100
    )
    shards = defaultdict(list)
    for shard, position, doc_id, source in sorted_rows(
        mixed_df.select("draw.shard", "draw.position", "doc_id", "source")
    ):
        assert position == len(shards[shard])
        shards[shard].append((doc_id, source))
    assert [len(rows) for rows in shards.values()] == [200] * 10
    for rows in shards.values():
        is_rare = np.array([source == "rare" for _, source in rows])
        assert 0.35 < is_rare.mean() < 0.65 and np.diff(is_rare).sum() > 70
    doc_counts = Counter(row for rows in shards.values() for row in rows)
    assert Counter((source, n) for (_, source), n in doc_counts.items()) == {
        ("hot", 1): 1000,
        ("rare", 2): 500,
    }


@pytest.mark.parametrize(("share", "seed"), [(0.3, 1), (1.7, 2)])
def test_omitting_draw_column_gives_same_rows_without_a_shuffle(
    spark, no_broadcast, share, seed
):
    sources = ["hot", "hot", "hot", None, "", "rare", "hot", None]
    rows = [
        (n - 200 if n % 97 else None, "a " * (n % 23) + " ", None, sources[n % 8])
        for n in range(500)
    ]
    docs = documents(
        spark,
        [
            *rows,
            *rows[:40],
            (-199, None, None, "hot"),
            (900, "a b c", None, "unweighted"),
        ],
    )
    weights = {"hot": 1, None: 2, "": 1, "rare": 5}
    sharded_df = mix_documents(docs, weights, share=share, seed=seed)
    resampled_df = mix_documents(docs, weights, share=share, seed=seed, output=None)
    assert "Exchange hashpartitioning" not in physical_plan(resampled_df)
    assert sorted_rows(resampled_df) == sorted_rows(sharded_df.drop("draw")) != []


def test_mixing_handles_edge_case_rows(spark):
    rows = [
        (1, "a " * 1_000_000, None, "é"),
        (2, "a\x0bb", None, None),
        (3, None, None, "Z"),
        (4, "", None, None),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, *[(None, "one", None, "")] * 2])
    )
    assert_rows(
        plan_mix(docs, cycling_weights).words_taken(),
        [
            (None, "", 2, 2, 6.0, 6),
            (1, "é", 1_000_000, 1_000_000, 999_992.0, 999_992),
            (2, None, 2, 2, 6.0, 6),
            (3, "Z", 0, 0, 0.0, 0),
            (4, None, 0, 2, 6.0, 0),
        ],
    )
    mixed_df = mix_documents(docs, cycling_weights, output=None)
    assert Counter(row[0] for row in sorted_rows(mixed_df.select("doc_id"))) == {
        None: 6,
        1: 1,
        2: 3,
    }
    assert mixed_df.columns == docs.columns
    assert_clashing_columns_kept(mixed_df)


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "no words"])
def test_corpus_without_words_gives_empty_result(spark, rows):
    assert mix_documents(documents(spark, rows), cycling_weights).count() == 0
