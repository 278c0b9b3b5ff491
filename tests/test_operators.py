import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import array, col, desc, lit, spark_partition_id

from tests.support import held_out, physical_plan, sorted_rows
from tidemill.models.blocks import sum_elementwise, map_blocks
from tidemill.models.moments import compute_moments
from tidemill.operators import cleaning, quantiles, sampling
from tidemill.operators.cleaning import deduplicate_by_precedence, latest_precedence
from tidemill.operators.joins import find_hot_keys, lookup_join, prefilter_lookup
from tidemill.operators.ordering import (
    number_rows,
    number_rows_per_group,
    top_rows_per_group,
)
from tidemill.operators.sampling import (
    assign_folds,
    sample_rows,
    split_rows,
    split_stratified,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END AS k"
    )


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, skewed, no_broadcast, fixed_partitions, how
):
    lookup_df = spark.range(4000).selectExpr("id AS k", "-id AS v")
    joined_df = lookup_join(skewed, lookup_df, "k", how, row_id="id")
    assert sorted_rows(joined_df) == sorted_rows(skewed.join(lookup_df, "k", how))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    assert set(find_hot_keys(skewed, "k")) == {7, None}
    assert find_hot_keys(skewed, "id") == find_hot_keys(skewed.limit(0), "k") == {}


def test_only_small_lookups_are_broadcast(spark, skewed):
    for num_rows, expect_broadcast in ((10, True), (10**9, False)):
        plan = physical_plan(
            lookup_join(
                skewed, spark.range(num_rows).toDF("k"), "k", "left", row_id="id"
            )
        )
        assert ("BroadcastHashJoin" in plan) == expect_broadcast


def test_large_lookup_is_prefiltered_by_keys_of_small_fact_table(spark):
    large_df = spark.range(5_000_000)
    small_df = spark.range(3)
    assert sorted_rows(prefilter_lookup(large_df, small_df, "id")) == [(0,), (1,), (2,)]
    assert (
        prefilter_lookup(large_df, large_df, "id") is large_df
        and prefilter_lookup(small_df, small_df, "id") is small_df
    )


@pytest.mark.parametrize("limit", [0, 10_000])
def test_deduplication_avoids_shuffle_with_few_duplicate_keys(
    spark, skewed, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(cleaning, "MAX_REPEATED_KEYS", limit)
    skewed.dropna().selectExpr("if(id < 90, -id, k) AS k").selectExpr(
        "k", "-k AS v"
    ).write.parquet(f"{tmp_path}/t")
    source_df = spark.read.parquet(f"{tmp_path}/t")
    deduplicated_df = cleaning.drop_exact_duplicates(source_df, "k")
    assert sorted_rows(deduplicated_df) == sorted_rows(source_df.distinct())
    assert ("Exchange hashpartitioning" in physical_plan(deduplicated_df)) == (
        limit == 0
    )


def test_row_numbering_across_range_partitions(skewed, fixed_partitions):
    numbered_df = number_rows(skewed, [desc("id")], "place", start=1)
    assert (
        numbered_df.where("place = 30000 - id").count() == 30_000
        and len(numbered_df.inputFiles()) > 1
    )
    rows = sorted_rows(number_rows_per_group(skewed.dropna(), "k", ["id"], "place"))
    group_counts = Counter()
    for group, _, row_number, group_size in rows:
        assert row_number == group_counts[group] and row_number < group_size
        group_counts[group] += 1
    assert len(rows) == 20_000 and all(group_counts[row[0]] == row[3] for row in rows)


def test_top_rows_per_group_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in physical_plan(top_rows_per_group(skewed, "k", ["id"], 3))


def test_null_timestamp_precedence_is_configurable(spark):
    df = spark.createDataFrame(
        [(1, datetime(2024, 1, 1), 1), (1, None, 2)],
        "k int, at timestamp_ntz, line int",
    )
    latest_rows = [
        deduplicate_by_precedence(
            df, "k", latest_precedence("at", "line", undated_wins=prefer_null)
        ).first()
        for prefer_null in (True, False)
    ]
    assert [row["line"] for row in latest_rows] == [2, 1]


@pytest.mark.parametrize(
    "values",
    [
        [1.0, 2.0, 3.0, 4.0],
        [-0.0, 0.0, 0.0],
        [-1.7e308, -1.0, 5e-324, 1e-323, 0.0, 1.7e308, 3.0],
        [2.0**power for power in range(-60, 60)],
        [5.0] * 4000 + np.random.default_rng(7).lognormal(0, 4, 8001).tolist(),
    ],
    ids=["four", "zeros", "extremes", "geometric", "hot value"],
)
def test_quantiles_are_exact(spark, values):
    probabilities = [0, 0.1, 0.25, 0.5, 0.7, 1]
    actual = quantiles.quantiles(
        spark.createDataFrame([(v,) for v in values], "v double"), ["v"], probabilities
    )
    np.testing.assert_allclose(
        actual["v"], np.quantile(values, probabilities), rtol=1e-12
    )


def test_quantile_at_integer_rank_is_not_interpolated(spark):
    assert quantiles.quantiles(spark.range(91), ["id"], [0.7]) == {"id": [63.0]}


@pytest.mark.parametrize(
    ("rows", "share"),
    [(0, 0.25), (1, 0.25), (30, 0.1), (7, 0.0), (7, 1.0), (50_001, 0.25)],
)
def test_split_holds_out_exactly_the_lowest_hashes(spark, rows, share, monkeypatch):
    monkeypatch.setattr(sampling, "SET_ASIDE_FROM", 5)
    split = split_rows(spark.range(rows), ["id"], 5, share)
    assert {row[0] for row in sorted_rows(split.test)} == held_out(
        range(rows), 5, share
    )
    assert split.train_size == split.train.count() == rows - math.ceil(rows * share)
    assert "Exchange" not in physical_plan(split.rows)


def test_stratified_split_with_high_cardinality_labels(skewed):
    rows = sorted_rows(split_stratified(skewed, "id", "k", seed=1))
    class_counts = Counter(row[1] for row in rows)
    test_counts = Counter(row[1] for row in rows if row[2] == "test")
    assert test_counts.total() == 5000 and all(
        abs(test_counts[label] - n / 4) < 1 for label, n in class_counts.items()
    )
    assert (
        sorted_rows(split_stratified(skewed.orderBy(desc("id")), "id", "k", seed=1))
        == rows
    )


def test_assign_folds_handles_full_bigint_key_range(spark):
    keys = [-(2**63), -5, *range(2**63 - 9, 2**63)]
    df = spark.createDataFrame(
        [(key, 0) for key in keys] + [(1, 1), (2, 1)], "id bigint, label int"
    )
    fold_by_key = {
        key: fold
        for key, _, fold in sorted_rows(assign_folds(df, "id", "label", (0, 1)))
    }
    assert fold_by_key == {key: 5 * i // len(keys) for i, key in enumerate(keys)} | {
        1: 0,
        2: 2,
    }


def test_sampling_with_replacement_is_uniform(spark):
    sample_counts = Counter(
        row[0]
        for row in sorted_rows(
            sample_rows(spark.range(4), "id", 200, seed=3, replace=True)
        )
    )
    assert sample_counts.total() == 200 and all(
        30 <= sample_counts[key] <= 70 for key in range(4)
    )


def test_sums_and_moments_over_many_partitions(spark):
    df = spark.range(0, 50, numPartitions=70)
    assert sum_elementwise(
        map_blocks(df, lambda blocks: ((block["id"].sum(),) for block in blocks))
    ) == (1225,)
    moments = compute_moments(df, array(col("id") + 1e12, lit(0.1)))
    np.testing.assert_allclose(
        moments.covariance, [[np.arange(50).var(), 0], [0, 0]], rtol=1e-4
    )
