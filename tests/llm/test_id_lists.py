import pytest

from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    with_clashing_columns,
)
from tests.support import physical_plan, sorted_rows
from tidemill.llm import frames, id_lists
from tidemill.llm.id_lists import listed_rows, might_contain_id, unlisted_rows


@pytest.mark.parametrize(
    ("few", "filtered"),
    [(1000, 1000), (0, 1000), (0, 0)],
    ids=["broadcast", "filter", "join"],
)
def test_id_filtering_is_exact_for_every_join_strategy(
    spark, monkeypatch, few, filtered
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", few)
    monkeypatch.setattr(id_lists, "MAX_FILTERED_IDS", filtered)
    monkeypatch.setattr(id_lists, "BITS_PER_ID", 1)
    keys = [None, None, 0, 0, 1, *range(1, 300)]
    docs = with_clashing_columns(documents(spark, zip(keys))).coalesce(2)
    ids = spark.range(0, 900, 3, 2)
    docs = docs.withColumn("doc_id", docs["doc_id"].cast("int"))
    for filter_rows, is_listed in ((listed_rows, True), (unlisted_rows, False)):
        result_df = filter_rows(docs, "doc_id", ids)
        assert [row[0] for row in sorted_rows(result_df)] == [
            key for key in keys if (key in range(0, 900, 3)) == is_listed
        ]
        assert result_df.dtypes == docs.dtypes
        assert_clashing_columns_kept(result_df)


def test_rows_are_prefiltered_before_the_shuffle(spark, no_broadcast):
    df = spark.range(50_000)
    ids = spark.range(0, 50_000, 10)
    assert 5000 <= df.where(might_contain_id("id", ids)).count() < 5000 + 45_000 * 0.02
    plan = physical_plan(listed_rows(df, "id", ids))
    assert plan.index("Exchange") < plan.index("ArrowEvalPython")
    assert unlisted_rows(df, "id", ids.limit(0)).count() == 50_000
