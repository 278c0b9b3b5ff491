import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from tests.llm.support import (
    assert_clashing_columns_kept,
    table,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_matches_sql, physical_plan, sorted_rows
from tidemill.llm import url_filter
from tidemill.llm.bloom import BloomCascade
from tidemill.llm.queries import url_verdicts
from tidemill.llm.queries_sql import URL_VERDICTS
from tidemill.llm.url_filter import classify_urls
from tidemill.workspace import create_small_dataframe

# Synthetic URLs and their expected results: (url, host, path, rule, verdict).
CASES = [
    (None, "", "", None, "allow"),
    ("example.org/es/1", "", "", None, "allow"),
    (
        "HTTP://WWW.Example.ORG/es/?a#b",
        "www.example.org",
        "/es/",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://example.org/en/19", "example.org", "/en/19", "example.org/en/1", "block"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?x=/es/", "example.org", "", None, "allow"),
    ("http://org/", "org", "/", "org/", "allow"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    ("://É.com/de/\nhttp://b.org/", "É.com", "/de/\nhttp://b.org/", "com/de/", "block"),
    (
        "http://m.free-bets.example.com#/fr/",
        "m.free-bets.example.com",
        "",
        None,
        "block",
    ),
    (
        "http://free-bets.example.com/fr/1",
        "free-bets.example.com",
        "/fr/1",
        "com/fr/",
        "allow",
    ),
    (
        "x://" + "a." * 100_000 + "com/de/",
        "a." * 100_000 + "com",
        "/de/",
        "com/de/",
        "block",
    ),
]
RULES_SCHEMA = "host string, path string, verdict string"


@pytest.mark.parametrize(
    "max_entries", [url_filter.MAX_CASCADE_ENTRIES, 0], ids=["cascade", "join"]
)
def test_edge_case_urls_match_expected_verdicts(
    spark, tmp_path, monkeypatch, max_entries
):
    monkeypatch.setattr(url_filter, "MAX_CASCADE_ENTRIES", max_entries)
    folder = write_corpus(
        spark, tmp_path, pages=[(i, case[0]) for i, case in enumerate(CASES)]
    )
    assert sorted_rows(url_verdicts(spark, folder)) == [
        (i, *case[1:]) for i, case in enumerate(CASES)
    ]


def test_sample_pages_match_sql_without_join_or_shuffle(spark, small):
    verdicts_df = url_verdicts(spark, small)
    assert_matches_sql(verdicts_df, small, URL_VERDICTS)
    assert "Join" not in physical_plan(verdicts_df) and "Exchange" not in physical_plan(
        verdicts_df
    )


def test_cascade_of_undersized_bloom_filters_is_exact_over_its_universe(spark):
    universe_df = spark.range(20_000).selectExpr(
        "id", "concat('site', id % 10000) AS key"
    )
    cascade = BloomCascade.build(
        universe_df.where("id % 10 = 3"), universe_df, bits_per_key=4
    )
    assert len(cascade.levels) >= 5
    is_member = cascade.contains(pa.array([f"site{n}" for n in range(10_000)]))
    assert is_member.tolist() == [n % 10 == 3 for n in range(10_000)]


def test_handles_ties_duplicates_null_rules_and_extra_columns(spark):
    rule_rows = [
        ("A.net", "/", "allow"),
        ("a.net", "/", "block"),
        ("b.net", "", "allow"),
        ("net", "/x", "block"),
    ]
    rules_df = create_small_dataframe(
        spark,
        [
            *rule_rows,
            (None, "/", "block"),
            ("net", None, "block"),
            ("n", "et", "block"),
        ],
        RULES_SCHEMA,
    )
    page_rows = [
        (1, "s://a.net/"),
        (1, "s://a.net/"),
        (2, "s://b.net/x"),
        (3, "s://b.net"),
        (None, "s://c.net/"),
    ]
    pages_df = with_clashing_columns(table(spark, "pages", page_rows)).selectExpr(
        "*", "0 AS host", "0 AS verdict"
    )
    classified_df = classify_urls(pages_df, rules_df)
    assert sorted_rows(classified_df.select("page_id", "rule", "verdict")) == [
        (None, None, "allow"),
        *[(1, "a.net/", "block")] * 2,
        (2, "net/x", "block"),
        (3, "b.net", "allow"),
    ]
    assert_clashing_columns_kept(classified_df)
    assert classify_urls(pages_df.limit(0), rules_df).count() == 0
    assert {
        row["verdict"] for row in classify_urls(pages_df, rules_df.limit(0)).collect()
    } == {"allow"}


def test_invalid_verdict_raises(spark):
    with pytest.raises(PySparkException, match="allow or block"):
        classify_urls(
            table(spark, "pages", []),
            create_small_dataframe(spark, [("net", "/", "deny")], RULES_SCHEMA),
        )
