"""Helpers for building small test corpora. All texts are synthetic."""

import random

from tidemill.llm.tables import COLUMNS
from tidemill.sources.tables import table_path
from tidemill.workspace import create_small_dataframe

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "benchmark": "item_id bigint, text string",
}
# Column names that the operators use internally.
CLASHING_COLUMNS = "id a b row key size start count class _key _row _RUN _shard _guess _found _overlap _spans _keys x.y".split()


def table(spark, name, rows):
    """Build the named corpus table from tuples, padding omitted trailing columns with nulls."""
    n_columns = len(COLUMNS[name])
    return create_small_dataframe(
        spark, [(*row, *[None] * (n_columns - len(row))) for row in rows], SCHEMAS[name]
    )


def documents(spark, rows):
    return table(spark, "documents", rows)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


def assert_clashing_columns_kept(df):
    rows = df.toArrow()
    assert rows.num_rows and all(
        set(rows[name].to_pylist()) == {"mine"} for name in CLASHING_COLUMNS
    )


def write_corpus(spark, corpus_dir, **tables):
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(2).write.parquet(table_path(corpus_dir, name))
    return str(corpus_dir)


def random_words(seed, length, vocabulary=50_000):
    """Return a reproducible list of ``length`` random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]
