"""TF-IDF weighting. The vocabulary is a DataFrame, so it can scale with the corpus.

A term's weight is its count times ``ln((1 + N) / (1 + df)) + 1``, where ``N`` is the number of documents and ``df``
is the term's document frequency. Each document vector is L2-normalised.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    count,
    inline_outer,
    lit,
    log,
    size,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from tidemill.functions.text import STOP_WORDS, terms
from tidemill.operators.joins import lookup_join
from tidemill.operators.partitioning import distribute
from tidemill.workspace import materialize


def term_counts(
    documents: DataFrame,
    keys: Sequence[str],
    text_col: str,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return materialized ``(keys..., term, count)`` rows, counting each document's sorted terms without a shuffle."""
    run_lengths_expr = """transform(
        _starts,
        (start, run) -> struct(_terms[start] AS term, coalesce(get(_starts, run + 1), size(_terms)) - start AS count)
    )"""
    run_starts_expr = "array_compact(transform(_terms, (term, at) -> if(term <=> get(_terms, at - 1), null, at)))"
    return materialize(
        documents.select(
            *keys, sort_array(terms(col(text_col), stop_words)).alias("_terms")
        )
        .selectExpr("*", f"{run_starts_expr} AS _starts")
        .selectExpr(*keys, f"inline({run_lengths_expr})")
    )


def fit_vocabulary(
    counts: DataFrame, num_documents: int, min_doc_freq: int = 1
) -> DataFrame:
    """Return ``(term, df, idf)`` rows for terms that appear in at least ``min_doc_freq`` documents."""
    frequencies = (
        counts.groupBy("term")
        .agg(count("*").alias("df"))
        .where(col("df") >= min_doc_freq)
    )
    return frequencies.withColumn("idf", log((1 + num_documents) / (1 + col("df"))) + 1)


def unit_vectors(
    counts: DataFrame, keys: Sequence[str], vocabulary: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return L2-normalised ``(keys..., vector)`` rows for documents containing at least one vocabulary term.

    Each vector is an array of structs sorted by the vocabulary's ``fields``, with ``weight`` as the last field.
    Identical documents get bitwise-identical weights.
    """
    counts_with_idf = distribute(
        lookup_join(counts, vocabulary, "term", row_id=struct(*keys)), *keys
    )
    entry = struct(*fields, (col("count") * col("idf")).alias("weight"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x["weight"] * x["weight"]
    )
    normalised = zip_with(
        "vector",
        array_repeat(sqrt(squared_norm), size("vector")),
        lambda x, norm: x.withField("weight", x["weight"] / norm),
    )
    vectors = counts_with_idf.groupBy(*keys).agg(
        sort_array(collect_list(entry)).alias("vector")
    )
    return vectors.withColumn("vector", normalised)


def term_weights(
    counts: DataFrame,
    keys: Sequence[str],
    vocabulary: DataFrame,
    fields: Sequence[str] = ("term",),
) -> DataFrame:
    """Explode :func:`unit_vectors` into one ``(keys..., fields..., weight)`` row per document and term."""
    return unit_vectors(counts, keys, vocabulary, fields).select(
        *keys, inline_outer("vector")
    )
