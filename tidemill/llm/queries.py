"""Queries that run the corpus operators on the corpus tables with production settings. Each takes ``(spark, folder)``."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from tidemill.llm.decontamination import find_overlaps
from tidemill.llm.identifiers import KINDS
from tidemill.llm.language import LanguageProfiles
from tidemill.llm.main_text import extract_main_text
from tidemill.llm.mixing import plan_mix
from tidemill.llm.near_duplicates import near_duplicate_classes
from tidemill.llm.sanitising import find_personal_data
from tidemill.llm.sharding import assign_shards, shard_for_key
from tidemill.llm.tables import read_corpus_table
from tidemill.llm.token_counts import count_tokens, read_piece_scores
from tidemill.llm.url_filter import classify_urls
from tidemill.llm.voronoi_search import quantise, top_inner_products
from tidemill.workspace import create_small_dataframe

# Crawl rules as (verdict, host, path), and the site blocklist applied when no rule matches.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
BLOCKED_SITES = (
    "ads-track.example.com",
    "adult-x.example.net",
    "casino-win.example.com",
    "cheap-pills.example.com",
    "free-bets.example.com",
    "spam-farm.example.com",
)
SHARDS = 24
VOCABULARY_FILE = "piece_bpe_32k.model"
WEIGHT_CYCLE = (5, 2, 1)


def cycling_weights(sources: Sequence[str | None]) -> list[int]:
    """Assign mixing weights to the sorted sources by cycling through 5, 2, 1."""
    return [WEIGHT_CYCLE[i % len(WEIGHT_CYCLE)] for i in range(len(sources))]


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's article text without markup or boilerplate, and its length in code points."""
    pages = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL using the longest matching rule, falling back to the site blocklist."""
    rules = create_small_dataframe(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    blocklist = create_small_dataframe(spark, zip(BLOCKED_SITES), "host string")
    classified_pages = classify_urls(
        read_corpus_table(spark, folder, "pages"), rules, blocklist
    )
    return classified_pages.select("page_id", "host", "path", "rule", "verdict")


def document_shards(
    spark: SparkSession, folder: str, num_shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum, plus its assignment if one shard were added."""
    text_bytes = col("text").cast("binary")
    manifest = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        (coalesce(octet_length(text_bytes), lit(0)).cast("long") + 8).alias("size"),
        crc32(coalesce(text_bytes, lit(b""))).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(manifest, num_shards).withColumn(
        "grown_shard", shard_for_key(manifest, "doc_id", num_shards + 1)
    )


def document_tokens(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count and log-probability, for budgeting a training run.

    ``model_path`` points to a SentencePiece model and defaults to ``VOCABULARY_FILE`` in ``$TOKENIZER_DIR``.
    """
    model_path = (
        model_path
        or f"file://{Path(os.environ['TOKENIZER_DIR'], VOCABULARY_FILE).resolve()}"
    )
    token_counts = count_tokens(
        read_corpus_table(spark, folder, "documents"),
        read_piece_scores(spark, model_path),
    )
    return token_counts.select("doc_id", "tokens.*")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise PII per document: identifier counts by kind, a hash of their spans, and all spans to redact."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return find_personal_data(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster (4-word shingles, Jaccard threshold 0.8) and ``kept`` flag."""
    return near_duplicate_classes(
        read_corpus_table(spark, folder, "documents"), shingle_words=4, threshold=0.8
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document in a corpus-sized weighted mix, capped at three epochs."""
    plan = plan_mix(
        read_corpus_table(spark, folder, "documents"),
        cycling_weights,
        share=1.0,
        max_epochs=3,
    )
    return plan.words_taken().select(
        col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training for evaluation."""
    docs = read_corpus_table(spark, folder, "documents")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    predictions = docs.withColumn(
        "guess", LanguageProfiles.fit(docs.where(~is_held_out)).identify("text")
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("guess.lang").alias("lang_pred"),
        "guess.score",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by inner product, after quantising with scale 256."""
    vectors = read_corpus_table(spark, folder, "embeddings").withColumn(
        "embedding", quantise(col("embedding"), 256)
    )
    return top_inner_products(
        vectors.where(col("vec_id") % 50 == 0), vectors, 5
    ).withColumnRenamed("id", "vec_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and hash the matching item ids."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(col("overlap.item_ids").cast("array<string>"))
    return find_overlaps(docs, benchmark, window=10).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(concat_ws(",", item_ids), 256).alias("items_sha256"),
        (col("overlap.n_hit") > 0).alias("contaminated"),
    )
