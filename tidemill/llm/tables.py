"""Column definitions and reader for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.sources.tables import table_path

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
    "benchmark": ("item_id", "text"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of a corpus table, keeping the types from its Parquet schema."""
    return spark.read.parquet(table_path(data_dir, name)).select(*COLUMNS[name])
