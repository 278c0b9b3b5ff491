"""From raw documents to training shards: identify languages, deduplicate, decontaminate, mix and shard.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
is the directory containing the corpus tables. Every stage except the last preserves its input columns. See each
operator's docstring for how null, empty and duplicate rows are handled. All stages accept an empty DataFrame.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemill.llm.decontamination import drop_contaminated
from tidemill.llm.language import LanguageProfiles, filter_by_language
from tidemill.llm.mixing import mix_documents
from tidemill.llm.near_duplicates import drop_near_duplicates
from tidemill.llm.queries import SHARDS, cycling_weights
from tidemill.llm.sharding import assign_shards, write_shards
from tidemill.llm.tables import read_corpus_table
from tidemill.session import build_session
from tidemill.workspace import release_tables, materialize_result

MAX_EPOCHS = 3


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles on labelled documents, drop documents matching no profile, and fill in missing labels."""
    return filter_by_language(docs, LanguageProfiles.fit(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, using a document at most ``MAX_EPOCHS`` times."""
    return mix_documents(
        docs, cycling_weights, output=None, share=1.0, max_epochs=MAX_EPOCHS
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot``, placing repeats of a document far apart."""
    return assign_shards(docs, SHARDS, repeats=MAX_EPOCHS)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        release_tables(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the shards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder, which gets a subfolder per shard")
    args = parser.parse_args(argv)
    write_shards(run(build_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
