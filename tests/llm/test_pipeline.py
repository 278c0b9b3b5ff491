from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    random_words,
    with_clashing_columns,
    write_corpus,
)
from tests.support import read_rows, sorted_rows
from tidemill.workspace import materialize


def random_sentence(seed, length=60):
    """Generate a sentence of random words in a single synthetic language."""
    syllables = ("ka", "lo", "mi", "ren", "tu", "sha", "vo", "ni", "pel", "do")
    return " ".join(
        "".join(syllables[int(digit)] for digit in word[1:])
        for word in random_words(seed, length)
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (n, random_sentence(n), "xx" if n % 9 else None, "a" if n < 20 else None)
        for n in range(70)
    ]
    unknown_language = [
        (100, None, "xx"),
        (101, ""),
        (102, "12 34", "xx"),
        (103, "щось зовсім інше"),
    ]
    duplicates = [
        clean[0],
        (200, random_sentence(1).upper(), "xx"),
        (201, random_sentence(2) + " kalo", "xx"),
    ]
    contaminated = [
        (300, f"{random_sentence(300)} {random_sentence(999, 12)}", "xx", "a")
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, benchmark=[(1, random_sentence(999, 30))]
    )
    docs = with_clashing_columns(
        documents(spark, clean + unknown_language + duplicates + contaminated)
    )
    columns, ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")
        ids_by_stage.append([row[0] for row in sorted_rows(docs.select("doc_id"))])
    assert ids_by_stage[:3] == [
        [0, *range(70), 200, 201, 300],
        [*range(70), 300],
        list(range(70)),
    ]
    assert (
        Counter(doc_id < 20 for doc_id in ids_by_stage[3]) == {True: 50, False: 20}
        and max(Counter(ids_by_stage[3]).values()) == 3
    )
    assert ids_by_stage[4] == ids_by_stage[3] and docs.where("lang IS NULL").isEmpty()
    assert_clashing_columns_kept(docs)


def test_pipeline_preserves_sample_document_text(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main([tiny, f"{tmp_path}/shards"])
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(tiny, "documents")}
    rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert (
        len({(row["shard"], row["slot"]) for row in rows}) == len(rows) > len(texts) / 2
    )
    assert all(row["text"] == texts[row["doc_id"]] for row in rows)
    assert len({row["text"] for row in rows}) == len({row["doc_id"] for row in rows})


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, documents=[], benchmark=[])
        ).count()
        == 0
    )
