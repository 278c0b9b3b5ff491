"""Exact cosine similarity search over TF-IDF vectors, without scoring every pair that shares a term.

Terms are ordered by document frequency. A document's ``tail`` at a term is the vector suffix made up of that term
and all more frequent ones, and its ``reach`` is the L2 norm of that tail. The cosine similarity of two documents is
the dot product of their tails at their rarest shared term, which is at most the product of the tail norms
(Anastasiu and Karypis, 2014). For a frequent term most tail norms are small, so most pairs are pruned before scoring.

Each term's posting list is sorted by tail norm and split into chunks. A document is compared only with chunks whose
upper bound meets its minimum score, in a task of bounded size that emits only qualifying pairs. No term or document
is dropped for being frequent. Identical vectors are deduplicated before the search. Vectors and tails are shuffled
in the format defined by :mod:`tidemill.operators.packed_vectors`.

A threshold search prunes tails with too small a norm up front. It shuffles the rest once, by term, and splits them
into chunks within each task. Only a posting list too large for one task is split into pieces and shuffled as tiles
of two pieces each. Low-norm (``weak``) tails, which cannot meet the threshold with each other, go into separate
pieces that are paired only with high-norm (``strong``) pieces.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    nvl,
    pmod,
    posexplode,
    posexplode_outer,
    reverse,
    rint,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tidemill.functions.text import STOP_WORDS
from tidemill.operators.chunk_scores import (
    RAREST,
    SCORES_SCHEMA,
    SIMILARITY_SCALE,
    TASK_KEYS,
    TILE_KEYS,
    score_chunks,
    score_tiles,
)
from tidemill.operators.joins import lookup_join
from tidemill.operators.ordering import (
    number_rows,
    number_rows_per_group,
    top_rows_per_group,
)
from tidemill.operators.packed_vectors import Rarities, pack
from tidemill.operators.partitioning import distribute, repartition_if_small
from tidemill.operators.tfidf import (
    fit_vocabulary,
    term_counts,
    term_weights,
    unit_vectors,
)
from tidemill.workspace import materialize

# A term's first chunk is kept small because every document containing the term is compared with it.
HEAD = 32
CHUNK = 512
PROBES_PER_TASK = 4096
# Target size of a posting list piece in a threshold search, and the per-row overhead excluding the tail.
PIECE_BYTES, ROW_BYTES = 4 << 20, 48
# Up to this many queries are answered by one join with the corpus, without building an index.
FEW_QUERIES = 500
# Approximate search: maximum vectors per chunk, and the number of extra hashes used to sort a bucket before chunking.
BUCKET_CHUNK, SORTING_DRAWS = 48, 2

TOLERANCE = 2 / SIMILARITY_SCALE
# Posting weights and tail norms only bound scores, so they are quantized to this scale (weights down, norms up).
BOUND_SCALE = 1 << 12
# Fixed-point scale for squared weights. Integer arithmetic keeps a cumulative sum over many vectors exact.
SQUARE_SCALE = 1 << 40


def _rounded_similarity() -> Column:
    return rint(col("similarity") * SIMILARITY_SCALE)


def _counts_and_vocabulary(
    texts: DataFrame, stop_words: Collection[str]
) -> tuple[DataFrame, DataFrame]:
    counts = term_counts(repartition_if_small(texts, "id"), ["id"], "text", stop_words)
    return counts, number_rows(
        fit_vocabulary(counts, texts.count()), [desc("df"), desc("term")], "number"
    )


def _build_vectors(
    counts: DataFrame, vocabulary: DataFrame, **derived_cols: Column
) -> DataFrame:
    """Build each document's ``packed`` vector, ``norm`` and a 128-bit ``fingerprint`` of its terms and weights.

    Terms unique to one document contribute to the norm and are then dropped, so documents that differ only in such
    terms also count as duplicates. Expressions in ``derived_cols`` can reference the remaining terms' ``weight``
    and vocabulary fields as array columns.
    """

    def add_squared_weight(acc: Column, entry: Column) -> Column:
        return acc + (entry["count"] * entry["idf"]) * (entry["count"] * entry["idf"])

    keyed_vocabulary = vocabulary.select(
        (-col("number")).alias("order"), *vocabulary.drop("number").columns
    )
    fields = [*keyed_vocabulary.drop("term").columns, "count"]
    vectors = (
        unit_vectors(counts, ["id"], keyed_vocabulary, fields)
        .withColumn("shared", F.filter("vector", lambda entry: entry["df"] > 1))
        .withColumns({name: col("shared")[name] for name in (*fields, "weight")})
    )
    term_ids = reverse(transform("order", lambda sort_key: -sort_key))
    hashes = (xxhash64(lit(salt), "order", "weight") for salt in (0, 1))
    return vectors.select(
        "id",
        concat_ws(":", *hashes).alias("fingerprint"),
        arrow_udf(pack, "binary")(term_ids, reverse("count")).alias("packed"),
        sqrt(aggregate("vector", lit(0.0), add_squared_weight)).alias("norm"),
        *(column.alias(name) for name, column in derived_cols.items()),
    )


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return an ``(id, doc)`` mapping and one vector per ``doc``, the lowest id among documents with that vector."""
    all_vectors = materialize(vectors)
    groups = all_vectors.groupBy("fingerprint").agg(
        F.min("id").alias("doc"), count("*").alias("copies")
    )
    duplicates = materialize(groups.where("copies > 1").drop("copies"))
    members = lookup_join(
        all_vectors, duplicates, "fingerprint", "left", row_id="id"
    ).withColumn("doc", nvl("doc", "id"))
    return materialize(members.select("id", "doc")), materialize(
        members.where("id <=> doc").drop("id", "fingerprint")
    )


def _chunk_index(rank: Column) -> Column:
    return F.floor((rank - HEAD) / CHUNK) + 1


def _score_bounds(offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    prefix_sums = np.append(
        0, np.cumsum(np.ceil(weights * weights * SQUARE_SCALE).astype(np.int64))
    )
    tail_norms = np.sqrt(
        (np.repeat(prefix_sums[offsets[1:]], np.diff(offsets)) - prefix_sums[:-1])
        / SQUARE_SCALE
    )
    return np.ceil(tail_norms * BOUND_SCALE).astype(np.float32) / BOUND_SCALE


def _explode_vectors(
    rarities: Rarities, vectors: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in vectors:
        offsets, terms, weights, tail_sizes = rarities.unpack(batch)
        columns = {
            "doc": np.repeat(batch["doc"].to_numpy(), np.diff(offsets)).astype(
                np.int64
            ),
            "tail": tail_sizes.astype(np.int32),
            "term": terms,
            "weight": np.floor(weights * BOUND_SCALE).astype(np.float32) / BOUND_SCALE,
            "reach": _score_bounds(offsets, weights),
        }
        yield pa.record_batch(columns)


def _build_postings(vectors: DataFrame, rarities: Rarities) -> DataFrame:
    """Build one posting per vector and term, with its tail size in bytes, weight, tail norm, chunk and block."""
    schema = "doc bigint, tail int, term bigint, weight float, reach float"
    postings = vectors.mapInArrow(partial(_explode_vectors, rarities), schema)
    ranked = number_rows_per_group(postings, "term", [desc("reach"), "doc"], "rank")
    return ranked.withColumns(
        {
            "chunk": _chunk_index(col("rank")),
            "block": F.floor(col("rank") / PROBES_PER_TASK),
        }
    )


def _filter_tails_by_bound(
    rarities: Rarities, floor: float, vectors: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in vectors:
        offsets, terms, weights, tail_sizes = rarities.unpack(batch)
        tail_norms = _score_bounds(offsets, weights)
        indices = np.flatnonzero(tail_norms.astype(float) >= floor)
        gaps = np.roll(terms, 1) - terms
        gaps[offsets[offsets < len(terms)]] = RAREST
        fields = {
            "term": terms,
            "tail": tail_sizes.astype(np.int32),
            "reach": tail_norms,
            "gap": gaps,
        }
        entries = pa.record_batch(fields).to_struct_array()
        yield batch.append_column(
            "long",
            pa.ListArray.from_arrays(
                np.searchsorted(indices, offsets), entries.take(indices)
            ),
        )


def _build_tiles(vectors: DataFrame, rarities: Rarities, floor: float) -> DataFrame:
    """Partition tails with a norm of at least ``floor`` into sorted tiles of bounded size.

    Any two tails of a term that could score at least ``floor`` are co-located in one tile.
    """
    entry_type = "struct<term: bigint, tail: int, reach: float, gap: bigint>"
    schema = f"doc bigint, norm double, packed binary, long array<{entry_type}>"
    tails = (
        vectors.select(col("doc").cast("bigint"), "norm", "packed")
        .mapInArrow(partial(_filter_tails_by_bound, rarities, floor), schema)
        .select("doc", "norm", "packed", inline("long"))
        .withColumn("packed", substring("packed", 1, col("tail")))
    )
    is_strong = F.pow("reach", 2) >= floor
    row_size = col("tail") + ROW_BYTES
    sizes = {
        "strong": when(is_strong, row_size).otherwise(0),
        "weak": when(is_strong, 0).otherwise(row_size),
    }
    strong = col("strong")
    weak = col("weak")
    salt = F.hash("doc", "term")
    piece_counts = materialize(
        tails.groupBy("term")
        .agg(*(F.sum(size).alias(name) for name, size in sizes.items()))
        .where(strong + weak > PIECE_BYTES)
        .withColumns(
            {name: ceil(col(name) / PIECE_BYTES).cast("int") for name in sizes}
        )
    )
    # An unsplit posting list has all its tails in a single piece, which is treated as strong.
    piece = when(is_strong | (weak == 0), pmod(salt, strong)).otherwise(
        strong + pmod(salt, weak)
    )
    tiles = (
        lookup_join(tails, piece_counts, "term", "left", row_id="doc")
        .fillna({"strong": 1, "weak": 0})
        .where(strong > 0)
        .withColumn("piece", piece)
        .withColumn(
            "facing",
            explode(
                sequence(lit(0), when(is_strong, strong + weak).otherwise(strong) - 1)
            ),
        )
        .withColumns(
            {"low": least("piece", "facing"), "high": greatest("piece", "facing")}
        )
        .select(*TILE_KEYS, "piece", "reach", "doc", "gap", "norm", "packed")
    )
    return distribute(tiles, *TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "piece", desc("reach"), "doc"
    )


def _build_head_tasks(postings: DataFrame, floor: Column) -> DataFrame:
    """Build tasks in which each posting with a non-null ``floor`` probes its term's first chunk.

    The first chunk is replicated to every block of the term.
    """
    is_head = col("chunk") == 0
    last_block = F.floor((col("group_rows") - 1) / PROBES_PER_TASK)
    blocks = sequence("block", when(is_head, last_block).otherwise(col("block")))
    replicated = postings.where(is_head | floor.isNotNull()).withColumn(
        "sent_to", explode(blocks)
    )
    return replicated.select(
        "term",
        lit(0).alias("chunk"),
        col("sent_to").alias("block"),
        "doc",
        "tail",
        when(col("sent_to") == col("block"), floor).alias("floor"),
        is_head.alias("indexed"),
    )


def _score_candidates(
    tails: DataFrame, k: int | None, rarities: Rarities, *, whole: bool = False
) -> DataFrame:
    """Score each task's candidates and return at most ``k`` ``(doc, other, similarity)`` rows per probe.

    Set ``whole`` when ``tails`` contains full vectors.
    """
    task_rows = tails.select(*TASK_KEYS, "indexed", "doc", "floor", "norm", "packed")
    sorted_rows = distribute(task_rows, *TASK_KEYS).sortWithinPartitions(
        *TASK_KEYS, desc("indexed"), "doc"
    )
    return sorted_rows.mapInArrow(
        partial(score_chunks, k, rarities, whole), SCORES_SCHEMA
    )


def _top_k_neighbours(scores: DataFrame, k: int) -> DataFrame:
    """Return each vector's top ``k`` neighbours. A pair's cosine similarity is its maximum score across terms."""
    pairs = scores.groupBy("doc", "other").agg(F.max("similarity").alias("similarity"))
    return top_rows_per_group(pairs, "doc", [_rounded_similarity().desc(), "other"], k)


@dataclass(frozen=True)
class SimilarityIndex:
    """Materialized tables for similarity search. A ``doc`` is the lowest id among ``members`` sharing a vector."""

    members: DataFrame
    vectors: DataFrame
    rarities: Rarities

    @classmethod
    def build(
        cls, texts: DataFrame, stop_words: Collection[str] = STOP_WORDS
    ) -> SimilarityIndex:
        """Build an index from ``(id, text)`` rows."""
        counts, vocabulary = _counts_and_vocabulary(texts, stop_words)
        (members, vectors), idf_lookup = _deduplicate_vectors(
            _build_vectors(counts, vocabulary)
        ), Rarities.of(vocabulary)
        return cls(members, vectors, idf_lookup)

    @cached_property
    def postings(self) -> DataFrame:
        """Ranked posting lists for all terms, materialized on first use because only :meth:`neighbours` reads them."""
        return _build_postings(self.vectors, self.rarities)

    def links(self, threshold: float) -> DataFrame:
        """Return pairs of deduplicated vectors whose similarity is at least ``threshold``, which must be positive.

        Rows are ``(doc, other, similarity)`` with ``doc <= other``. A vector is linked to itself if two documents
        sharing it would meet the threshold. Unlike :meth:`pairs`, the output does not grow quadratically with the
        number of duplicates.
        """
        floor = threshold - TOLERANCE
        return materialize(
            _build_tiles(self.vectors, self.rarities, floor)
            .mapInArrow(
                partial(score_tiles, floor, CHUNK, self.rarities), SCORES_SCHEMA
            )
            .groupBy(
                least("doc", "other").alias("doc"),
                greatest("doc", "other").alias("other"),
            )
            .agg(F.max("similarity").alias("similarity"))
            .where(_rounded_similarity() >= round(threshold * SIMILARITY_SCALE))
        )

    def pairs(self, threshold: float) -> DataFrame:
        """Return all document pairs whose similarity is at least ``threshold``, which must be positive.

        Rows are ``(id, other_id, similarity)`` with ``id < other_id``.
        """
        links = self.links(threshold)
        member_links = lookup_join(self.members, links, "doc", row_id="id")
        member_pairs = lookup_join(
            member_links, self.members.toDF("other_id", "other"), "other", row_id="id"
        )
        return member_pairs.where(
            (col("doc") != col("other")) | (col("id") < col("other_id"))
        ).select(
            least("id", "other_id").alias("id"),
            greatest("id", "other_id").alias("other_id"),
            "similarity",
        )

    def neighbours(self, k: int, queries: DataFrame | None = None) -> DataFrame:
        """Return each document's ``k`` nearest neighbours as ``(id, place, other_id, similarity)`` rows.

        Self-matches are excluded and ties are broken by lowest id. ``queries`` holds the ids to search for and
        defaults to all documents. Scoring each term's first chunk gives every vector ``k`` initial candidates, and
        the lowest of their scores is the threshold for pruning the remaining chunks.
        """
        query_members = self.members
        query_postings = self.postings
        if queries is not None:
            query_members = query_members.join(queries, "id", "left_semi")
            query_postings = query_postings.join(
                query_members.select("doc").distinct(), "doc"
            )
        # Use k + 1 because each vector also matches itself.
        head_tasks = _build_head_tasks(
            self.postings.join(self._assured(query_postings, k + 1), "doc", "left"),
            col("assured"),
        )
        # Each vector has few rows here, so the aggregation and the ranking can share a single shuffle.
        candidates = materialize(
            _top_k_neighbours(self._score(head_tasks, k + 1).repartition("doc"), k + 1)
        )
        cutoffs = candidates.where(col("place") == k + 1).select("doc", "similarity")
        probes = self._probes(
            query_postings.join(cutoffs, "doc", "left"),
            coalesce("similarity", lit(0.0)) - TOLERANCE,
        )
        scores = candidates.drop("place").unionByName(
            self._score(self._chunk_tasks(probes), k + 1)
        )
        return _expand_to_members(
            self.members,
            query_members,
            materialize(_top_k_neighbours(scores, k + 1)),
            k,
        )

    def _assured(self, query_postings: DataFrame, k: int) -> DataFrame:
        """Compute a lower bound on each vector's ``k``-th best score from single-term weights in the first chunks."""
        head_postings = self.postings.where(
            (col("chunk") == 0) & (col("group_rows") >= k)
        )
        kth_postings = top_rows_per_group(
            head_postings, "term", [desc("weight")], k
        ).where(col("place") == k)
        kth_weights = kth_postings.select("term", col("weight").alias("offer"))
        joined = lookup_join(
            query_postings,
            kth_weights,
            "term",
            "left",
            row_id="doc",
            probe=self.postings,
        )
        lower_bound = F.max(col("weight") * coalesce("offer", lit(0.0)))
        return materialize(
            joined.groupBy("doc").agg((lower_bound - TOLERANCE).alias("assured"))
        )

    def _probes(self, postings: DataFrame, floor: Column) -> DataFrame:
        """Replicate each posting for every chunk of its term, after the first, whose upper bound meets ``floor``.

        Chunks are grouped into geometrically growing runs, so a posting is checked against at most a few dozen bounds.
        """
        chunk = col("chunk")
        run_length = greatest(F.pow(2, F.floor(log2(chunk)) - 2), lit(1)).cast("bigint")
        runs = self.postings.where(
            (col("rank") % CHUNK == HEAD) & (chunk % run_length == 0)
        ).select(
            "term",
            chunk.alias("first"),
            least(chunk + run_length - 1, _chunk_index(col("group_rows") - 1)).alias(
                "last"
            ),
            col("reach").alias("longest"),
        )
        multi_chunk_postings = postings.where(col("group_rows") > HEAD).drop("chunk")
        return (
            lookup_join(
                multi_chunk_postings,
                materialize(runs),
                "term",
                row_id="doc",
                probe=self.postings,
            )
            .withColumn("floor", floor)
            .where(col("reach") * col("longest") >= col("floor"))
            .withColumn("chunk", explode(sequence("first", "last")))
        )

    def _chunk_tasks(self, probes: DataFrame) -> DataFrame:
        """Union the probes with the postings of their target chunks."""
        probe_rows = materialize(
            probes.select(
                *TASK_KEYS, "doc", "tail", "floor", lit(False).alias("indexed")
            )
        )
        target_postings = self.postings.drop("block").join(
            probe_rows.select(*TASK_KEYS).distinct(), ["term", "chunk"]
        )
        indexed_rows = target_postings.select(
            *TASK_KEYS, "doc", "tail", lit(True).alias("indexed")
        )
        return probe_rows.unionByName(indexed_rows, allowMissingColumns=True)

    def _score(self, tasks: DataFrame, k: int | None) -> DataFrame:
        """Join tasks to their tails and return at most ``k`` scored ``(doc, other, similarity)`` rows per probe."""
        tails = tasks.join(self.vectors, "doc").withColumn(
            "packed", substring("packed", 1, col("tail"))
        )
        return _score_candidates(tails, k, self.rarities)


def _expand_to_members(
    members: DataFrame, query_members: DataFrame, top_neighbours: DataFrame, k: int
) -> DataFrame:
    """Map neighbours of deduplicated vectors back to documents. Only a vector's lowest ``k + 1`` ids can qualify."""
    top_members = (
        top_rows_per_group(members, "doc", ["id"], k + 1)
        .select("doc", "id")
        .toDF("other", "other_id")
    )
    entry = struct((-_rounded_similarity()).alias("order"), "other_id", "similarity")
    neighbour_lists = (
        lookup_join(top_neighbours, top_members, "other", row_id="doc")
        .groupBy("doc")
        .agg(F.slice(sort_array(collect_list(entry)), 1, k + 1).alias("list"))
    )
    without_self = F.slice(F.filter("list", lambda x: x["other_id"] != col("id")), 1, k)
    return (
        lookup_join(query_members, neighbour_lists, "doc", row_id="id")
        .select("id", posexplode(without_self))
        .select("id", (col("pos") + 1).alias("place"), "col.other_id", "col.similarity")
    )


def _sample_term(draw: Column) -> Column:
    """Sample a term with probability proportional to its squared weight. Similar vectors tend to get the same term."""

    def build_sampling_key(term: Column, weight: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(draw, term), 11) + 0.5) / (1 << 53)
        return struct(
            (-log(uniform) / (weight * weight)).alias("time"), term.alias("term")
        )

    return array_min(zip_with("place", "weight", build_sampling_key))["term"]


def approximate_neighbours(
    texts: DataFrame, k: int, tables: int = 32, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Approximate :meth:`SimilarityIndex.neighbours` with locality-sensitive hashing, at a cost linear in corpus size.

    In each of the ``tables`` hash tables, a vector is bucketed by a sampled term (Moulton and Jiang, 2018). Large
    buckets are sorted by additional hashes and split into chunks, and a vector is scored only against its own chunk.
    Returned similarities are exact, but neighbours can be missed; more tables improve recall.
    """
    counts, vocabulary = _counts_and_vocabulary(texts, stop_words)
    # Hash terms by alphabetical rank, which is independent of document frequency.
    vocabulary = number_rows(vocabulary, ["term"], "place")
    self_similarity = aggregate(
        "weight", lit(0.0), lambda acc, weight: acc + weight * weight
    )
    signature = transform(
        sequence(lit(0), lit(tables + SORTING_DRAWS - 1)), _sample_term
    )
    members, vectors = _deduplicate_vectors(
        _build_vectors(counts, vocabulary, draws=signature, own_score=self_similarity)
    )
    vectors = vectors.where(col("own_score") > 0)
    bucketed = (
        vectors.select(
            "doc",
            "draws",
            posexplode_outer(F.slice("draws", 1, tables)).alias("table", "drawn"),
        )
        .select(
            "doc",
            col("drawn") * tables + col("table"),
            F.slice("draws", col("table") + 2, SORTING_DRAWS),
        )
        .toDF("doc", "term", "further")
    )
    ranked = number_rows_per_group(
        materialize(bucketed), "term", ["further", "doc"], "rank"
    ).where("group_rows > 1")
    chunk = F.floor(
        col("rank") * ceil(col("group_rows") / BUCKET_CHUNK) / col("group_rows")
    )
    task_defaults = {"block": lit(0), "floor": lit(0.0), "indexed": lit(True)}
    tasks = (
        ranked.select("term", chunk.alias("chunk"), "doc")
        .withColumns(task_defaults)
        .join(vectors, "doc")
    )
    scores = _score_candidates(tasks, k + 1, Rarities.of(vocabulary), whole=True).union(
        vectors.select("doc", "doc", "own_score")
    )
    # Each vector has few candidates per table, so the aggregation and the ranking can share a single shuffle.
    return _expand_to_members(
        members,
        members,
        materialize(_top_k_neighbours(scores.repartition("doc"), k + 1)),
        k,
    )


def find_neighbours(
    texts: DataFrame,
    queries: DataFrame,
    k: int,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Compute :meth:`SimilarityIndex.neighbours` for the distinct ids in ``queries``.

    Up to ``FEW_QUERIES`` queries use a direct join, which is cheaper than building an index.
    """
    if queries.count() > FEW_QUERIES:
        return SimilarityIndex.build(texts, stop_words).neighbours(k, queries=queries)
    counts, vocabulary = _counts_and_vocabulary(texts, stop_words)
    query_weights = materialize(
        term_weights(
            counts.join(broadcast(queries), "id", "left_semi"), ["id"], vocabulary
        )
    )
    corpus_weights = term_weights(counts, ["id"], vocabulary).toDF(
        "other_id", "term", "other_weight"
    )
    similarities = (
        lookup_join(
            corpus_weights, query_weights, "term", row_id="other_id", probe=counts
        )
        .where(col("id") != col("other_id"))
        .groupBy("id", "other_id")
        .agg(F.sum(col("weight") * col("other_weight")).alias("similarity"))
    )
    top_neighbours = top_rows_per_group(
        similarities, "id", [_rounded_similarity().desc(), "other_id"], k
    )
    return top_neighbours.select("id", "place", "other_id", "similarity")
