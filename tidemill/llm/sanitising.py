"""Information-theoretic sanitisation of personal data (Sánchez and Batet, 2016).

Masking an address is not enough if a nearby word, such as a rare surname, identifies the same person. The protected
entities are the identifiers detected in the corpus, plus any words supplied by the caller. An entity ``c`` has
information content ``IC(c) = -log p(c)``, of which a term ``t`` discloses ``PMI(c, t) = log p(c, t) / (p(c) p(t))``.
Probabilities are relative document frequencies; ``c`` and ``t`` co-occur when the term is in the entity's context
window. A term's *disclosure* is its maximum ``PMI / IC`` ratio over all entities. Terms that reach the thresholds
are generalised or removed.

The corpus is scanned three times: to detect entities, to count the document frequencies of their context terms, and
to locate the disclosing terms. Size-bounded Bloom filters drop other words before the shuffles, and exact joins
remove the false positives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    format_string,
    inline,
    lit,
    log2,
    lower,
    map_from_arrays,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from tidemill.llm.arrays import distinct
from tidemill.llm.bloom import BloomFilter
from tidemill.llm.frames import column, unused_column_names
from tidemill.llm.identifiers import KINDS, PREFILTER_PATTERN, find_identifiers
from tidemill.llm.texts import (
    WORD_TOKEN_PATTERN,
    TokenisedTexts,
    map_texts,
    replace_spans,
    iter_batch_slices,
    to_python_strings,
)
from tidemill.operators.joins import lookup_join
from tidemill.workspace import materialize, materialize_result

PROTECTED = "protected"
REMOVED = "removed"
GENERALISED = "generalised"
SPAN_KINDS = (*KINDS, PROTECTED, REMOVED, GENERALISED)
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
MENTIONS_TYPE = (
    f"spans {SPANS_TYPE}, contexts array<struct<entity: string, terms: array<bigint>>>"
)
_SPAN = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_CONTEXT = pa.struct({"entity": pa.string(), "terms": pa.list_(pa.int64())})
_MENTIONS = pa.struct({"spans": pa.list_(_SPAN), "contexts": pa.list_(_CONTEXT)})
BITS_PER_TERM = 24
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class RedactionPolicy:
    """Protected entities and disclosure thresholds for redaction.

    ``protected_words`` are treated as entities in addition to the detected identifiers. Terms within
    ``context_words`` of an entity co-occur with it, and are scored if they do so in at least ``min_support``
    documents. A term is generalised when its disclosure reaches ``generalise_from`` and removed when it reaches
    ``remove_from``. ``broader`` maps lower-case terms to their generalisations; an unmapped term becomes
    ``[NUMBER]``, ``[NAME]`` or ``[WORD]``. Documents that mention no entity are left unchanged unless ``everywhere``
    is set, which redacts disclosing terms in all documents.
    """

    protected_words: tuple[str, ...] = ()
    context_words: int = 5
    min_support: int = 1
    generalise_from: float = 0.95
    remove_from: float = 1.0
    broader: Mapping[str, str] = field(default_factory=dict)
    everywhere: bool = False

    def __post_init__(self):
        if not 0 < self.generalise_from <= self.remove_from:
            raise ValueError(
                "the thresholds must satisfy 0 < generalise_from <= remove_from"
            )
        if (self._protected().counts() != 1).any():
            raise ValueError("each protected word must be exactly one word")

    def _protected(self) -> TokenisedTexts:
        return TokenisedTexts.split(
            pa.array(self.protected_words, pa.string()), WORD_TOKEN_PATTERN
        )

    def mentions(self, texts: pa.Array) -> pa.Array:
        """Return each text's entity spans and per-entity context terms, or null if it has no entities."""
        is_candidate = pc.match_substring_regex(
            texts.cast(pa.binary()), "" if self.protected_words else PREFILTER_PATTERN
        )
        row_indices = pc.indices_nonzero(is_candidate)
        candidates = texts.take(row_indices)
        words = TokenisedTexts.split(candidates, WORD_TOKEN_PATTERN)
        terms = words.hashes().view(np.int64)
        word_indices = np.arange(len(words.starts))
        starts, ends = words.character_spans(word_indices, word_indices)
        is_protected = np.isin(terms, self._protected().hashes().view(np.int64))

        results: list[dict | None] = [None] * len(texts)
        for i, (row, text) in enumerate(
            zip(row_indices.to_pylist(), to_python_strings(candidates), strict=True)
        ):
            doc_slice = slice(words.first[i], words.first[i + 1])
            protected = (
                (PROTECTED, starts[j], ends[j], terms[j])
                for j in word_indices[doc_slice][is_protected[doc_slice]]
            )
            if entities := [*find_identifiers(text), *protected]:
                results[row] = self._describe(
                    entities, terms[doc_slice], starts[doc_slice], ends[doc_slice]
                )
        return pa.array(results, _MENTIONS)

    def _describe(
        self,
        entities: list[tuple],
        terms: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> dict:
        word_ranges = [
            (ends.searchsorted(start, "right"), starts.searchsorted(end))
            for _, start, end, _ in entities
        ]
        outside_entity = np.ones(len(terms), bool)
        for first, end in word_ranges:
            outside_entity[first:end] = False
        contexts = defaultdict(set)
        for (kind, _, _, value), (first, end) in zip(
            entities, word_ranges, strict=True
        ):
            window = slice(max(first - self.context_words, 0), end + self.context_words)
            contexts[f"{kind}:{value}"].update(
                terms[window][outside_entity[window]].tolist()
            )
        return {
            "spans": [entity[:3] for entity in entities],
            "contexts": [
                (entity, sorted(context_terms))
                for entity, context_terms in contexts.items()
            ],
        }


def _scan_terms(
    rows: DataFrame,
    target_terms: DataFrame,
    build_batch: Callable[..., pa.RecordBatch],
    result_type: str,
) -> DataFrame:
    """Call ``build_batch(rows, words, at, terms)`` for the words that pass a Bloom filter of ``target_terms``.

    ``at`` holds the indices of those words and ``terms`` their hashes. They may include false positives.
    """
    bloom = BloomFilter.build(
        target_terms.select("term"), target_terms.count(), BITS_PER_TERM
    )
    broadcast_bloom = rows.sparkSession.sparkContext.broadcast(bloom)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                words = TokenisedTexts.split(
                    batch["text"][batch_slice], WORD_TOKEN_PATTERN
                )
                terms = words.hashes().view(np.int64)
                hit_indices = broadcast_bloom.value.passing(terms)
                yield build_batch(
                    batch[batch_slice], words, hit_indices, terms[hit_indices]
                )

    return rows.mapInArrow(scan, result_type)


def _document_frequencies(
    rows: pa.RecordBatch, words: TokenisedTexts, at: np.ndarray, terms: np.ndarray
) -> pa.RecordBatch:
    unique_terms, term_ids = np.unique(terms, return_inverse=True)
    doc_counts = np.bincount(
        distinct(term_ids * rows.num_rows + words.owners()[at]) // rows.num_rows
    )
    return pa.record_batch({"term": unique_terms, "with_term": doc_counts})


def _term_positions(
    rows: pa.RecordBatch, words: TokenisedTexts, at: np.ndarray, terms: np.ndarray
) -> pa.RecordBatch:
    start, end = words.character_spans(at, at)
    return pa.record_batch(
        {
            "row": rows["row"].take(words.owners()[at]),
            "term": terms,
            "start": start,
            "end": end,
        }
    )


def _find_disclosing_terms(
    rows: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return ``(term, kind)`` rows for the terms to generalise or remove."""
    contexts = mentions.select(inline("contexts"))
    entity_counts = materialize(
        contexts.groupBy("entity").agg(count("*").alias("with_entity"))
    )
    pairs = contexts.select("entity", explode("terms").alias("term")).groupBy(
        "entity", "term"
    )
    pairs = materialize(
        pairs.agg(count("*").alias("with_both")).where(
            col("with_both") >= policy.min_support
        )
    )
    candidates = materialize(pairs.select("term").distinct())
    partial_counts = _scan_terms(
        rows.select("text"),
        candidates,
        _document_frequencies,
        "term bigint, with_term bigint",
    )
    term_counts = materialize(
        partial_counts.groupBy("term").agg(F.sum("with_term").alias("with_term"))
    )

    joined = lookup_join(pairs, entity_counts, "entity", row_id="term")
    joined = lookup_join(joined, term_counts, "term", row_id="entity", probe=pairs)
    information = log2(lit(rows.count()) / col("with_entity"))
    disclosure = try_divide(
        information + log2(col("with_both") / col("with_term")), information
    )
    max_disclosure = joined.groupBy("term").agg(
        (F.max(disclosure) + ROUNDING_TOLERANCE).alias("disclosure")
    )
    kind = when(col("disclosure") >= policy.remove_from, REMOVED).otherwise(GENERALISED)
    return max_disclosure.where(col("disclosure") >= policy.generalise_from).select(
        "term", kind.alias("kind")
    )


def _normalise_spans(spans: pa.Array) -> pa.Array:
    """Sort each list of spans by start and kind, and drop term spans contained in an entity span."""

    def drop_nested_terms(doc_spans: list[dict]) -> Iterator[dict]:
        max_end = 0
        for span in sorted(
            doc_spans, key=lambda span: (span["start"], SPAN_KINDS.index(span["kind"]))
        ):
            if span["kind"] in KINDS or span["end"] > max_end:
                yield span
            max_end = max(max_end, span["end"])

    return pa.array(
        [list(drop_nested_terms(doc_spans.as_py())) for doc_spans in spans],
        pa.list_(_SPAN),
    )


def _find_sensitive_spans(rows: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return ``(row, spans)`` for each ``(row, text)`` input that contains sensitive spans."""
    detected = rows.select(
        "row", map_texts("text", policy.mentions, MENTIONS_TYPE).alias("found")
    )
    mentions = materialize(
        detected.where(col("found").isNotNull()).select("row", "found.*")
    )
    disclosing_terms = materialize(_find_disclosing_terms(rows, mentions, policy))
    position_schema = (
        f"row {dict(rows.dtypes)['row']}, term bigint, start bigint, end bigint"
    )
    positions = materialize(
        _scan_terms(rows, disclosing_terms, _term_positions, position_schema)
    )
    term_spans = lookup_join(positions, disclosing_terms, "term", row_id="row").drop(
        "term"
    )
    spans = mentions.select("row", inline("spans")).unionByName(term_spans)
    spans_by_row = spans.groupBy("row").agg(
        collect_set(struct("kind", "start", "end")).alias("spans")
    )
    if not policy.everywhere:
        spans_by_row = spans_by_row.where(
            exists("spans", lambda span: span["kind"].isin(*KINDS, PROTECTED))
        )
    return spans_by_row.withColumn(
        "spans", arrow_udf(_normalise_spans, SPANS_TYPE)("spans")
    )


def find_personal_data(
    docs: DataFrame,
    policy: RedactionPolicy | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    output: str = "spans",
) -> DataFrame:
    """Add an ``output`` column of ``(kind, start, end)`` spans to redact, as end-exclusive code point offsets.

    Spans are sorted by start and then by kind in ``SPAN_KINDS`` order. Terms are sequences of letters, digits and
    non-ASCII characters, with A-Z lower-cased. An entity that appears in every document has zero information content
    and does not make any term disclosing.

    Null and empty texts have no spans. Every row is processed as a document, including rows with null or duplicate
    ids. An existing ``output`` column is replaced and all other columns are preserved.
    """
    key_col, spans_col = unused_column_names(docs, "row", "spans")
    join_key = struct(
        column(id_col).alias("id"), xxhash64(column(text_col)).alias("text_hash")
    )
    rows = docs.select(join_key.alias("row"), column(text_col).alias("text"))
    spans_by_row = materialize_result(
        docs.sparkSession,
        lambda: _find_sensitive_spans(rows, policy or RedactionPolicy()),
    )
    joined = docs.withColumn(key_col, join_key).join(
        spans_by_row.toDF(key_col, spans_col), key_col, "left"
    )
    return joined.withColumn(
        output, coalesce(spans_col, array().cast(SPANS_TYPE))
    ).drop(key_col, spans_col)


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Redact the spans found by :func:`find_personal_data`. Entities are replaced by their kind, e.g. ``[EMAIL]``."""
    policy, text = policy or RedactionPolicy(), column(text_col)
    (spans_col,) = unused_column_names(docs, "hidden")
    map_keys, map_values = (
        lit(list(terms)).cast("array<string>")
        for terms in (policy.broader, policy.broader.values())
    )

    def with_replacement(span: Column) -> Column:
        term = substring(
            text,
            (span["start"] + 1).cast("int"),
            (span["end"] - span["start"]).cast("int"),
        )
        placeholder = (
            when(term.rlike(r"^[0-9]+$"), "[NUMBER]")
            .when(term.rlike(r"^\p{Lu}"), "[NAME]")
            .otherwise("[WORD]")
        )
        generalised = coalesce(
            try_element_at(map_from_arrays(map_keys, map_values), lower(term)),
            placeholder,
        )
        replacement = when(span["kind"] == REMOVED, "").when(
            span["kind"] == GENERALISED, generalised
        )
        return span.withField(
            "replacement",
            replacement.otherwise(format_string("[%s]", upper(span["kind"]))),
        )

    annotated = find_personal_data(
        docs, policy, id_col=id_col, text_col=text_col, output=spans_col
    )
    return annotated.withColumn(
        text_col, replace_spans(text, transform(spans_col, with_replacement))
    ).drop(spans_col)
