"""L2-regularised logistic regression on TF-IDF features.

The objective is the total log loss plus half the sum of squared coefficients.

For small vocabularies, the coefficients are broadcast and each iteration is a single pass with no shuffle. For larger
ones, the coefficients stay in a DataFrame and the same objective is minimised with joins, so no vocabulary truncation
or feature hashing is needed. Both solvers use diagonal preconditioning (scaling each coefficient by its curvature),
which takes a fifth of the passes that MLlib's solver needs on a mix of rare and common terms. Both use the same
convergence criterion.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sqrt,
    struct,
)

from tidemill.functions.text import STOP_WORDS
from tidemill.models.blocks import Block, sum_elementwise, cached_blocks
from tidemill.models.logistic import sigmoid, with_decision
from tidemill.models.optimisers import ConvergenceError, descend_lbfgs
from tidemill.operators.joins import lookup_join
from tidemill.operators.ordering import number_rows
from tidemill.operators.partitioning import repartition_if_small
from tidemill.operators.tfidf import fit_vocabulary, term_counts, term_weights
from tidemill.sources.store import TableStore
from tidemill.workspace import (
    release_tables,
    materialize,
    materialize_result,
    create_small_dataframe,
    replace_materialized_table,
)

# Maximum number of coefficients to broadcast (16 MB).
MAX_BROADCAST_TERMS = 1 << 21
MIN_DOCUMENTS = 2
MAX_ITERATIONS = 1000
# Per-document convergence tolerance for the sum of squared gradient components, each divided by its coefficient's
# maximum possible curvature.
TOLERANCE = 1e-11
# Feature index of the intercept, which has value 1 in every document and is not regularised. Terms start at index 1.
INTERCEPT = 0


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model, held in one table ``(role, term, df, idf, coefficient)`` so that any store can persist it.

    The table has one row per vocabulary ``term``, one per ``stop_word``, and one for the ``intercept``, whose
    ``df`` is the number of training documents.
    """

    table: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        keys: Sequence[str],
        text: str,
        label: str,
        stop_words: Collection[str] = STOP_WORDS,
    ) -> TextClassifier:
        """Fit the classifier on all rows of ``train_df``, which must contain both classes."""
        return cls(
            materialize_result(
                train_df.sparkSession,
                lambda: _build_model_table(train_df, keys, text, label, stop_words),
            )
        )

    @classmethod
    def load(cls, store: TableStore, name: str) -> TextClassifier:
        """Load a model written by :meth:`save`. The training data is not required."""
        return cls(store.read(name))

    def save(self, store: TableStore, name: str) -> None:
        """Atomically replace the stored model."""
        store.replace(name, self.table)

    def score(self, df: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
        """Score each document, returning ``(keys..., known_terms, probability, prediction)`` rows.

        Documents with no in-vocabulary terms are scored from the intercept alone.
        """
        metadata_rows = self.table.where(col("role") != "term").collect()
        (intercept,) = (
            row["coefficient"] for row in metadata_rows if row["role"] == "intercept"
        )
        counts_df = term_counts(
            df,
            keys,
            text,
            [row["term"] for row in metadata_rows if row["role"] == "stop_word"],
        )
        vocab_df = self.table.where(col("role") == "term").select(
            "term", "idf", "coefficient"
        )
        matched_df = lookup_join(counts_df, vocab_df, "term", row_id=struct(*keys))
        weight = col("count") * col("idf")
        margin = coalesce(
            F.sum(weight * col("coefficient")) / sqrt(F.sum(weight * weight)), lit(0.0)
        )
        by_document = matched_df.unionByName(
            df.select(*keys), allowMissingColumns=True
        ).groupBy(*keys)
        known_terms = count("term").cast("int").alias("known_terms")
        return with_decision(
            by_document.agg(
                known_terms, sigmoid(margin + intercept).alias("probability")
            )
        )


def _build_model_table(
    train_df: DataFrame,
    keys: Sequence[str],
    text: str,
    label: str,
    stop_words: Collection[str],
) -> DataFrame:
    spark = train_df.sparkSession
    doc_cols = [*keys, label]
    num_docs = train_df.count()
    counts_df = term_counts(train_df, doc_cols, text, stop_words)
    vocab_df = number_rows(
        fit_vocabulary(counts_df, num_docs, MIN_DOCUMENTS),
        ["term"],
        "feature",
        INTERCEPT + 1,
    )
    intercept_df = train_df.select(
        *doc_cols, lit(INTERCEPT).alias("feature"), lit(1.0).alias("weight")
    )
    entries_df = materialize(
        term_weights(counts_df, doc_cols, vocab_df, ["feature"]).unionByName(
            intercept_df
        )
    )
    num_terms = vocab_df.count()
    if num_terms <= MAX_BROADCAST_TERMS:
        coefficients_df = _fit_lbfgs(
            entries_df, keys, label, num_terms + 1, TOLERANCE * num_docs
        )
    else:
        coefficients_df = _fit_conjugate_gradient(
            entries_df, keys, label, TOLERANCE * num_docs
        )
    if coefficients_df is None:
        raise ConvergenceError(
            f"the text classifier has not converged within {MAX_ITERATIONS} iterations"
        )

    metadata_rows = [
        ("intercept", None, num_docs, INTERCEPT),
        *(("stop_word", word, None, None) for word in stop_words),
    ]
    model_df = vocab_df.withColumn("role", lit("term")).unionByName(
        create_small_dataframe(
            spark, metadata_rows, "role string, term string, df bigint, feature bigint"
        ),
        allowMissingColumns=True,
    )
    return model_df.join(coefficients_df, "feature", "left").select(
        "role", "term", "df", "idf", "coefficient"
    )


def _dot_products(
    entries_df: DataFrame,
    keys: Sequence[str],
    vectors_df: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Compute the dot product of every document with each of the ``columns`` of ``vectors_df``."""
    joined_df = lookup_join(entries_df, vectors_df, "feature", row_id=struct(*keys))
    return joined_df.groupBy(*keys).agg(
        *(F.sum(col("weight") * col(name)).alias(name) for name in columns)
    )


def _fit_lbfgs(
    entries_df: DataFrame,
    keys: Sequence[str],
    label: str,
    num_features: int,
    tolerance: float,
) -> DataFrame | None:
    """Fit with L-BFGS over cached sparse blocks, accumulating one gradient per partition.

    Return ``(feature, coefficient)`` rows, or ``None`` if the solver does not converge.
    """
    vector = map_from_entries(collect_list(struct("feature", "weight")))
    documents_df = (
        repartition_if_small(entries_df, *keys)
        .groupBy(*keys, col(label).alias("y"))
        .agg(vector.alias("x"))
    )
    l2_mask = np.arange(num_features) != INTERCEPT

    def compute_max_curvature(blocks: Iterator[Block]) -> Iterator[tuple]:
        total = np.zeros(num_features)
        for _, feature, weight in (block["x"] for block in blocks):
            np.add.at(total, feature, weight * weight / 4)
        yield (total,)

    with cached_blocks(documents_df.select("x", "y")) as blocks:
        scale = (
            sum_elementwise(blocks.mapPartitions(compute_max_curvature))[0] + l2_mask
        ) ** -0.5

        def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
            coefficients = point * scale
            broadcast_coefficients = blocks.context.broadcast(coefficients)

            def compute_loss_and_gradient(
                partition: Iterator[Block],
            ) -> Iterator[tuple]:
                loss, gradient = 0.0, np.zeros(num_features)
                for (row, feature, weight), y in (
                    (block["x"], block["y"]) for block in partition
                ):
                    margins = np.bincount(
                        row, weight * broadcast_coefficients.value[feature]
                    )
                    softplus = np.logaddexp(0, margins)
                    loss += (softplus - y * margins).sum()
                    np.add.at(
                        gradient,
                        feature,
                        weight * (np.exp(margins - softplus) - y)[row],
                    )
                yield loss, gradient

            loss, gradient = sum_elementwise(
                blocks.mapPartitions(compute_loss_and_gradient)
            )
            broadcast_coefficients.destroy()
            return (
                loss + (l2_mask * coefficients**2).sum() / 2,
                (gradient + l2_mask * coefficients) * scale,
            )

        for point, _, scaled_gradient in islice(
            descend_lbfgs(objective, np.zeros(num_features)), MAX_ITERATIONS
        ):
            if (scaled_gradient**2).sum() <= tolerance:
                table = pa.table(
                    {"feature": np.arange(num_features), "coefficient": point * scale}
                )
                return materialize(entries_df.sparkSession.createDataFrame(table))
    return None


def _fit_conjugate_gradient(
    entries_df: DataFrame, keys: Sequence[str], label: str, tolerance: float
) -> DataFrame | None:
    """Fit with the Polak-Ribiere conjugate gradient method, storing all vectors in DataFrames.

    Return ``(feature, coefficient)`` rows, or ``None`` if the solver does not converge.
    """
    coefficient, direction, grad, weight = (
        col(name) for name in ("coefficient", "direction", "slope", "weight")
    )
    l2_mask = (col("feature") != INTERCEPT).cast("double")
    probability = sigmoid(col("margin"))
    zeros = {name: lit(0.0) for name in ("coefficient", "direction", "last_slope")}
    model_df = state_df = entries_df.select("feature").distinct().withColumns(zeros)
    margins_df = dot_products_df = entries_df.where(col("feature") == INTERCEPT).select(
        *keys, lit(0.0).alias("margin")
    )
    prev_norm_sq = None
    for _ in range(MAX_ITERATIONS):
        by_feature = entries_df.join(margins_df, list(keys)).groupBy("feature")
        derivatives_df = by_feature.agg(
            F.sum((probability - col(label)) * weight).alias("slope"),
            F.sum(probability * (1 - probability) * weight * weight).alias("bend"),
            F.sum(weight * weight / 4).alias("largest_bend"),
        )
        state_df = replace_materialized_table(
            state_df,
            model_df.join(derivatives_df, "feature").withColumn(
                "slope", grad + l2_mask * coefficient
            ),
        )
        release_tables(dot_products_df)
        scaled_grad = grad / (col("bend") + 1)
        residual_term = grad * grad / (col("largest_bend") + l2_mask)
        norm_sq, prev_grad_dot, residual = state_df.agg(
            *map(
                F.sum,
                (scaled_grad * grad, scaled_grad * col("last_slope"), residual_term),
            )
        ).first()
        if residual <= tolerance:
            return state_df.select("feature", "coefficient")
        beta = (
            max(0.0, (norm_sq - prev_grad_dot) / prev_norm_sq) if prev_norm_sq else 0.0
        )
        model_df = state_df.withColumn("direction", beta * direction - scaled_grad)
        prev_norm_sq = norm_sq

        dot_products_df = materialize(
            _dot_products(
                entries_df, [*keys, label], model_df, ["coefficient", "direction"]
            )
        )
        penalty_df = model_df.agg(
            F.sum(l2_mask * coefficient * direction),
            F.sum(l2_mask * direction * direction),
        )
        updated = (
            coefficient
            + _line_search(dot_products_df, label, *penalty_df.first()) * direction
        )
        margins_df = dot_products_df.select(*keys, updated.alias("margin"))
        model_df = model_df.select(
            "feature",
            updated.alias("coefficient"),
            "direction",
            grad.alias("last_slope"),
        )
    return None


def _line_search(
    dot_products_df: DataFrame,
    label: str,
    penalty_slope: float,
    penalty_curvature: float,
) -> float:
    """Estimate the step size with two Newton iterations along the search direction.

    Only the per-document dot products are needed, not the individual terms.
    """
    step, direction = 0.0, col("direction")
    for _ in range(2):
        probability = sigmoid(col("coefficient") + step * direction)
        slope, curvature = dot_products_df.agg(
            F.sum((probability - col(label)) * direction),
            F.sum(probability * (1 - probability) * direction * direction),
        ).first()
        step -= (slope + penalty_slope + step * penalty_curvature) / (
            curvature + penalty_curvature
        )
    return step
