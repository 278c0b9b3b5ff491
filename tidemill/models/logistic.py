"""L2-regularised logistic and softmax regression on dense features, fitted by Newton's method.

The fit minimises ``c * summed log loss + half the sum of squared weights``; intercepts are not penalised. Newton's
method needs about ten passes over the table where a quasi-Newton solver needs hundreds on correlated features, and
all cross-validation folds share those passes. The Hessian grows quadratically with the number of parameters, which
limits the method to a few thousand; use :mod:`tidemill.models.text_classifier` for wide, sparse features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, exp, get, lit

from tidemill.functions.arrays import argmax, dot
from tidemill.models.blocks import Block, sum_elementwise, cached_blocks
from tidemill.models.moments import Moments, block_moments, merge_moments

MAX_PARAMETERS = 4096
MAX_PASSES = 200
# Training stops when the predicted relative decrease in the objective from a full Newton step falls below this.
TOLERANCE = 1e-8


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with one intercept and weight row per class seen in training, on the original feature scale."""

    classes: Sequence[int]
    intercepts: np.ndarray
    weights: np.ndarray

    def margin(self, features: Column) -> Column:
        """Return the log-odds of the last class against the first."""
        return dot(features, self.weights[-1] - self.weights[0]) + float(
            self.intercepts[-1] - self.intercepts[0]
        )

    def probability(self, features: Column) -> Column:
        """Return the probability of the second class of a binary model."""
        return sigmoid(self.margin(features))

    def predict(self, features: Column) -> Column:
        """Return the most probable class, breaking ties in favour of the first."""
        scores = (
            dot(features, row) + float(b)
            for row, b in zip(self.weights, self.intercepts, strict=True)
        )
        return get(lit(list(self.classes)), argmax(array(*scores)))


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-margin))


def with_decision(scored: DataFrame) -> DataFrame:
    """Add a 0/1 ``prediction`` column that is 1 where ``probability`` is greater than 0.5."""
    return scored.withColumn("prediction", (col("probability") > 0.5).cast("int"))


@dataclass
class _NewtonSolver:
    """Newton solver for one model. Parameters have one row per class in ``free``; the last column is the intercept."""

    seen: np.ndarray
    free: np.ndarray
    penalty: np.ndarray
    objective: float = float("inf")
    done: bool = False
    accepted: np.ndarray = field(init=False)
    trial: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.accepted = self.trial = np.zeros((len(self.free), len(self.penalty)))

    def measure(
        self, x: np.ndarray, y: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the summed log loss, gradient and Hessian at the trial parameters for a batch of rows."""
        logits = np.tile(np.where(self.seen, 0.0, -np.inf), (len(x), 1))
        logits[:, self.free] = x @ self.trial.T
        log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        probs = np.exp(log_probs[:, self.free])
        classes = range(len(self.free))
        hessian = np.block(
            [
                [(x.T * (probs[:, a] * ((a == b) - probs[:, b]))) @ x for b in classes]
                for a in classes
            ]
        )
        return (
            -log_probs[np.arange(len(x)), y].sum(),
            (probs - (y[:, None] == self.free)).T @ x,
            hessian,
        )

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take a Newton step from the trial if it improved the objective; otherwise backtrack by half the last step."""
        objective = loss + (self.penalty * self.trial**2).sum() / 2
        if not objective <= self.objective * (1 + TOLERANCE):
            self.trial = (self.accepted + self.trial) / 2
            return
        penalised_gradient = (gradient + self.penalty * self.trial).ravel()
        penalised_hessian = hessian + np.diag(np.tile(self.penalty, len(self.free)))
        # Softmax is invariant to shifting all intercepts, so add slight damping to keep the Hessian non-singular.
        penalised_hessian += np.diag(1e-10 * np.diag(penalised_hessian) + 1e-12)
        step = np.linalg.solve(penalised_hessian, penalised_gradient)
        self.accepted, self.objective = self.trial, objective
        self.trial = self.accepted - step.reshape(self.trial.shape)
        self.done = penalised_gradient @ step <= TOLERANCE * max(objective, 1.0)

    def model(self, classes: Sequence[int], moments: Moments) -> LogisticModel:
        """Build the fitted model, converting the parameters back to the original feature scale."""
        parameters = np.zeros((len(classes), len(self.penalty)))
        parameters[self.free] = self.trial
        weights = parameters[self.seen, :-1] / moments.scale
        seen_classes = [
            value for value, is_seen in zip(classes, self.seen, strict=True) if is_seen
        ]
        return LogisticModel(
            seen_classes, parameters[self.seen, -1] - weights @ moments.mean, weights
        )


def _compute_block_stats(
    searches: dict[int, _NewtonSolver],
    centre: np.ndarray,
    scale: np.ndarray,
    block: Block,
) -> tuple:
    x = np.column_stack([(block["x"] - centre) / scale, np.ones(len(block["x"]))])
    stats = []
    for held_out_fold, solver in searches.items():
        train_mask = block["fold"] != held_out_fold
        stats.extend(solver.measure(x[train_mask], block["y"][train_mask]))
    return tuple(stats)


def fit_logistic_folds(
    df: DataFrame,
    features: Column,
    label: str,
    classes: Sequence[int],
    fold: Column,
    num_folds: int,
    *,
    c: float = 1.0,
    standardise: bool = False,
) -> dict[int, LogisticModel]:
    """Fit one model per held-out fold (numbered from 0), skipping folds that leave no training rows.

    Binary models have a single weight vector; multiclass models have one per class. With ``standardise``, the
    penalty applies to the weights of the features standardised over all of ``df``.
    """
    label_index = array_position(lit(list(classes)), col(label)) - 1
    with cached_blocks(
        df.select(features.alias("x"), label_index.alias("y"), fold.alias("fold"))
    ) as blocks:
        moments = merge_moments(blocks.map(lambda block: block_moments(block["x"])))
        if moments is None:
            return {}
        if (
            len(moments.mean) * (len(classes) if len(classes) > 2 else 1)
            > MAX_PARAMETERS
        ):
            raise ValueError(f"Newton's method suits at most {MAX_PARAMETERS} weights")

        def count_train_labels(block: Block) -> tuple:
            return tuple(
                np.bincount(
                    block["y"][block["fold"] != fold_id], minlength=len(classes)
                )
                for fold_id in range(num_folds)
            )

        # Always solve on standardised features for good conditioning; ``standardise`` only changes the penalty.
        penalty = (
            np.append(
                np.ones_like(moments.scale) if standardise else moments.scale**-2.0, 0.0
            )
            / c
        )
        solvers = {}
        for fold_id, class_counts in enumerate(
            sum_elementwise(blocks.map(count_train_labels))
        ):
            if class_counts.any():
                seen_indices = np.flatnonzero(class_counts)
                solvers[fold_id] = _NewtonSolver(
                    class_counts > 0,
                    seen_indices[-1:] if len(classes) == 2 else seen_indices,
                    penalty,
                )

        for _ in range(MAX_PASSES):
            active = {
                fold_id: solver
                for fold_id, solver in solvers.items()
                if not solver.done
            }
            if not active:
                return {
                    fold_id: solver.model(classes, moments)
                    for fold_id, solver in solvers.items()
                }
            stats = iter(
                sum_elementwise(
                    blocks.map(
                        partial(
                            _compute_block_stats, active, moments.mean, moments.scale
                        )
                    )
                )
            )
            for solver in active.values():
                solver.advance(next(stats), next(stats), next(stats))
    raise ArithmeticError(
        f"logistic regression did not converge in {MAX_PASSES} passes"
    )


def fit_logistic(
    df: DataFrame,
    features: Column,
    label: str,
    classes: Sequence[int] = (0, 1),
    *,
    c: float = 1.0,
    standardise: bool = False,
) -> LogisticModel | None:
    """Fit a model on all rows of ``df``, whose labels must be in ``classes``. Return ``None`` if ``df`` is empty."""
    return fit_logistic_folds(
        df, features, label, classes, lit(-1), 1, c=c, standardise=standardise
    ).get(0)
