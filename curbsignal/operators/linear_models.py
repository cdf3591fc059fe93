"""L2-regularized linear classifiers: multinomial logistic regression and one-vs-rest SVM.

MLlib's estimators scale every feature by its standard deviation, even with standardization disabled.
With rare terms, the problem becomes so ill-conditioned that they need hundreds of passes over the data,
and MLlib's SVM repeats those passes for every class. Here one pass computes the loss and gradient for
all classes, and the solver converges in a few dozen passes.

Larger tables have more classes and need more passes, so gradients are not collected to the driver. The
final aggregation task of each pass also runs the solver step and writes the next coefficients to the
shared directory. Only the fitted model is collected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsignal.execution import register_pickle_by_value
from curbsignal.operators.feature_blocks import (
    FeatureBlock,
    BlockAggregation,
    passes_over,
)
from curbsignal.operators.shared_arrays import Handle, SharedArrayStore, shared_arrays

register_pickle_by_value(__name__)

# Takes scores and a one-hot mask of the true classes, both with shape (classes, rows). Returns the
# per-row loss and its gradient with respect to the scores.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

# A fit has converged when the objective's relative improvement over three iterations falls below this.
TOLERANCE = 1e-3

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-9


class Shape(NamedTuple):
    """The dimensions of a training set."""

    rows: int
    classes: int
    features: int


def logistic_loss(
    scores: np.ndarray, is_true: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the softmax cross-entropy loss and its gradient."""
    shifted = scores - scores.max(axis=0)
    exp_scores = np.exp(shifted)
    normalizer = exp_scores.sum(axis=0)
    return (
        np.log(normalizer) - (shifted * is_true).sum(axis=0),
        exp_scores / normalizer - is_true,
    )


def squared_hinge_loss(
    scores: np.ndarray, is_true: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the one-vs-rest squared hinge loss, summed over classes, and its gradient."""
    sign = np.where(is_true, 1.0, -1.0)
    hinge = np.maximum(1 - sign * scores, 0)
    return (hinge**2).sum(axis=0), -2 * sign * hinge


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier with one row of ``coefficients`` per class and intercepts in the last column."""

    coefficients: np.ndarray

    def predict(self, features: Column) -> Column:
        """Return the index of the highest-scoring class."""
        coefficients = self.coefficients

        @F.arrow_udf("int")
        def predict_class(batch: pa.Array) -> pa.Array:
            chunks = FeatureBlock.from_arrow(batch).slices(len(coefficients))
            predictions = [
                _compute_scores(chunk, coefficients).argmax(axis=0) for chunk in chunks
            ]
            return pa.array(np.concatenate(predictions), pa.int32())

        return predict_class(features)


def fit_linear_model(
    train_df: DataFrame,
    shape: Shape,
    loss_fn: Loss,
    c: float = 1.0,
    max_iterations: int = 1_000,
    tolerance: float = TOLERANCE,
) -> LinearModel:
    """Minimize ``c`` times the weighted loss plus half the squared L2 norm, excluding intercepts.

    ``train_df`` must have ``features``, a 0-based ``label`` and a ``weight``. Duplicate examples are
    first merged by summing their weights, so frequent texts cost no more to process than rare ones.
    """
    row_count, num_classes, width = shape
    counts_df = train_df.groupBy("features", "label", "weight").count()
    weighted_df = counts_df.withColumn("weight", F.col("weight") * F.col("count")).drop(
        "count"
    )
    with passes_over(weighted_df, row_count) as aggregate_blocks:
        sum_of_squares = aggregate_blocks(
            partial(_weighted_sum_of_squares, width=width)
        )
        total_weight = sum_of_squares[-1]
        penalty = np.append(np.full(width, 1 / (c * total_weight)), 0.0)
        # A rough curvature estimate is enough: it affects the number of passes, not the optimum.
        curvature = penalty + 0.1 / num_classes * sum_of_squares / total_weight
        with shared_arrays(train_df.sparkSession, aggregate_blocks) as store:
            solver = _LBFGSSolver(
                store,
                loss_fn,
                total_weight,
                penalty,
                curvature,
                max_iterations,
                tolerance,
            )
            return LinearModel(
                solver.minimize(np.zeros((num_classes, width + 1)), aggregate_blocks)
            )


def _compute_scores(block: FeatureBlock, coefficients: np.ndarray) -> np.ndarray:
    return block.dot(coefficients) + coefficients[:, -1:]


def _weighted_sum_of_squares(block: FeatureBlock, width: int) -> np.ndarray:
    sum_of_squares = np.bincount(
        block.columns, block.weights[block.rows] * block.values**2, width
    )
    return np.append(sum_of_squares, block.weights.sum())


def _loss_and_gradient(
    block: FeatureBlock, coefficients: np.ndarray, loss_fn: Loss
) -> np.ndarray:
    num_classes, num_columns = coefficients.shape
    total_loss = 0.0
    gradient = np.zeros_like(coefficients)
    for chunk in block.slices(num_classes):
        losses, score_grads = loss_fn(
            _compute_scores(chunk, coefficients),
            np.arange(num_classes)[:, None] == chunk.labels,
        )
        score_grads *= chunk.weights
        gradient += np.column_stack(
            [chunk.combine_rows(score_grads, num_columns - 1), score_grads.sum(axis=1)]
        )
        total_loss += losses @ chunk.weights
    return np.append(total_loss, gradient)


class _SolverState(NamedTuple):
    """Solver state between passes. ``trial`` is ``point`` plus ``step`` and is evaluated next."""

    trial: Handle
    point: Handle | None = None
    step: Handle | None = None
    gradient: Handle | None = None
    history: tuple[tuple[Handle, Handle], ...] = ()
    latest_values: tuple[float, ...] = (np.inf,) * 3
    iterations: int = 0
    optimum: np.ndarray | None = None

    def handles(self) -> list[Handle]:
        """Return the handles of the arrays that later passes may need."""
        referenced = (
            self.trial,
            self.point,
            self.step,
            self.gradient,
            *chain(*self.history),
        )
        return [handle for handle in referenced if handle is not None]


@dataclass(frozen=True)
class _LBFGSSolver:
    """Diagonally preconditioned L-BFGS with backtracking line search (Nocedal and Wright, algorithm 7.5)."""

    arrays: SharedArrayStore
    loss: Loss
    total_weight: float
    penalty: np.ndarray
    curvature: np.ndarray
    max_iterations: int
    tolerance: float

    def minimize(
        self, initial_point: np.ndarray, aggregate_blocks: BlockAggregation
    ) -> np.ndarray:
        """Return the optimal coefficients, using one pass over the data per trial point."""
        state = _SolverState(self.arrays.put(initial_point))
        while state.optimum is None:
            self.arrays.keep_only(state.handles())
            state = self._run_pass(state, aggregate_blocks)
        return state.optimum

    def _run_pass(
        self, state: _SolverState, aggregate_blocks: BlockAggregation
    ) -> _SolverState:
        map_fn = partial(self._measure, state.trial)
        runner = self.arrays.relay(state.trial)
        # The task returns a plain tuple so that executors do not need this module installed.
        fields = aggregate_blocks(
            map_fn, finish=lambda sums: tuple(self._advance(state, sums)), relay=runner
        )
        return _SolverState(*fields)

    def _measure(self, trial: Handle, block: FeatureBlock) -> np.ndarray:
        return _loss_and_gradient(block, self.arrays.get(trial), self.loss)

    def _advance(self, state: _SolverState, sums: np.ndarray) -> _SolverState:
        get = self.arrays.get
        means = sums / self.total_weight
        penalty_grad = self.penalty * get(state.trial)
        objective = means[0] + np.sum(penalty_grad * get(state.trial)) / 2
        gradient = means[1:].reshape(penalty_grad.shape) + penalty_grad
        if state.step is not None:
            step = get(state.step)
            prev_gradient = get(state.gradient)
            if objective > state.latest_values[-1] + _SUFFICIENT_DECREASE * _inner(
                prev_gradient, step
            ):
                return self._backtrack(state)
            if _inner(step, grad_diff := gradient - prev_gradient) > 0:
                history = (*state.history, (state.step, self.arrays.put(grad_diff)))
                state = state._replace(history=history[-_LBFGS_HISTORY_SIZE:])
        return self._accept(state, float(objective), gradient)

    def _backtrack(self, state: _SolverState) -> _SolverState:
        get, put = self.arrays.get, self.arrays.put
        point = get(state.point)
        step = get(state.step) / 4
        if np.abs(step).max() < _MIN_STEP_SIZE:
            return state._replace(optimum=point)
        return state._replace(trial=put(point + step), step=put(step))

    def _accept(
        self, state: _SolverState, objective: float, gradient: np.ndarray
    ) -> _SolverState:
        get, put = self.arrays.get, self.arrays.put
        point = get(state.trial)
        improvement = state.latest_values[0] - objective
        if (
            state.iterations >= self.max_iterations
            or improvement <= self.tolerance * objective
        ):
            return state._replace(optimum=point)
        history = [(get(step), get(grad_diff)) for step, grad_diff in state.history]
        step = -_apply_inverse_hessian(gradient, history, self.curvature)
        return state._replace(
            trial=put(point + step),
            point=state.trial,
            step=put(step),
            gradient=put(gradient),
            latest_values=(*state.latest_values[1:], objective),
            iterations=state.iterations + 1,
        )


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence, curvature: np.ndarray
) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_inner(step, direction) / _inner(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    direction /= curvature
    if history:
        step, grad_diff = history[-1]
        direction *= _inner(step, grad_diff) / _inner(grad_diff, grad_diff / curvature)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - _inner(grad_diff, direction) / _inner(step, grad_diff)
        ) * step
    return direction


def _inner(a: np.ndarray, b: np.ndarray) -> float:
    """Compute the inner product without ``np.vdot``, whose BLAS threads would compete with local tasks."""
    return np.einsum("ij,ij", a, b)
