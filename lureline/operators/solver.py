"""Fit several linear models in shared passes over a distributed feature matrix.

MLlib supports neither squared hinge loss nor soft targets, and it scans the data separately for
each model. Here one Spark job per iteration aggregates loss and gradient for every active model, so
three folds or a grid of nine fits need only as many passes as the slowest fit. Only model-sized
partial sums leave the executors, and they are combined by tree aggregation.

The optimiser is L-BFGS (Nocedal and Wright, Numerical Optimization, chapter 7), preconditioned with
the Hessian the objective would have if features were uncorrelated. This takes well under half the
passes of the usual scaled identity. As the row count grows, regularisation does less to mask feature
correlations and convergence slows, so on large datasets the preconditioner also accounts for each
feature's strongest correlations. This speeds up convergence without changing the optimum.
"""

from __future__ import annotations

import math
import warnings
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np

from lureline.functions.correlates import FeatureCorrelations
from lureline.functions.feature_space import FeatureWeightings
from lureline.functions.losses import LogisticLoss, SquaredHingeLoss
from lureline.functions.sparse import ScaledRows, SparseRows
from lureline.operators.training_set import Block, TrainingSet

# The objective has converged when the next step's expected decrease is below this fraction of it.
_RELATIVE_TOLERANCE = 1e-6
# Relative decreases and increases in the objective below these thresholds are floating-point noise.
_SMALLEST_GAIN, _SUMMATION_NOISE = 1e-18, 1e-13
# Armijo condition: accept a step that achieves this fraction of the predicted decrease, otherwise backtrack.
_SUFFICIENT_DECREASE = 1e-4
_HISTORY_SIZE = 30
# Minimum row count at which estimating correlations costs less than the passes it saves.
_CORRELATION_MIN_ROWS = 100_000
# Estimate correlations at the start, and again once it is clear which rows lie near the decision boundary.
_CORRELATION_UPDATE_PASSES = (1, 9)
# Pairwise correlations are limited to this many features, those with the highest variance.
_MAX_CORRELATED_FEATURES = 16_384


class ConvergenceWarning(UserWarning):
    """A fit reached its iteration limit before converging."""


@dataclass(frozen=True)
class Problem:
    """An optimisation problem: minimise the total loss over the rows of ``groups`` plus an L2 penalty.

    The penalty term is half the penalty-weighted sum of squared weights. If ``columns`` is given, all
    other features are fixed at weight 0. A fit runs until the objective has converged and the next
    step would change no weight by more than ``tolerance``. If the data has weightings, ``weighting``
    is the index of the one to apply.
    """

    name: str
    groups: frozenset[int]
    loss: LogisticLoss | SquaredHingeLoss
    width: int
    max_iterations: int
    penalty: float = 1.0
    intercept_penalty: float = 0.0
    columns: range | None = None
    tolerance: float = math.inf
    weighting: int = 0


@dataclass(frozen=True, eq=False)
class Solution:
    """The fitted weights and final objective value of a problem."""

    coef: np.ndarray
    intercept: float
    objective: float


def solve(data: TrainingSet, problems: Sequence[Problem]) -> list[Solution]:
    """Solve all problems in shared passes, warning for each one that reaches its iteration limit."""
    for problem in problems:
        if not any(data.class_sizes(problem.groups)):
            raise ValueError(f"{problem.name} has no rows to be fitted on")
    states = [_SolverState(problem) for problem in problems]
    use_correlations = data.n_rows >= _CORRELATION_MIN_ROWS and all(
        p.width > 1 and p.penalty for p in problems
    )
    n_passes = 0
    while probes := {
        i: state.probe() for i, state in enumerate(states) if state.is_running
    }:
        for i, sums in data.total(
            partial(_evaluate_block, probes=probes, weightings=data.weightings)
        ).items():
            states[i].advance(probes[i], sums)
        n_passes += 1
        active_states = [state for state in states if state.is_running]
        if (
            use_correlations
            and active_states
            and n_passes in _CORRELATION_UPDATE_PASSES
        ):
            correlations = _compute_correlations(data, active_states)
            for state in active_states:
                state.allow_for(correlations)
    for state in states:
        if not state.has_converged:
            message = f"{state.problem.name} did not converge in {state.problem.max_iterations} iterations"
            warnings.warn(message, ConvergenceWarning, stacklevel=2)
    return [
        Solution(state.point[:-1], float(state.point[-1]), float(state.objective))
        for state in states
    ]


@dataclass(frozen=True)
class _EvaluationPoint:
    """A point at which to evaluate a problem: the coefficients followed by the intercept."""

    problem: Problem
    point: np.ndarray
    with_curvature: bool

    def rows(
        self, block: Block, weightings: FeatureWeightings | None
    ) -> SparseRows | ScaledRows:
        """Return the block's rows with the problem's feature weighting applied, if any."""
        if not weightings:
            return block.rows
        weighting = self.problem.weighting
        return ScaledRows(
            block.rows,
            block.part_factors[weighting],
            weightings.feature_factors[weighting],
        )

    def losses(
        self, rows: SparseRows | ScaledRows, label: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's loss and its first and second derivatives with respect to the margin."""
        return self.problem.loss(rows.dot(self.point[:-1]) + self.point[-1], label)

    def measure(self, block: Block, weightings: FeatureWeightings | None) -> np.ndarray:
        """Compute the block's loss, gradient and, optionally, curvature-weighted sums of values and squares."""
        rows = self.rows(block, weightings)
        width = self.problem.width
        losses, derivatives, curvatures = self.losses(rows, block.label)
        sums = [losses.sum(), rows.feature_sums(derivatives, width), derivatives.sum()]
        if self.with_curvature:
            sums += [
                curvatures.sum(),
                rows.feature_sums(curvatures, width),
                rows.feature_sums(curvatures, width, squared=True),
            ]
        return np.hstack(sums)


def _evaluate_block(
    block: Block,
    probes: Mapping[int, _EvaluationPoint],
    weightings: FeatureWeightings | None,
) -> dict[int, np.ndarray]:
    block = replace(block, rows=replace(block.rows, idx=block.rows.idx.astype(np.intp)))
    return {
        i: probe.measure(block, weightings)
        for i, probe in probes.items()
        if block.group in probe.problem.groups
    }


def _compute_block_curvature(
    block: Block,
    probes: Sequence[_EvaluationPoint],
    weightings: FeatureWeightings | None,
) -> tuple[SparseRows | ScaledRows, np.ndarray]:
    """Return the rows under the last matching problem's weighting, and each row's mean curvature across problems."""
    rows = block.rows
    curvatures = np.zeros(len(block))
    for probe in probes:
        if block.group in probe.problem.groups:
            rows = probe.rows(block, weightings)
            curvatures += probe.losses(rows, block.label)[2] / len(probes)
    return rows, curvatures


def _compute_correlations(
    data: TrainingSet, states: Sequence[_SolverState]
) -> FeatureCorrelations:
    """Estimate feature correlations in one shared pass, since they vary little between problems."""
    width = states[0].problem.width
    penalty = max(state.problem.penalty for state in states)
    # Order rare features first, so that a unigram is regressed on the bigrams that sum to it.
    features = np.argsort(sum(state.spreads for state in states), kind="stable")[
        -_MAX_CORRELATED_FEATURES:
    ]
    probes = [
        _EvaluationPoint(state.problem, state.point, with_curvature=True)
        for state in states
    ]
    sketch = data.sketch(
        partial(_compute_block_curvature, probes=probes, weightings=data.weightings),
        features,
        width,
    )
    return FeatureCorrelations.of(sketch, features, width, penalty)


class _SolverState:
    """The optimiser state of one problem between passes."""

    def __init__(self, problem: Problem) -> None:
        self.problem = problem
        self.point = np.zeros(problem.width + 1)
        self.objective = math.inf
        self.has_converged = False
        self._penalties = np.append(
            np.full(problem.width, problem.penalty), problem.intercept_penalty
        )
        columns = range(problem.width) if problem.columns is None else problem.columns
        self._is_free = np.isin(np.arange(problem.width), columns)
        self._gradient = self._step = np.zeros(problem.width + 1)
        self.spreads = self._squares = self._means = self._inverse_spreads = np.zeros(
            problem.width
        )
        self._correlates = FeatureCorrelations.none(problem.width)
        self._intercept_bend = 1.0
        # With a single feature the computed curvature is the full Hessian, so this reduces to Newton's method.
        self._is_newton = problem.width == 1
        self._history: deque[tuple[np.ndarray, np.ndarray]] = deque(
            maxlen=0 if self._is_newton else _HISTORY_SIZE
        )
        self._n_passes = self._n_steps = 0

    @property
    def is_running(self) -> bool:
        return not self.has_converged and self._n_passes <= self.problem.max_iterations

    def probe(self) -> _EvaluationPoint:
        # Curvature stabilises as the fit converges, so compute it only at steps 0, 1, 2, 4, 8 and so on.
        with_curvature = self._is_newton or self._n_steps.bit_count() <= 1
        return _EvaluationPoint(self.problem, self.point + self._step, with_curvature)

    def advance(self, probe: _EvaluationPoint, sums: np.ndarray) -> None:
        """Accept the trial point and compute the next step, or backtrack if the decrease is insufficient."""
        self._n_passes += 1
        (loss,), loss_gradient, curvature = np.split(sums, [1, len(self.point) + 1])
        objective = loss + 0.5 * _dot(self._penalties * probe.point, probe.point)
        predicted_change = _dot(self._gradient, self._step)
        if (
            not objective
            <= self.objective * (1 + _SUMMATION_NOISE)
            + _SUFFICIENT_DECREASE * predicted_change
        ):
            step_scale = -predicted_change / (
                2 * (objective - self.objective - predicted_change)
            )
            self._step = self._step * min(0.5, max(0.01, step_scale))
            return
        gradient = loss_gradient + self._penalties * probe.point
        if _dot(self._step, gradient - self._gradient) > 0:
            self._history.append((self._step, gradient - self._gradient))
        if probe.with_curvature:
            self._learn_curvature(curvature[0], *np.split(curvature[1:], 2))
        self.point, self.objective, self._gradient = probe.point, objective, gradient
        self._n_steps += 1
        self._step = -self._divide_by_hessian(gradient)
        weights_converged = np.abs(self._step).max() <= self.problem.tolerance
        min_decrease = (
            _RELATIVE_TOLERANCE if weights_converged else _SMALLEST_GAIN
        ) * objective
        self.has_converged = -0.5 * _dot(gradient, self._step) <= min_decrease

    def allow_for(self, correlations: FeatureCorrelations) -> None:
        """Update the preconditioner with feature correlations and recompute the next step."""
        self._correlates = correlations.among(
            self._is_free & (self.spreads > _SUMMATION_NOISE * self._squares)
        )
        self._invert_spreads()
        self._step = -self._divide_by_hessian(self._gradient)

    def _learn_curvature(
        self, total_curvature: float, value_sums: np.ndarray, square_sums: np.ndarray
    ) -> None:
        """Update each feature's curvature-weighted mean and unnormalised variance."""
        self._intercept_bend = total_curvature + self.problem.intercept_penalty
        self._means = value_sums / self._intercept_bend
        self.spreads, self._squares = (
            square_sums - value_sums * self._means,
            square_sums,
        )
        self._invert_spreads()

    def _invert_spreads(self) -> None:
        """Invert the residual variances, using 0 for fixed or zero-variance features so they are not updated."""
        variances = self._correlates.residual_spreads(
            self.spreads, self.problem.penalty
        )
        is_trainable = self._is_free & (variances > _SUMMATION_NOISE * self._squares)
        self._inverse_spreads = np.divide(
            1, variances, out=np.zeros_like(variances), where=is_trainable
        )

    def _divide_by_curvature(self, vector: np.ndarray) -> np.ndarray:
        """Apply the inverse preconditioner, which is diagonal once the features are centred and decorrelated."""
        coef = self._correlates.divide(
            vector[:-1] - self._means * vector[-1], self._inverse_spreads
        )
        return np.append(
            coef, vector[-1] / self._intercept_bend - _dot(self._means, coef)
        )

    def _divide_by_hessian(self, vector: np.ndarray) -> np.ndarray:
        """Apply the approximate inverse Hessian using the preconditioned L-BFGS two-loop recursion."""
        alphas = []
        for step, grad_diff in reversed(self._history):
            alphas.append(_dot(step, vector) / _dot(step, grad_diff))
            vector = vector - alphas[-1] * grad_diff
        vector = self._divide_by_curvature(vector)
        if self._history:
            step, grad_diff = self._history[-1]
            vector *= _dot(step, grad_diff) / _dot(
                grad_diff, self._divide_by_curvature(grad_diff)
            )
        for (step, grad_diff), alpha in zip(self._history, reversed(alphas)):
            vector += step * (alpha - _dot(grad_diff, vector) / _dot(step, grad_diff))
        return vector


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threading overhead outweighs the speedup at this size."""
    return float(np.einsum("i,i", left, right))
