"""Model correlated features, such as a unigram and its bigrams or the words of a shared footer.

Each feature is regressed on a few correlated features. The residuals are nearly uncorrelated, which
makes the regressions a sparse factor of the inverse covariance (Kolotilina and Yeremin, 1993).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np

from lureline.functions.sparse import SparseRows

_MAX_CORRELATES = 24
# Significance thresholds, in standard errors, for a feature's strongest correlation and for any further ones.
_BEST_CORRELATION, _OTHER_CORRELATION = 4.5, 3.5
_CORRELATION_BLOCK_SIZE = 256


@dataclass(frozen=True, eq=False)
class FeatureCorrelations:
    """Each feature's regression coefficients on other features (``slopes``) and fraction of variance unexplained."""

    slopes: SparseRows
    unexplained: np.ndarray

    @classmethod
    def none(cls, width: int) -> FeatureCorrelations:
        """Return an instance that treats all features as uncorrelated."""
        return cls(
            SparseRows(np.zeros(width, np.intp), np.zeros(0, np.intp), np.zeros(0)),
            np.ones(width),
        )

    @classmethod
    def of(
        cls, sketch: np.ndarray, features: np.ndarray, width: int, penalty: float
    ) -> FeatureCorrelations:
        """Regress each of ``features`` on earlier ones, using dot products of ``sketch`` rows as covariances."""
        norms = np.sqrt(np.einsum("ij,ij->i", sketch, sketch) + penalty)
        idx = [np.zeros(0, np.intp)] * width
        slopes = [np.zeros(0)] * width
        unexplained = np.ones(width)
        for row, regressors in _choose_regressors(sketch / norms[:, None]):
            feature = features[row]
            idx[feature] = features[regressors]
            slopes[feature], unexplained[feature] = _fit_ridge(
                sketch[row], sketch[regressors], penalty
            )
        sizes = np.fromiter(map(len, idx), np.intp)
        return cls(
            SparseRows(sizes, np.concatenate(idx), np.concatenate(slopes)), unexplained
        )

    def among(self, is_active: np.ndarray) -> FeatureCorrelations:
        """Keep only the regressions whose target and regressors are all active."""
        sizes = self.slopes.sizes
        idx = self.slopes.idx
        values = self.slopes.values
        row_mask = is_active & (
            SparseRows(sizes, idx, np.ones(len(idx))).dot(~is_active) == 0
        )
        entry_mask = np.repeat(row_mask, sizes)
        slopes = SparseRows(sizes * row_mask, idx[entry_mask], values[entry_mask])
        return FeatureCorrelations(slopes, np.where(row_mask, self.unexplained, 1))

    def residual_spreads(self, variances: np.ndarray, penalty: float) -> np.ndarray:
        """Return each feature's residual variance plus the L2 penalty on its weight and its regressors' weights."""
        sq_norms = SparseRows(
            self.slopes.sizes, self.slopes.idx, self.slopes.values**2
        ).dot(np.ones(len(variances)))
        return variances * self.unexplained + penalty * (1 + sq_norms)

    def divide(self, vector: np.ndarray, inverse_variances: np.ndarray) -> np.ndarray:
        """Multiply ``vector`` by the approximate inverse covariance, given the reciprocals of ``residual_spreads``."""
        scaled = (vector - self.slopes.dot(vector)) * inverse_variances
        return scaled - self.slopes.feature_sums(scaled, len(scaled))


def _choose_regressors(unit_vectors: np.ndarray) -> Iterator[tuple[int, list[int]]]:
    """Yield ``(row, regressors)`` for each row that correlates with earlier rows.

    The regressors are the most strongly correlated earlier rows, followed by their own correlated neighbours.
    Two bigrams that share a word may be uncorrelated, yet each helps to predict the other given that word.
    """
    std_error = unit_vectors.shape[1] ** -0.5
    neighbours = defaultdict(list)
    for start in range(0, len(unit_vectors), _CORRELATION_BLOCK_SIZE):
        stop = start + _CORRELATION_BLOCK_SIZE
        abs_corr = np.abs(unit_vectors[start:stop] @ unit_vectors[:stop].T)
        abs_corr[:, start:] = np.tril(abs_corr[:, start:], -1)
        for row in np.flatnonzero(
            abs_corr.max(axis=1) > _BEST_CORRELATION * std_error
        ).tolist():
            significant = np.flatnonzero(abs_corr[row] > _OTHER_CORRELATION * std_error)
            direct = significant[
                np.argsort(-abs_corr[row, significant])[:_MAX_CORRELATES]
            ].tolist()
            candidates = dict.fromkeys(
                chain(
                    direct, *(neighbours[other][:_MAX_CORRELATES] for other in direct)
                )
            )
            yield start + row, list(candidates)[:_MAX_CORRELATES]
            neighbours[start + row] += direct
            for other in direct:
                neighbours[other].append(start + row)


def _fit_ridge(
    target: np.ndarray, regressors: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    target = target.astype(np.float64)
    regressors = regressors.astype(np.float64)
    slopes = np.linalg.solve(
        regressors @ regressors.T + penalty * np.eye(len(regressors)),
        regressors @ target,
    )
    residual = target - slopes @ regressors
    return slopes, residual @ residual / (target @ target)
