"""Cumulative-link (proportional odds) regression on sparse features.

A row's score is the dot product of its features and a weight vector shared by all grades. Ordered
thresholds map the score to grades: ``P(grade > k) = sigmoid(score - threshold[k])``.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_STEPS = 5000
_LBFGS_HISTORY_SIZE = 20
# The fit has converged once the relative loss reduction over ten steps falls below this.
_TOLERANCE = 1e-4


class SparseMatrix(NamedTuple):
    """A sparse matrix with ``n_rows`` rows, in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], n_columns)


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade >= k)`` for each score and each grade ``k``."""
    return _sigmoid(scores[:, None] - np.append(-np.inf, thresholds))


def fit_cumulative_link(
    features: SparseMatrix, n_columns: int, levels: np.ndarray, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by L2-regularised maximum likelihood.

    Args:
        levels: each row's zero-based grade. There must be at least two grades, with no gaps.
        l2: the regularisation strength. The penalty is ``l2 / 2 * |weights|^2``.
    """

    def unpack_thresholds(parameters: np.ndarray) -> np.ndarray:
        # Parameterised as the lowest threshold and log gaps, so thresholds always stay ordered.
        return np.cumsum([parameters[n_columns], *np.exp(parameters[n_columns + 1 :])])

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:n_columns]
        thresholds = unpack_thresholds(parameters)
        scores = features.times(weights)
        bounds = np.array([-np.inf, *thresholds, np.inf])
        logit_above = scores - bounds[levels + 1]
        logit_below = bounds[levels] - scores
        gaps = np.diff(bounds)[levels]
        losses = (
            np.logaddexp(0, logit_above)
            + np.logaddexp(0, logit_below)
            - np.log(-np.expm1(-gaps))
        )

        p_above = _sigmoid(logit_above)
        p_below = _sigmoid(logit_below)
        gap_term = 1 / np.expm1(gaps)
        grad_bounds = np.bincount(levels, p_below + gap_term, len(bounds))
        grad_bounds -= np.bincount(levels + 1, p_above + gap_term, len(bounds))
        grad_gaps = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        grad_weights = (
            features.transposed_times(p_above - p_below, n_columns) + l2 * weights
        )
        return losses.sum() + l2 / 2 * weights @ weights, np.append(
            grad_weights, grad_gaps
        )

    solution = _minimise(loss_and_gradient, np.zeros(n_columns + levels.max()))
    return solution[:n_columns], unpack_thresholds(solution)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], parameters: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` by L-BFGS with backtracking line search; raise if not converged."""
    loss, gradient = objective(parameters)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    recent_losses = deque([np.inf], maxlen=10)
    for _ in range(_MAX_STEPS):
        if recent_losses[0] - loss <= _TOLERANCE * loss:
            return parameters
        recent_losses.append(loss)
        step = -_apply_inverse_hessian(gradient, history)
        with np.errstate(all="ignore"):
            while not (trial := objective(parameters + step))[0] <= loss + 1e-4 * (
                gradient @ step
            ):
                step /= 2
        if step @ (grad_diff := trial[1] - gradient) > 1e-12:
            history.append((step, grad_diff))
        parameters, (loss, gradient) = parameters + step, trial
    raise RuntimeError(f"the regression did not converge in {_MAX_STEPS} steps")


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
