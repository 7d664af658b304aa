"""Sparse matrices, logistic regression, and the L-BFGS optimiser shared by the models."""

from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

LBFGS_HISTORY_SIZE = 8
RELATIVE_TOLERANCE = 1e-4
MIN_STEP_SIZE = 1e-8


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. ``objective`` must be convex and return (loss, gradient)."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=LBFGS_HISTORY_SIZE
    )
    scale = 1 / max(np.linalg.norm(gradient), 1.0)
    for _ in range(iterations):
        direction, alphas = -gradient, []
        for param_delta, grad_delta, curvature in reversed(history):
            alphas.append(param_delta @ direction / curvature)
            direction -= alphas[-1] * grad_delta
        direction *= scale
        for param_delta, grad_delta, curvature in history:
            direction += (
                alphas.pop() - grad_delta @ direction / curvature
            ) * param_delta

        step_size, slope = 1.0, gradient @ direction
        while (trial := objective(params + step_size * direction))[
            0
        ] > loss + 1e-4 * step_size * slope:
            if (step_size := step_size / 2) < MIN_STEP_SIZE:
                return params
        param_delta = step_size * direction
        grad_delta = trial[1] - gradient
        converged = len(history) > 1 and loss - trial[0] <= RELATIVE_TOLERANCE * abs(
            loss
        )
        params, (loss, gradient) = params + param_delta, trial
        if converged or (curvature := param_delta @ grad_delta) <= 0:
            break
        history.append((param_delta, grad_delta, curvature))
        scale = curvature / (grad_delta @ grad_delta)
    return params


@dataclass(frozen=True)
class SparseRows:
    """Row-major sparse matrix. ``sizes`` holds the number of entries in each row, which must be at least one."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def dense(cls, *columns: np.ndarray) -> "SparseRows":
        num_rows, width = len(columns[0]), len(columns)
        return cls(
            np.full(num_rows, width),
            np.tile(np.arange(width), num_rows),
            np.column_stack(columns).ravel(),
            width,
        )

    @classmethod
    def stacked(cls, matrices: Iterable["SparseRows"]) -> "SparseRows":
        matrices = list(matrices)
        arrays = (
            np.concatenate([getattr(matrix, name) for matrix in matrices])
            for name in ("sizes", "columns", "values")
        )
        return cls(*arrays, matrices[0].width)

    def where(self, row_mask: np.ndarray) -> "SparseRows":
        entry_mask = np.repeat(row_mask, self.sizes)
        return SparseRows(
            self.sizes[row_mask],
            self.columns[entry_mask],
            self.values[entry_mask],
            self.width,
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            vector.take(self.columns) * self.values, np.cumsum(self.sizes) - self.sizes
        )

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(row_weights, self.sizes) * self.values, self.width
        )


class LinearModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def margins(self, features: SparseRows) -> np.ndarray:
        return features.times(self.weights).astype(np.float64) + self.bias


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    penalty: float,
    weights: np.ndarray | None = None,
    iterations: int = 30,
) -> LinearModel:
    """Minimise the summed log loss with L2 regularisation of strength ``penalty``. Targets may be soft labels."""
    weights = np.ones(len(targets)) if weights is None else weights / weights.mean()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefficients = params[:-1]
        margins = LinearModel(coefficients.astype(np.float32), params[-1]).margins(
            features
        )
        errors = weights * (sigmoid(margins) - targets)
        loss = (
            weights @ (np.logaddexp(0, margins) - targets * margins)
            + penalty / 2 * coefficients @ coefficients
        )
        return loss, np.append(
            features.weighted_sum(errors) + penalty * coefficients, errors.sum()
        )

    params = minimise(objective, np.zeros(features.width + 1), iterations)
    return LinearModel(params[:-1].astype(np.float32), float(params[-1]))


def fit_calibration(
    scores: SparseRows, is_positive: np.ndarray, weights: np.ndarray
) -> LinearModel:
    """Fit Platt scaling to map scores to probabilities. Targets are smoothed to avoid overfitting small samples."""
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    return fit_logistic(scores, targets, penalty=1e-2, weights=weights, iterations=100)
