"""Utilities for fitting linear models on a bounded sample, for likelihoods that Spark ML does not support."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 10


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -values))


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
    ) -> "SparseMatrix":
        """Build a matrix of occurrence counts for each (row, column) pair, with entries in row-major order."""
        width = max(shape[1], 1)
        flat_indices, counts = np.unique(
            rows.astype(np.int64) * width + columns.astype(np.int64), return_counts=True
        )
        return cls(
            flat_indices // width,
            flat_indices % width,
            counts.astype(np.float64),
            shape,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        ).astype(np.float64)

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        ).astype(np.float64)


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the descent direction with the two-loop recursion, using curvature from recent steps."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (step @ grad_delta / (grad_delta @ grad_delta))
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_iter: int = 200,
) -> np.ndarray:
    """Minimise a smooth objective with L-BFGS (Nocedal, 1980). ``objective`` returns its value and gradient."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step = _lbfgs_direction(gradient, history)
        for _ in range(30):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step = step / 2
        else:
            break
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= 1e-7 * max(abs(loss), 1.0):
            break
    return params
