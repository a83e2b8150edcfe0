"""Sparse logistic regression with a penalty on the logit differences of paired examples (logit pairing)."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

N_STEPS = 600
_L2_PENALTY = 0.001


class SparseRows:
    """A sparse matrix built from per-row lists of column indices and values."""

    def __init__(
        self, indices: pa.ChunkedArray, values: pa.ChunkedArray, n_columns: int
    ):
        self.n_rows = len(indices)
        self.n_columns = n_columns
        self._rows = np.repeat(
            np.arange(self.n_rows), pc.list_value_length(indices).to_numpy()
        )
        self._places = pc.list_flatten(indices).to_numpy().astype(np.intp)
        self._values = pc.list_flatten(values).to_numpy()

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(
            self._rows, self._values * weights[self._places], self.n_rows
        )

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(
            self._places, self._values * residuals[self._rows], self.n_columns
        )

    def curvature(self, intercept: float = 0.0) -> np.ndarray:
        """Return a diagonal upper bound on the Gram matrix, accounting for an extra constant `intercept` column."""
        abs_values = np.abs(self._values)
        row_norms = np.bincount(self._rows, abs_values, self.n_rows) + intercept
        return np.bincount(
            self._places, abs_values * row_norms[self._rows], self.n_columns
        )


def fit_logistic(
    examples: SparseRows,
    labels: np.ndarray,
    pair_diffs: SparseRows,
    pairing_penalty: float,
    l1_penalty: float,
) -> tuple[float, np.ndarray]:
    """Fit the bias and non-negative weights by accelerated projected gradient descent, minimising

        log loss  +  pairing_penalty / 2 * |pair_diffs . weights|^2  +  l1_penalty * sum(weights)

    A featureless pseudo-example of weight 0.5 per class and a small L2 penalty keep the solution finite for any labels.
    """
    curvature = (
        examples.curvature(intercept=1.0) / 4
        + pairing_penalty * pair_diffs.curvature()
        + _L2_PENALTY
    )
    step_sizes = 1 / np.append(curvature, (len(labels) + 1) / 4)

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        residuals = (1 + np.tanh((examples.times(weights) + bias) / 2)) / 2 - labels
        pairing_grad = pair_diffs.transposed_times(pair_diffs.times(weights))
        weight_grad = (
            examples.transposed_times(residuals)
            + pairing_penalty * pairing_grad
            + l1_penalty
            + _L2_PENALTY * weights
        )
        return np.append(weight_grad, residuals.sum() + math.tanh(bias / 2) / 2)

    params = lookahead = np.zeros(len(step_sizes))
    for step in range(N_STEPS):
        next_params = lookahead - step_sizes * compute_gradient(
            lookahead[:-1], lookahead[-1]
        )
        np.maximum(next_params[:-1], 0, out=next_params[:-1])
        params, lookahead = next_params, next_params + step / (step + 3) * (
            next_params - params
        )
    return float(params[-1]), params[:-1]
