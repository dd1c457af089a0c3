"""Sparse logistic regression for training samples that fit in memory."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_L2_PENALTY = 1e-3
_MAX_STEP = 1.5
_MAX_SWEEPS = 60
_TOLERANCE = 1e-2


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    @classmethod
    def empty(cls, n_rows: int) -> SparseMatrix:
        """Create a matrix with ``n_rows`` rows and no columns."""
        return cls(
            (n_rows, 0), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        )

    def with_column(self, values: np.ndarray) -> SparseMatrix:
        """Return a copy with ``values`` appended as the last column."""
        n_rows, n_columns = self.shape
        return SparseMatrix(
            (n_rows, n_columns + 1),
            np.concatenate([self.row, np.arange(n_rows)]),
            np.concatenate([self.column, np.full(n_rows, n_columns)]),
            np.concatenate([self.value, values]),
        )

    def only(self, index: np.ndarray) -> SparseMatrix:
        """Return a matrix of the entries selected by a mask or index array, in that order."""
        return SparseMatrix(
            self.shape, self.row[index], self.column[index], self.value[index]
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature and an intercept."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, matrix: SparseMatrix) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        terms = self.weights[matrix.column] * matrix.value
        return sigmoid(self.intercept + np.bincount(matrix.row, terms, matrix.shape[0]))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    matrix: SparseMatrix, targets: np.ndarray, l1: float = 0.0
) -> LinearModel:
    """Minimize the summed log loss plus an L1 penalty of strength ``l1`` by coordinate descent.

    Targets lie between 0 and 1; rows with a NaN target are ignored.
    """
    train_rows = np.flatnonzero(~np.isnan(targets))
    matrix = matrix.only(~np.isnan(targets[matrix.row]))
    matrix = matrix.only(np.argsort(matrix.column, kind="stable"))
    n_rows, n_columns = matrix.shape
    column_offsets = np.searchsorted(matrix.column, np.arange(n_columns + 1))

    n_positive = targets[train_rows].sum()
    intercept = np.log((n_positive + 0.01) / (len(train_rows) - n_positive + 1))
    weights = np.zeros(n_columns)
    logits = np.full(n_rows, intercept)

    def update_weight(
        weight: float, rows: np.ndarray, values: np.ndarray, penalty: float
    ) -> float:
        probs = sigmoid(logits[rows])
        gradient = np.sum((probs - targets[rows]) * values) + _L2_PENALTY * weight
        hessian = np.sum(probs * (1 - probs) * values * values) + _L2_PENALTY
        newton_weight = weight - gradient / hessian
        soft_thresholded = np.sign(newton_weight) * max(
            abs(newton_weight) - penalty / hessian, 0
        )
        step = min(max(soft_thresholded - weight, -_MAX_STEP), _MAX_STEP)
        logits[rows] += step * values
        return weight + step

    for _ in range(_MAX_SWEEPS if n_positive else 0):
        previous_logits = logits.copy()
        gradients = (sigmoid(logits) - targets)[matrix.row] * matrix.value
        is_active = (weights != 0) | (
            np.abs(np.bincount(matrix.column, gradients, n_columns)) > l1
        )
        for column in np.flatnonzero(is_active):
            idx = slice(column_offsets[column], column_offsets[column + 1])
            weights[column] = update_weight(
                weights[column], matrix.row[idx], matrix.value[idx], l1
            )
        intercept = update_weight(intercept, train_rows, np.ones(len(train_rows)), 0.0)
        if np.abs(logits - previous_logits).max() < _TOLERANCE:
            break
    return LinearModel(weights, float(intercept))
