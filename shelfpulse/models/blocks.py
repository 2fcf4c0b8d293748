"""NumPy kernels that tasks run on each Arrow batch of sparse rows.

Dense matrices hold one component, such as a topic, per row.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

MAX_SWEEPS = 500
MAX_EXCHANGES_PER_COMPONENT = 30
SWEEP_TOLERANCE = 1e-9


class SparseBlock:
    """A row block of a sparse matrix X, built from Arrow lists of column indices and values."""

    def __init__(self, indices: pa.Array, values: pa.Array) -> None:
        self._n_rows = len(indices)
        self._rows = np.repeat(
            np.arange(self._n_rows), indices.value_lengths().to_numpy()
        )
        self._columns = indices.flatten().to_numpy().astype(np.intp)
        self._values = values.flatten().to_numpy()

    def project(self, components: np.ndarray) -> np.ndarray:
        """Return the dot product of every component with every row: ``components @ X.T``."""
        products = (self._values * component[self._columns] for component in components)
        return np.array(
            [np.bincount(self._rows, product, self._n_rows) for product in products],
            dtype=float,
        )

    def combine(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return weighted sums of the rows: ``row_weights @ X``."""
        products = (self._values * weights[self._rows] for weights in row_weights)
        return np.array(
            [np.bincount(self._columns, product, n_columns) for product in products],
            dtype=float,
        )


# Computes weights for each row of a block from a matrix of components.
WeightFunction = Callable[[SparseBlock, np.ndarray], np.ndarray]


def _solve_by_active_sets(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares exactly for one column by the active-set method (Lawson and Hanson, 1974).

    Each step frees the weight with the most negative gradient and constrains any weight that reaches 0.
    """
    solution = np.zeros_like(target)
    is_free = np.zeros(len(target), bool)
    for _ in range(MAX_EXCHANGES_PER_COMPONENT * len(target)):
        neg_gradient = np.where(is_free, 0.0, target - gram @ solution)
        if neg_gradient.max() <= SWEEP_TOLERANCE * target.max():
            return solution
        is_free[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros_like(target)
            candidate[is_free] = np.linalg.lstsq(
                gram[np.ix_(is_free, is_free)], target[is_free]
            )[0]
            if not len(infeasible := np.flatnonzero(candidate < 0)):
                break
            step_sizes = solution[infeasible] / (
                solution[infeasible] - candidate[infeasible]
            )
            solution = np.maximum(
                solution + step_sizes.min() * (candidate - solution), 0.0
            )
            is_free[infeasible[step_sizes.argmin()]] = False
        solution = candidate
    raise ArithmeticError("A least-squares solution has not settled")


def solve_non_negative(gram: np.ndarray, projections: np.ndarray) -> np.ndarray:
    """For each column b of ``projections``, find the x >= 0 that minimizes ``x @ gram @ x - 2 * b @ x``.

    Runs coordinate descent on all columns at once. Convergence is checked per column, so a
    solution does not depend on which other columns share the batch. Columns that converge too
    slowly because of nearly collinear components fall back to the exact active-set solver.
    """
    solutions = np.zeros_like(projections)
    pending = np.flatnonzero((projections > 0).any(axis=0))
    for _ in range(MAX_SWEEPS):
        targets = projections.take(pending, axis=1)
        previous = solutions.take(pending, axis=1)
        updated = previous.copy()
        for index in np.flatnonzero(gram.diagonal() > 0):
            neg_gradient = targets[index] - sum(
                weight * row for weight, row in zip(gram[index], updated)
            )
            updated[index] = np.maximum(
                updated[index] + neg_gradient / gram[index, index], 0.0
            )
        solutions[:, pending] = updated
        pending = pending[
            np.abs(updated - previous).max(axis=0)
            > SWEEP_TOLERANCE * updated.max(axis=0)
        ]
        if not len(pending):
            break
    for column in pending:
        solutions[:, column] = _solve_by_active_sets(gram, projections[:, column])
    return solutions


def topic_weights(block: SparseBlock, topics: np.ndarray) -> np.ndarray:
    """Return the non-negative weights of ``topics`` that best reconstruct each row."""
    return solve_non_negative(topics @ topics.T, block.project(topics))


def signed_parts(block: SparseBlock, components: np.ndarray) -> np.ndarray:
    """Return the positive parts of the rows' projections, stacked above their negative parts."""
    projections = block.project(components)
    return np.maximum(np.vstack([projections, -projections]), 0.0)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
