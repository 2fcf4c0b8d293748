"""Truncated SVD and non-negative matrix factorization (NMF) of a tall sparse matrix X that stays on the executors.

MLlib has no NMF that treats missing entries as zeros, and its SVD makes one pass over the data per
vector. Both are built here on the same aggregation: every task computes weights W for its own rows
from a few broadcast components, and Spark sums ``W @ X`` and ``W @ W.T``. W, which grows with the
data, is never stored or shuffled; only component-by-column matrices are.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfpulse.models import blocks

log = logging.getLogger(__name__)

MAX_SVD_PASSES = 200

# Up to this many tasks, partial sums are collected directly; beyond it they are first aggregated in a shuffle.
MAX_UNMERGED_TASKS = 8

# Values below this fraction of the largest comparable value are treated as floating-point noise.
NOISE_FLOOR = 1e-12


@dataclass(frozen=True)
class SparseMatrix:
    """A distributed sparse matrix: cached rows of ``indices`` and ``values``, plus precomputed statistics."""

    rows: DataFrame
    n_partitions: int
    n_rows: int
    n_columns: int
    squared_sum: float

    def weighted_sums(
        self, weight_fn: blocks.WeightFunction, components: np.ndarray, n_weights: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute ``W @ X`` and ``W @ W.T`` in one pass.

        ``weight_fn(block, components)`` returns ``n_weights`` weights for each row of the block.
        """
        n_columns = self.n_columns
        sum_cols = [f"sum_{index}" for index in range(n_weights)]
        broadcast_components = self.rows.sparkSession.sparkContext.broadcast(components)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((n_weights, n_columns + n_weights))
            for batch in batches:
                block = blocks.SparseBlock(batch["indices"], batch["values"])
                weights = weight_fn(block, broadcast_components.value)
                sums += np.hstack(
                    [block.combine(weights, n_columns), weights @ weights.T]
                )
            nonzero_slots = np.flatnonzero(sums.any(axis=0))
            yield pa.record_batch(
                [nonzero_slots, *sums.take(nonzero_slots, axis=1)], ["slot", *sum_cols]
            )

        partial_sums = self.rows.mapInArrow(
            sum_partition, "slot long, " + ", ".join(f"{c} double" for c in sum_cols)
        )
        if self.n_partitions > MAX_UNMERGED_TASKS:
            partial_sums = partial_sums.groupBy("slot").sum(*sum_cols)
        try:
            slots, *columns = (
                column.to_numpy() for column in partial_sums.toArrow().columns
            )
        finally:
            broadcast_components.destroy()
        totals = np.array(
            [np.bincount(slots, column, n_columns + n_weights) for column in columns],
            dtype=float,
        )
        return totals[:, :n_columns], totals[:, n_columns:]


class SVDResult(NamedTuple):
    """Singular values in descending order and their right singular vectors as rows, zero-padded beyond the rank."""

    values: np.ndarray
    vectors: np.ndarray


class NMFResult(NamedTuple):
    """Non-negative unit-norm components, and the fraction of X's squared Frobenius norm that they explain."""

    components: np.ndarray
    explained_share: float


def _orthonormalize(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize ``candidates`` against ``basis``, dropping linearly dependent directions.

    The second pass removes the rounding error of the first.
    """
    for _ in range(2):
        candidates = candidates / np.linalg.norm(candidates, axis=1, keepdims=True)
        candidates = candidates - (candidates @ basis.T) @ basis
        eigvals, eigvecs = np.linalg.eigh(candidates @ candidates.T)
        is_independent = eigvals > NOISE_FLOOR
        candidates = (
            eigvecs[:, is_independent] / np.sqrt(eigvals[is_independent])
        ).T @ candidates
    return candidates


def compute_truncated_svd(
    matrix: SparseMatrix, n_values: int, seed: int, tolerance: float = 1e-6
) -> SVDResult:
    """Compute the top singular values by restarted block Krylov iteration on ``X.T @ X`` (Musco and Musco, 2015).

    Each pass updates a whole block of vectors, which needs few passes and also finds repeated
    values. Iteration stops when all residuals are within ``tolerance`` relative to their
    eigenvalues; the error in the values themselves is of the order of ``tolerance**2``.
    """
    result = SVDResult(np.zeros(n_values), np.zeros((n_values, matrix.n_columns)))
    if matrix.squared_sum == 0:
        return result
    block_size = min(2 * n_values, matrix.n_columns)
    basis = images = np.empty((0, matrix.n_columns))
    candidates = np.random.default_rng(seed).standard_normal(
        (block_size, matrix.n_columns)
    )
    for _ in range(MAX_SVD_PASSES):
        directions = _orthonormalize(candidates, basis)
        if not len(directions):
            break
        new_images, _ = matrix.weighted_sums(
            blocks.SparseBlock.project, directions, len(directions)
        )
        basis = np.vstack([basis, directions])
        images = np.vstack([images, new_images])
        eigvals, eigvecs = np.linalg.eigh(basis @ images.T)
        top_indices = np.argsort(-eigvals)[: 4 * block_size]
        eigvals = eigvals[top_indices]
        basis = eigvecs.T[top_indices] @ basis
        images = eigvecs.T[top_indices] @ images
        residuals = (images - eigvals[:, None] * basis)[:block_size]
        unconverged = (
            np.linalg.norm(residuals, axis=1)
            > tolerance * eigvals[:block_size] + NOISE_FLOOR * eigvals[0]
        )
        if not unconverged[:n_values].any():
            break
        candidates = residuals[unconverged]
    else:
        raise ArithmeticError(
            f"The singular values had not settled after {MAX_SVD_PASSES} passes"
        )
    rank = np.count_nonzero(eigvals[:n_values] > NOISE_FLOOR * eigvals[0])
    result.values[:rank], result.vectors[:rank] = np.sqrt(eigvals[:rank]), basis[:rank]
    return result


def init_nndsvd_components(
    matrix: SparseMatrix, n_components: int, seed: int
) -> np.ndarray:
    """Initialize NMF components from the leading singular vectors with NNDSVD (Boutsidis and Gallopoulos, 2008).

    For each pair of singular vectors, the sign with the larger product of norms is kept. An approximate
    SVD is sufficient, and the leading rows of the result can initialize a model with fewer components.
    """
    vectors = compute_truncated_svd(matrix, n_components, seed, tolerance=0.1).vectors
    _, left_gram = matrix.weighted_sums(blocks.signed_parts, vectors, 2 * n_components)
    parts = np.maximum(np.vstack([vectors, -vectors]), 0.0)
    positive_mass, negative_mass = np.split(
        left_gram.diagonal() * (parts**2).sum(axis=1), 2
    )
    components = np.where(
        (positive_mass >= negative_mass)[:, None], *np.split(parts, 2)
    )
    # Add small positive noise so that components beyond the matrix's rank do not start at zero.
    return components + np.random.default_rng(seed).uniform(
        0, 0.01 / matrix.n_columns, components.shape
    )


def factorize(
    matrix: SparseMatrix, start: np.ndarray, max_iterations: int, tolerance: float
) -> NMFResult:
    """Minimize the squared Frobenius norm of ``X - W.T @ H`` over W, H >= 0 by alternating least squares.

    One pass per iteration solves W for the current H; H is then updated from the aggregated sums alone.
    Iteration stops once the relative decrease in loss falls below ``tolerance``.
    """
    components, previous_loss = start, np.inf
    for _ in range(max_iterations):
        components = components / np.linalg.norm(components, axis=1, keepdims=True)
        projections, gram = matrix.weighted_sums(
            blocks.topic_weights, components, len(components)
        )
        explained = 2 * np.sum(projections * components) - np.sum(
            gram * (components @ components.T)
        )
        result = NMFResult(components, float(min(explained / matrix.squared_sum, 1.0)))
        loss = matrix.squared_sum - explained
        if previous_loss - loss <= tolerance * loss + NOISE_FLOOR * matrix.squared_sum:
            break
        updated = blocks.solve_non_negative(gram, projections)
        # A component that no row uses cannot be solved for; keep its previous value so rows can use it later.
        components = np.where(updated.any(axis=1, keepdims=True), updated, components)
        previous_loss = loss
    else:
        log.warning(
            "The factorization was still improving after %d iterations", max_iterations
        )
    return result
