"""Tests for distributed matrix factorizations against dense NumPy solutions."""

from itertools import combinations

import numpy as np
import pytest

from shelfpulse.models import blocks, factorization


def to_distributed_matrix(spark, dense, n_partitions=2):
    rows = [(np.flatnonzero(row).tolist(), row[row != 0].tolist()) for row in dense]
    df = spark.createDataFrame(
        rows, "indices array<int>, values array<double>"
    ).repartition(n_partitions)
    return factorization.SparseMatrix(
        df.checkpoint(), n_partitions, *dense.shape, np.sum(dense**2)
    )


def make_random_sparse_matrix(seed, n_rows, n_columns, density):
    rng = np.random.default_rng(seed)
    return rng.random((n_rows, n_columns)) * (rng.random((n_rows, n_columns)) < density)


MATRICES = {
    "flat_spectrum": make_random_sparse_matrix(1, 600, 300, 0.02),
    "repeated_values": np.kron(np.eye(12), np.ones((3, 5))),
    "rank_two": make_random_sparse_matrix(2, 50, 2, 0.7)
    @ make_random_sparse_matrix(3, 2, 80, 0.5),
    "three_columns": make_random_sparse_matrix(4, 30, 3, 0.5),
    "one_entry": np.array([[0.0], [2.0]]),
    "no_entry": np.zeros((3, 4)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_singular_values(spark, name):
    expected = np.pad(np.linalg.svd(MATRICES[name], compute_uv=False), (0, 10))[:10]
    values = factorization.compute_truncated_svd(
        to_distributed_matrix(spark, MATRICES[name]), 10, seed=42
    ).values
    np.testing.assert_allclose(values, expected, rtol=1e-9, atol=1e-9)


def test_partial_sums_from_many_tasks_are_merged_in_a_shuffle(spark):
    dense = MATRICES["flat_spectrum"]
    components = make_random_sparse_matrix(5, 3, 300, 1.0)
    matrix = to_distributed_matrix(spark, dense, factorization.MAX_UNMERGED_TASKS + 3)
    sums, gram = matrix.weighted_sums(blocks.SparseBlock.project, components, 3)
    weights = components @ dense.T
    np.testing.assert_allclose(sums, weights @ dense)
    np.testing.assert_allclose(gram, weights @ weights.T)


def compute_min_error_over_supports(topics, row):
    errors = [row @ row]
    for size in range(1, len(topics) + 1):
        for support in map(list, combinations(range(len(topics)), size)):
            weights = np.linalg.lstsq(topics[support].T, row)[0]
            if (weights >= 0).all():
                errors.append(np.sum((row - weights @ topics[support]) ** 2))
    return min(errors)


def test_non_negative_least_squares_matches_brute_force():
    topics = make_random_sparse_matrix(6, 5, 12, 0.5)
    topics[3], topics[4] = topics[0], 0
    rows = np.vstack([make_random_sparse_matrix(7, 40, 12, 0.3), np.zeros(12)])
    gram = topics @ topics.T
    projections = topics @ rows.T
    weights = blocks.solve_non_negative(gram, projections)
    errors = np.sum((rows - weights.T @ topics) ** 2, axis=1)
    assert (weights >= 0).all()
    np.testing.assert_allclose(
        errors,
        [compute_min_error_over_supports(topics, row) for row in rows],
        atol=1e-9,
    )
    assert (
        blocks.solve_non_negative(gram, projections[:, 5:6]) == weights[:, 5:6]
    ).all()


def factorize(matrix, n_components):
    return factorization.factorize(
        matrix,
        factorization.init_nndsvd_components(matrix, n_components, 42),
        200,
        1e-4,
    )


def test_recovers_ground_truth_components(spark):
    true_components = np.kron(np.eye(4), np.linspace(0.2, 1, 10))
    dense = make_random_sparse_matrix(
        8, 300, 4, 0.4
    ) @ true_components + 0.3 * make_random_sparse_matrix(9, 300, 40, 0.05)
    factors = factorize(to_distributed_matrix(spark, dense), 4)
    cosine_similarities = (
        factors.components @ true_components.T / np.linalg.norm(true_components, axis=1)
    )
    upper_bound = np.sum(np.linalg.svd(dense, compute_uv=False)[:4] ** 2) / np.sum(
        dense**2
    )
    assert cosine_similarities.max(axis=0).min() > 0.99
    assert 0.99 * upper_bound < factors.explained_share <= upper_bound


@pytest.mark.parametrize("name", ["rank_two", "three_columns", "one_entry"])
def test_handles_more_components_than_matrix_rank(spark, name):
    factors = factorize(to_distributed_matrix(spark, MATRICES[name]), 5)
    np.testing.assert_allclose(np.linalg.norm(factors.components, axis=1), 1)
    assert (factors.components >= 0).all() and factors.explained_share > 0.999


def test_solver_reaches_optimum_with_nearly_collinear_components():
    rng = np.random.default_rng(0)
    components = 1 + 0.01 * rng.random((5, 12))
    gram = components @ components.T
    projections = components @ (1 + 0.01 * rng.random((12, 40)))
    solutions = blocks.solve_non_negative(gram, projections)
    neg_gradients = projections - gram @ solutions
    assert (
        solutions.min() >= 0
        and neg_gradients.max() < 1e-7
        and np.abs(neg_gradients[solutions > 0]).max() < 1e-7
    )


def test_non_convergence_raises(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_SWEEPS", 2)
    monkeypatch.setattr(blocks, "MAX_EXCHANGES_PER_COMPONENT", 1)
    with pytest.raises(ArithmeticError, match="not settled"):
        blocks.solve_non_negative(np.array([[1, 0.9], [0.9, 1]]), np.ones((2, 1)))
    monkeypatch.setattr(factorization, "MAX_SVD_PASSES", 1)
    with pytest.raises(ArithmeticError, match="not settled"):
        factorization.compute_truncated_svd(
            to_distributed_matrix(spark, np.random.default_rng(0).random((30, 20))),
            2,
            seed=0,
        )
