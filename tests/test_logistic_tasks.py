"""Tests for per-task memory bounds in the logistic regression solver used on large review datasets."""

import numpy as np
import pytest

from shelfpulse.models import logistic, tfidf

REVIEWS_PER_TASK = 10_000


@pytest.mark.parametrize("tasks_per_core", [1, 3])
def test_partition_size_is_bounded_as_review_count_grows(
    spark, monkeypatch, tasks_per_core
):
    monkeypatch.setattr(logistic, "MAX_TASK_REVIEWS", REVIEWS_PER_TASK)
    n_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    ids_df = spark.range(n_tasks * REVIEWS_PER_TASK, numPartitions=1)
    # Synthetic review text.
    reviews = ids_df.selectExpr("'good cream' AS review_text", "id % 2 AS negative")
    vocabulary = tfidf.Vocabulary(["cream", "good"], np.ones(2), np.ones(2))
    partitions = (
        logistic._build_blocks(reviews, vocabulary, n_tasks * REVIEWS_PER_TASK)
        .glom()
        .collect()
    )
    assert [
        sum(len(block.labels) for block in partition) for partition in partitions
    ] == [REVIEWS_PER_TASK] * n_tasks
    assert {
        sum(block.terms.nbytes + block.counts.nbytes for block in partition)
        for partition in partitions
    } == {REVIEWS_PER_TASK * 2 * 2}


@pytest.mark.parametrize("n_entries", [1, 4, 100])
def test_chunks_are_bounded_and_their_gradients_sum_to_block_gradient(n_entries):
    rng = np.random.default_rng(0)
    lengths = np.array([0, 3, 1, 0, 9, 2, 1, 0], np.int32)
    entries = rng.integers(0, 10, lengths.sum()), rng.integers(1, 4, lengths.sum())
    block = logistic.Block(np.arange(8) % 2, lengths, rng.random(8), *entries)
    point = logistic.Point(
        rng.normal(size=11), 1 + rng.random(10), np.array([0.7, 2.0])
    )
    chunks = list(block.in_pieces(n_entries))
    assert all(chunk.lengths[:-1].sum() < n_entries for chunk in chunks)
    total = sum(logistic._gradient_and_loss(point, chunk) for chunk in chunks)
    np.testing.assert_allclose(
        total, logistic._gradient_and_loss(point, block), rtol=1e-12
    )


def test_partition_size_is_bounded_as_review_length_grows(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_TASK_ENTRIES", logistic.BLOCK_ENTRIES)
    # Synthetic review text.
    words = [f"w{i}" for i in range(100)]
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    n_reviews = n_tasks * logistic.BLOCK_ENTRIES // len(words)
    ids_df = spark.range(n_reviews, numPartitions=1)
    reviews = ids_df.selectExpr(
        f"'{' '.join(words)}' AS review_text", "id % 2 AS negative"
    )
    vocabulary = tfidf.Vocabulary(
        words, np.full(len(words), n_reviews), np.ones(len(words))
    )
    partitions = logistic._build_blocks(reviews, vocabulary, n_reviews).glom().collect()
    assert [
        sum(len(block.terms) for block in partition) for partition in partitions
    ] == [logistic.BLOCK_ENTRIES] * n_tasks
