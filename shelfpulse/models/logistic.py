"""L2-regularized logistic regression on review TF-IDF vectors, for datasets too large for MLlib to cache in memory.

MLlib caches twelve bytes per vector entry and makes well over a hundred passes, because frequent unigrams and their
bigrams are nearly collinear. This module stores each entry as a term index and a count, usually three bytes, and
preconditions L-BFGS for that collinearity. Each step is one Spark job that sums the exact loss and gradient over all
reviews.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.ml.util import DefaultParamsWriter
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.term_arrays import known_term_counts
from shelfpulse.models.tfidf import Vocabulary
from shelfpulse.runtime import filesystem
from shelfpulse.runtime.memory import prepare_for_short_tasks
from shelfpulse.runtime.scratch import new_scratch_path
from shelfpulse.runtime.shipping import ship_library

MAX_TASK_REVIEWS = 500_000
MAX_TASK_ENTRIES = 30_000_000

# Sized so that a block's temporary arrays fit in the CPU cache.
BLOCK_ENTRIES = 100_000

# Up to this many tasks send their gradients straight to the driver; beyond that, treeReduce pre-aggregates them.
MAX_UNMERGED_TASKS = 128

# The Hessian of the most frequent terms is estimated from a sample of about this size, before these iterations.
# It is only used for preconditioning and does not affect the optimum.
COMMON_TERMS = 1_024
HESSIAN_SAMPLE_SIZE = 100_000
HESSIAN_UPDATE_STEPS = (0, 4)
HESSIAN_DAMPING = 1e-3

# Hessian statistics are transferred in single precision.
ROUNDING_TOLERANCE = 1e-6

LBFGS_HISTORY_SIZE = 50
CONVERGENCE_WINDOW = 2
MAX_LINE_SEARCH_STEPS = 30
SUFFICIENT_DECREASE = 1e-4

Preconditioner = Callable[[np.ndarray], np.ndarray]


class Block(NamedTuple):
    """A sparse batch of reviews: each one's label, entry count and inverse TF-IDF norm, plus their flattened entries."""

    labels: np.ndarray
    lengths: np.ndarray
    scales: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def in_pieces(self, n_entries: int) -> Iterator[Block]:
        """Split at review boundaries into blocks of about ``n_entries`` entries."""
        offsets = np.append(0, np.cumsum(self.lengths))
        block_starts = np.unique(offsets[:-1] // n_entries, return_index=True)[1]
        for start, end in pairwise([*block_starts, len(self.labels)]):
            reviews, entries = slice(start, end), slice(offsets[start], offsets[end])
            per_review = (
                values[reviews] for values in (self.labels, self.lengths, self.scales)
            )
            yield Block(*per_review, self.terms[entries], self.counts[entries])


class Point(NamedTuple):
    """The parameters at which the loss is evaluated. The last of the ``coefficients`` is the intercept."""

    coefficients: np.ndarray
    idf: np.ndarray
    class_weights: np.ndarray

    def margins(self, block: Block) -> np.ndarray:
        """Return the log odds of each review in a block."""
        contributions = (self.coefficients[:-1] * self.idf).take(block.terms)
        contributions *= block.counts
        sums = np.zeros(len(block.labels))
        has_terms = block.lengths > 0
        sums[has_terms] = np.add.reduceat(
            contributions, (np.cumsum(block.lengths) - block.lengths)[has_terms]
        )
        return sums * block.scales + self.coefficients[-1]


def _build_blocks(reviews: DataFrame, vocabulary: Vocabulary, n_reviews: int) -> RDD:
    """Encode reviews as blocks of unigram and bigram counts, in bounded-size partitions spread evenly across cores."""
    terms = pa.array(vocabulary.terms, pa.string())
    idf = vocabulary.idf

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, labels = batch.columns
            entries = known_term_counts(texts, terms, word_pairs=True)
            norms = np.sqrt(
                np.bincount(
                    entries.texts,
                    (entries.counts * idf.take(entries.terms)) ** 2,
                    len(texts),
                )
            )
            block = Block(
                labels.to_numpy(),
                np.bincount(entries.texts, minlength=len(texts)).astype(np.int32),
                1 / np.where(norms > 0, norms, 1),
                entries.terms.astype(np.min_scalar_type(len(terms))),
                entries.counts.astype(
                    np.min_scalar_type(entries.counts.max(initial=0))
                ),
            )
            serialized_blocks = map(pickle.dumps, block.in_pieces(BLOCK_ENTRIES))
            yield pa.record_batch([pa.array(serialized_blocks, pa.binary())], ["block"])

    ship_library(reviews.sparkSession)
    n_cores = reviews.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * math.ceil(
        max(n_reviews / MAX_TASK_REVIEWS, vocabulary.n_entries / MAX_TASK_ENTRIES)
        / n_cores
    )
    labelled = reviews.select(
        F.col("review_text").cast("string"), F.col("negative").cast("byte")
    )
    return (
        labelled.mapInArrow(encode_batches, "block binary")
        .repartition(n_partitions)
        .rdd.map(lambda row: pickle.loads(row.block))
    )


def _gradient_and_loss(point: Point, block: Block) -> np.ndarray:
    """Return the gradient of a block's weighted log loss, with the loss appended as the last element."""
    prepare_for_short_tasks()
    block = block._replace(terms=block.terms.astype(np.intp))
    margins = point.margins(block)
    weights = point.class_weights.take(block.labels)
    softplus = np.logaddexp(0, margins)
    errors = weights * (np.exp(margins - softplus) - block.labels)
    contributions = np.repeat(errors * block.scales, block.lengths)
    contributions *= block.counts
    gradient = point.idf * np.bincount(block.terms, contributions, len(point.idf))
    return np.append(
        gradient, [errors.sum(), (weights * (softplus - block.labels * margins)).sum()]
    )


def _compute_hessian_stats(
    point: Point, common: np.ndarray, stride: int, blocks: Iterator[Block]
) -> Iterator[np.ndarray]:
    """Yield the Hessian diagonal, each term's summed per-occurrence curvature and the ``common`` terms' Hessian.

    The intercept is the last common term. The common terms' Hessian is estimated from every ``stride``-th review.
    """
    n_terms, n_common = len(point.idf), len(common)
    diagonal = np.zeros(n_terms + 1)
    hessian = np.zeros((n_common, n_common), np.float32)
    columns = np.full(n_terms + 1, -1)
    columns[common], term_curvatures = np.arange(n_common), np.zeros(n_terms)
    for block in blocks:
        margins = point.margins(block)
        review_idx = np.repeat(np.arange(len(block.labels)), block.lengths)
        sqrt_weights = np.sqrt(point.class_weights.take(block.labels)) * np.exp(
            margins / 2 - np.logaddexp(0, margins)
        )
        values = (
            point.idf.take(block.terms)
            * block.counts
            * (sqrt_weights * block.scales).take(review_idx)
        )
        diagonal += np.append(
            np.bincount(block.terms, values**2, n_terms), (sqrt_weights**2).sum()
        )
        contributions = ((sqrt_weights * block.scales) ** 2).take(
            review_idx
        ) * block.counts
        term_curvatures += np.bincount(block.terms, contributions, n_terms)
        is_sampled = np.arange(len(sqrt_weights)) % stride == 0
        entry_idx = np.flatnonzero(np.repeat(is_sampled, block.lengths))
        entry_idx = entry_idx[columns.take(block.terms[entry_idx]) >= 0]
        rows = np.zeros((is_sampled.sum(), n_common), np.float32)
        (
            rows[review_idx[entry_idx] // stride, columns.take(block.terms[entry_idx])],
            rows[:, -1],
        ) = (values[entry_idx], sqrt_weights[is_sampled])
        hessian += rows.T @ rows
    yield np.concatenate([diagonal, term_curvatures, hessian.ravel()], dtype=np.float32)


def _build_bigram_correction(
    vocabulary: Vocabulary,
    side: int,
    term_curvatures: np.ndarray,
    penalties: np.ndarray,
) -> Preconditioner:
    """Build a Newton correction that raises a unigram's coefficient and lowers those of bigrams with it on ``side``.

    Such a change only affects occurrences of the unigram outside those bigrams, so the loss is nearly flat along it.
    """
    term_to_index = {term: index for index, term in enumerate(vocabulary.terms)}
    unigram_ids = np.array(
        [
            term_to_index.get(term.split(" ")[side], index)
            for term, index in term_to_index.items()
        ]
    )
    signs = np.where(unigram_ids == np.arange(len(unigram_ids)), 1, -1)
    directions = signs / vocabulary.idf
    curvatures = np.bincount(
        unigram_ids,
        signs * term_curvatures + penalties[:-1] * directions**2,
        len(unigram_ids),
    )
    curvatures = np.maximum(curvatures, ROUNDING_TOLERANCE * (1 + term_curvatures))
    return lambda gradient: directions * (
        np.bincount(unigram_ids, directions * gradient[:-1], len(unigram_ids))
        / curvatures
    ).take(unigram_ids)


def _build_preconditioner(
    hessian_stats: np.ndarray,
    vocabulary: Vocabulary,
    common: np.ndarray,
    penalties: np.ndarray,
) -> Preconditioner:
    """Approximate the inverse Hessian from the exact diagonal, sampled common-term correlations and bigram corrections."""
    diagonal, term_curvatures, hessian = np.split(
        hessian_stats.astype(float), [len(penalties), 2 * len(penalties) - 1]
    )
    prefix_correction, suffix_correction = (
        _build_bigram_correction(vocabulary, side, term_curvatures, penalties)
        for side in (0, -1)
    )
    hessian = hessian.reshape(len(common), -1)
    scales = np.sqrt(
        diagonal[common] / np.maximum(hessian.diagonal(), ROUNDING_TOLERANCE)
    )
    diagonal = np.maximum(
        diagonal * (1 + HESSIAN_DAMPING) + penalties, ROUNDING_TOLERANCE
    )
    hessian *= np.outer(scales, scales)
    np.fill_diagonal(hessian, diagonal[common])
    inverse = np.linalg.inv(hessian)

    def precondition(gradient: np.ndarray) -> np.ndarray:
        step = gradient / diagonal
        step[common] = inverse @ gradient[common]
        step[:-1] += prefix_correction(gradient) + suffix_correction(gradient)
        return step

    return precondition


def _lbfgs_direction(
    gradient: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    precondition: Preconditioner,
) -> np.ndarray:
    """Compute the L-BFGS search direction by two-loop recursion over past (step, gradient difference) pairs."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    direction = precondition(direction)
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ precondition(grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _minimize(
    evaluate_objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    estimate_preconditioner: Callable[[np.ndarray], Preconditioner],
    coefficients: np.ndarray,
    estimator: LogisticRegression,
) -> np.ndarray:
    """Minimize the objective with preconditioned L-BFGS and a backtracking line search.

    Stops early if the relative improvement over ``CONVERGENCE_WINDOW`` steps is within tolerance or the line search fails.
    """
    loss, gradient = evaluate_objective(coefficients)
    losses, history = [loss], []
    for iteration in range(estimator.getMaxIter()):
        if iteration in HESSIAN_UPDATE_STEPS:
            precondition = estimate_preconditioner(coefficients)
            history = []
        step = _lbfgs_direction(gradient, history[-LBFGS_HISTORY_SIZE:], precondition)
        for _ in range(MAX_LINE_SEARCH_STEPS):
            loss, next_gradient = evaluate_objective(coefficients + step)
            if loss <= losses[-1] + SUFFICIENT_DECREASE * (gradient @ step):
                break
            step = step / 2
        else:
            break
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        coefficients = coefficients + step
        gradient = next_gradient
        losses.append(loss)
        if (
            len(losses) > CONVERGENCE_WINDOW
            and losses[-1 - CONVERGENCE_WINDOW] - loss <= estimator.getTol() * loss
        ):
            break
    return coefficients


def _to_mllib_model(
    spark: SparkSession, estimator: LogisticRegression, coefficients: np.ndarray
) -> LogisticRegressionModel:
    """Write the coefficients in MLlib's saved model format and load them, as PySpark has no other way to set them."""
    model_row = Row(
        interceptVector=Vectors.dense(coefficients[-1:]),
        coefficientMatrix=Matrices.dense(1, len(coefficients) - 1, coefficients[:-1]),
    )
    # MLlib expects row-major coefficients; a single row has the same layout in either order.
    model_row.coefficientMatrix.isTransposed = True
    size_columns = F.lit(2).alias("numClasses"), F.lit(len(coefficients) - 1).alias(
        "numFeatures"
    )
    model_data = spark.createDataFrame([model_row]).select(
        *size_columns, "*", F.lit(False).alias("isMultinomial")
    )
    path = new_scratch_path(spark, "logistic")
    class_name = "org.apache.spark.ml.classification.LogisticRegressionModel"
    try:
        DefaultParamsWriter.saveMetadata(estimator, path, spark, {"class": class_name})
        model_data.repartition(1).write.parquet(f"{path}/data")
        return LogisticRegressionModel.read().session(spark).load(path)
    finally:
        filesystem.delete_folder(spark, path)


def fit_logistic(
    estimators: Sequence[LogisticRegression],
    reviews: DataFrame,
    vocabulary: Vocabulary,
    class_weights: Sequence[float],
    n_reviews: int,
) -> list[LogisticRegressionModel]:
    """Fit each estimator sequentially on all reviews, without standardization, using ``negative`` as the label.

    The class weights summed over all reviews must equal ``n_reviews``, as balanced class weights do.
    """
    n_terms = len(vocabulary.terms)
    stride = math.ceil(n_reviews / HESSIAN_SAMPLE_SIZE)
    common = np.append(
        np.argsort(-vocabulary.n_reviews, kind="stable")[:COMMON_TERMS], n_terms
    )
    make_point = partial(
        Point, idf=vocabulary.idf, class_weights=np.array(class_weights)
    )
    # Cache deserialized: a serialized cache is compressed and would be decompressed on every iteration.
    blocks = _build_blocks(reviews, vocabulary, n_reviews).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    reduce_fn = (
        RDD.reduce
        if blocks.getNumPartitions() <= MAX_UNMERGED_TASKS
        else RDD.treeReduce
    )

    def fit(estimator: LogisticRegression) -> LogisticRegressionModel:
        penalties = np.append(np.full(n_terms, estimator.getRegParam() * n_reviews), 0)

        def evaluate_objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
            sums = reduce_fn(
                blocks.map(partial(_gradient_and_loss, make_point(coefficients))), add
            )
            return (
                sums[-1] + penalties @ coefficients**2 / 2,
                sums[:-1] + penalties * coefficients,
            )

        def estimate_preconditioner(coefficients: np.ndarray) -> Preconditioner:
            hessian_stats = blocks.mapPartitions(
                partial(
                    _compute_hessian_stats, make_point(coefficients), common, stride
                )
            ).treeReduce(add)
            return _build_preconditioner(hessian_stats, vocabulary, common, penalties)

        fitted_coefficients = _minimize(
            evaluate_objective,
            estimate_preconditioner,
            np.zeros(n_terms + 1),
            estimator,
        )
        return _to_mllib_model(reviews.sparkSession, estimator, fitted_coefficients)

    try:
        return [fit(estimator) for estimator in estimators]
    finally:
        blocks.unpersist()
