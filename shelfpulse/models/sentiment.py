"""Text classifier for negative reviews: unigram and bigram TF-IDF followed by logistic regression.

Fitting scans its input several times, so pass materialized tables.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.models import logistic, tfidf
from shelfpulse.models.training import InsufficientDataError
from shelfpulse.operators import sampling, terms
from shelfpulse.runtime.scratch import materialize_in_chunks, scratch_scope
from shelfpulse.runtime.session import run_concurrently
from shelfpulse.runtime.shipping import ship_library
from shelfpulse.sources.sinks import write_model

DECISION_THRESHOLD = 0.5
INTERCEPT_TERM = "(intercept)"
TRAINING_COLUMNS = ("ingest_order", "review_text", "negative")

MIN_TASK_REVIEWS = 25_000
MAX_TASK_REVIEWS = 200_000
MAX_TASK_ENTRIES = 12_000_000

# MLlib caches nearly 1 GB for this many reviews. Larger datasets are fitted from compact term counts.
MAX_MLLIB_REVIEWS = 1_000_000


@dataclass(frozen=True)
class SentimentSettings:
    """Hyperparameters. ``penalty`` is the L2 strength: ``penalty * ||w||^2 / 2`` is added to the summed log loss."""

    max_terms: int = terms.SENTIMENT_TERMS
    min_reviews_per_term: int = terms.MIN_REVIEWS_PER_TERM
    penalty: float = 1.0
    max_iterations: int = 1_000
    tolerance: float = 1e-6
    seed: int = sampling.SEED


def _with_prediction(reviews: DataFrame, probability: Column) -> DataFrame:
    scored = reviews.withColumn("negative_probability", probability)
    return scored.withColumn(
        "pred_negative",
        (F.col("negative_probability") >= DECISION_THRESHOLD).cast("int"),
    )


@dataclass(frozen=True)
class SentimentModel:
    """A fitted classifier together with its vocabulary."""

    pipeline: PipelineModel

    @property
    def classifier(self) -> LogisticRegressionModel:
        """The logistic regression model, which is the pipeline's last stage."""
        return self.pipeline.stages[-1]

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add ``negative_probability`` and ``pred_negative``. Stateless; supports batch and streaming input."""
        ship_library(reviews.sparkSession)
        vectorizer, scaler = self.pipeline.stages[:2]
        idf = scaler.getScalingVec().toArray()
        coefficients = self.classifier.coefficients.toArray()
        margin = (
            tfidf.dot_product(vectorizer.vocabulary, idf, coefficients, word_pairs=True)
            + self.classifier.intercept
        )
        return _with_prediction(reviews, 1 - 1 / (1 + F.exp(margin)))

    def count_terms(self, reviews: DataFrame) -> DataFrame:
        """Add term counts, which can be reused across models with the same vocabulary."""
        return tfidf.with_term_counts(
            reviews, self.pipeline.stages[0].vocabulary, word_pairs=True
        )

    def score_counts(self, counts: DataFrame) -> DataFrame:
        """Like :meth:`score`, but takes the output of :meth:`count_terms`."""
        vectors = (
            PipelineModel(self.pipeline.stages[1:-1])
            .transform(counts)
            .select(*counts.columns, tfidf.VECTOR_COLUMN)
        )
        predictions = self.classifier.transform(vectors.drop(tfidf.COUNTS_COLUMN))
        scored = _with_prediction(predictions, vector_to_array(F.col("probability"))[1])
        return scored.drop(
            tfidf.VECTOR_COLUMN, "rawPrediction", "probability", "prediction"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing model at ``path``."""
        write_model(spark, self.pipeline, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SentimentModel:
        """Load a saved model."""
        return cls(PipelineModel.read().session(spark).load(path))


@dataclass(frozen=True)
class SentimentFit:
    """A model fitted on the training split, together with the reviews tagged with ``split_name``."""

    model: SentimentModel
    split: DataFrame

    def scored_holdout(self) -> DataFrame:
        """Score the reviews in the holdout split."""
        return self.model.score(sampling.holdout_rows(self.split))


def class_weights(reviews: DataFrame) -> DataFrame:
    """Return the review count, share and balanced class weight for each label."""
    class_counts = reviews.agg(
        F.array(*(F.count_if(F.col("negative") == label) for label in (0, 1))).alias(
            "sizes"
        )
    )
    total = F.col("sizes")[0] + F.col("sizes")[1]
    size = F.col("n_reviews")
    return (
        class_counts.select(
            "sizes", F.posexplode_outer("sizes").alias("negative", "n_reviews")
        )
        .filter(size > 0)
        .select(
            "negative",
            size,
            (size / total).alias("class_share"),
            (total / (2 * size)).alias("class_weight"),
        )
    )


def build_vocabulary(
    reviews: DataFrame, settings: SentimentSettings
) -> tfidf.Vocabulary:
    """Build the vocabulary from the training reviews."""
    vocabulary_df = terms.build_sentiment_vocabulary(
        reviews, settings.max_terms, settings.min_reviews_per_term
    )
    return tfidf.Vocabulary.from_table(vocabulary_df.toArrow())


def _make_variance_floor_example(spark: SparkSession, n_terms: int) -> DataFrame:
    """Create a synthetic example that raises every term's variance with negligible effect on the loss.

    MLlib's solver scales each term by its standard deviation. A term with only tiny TF-IDF weights, as
    in very long texts, then makes the penalty so steep that the solver stalls short of the optimum.
    The example contributes ``value ** 2`` to the variance but only ``value`` to the loss, before weighting.
    """
    value, added_sum_of_squares = 1e12, 10.0
    return spark.range(1, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(value), n_terms)).alias(
            tfidf.VECTOR_COLUMN
        ),
        F.lit(0).alias("negative"),
        F.lit(added_sum_of_squares / value**2).alias("weight"),
    )


def max_concurrent_fits(spark: SparkSession, n_reviews: int) -> int:
    """Return the limit on concurrent fits. MLlib caches all vectors once per fit, so large fits run sequentially."""
    return max(
        1, MAX_TASK_REVIEWS * spark.sparkContext.defaultParallelism // max(n_reviews, 1)
    )


def _build_training_examples(
    reviews: DataFrame, vocabulary: tfidf.Vocabulary, weight: Column, n_reviews: int
) -> DataFrame:
    """Build weighted vectors in bounded partitions. Only term counts are materialized, as they compress far better."""
    weighting = vocabulary.weighting
    counts = tfidf.with_term_counts(reviews, vocabulary.terms, word_pairs=True)
    reviews_per_task = min(
        MAX_TASK_REVIEWS, math.ceil(MAX_TASK_ENTRIES * n_reviews / vocabulary.n_entries)
    )
    counts = materialize_in_chunks(
        counts.select(tfidf.COUNTS_COLUMN, "negative"), reviews_per_task
    )
    examples = weighting.transform(counts).select(
        tfidf.VECTOR_COLUMN, "negative", weight.alias("weight")
    )
    examples = examples.unionByName(
        _make_variance_floor_example(counts.sparkSession, len(vocabulary.terms))
    )
    n_partitions = math.ceil(n_reviews / min(MIN_TASK_REVIEWS, reviews_per_task))
    return (
        examples.repartition(n_partitions)
        if n_partitions < counts.sparkSession.sparkContext.defaultParallelism
        else examples
    )


def _fit_with_mllib(
    estimators: Sequence[LogisticRegression],
    reviews: DataFrame,
    vocabulary: tfidf.Vocabulary,
    weights: Sequence[float],
    n_reviews: int,
) -> list[LogisticRegressionModel]:
    spark = reviews.sparkSession
    weight = F.when(F.col("negative") == 1, weights[1]).otherwise(weights[0])
    with scratch_scope(spark):
        examples = _build_training_examples(reviews, vocabulary, weight, n_reviews)
        fit_jobs = [partial(estimator.fit, examples) for estimator in estimators]
        return run_concurrently(spark, fit_jobs, max_concurrent_fits(spark, n_reviews))


def fit_for_penalties(
    reviews: DataFrame,
    vocabulary: tfidf.Vocabulary,
    penalties: Sequence[float],
    settings: SentimentSettings,
) -> list[SentimentModel]:
    """Fit one class-balanced model per penalty, vectorizing the reviews only once."""
    class_stats = {row.negative: row for row in class_weights(reviews).collect()}
    if len(class_stats) < 2:
        raise InsufficientDataError(
            "The sentiment model needs both negative and other reviews"
        )
    n_reviews = class_stats[0].n_reviews + class_stats[1].n_reviews
    weights = [class_stats[label].class_weight for label in (0, 1)]
    stages = vocabulary.vectorizer.stages
    # Scale regParam because MLlib averages the loss over the weights, which sum to the review count.
    # Disable standardization so that the penalty applies to the raw TF-IDF coefficients.
    estimators = [
        LogisticRegression(
            featuresCol=tfidf.VECTOR_COLUMN,
            labelCol="negative",
            weightCol="weight",
            regParam=penalty / n_reviews,
            standardization=False,
            maxIter=settings.max_iterations,
            tol=settings.tolerance,
        )
        for penalty in penalties
    ]
    fit = _fit_with_mllib if n_reviews <= MAX_MLLIB_REVIEWS else logistic.fit_logistic
    classifiers = fit(estimators, reviews, vocabulary, weights, n_reviews)
    return [
        SentimentModel(PipelineModel([*stages, classifier]))
        for classifier in classifiers
    ]


def fit_sentiment(
    reviews: DataFrame, settings: SentimentSettings = SentimentSettings()
) -> SentimentModel:
    """Fit a model on all the given reviews."""
    vocabulary = build_vocabulary(reviews, settings)
    return fit_for_penalties(reviews, vocabulary, [settings.penalty], settings)[0]


def split_reviews(
    reviews: DataFrame, settings: SentimentSettings = SentimentSettings()
) -> DataFrame:
    """Add ``split_name`` using a deterministic 20% holdout split, stratified by class."""
    return sampling.holdout_split(
        reviews.dropna(subset=["negative"]),
        "ingest_order",
        "negative",
        seed=settings.seed,
    )


def train_sentiment(
    reviews: DataFrame, settings: SentimentSettings = SentimentSettings()
) -> SentimentFit:
    """Fit a model on the training split from :func:`split_reviews`."""
    split = split_reviews(reviews, settings)
    return SentimentFit(fit_sentiment(sampling.training_rows(split), settings), split)


def term_weights(
    reviews: DataFrame, settings: SentimentSettings = SentimentSettings()
) -> DataFrame:
    """Fit a model on all the given reviews and return its term coefficients and intercept."""
    vocabulary = build_vocabulary(reviews, settings)
    classifier = fit_for_penalties(reviews, vocabulary, [settings.penalty], settings)[
        0
    ].classifier
    weights = {
        "term": [*vocabulary.terms, INTERCEPT_TERM],
        "n_reviews": [*vocabulary.n_reviews, reviews.count()],
        "coefficient": [*classifier.coefficients.toArray(), classifier.intercept],
    }
    return reviews.sparkSession.createDataFrame(pa.table(weights))
