"""Complaint topic model: non-negative matrix factorization (NMF) of the TF-IDF matrix of negative reviews.

Fitting scans its input several times, so pass materialized tables.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.term_arrays import known_term_counts, normalized_tfidf_weights
from shelfpulse.models import blocks, factorization, tfidf
from shelfpulse.models.training import InsufficientDataError, repartition_training_input
from shelfpulse.operators import sampling, terms
from shelfpulse.operators.reviews import filter_negative_reviews
from shelfpulse.runtime.session import run_concurrently
from shelfpulse.runtime.shipping import ship_library
from shelfpulse.sources.sinks import write_parquet

NON_COMPLAINT_LABEL = "non_negative_review"
TERMS_PER_NAME = 4
TRAINING_COLUMNS = ("ingest_order", "review_text", "negative")

MIN_TASK_REVIEWS = 4_000


@dataclass(frozen=True)
class TopicSettings:
    """Model size and stopping criteria. The model is fitted on all input complaints, without sampling."""

    n_topics: int = 5
    max_terms: int = terms.COMPLAINT_TERMS
    min_reviews_per_term: int = terms.MIN_REVIEWS_PER_TERM
    max_iterations: int = 200
    tolerance: float = 1e-4
    seed: int = sampling.SEED


class TopicIdentities(NamedTuple):
    """Topic ids that stay stable across retraining, and the next id that has never been assigned."""

    stable_ids: tuple[int, ...]
    next_free_id: int

    @classmethod
    def fresh(cls, n_topics: int) -> TopicIdentities:
        """Create sequential ids for a model with no previous version."""
        return cls(tuple(range(n_topics)), n_topics)


@dataclass(frozen=True, eq=False)
class TopicModel:
    """A topic-term weight matrix. Rows are L2-normalized so that a review's topic weights are comparable."""

    vocabulary: tfidf.Vocabulary
    topics: np.ndarray
    inherited: TopicIdentities | None = None

    @property
    def identities(self) -> TopicIdentities:
        """The stable ids, which are saved with the model."""
        return self.inherited or TopicIdentities.fresh(len(self.topics))

    @cached_property
    def naming_terms(self) -> np.ndarray:
        """The indices of each topic's top terms by descending weight, with ties broken alphabetically."""
        return np.argsort(-self.topics, axis=1, kind="stable")[:, :TERMS_PER_NAME]

    @cached_property
    def names(self) -> list[str]:
        """The name of each topic, in order of topic id."""
        return [
            ", ".join(self.vocabulary.terms[index] for index in indices)
            for indices in self.naming_terms
        ]

    def name_of(self, topic_id: Column) -> Column:
        """Look up the name for a topic id."""
        return F.get(F.lit(self.names), topic_id)

    def _with_topic_array(
        self,
        reviews: DataFrame,
        text: Column,
        output_column: str,
        weight_fn: blocks.WeightFunction,
    ) -> DataFrame:
        """Add an array column with one score per topic, computed from the TF-IDF vector of ``text``."""
        topics = self.topics
        vocabulary_terms = pa.array(self.vocabulary.terms, pa.string())
        idf = self.vocabulary.idf

        def compute_topic_scores(texts: pa.Array) -> pa.Array:
            counts = known_term_counts(texts, vocabulary_terms, word_pairs=False)
            offsets = np.searchsorted(counts.texts, np.arange(len(texts) + 1))
            arrays = (
                pa.LargeListArray.from_arrays(offsets, values)
                for values in (counts.terms, normalized_tfidf_weights(counts, idf))
            )
            scores = weight_fn(blocks.SparseBlock(*arrays), topics)
            return pa.FixedSizeListArray.from_arrays(
                scores.T.ravel(), len(topics)
            ).cast(pa.list_(pa.float64()))

        ship_library(reviews.sparkSession)
        scores = F.arrow_udf(compute_topic_scores, "array<double>")(
            F.coalesce(text, F.lit(""))
        )
        return reviews.select(*reviews.columns, scores.alias(output_column))

    def with_similarities(self, reviews: DataFrame) -> DataFrame:
        """Add ``similarities``: the cosine similarity between the review and each topic."""
        return self._with_topic_array(
            reviews, F.col("review_text"), "similarities", blocks.SparseBlock.project
        )

    def assign(self, reviews: DataFrame) -> DataFrame:
        """Add ``topic_weights`` and the id and name of the dominant topic. Only negative reviews get a topic.

        Stateless; supports batch and streaming input. Ties go to the lowest topic id.
        """
        is_complaint = F.col("negative") == 1
        weights = F.col("topic_weights")
        text = F.when(is_complaint, F.col("review_text"))
        return (
            self._with_topic_array(reviews, text, "topic_weights", blocks.topic_weights)
            .withColumn("topic_weights", F.when(is_complaint, weights))
            .withColumn(
                "complaint_topic_id",
                (F.array_position(weights, F.array_max(weights)) - 1).cast("int"),
            )
            .withColumn(
                "complaint_topic_name", self.name_of(F.col("complaint_topic_id"))
            )
            .fillna({"complaint_topic_name": NON_COMPLAINT_LABEL})
        )

    def _to_frame(self, spark: SparkSession) -> DataFrame:
        vocabulary = self.vocabulary
        columns = {
            "term": vocabulary.terms,
            "n_reviews": vocabulary.n_reviews,
            "idf": vocabulary.idf,
        }
        return spark.createDataFrame(
            pa.table({**columns, "weights": self.topics.T.tolist()})
        )

    def term_weights(self, spark: SparkSession) -> DataFrame:
        """Return one row per topic and term, including zero weights."""
        weights = self._to_frame(spark).select(
            "term", F.posexplode("weights").alias("topic_id", "weight")
        )
        return weights.select("topic_id", "term", "weight")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a Parquet table with one row per term, overwriting any existing model at ``path``."""
        stable_ids, next_free_id = self.identities
        id_columns = {
            "stable_ids": F.lit(list(stable_ids)),
            "next_free_id": F.lit(next_free_id),
        }
        write_parquet(self._to_frame(spark).withColumns(id_columns).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        """Load a saved model."""
        table = spark.read.parquet(path).toArrow().sort_by("term")
        topics = np.ascontiguousarray(np.array(table["weights"].to_pylist()).T)
        first_row = table[:1].to_pylist()[0]
        stable_ids = first_row.get("stable_ids")
        inherited = (
            TopicIdentities(tuple(stable_ids), first_row["next_free_id"])
            if stable_ids
            else None
        )
        return cls(tfidf.Vocabulary.from_table(table), topics, inherited)


def _prepare_complaints_and_vocabulary(
    reviews: DataFrame, stop_words: DataFrame, settings: TopicSettings
) -> tuple[DataFrame, tfidf.Vocabulary]:
    complaints = filter_negative_reviews(reviews)
    vocabulary_df = terms.build_complaint_vocabulary(
        complaints, stop_words, settings.max_terms, settings.min_reviews_per_term
    )
    return complaints, tfidf.Vocabulary.from_table(vocabulary_df.toArrow())


@contextmanager
def _persisted_complaint_matrix(
    complaints: DataFrame, vocabulary: tfidf.Vocabulary
) -> Iterator[factorization.SparseMatrix]:
    n_reviews = complaints.count()
    if n_reviews == 0:
        raise InsufficientDataError(
            "There is no negative review to find complaint topics in"
        )
    vectors = vocabulary.vectorize(complaints, word_pairs=False)
    rows = repartition_training_input(
        vectors.select(*tfidf.unpack_sparse_vector()), n_reviews, MIN_TASK_REVIEWS
    )
    # Rows are L2-normalized, so the squared Frobenius norm equals the number of non-empty rows.
    squared_norm = rows.filter(F.size("values") > 0).count()
    n_partitions = rows.rdd.getNumPartitions()
    try:
        yield factorization.SparseMatrix(
            rows.persist(), n_partitions, n_reviews, len(vocabulary.terms), squared_norm
        )
    finally:
        rows.unpersist()


def fit_topics(
    reviews: DataFrame, stop_words: DataFrame, settings: TopicSettings = TopicSettings()
) -> TopicModel:
    """Fit a complaint topic model on the negative reviews in ``reviews``."""
    complaints, vocabulary = _prepare_complaints_and_vocabulary(
        reviews, stop_words, settings
    )
    with _persisted_complaint_matrix(complaints, vocabulary) as matrix:
        initial_components = factorization.init_nndsvd_components(
            matrix, settings.n_topics, settings.seed
        )
        factors = factorization.factorize(
            matrix, initial_components, settings.max_iterations, settings.tolerance
        )
    return TopicModel(vocabulary, factors.components)


def compare_topic_counts(
    reviews: DataFrame,
    stop_words: DataFrame,
    topic_counts: Sequence[int] = (3, 5, 8),
    settings: TopicSettings = TopicSettings(),
) -> DataFrame:
    """Return the explained share for each number of topics. All fits reuse the same matrix and initialization."""
    spark = reviews.sparkSession
    complaints, vocabulary = _prepare_complaints_and_vocabulary(
        reviews, stop_words, settings
    )
    with _persisted_complaint_matrix(complaints, vocabulary) as matrix:
        initial_components = factorization.init_nndsvd_components(
            matrix, max(topic_counts), settings.seed
        )
        fit = partial(
            factorization.factorize,
            max_iterations=settings.max_iterations,
            tolerance=settings.tolerance,
        )
        results = run_concurrently(
            spark,
            [
                partial(fit, matrix, initial_components[:n_topics])
                for n_topics in topic_counts
            ],
        )
    comparison = {
        "n_topics": pa.array(topic_counts, pa.int32()),
        "n_reviews": [matrix.n_rows] * len(results),
        "n_terms": [matrix.n_columns] * len(results),
        "explained_share": [factors.explained_share for factors in results],
        "topic_names": [
            sorted(TopicModel(vocabulary, factors.components).names)
            for factors in results
        ],
    }
    return spark.createDataFrame(pa.table(comparison))


def complaint_spectrum(
    reviews: DataFrame,
    stop_words: DataFrame,
    n_components: int = 10,
    settings: TopicSettings = TopicSettings(),
) -> DataFrame:
    """Return the complaint matrix's top singular values. Their cumulative share at rank k bounds that of k topics."""
    complaints, vocabulary = _prepare_complaints_and_vocabulary(
        reviews, stop_words, settings
    )
    singular_values = cumulative_shares = np.zeros(n_components)
    if vocabulary.terms:
        with _persisted_complaint_matrix(complaints, vocabulary) as matrix:
            singular_values = factorization.compute_truncated_svd(
                matrix, n_components, settings.seed
            ).values
        cumulative_shares = np.minimum(
            np.cumsum(singular_values**2) / matrix.squared_sum, 1.0
        )
    components = np.arange(1, n_components + 1, dtype=np.int32)
    return reviews.sparkSession.createDataFrame(
        pa.table(
            {
                "component": components,
                "singular_value": singular_values,
                "explained_share": cumulative_shares,
            }
        )
    )
