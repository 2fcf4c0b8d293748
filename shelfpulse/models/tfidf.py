"""TF-IDF vectors over a fixed vocabulary, computed row by row without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.term_arrays import known_term_counts, normalized_tfidf_weights
from shelfpulse.models.training import InsufficientDataError
from shelfpulse.runtime.shipping import ship_library

COUNTS_COLUMN = "term_counts"
VECTOR_COLUMN = "tfidf"


def with_term_counts(
    reviews: DataFrame,
    terms: Sequence[str],
    word_pairs: bool,
    text: Column | str = "review_text",
) -> DataFrame:
    """Add ``COUNTS_COLUMN``: the ``CountVectorizerModel`` vector of the text's tokens and, optionally, bigrams.

    Counting per Arrow batch avoids allocating a string for every term occurrence.
    """
    vocabulary = pa.array(terms, pa.string())

    def count_terms(texts: pa.Array) -> pa.Array:
        term_counts = known_term_counts(texts, vocabulary, word_pairs)
        offsets = np.searchsorted(term_counts.texts, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        sparse_vectors = {
            "type": np.zeros(len(texts), np.int8),
            "size": np.full(len(texts), len(vocabulary), np.int32),
            "indices": pa.ListArray.from_arrays(
                offsets, term_counts.terms.astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(
                offsets, term_counts.counts.astype(float)
            ),
        }
        return pa.StructArray.from_arrays(
            list(sparse_vectors.values()), list(sparse_vectors)
        )

    ship_library(reviews.sparkSession)
    return reviews.withColumn(
        COUNTS_COLUMN,
        F.arrow_udf(count_terms, VectorUDT())(F.coalesce(text, F.lit(""))),
    )


def dot_product(
    terms: Sequence[str], idf: np.ndarray, coefficients: np.ndarray, word_pairs: bool
) -> Column:
    """Return the dot product of the ``review_text`` TF-IDF vector and ``coefficients`` without serializing vectors."""
    vocabulary = pa.array(terms, pa.string())

    def compute_dot_products(texts: pa.Array) -> pa.Array:
        term_counts = known_term_counts(texts, vocabulary, word_pairs)
        products = normalized_tfidf_weights(term_counts, idf) * coefficients.take(
            term_counts.terms
        )
        return pa.array(
            np.bincount(term_counts.texts, products, len(texts)), pa.float64()
        )

    return F.arrow_udf(compute_dot_products, "double")(
        F.coalesce("review_text", F.lit(""))
    )


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The terms of a text model in index order. Its size is bounded by a model setting, regardless of data volume."""

    terms: list[str]
    n_reviews: np.ndarray
    idf: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> Vocabulary:
        """Build a vocabulary from an Arrow table with one row per term."""
        sorted_table = table.sort_by("term")
        return cls(
            sorted_table["term"].to_pylist(),
            sorted_table["n_reviews"].to_numpy(),
            sorted_table["idf"].to_numpy(),
        )

    @property
    def n_entries(self) -> int:
        """The number of non-zero entries in the document-term matrix of the reviews used to build the vocabulary."""
        return int(self.n_reviews.sum())

    @cached_property
    def weighting(self) -> PipelineModel:
        """The MLlib stages that convert ``COUNTS_COLUMN`` to an L2-normalized TF-IDF vector.

        MLlib's ``IDF`` assigns weight 0 rather than 1 to a term that occurs in every review, so
        the vocabulary's IDF weights are applied as an element-wise product.
        """
        if not self.terms:
            raise InsufficientDataError(
                "The vocabulary is empty: no term occurs in enough reviews"
            )
        stages = [
            ElementwiseProduct(
                scalingVec=Vectors.dense(self.idf),
                inputCol=COUNTS_COLUMN,
                outputCol="term_weights",
            ),
            Normalizer(p=2.0, inputCol="term_weights", outputCol=VECTOR_COLUMN),
        ]
        return PipelineModel(stages)

    @cached_property
    def vectorizer(self) -> PipelineModel:
        """The MLlib stages that convert a ``terms`` column to TF-IDF. Models save their vocabulary in this form."""
        weighting_stages = self.weighting.stages
        return PipelineModel(
            [
                CountVectorizerModel.from_vocabulary(
                    self.terms, "terms", COUNTS_COLUMN
                ),
                *weighting_stages,
            ]
        )

    def vectorize(
        self, reviews: DataFrame, word_pairs: bool, text: Column | str = "review_text"
    ) -> DataFrame:
        """Add the TF-IDF vector of a normalized text column. Stateless; supports batch and streaming input."""
        return self.weighting.transform(
            with_term_counts(reviews, self.terms, word_pairs, text)
        )


def unpack_sparse_vector() -> tuple[Column, Column]:
    """Return the term indices and weights of the TF-IDF vector as two array columns."""
    vector_struct = F.unwrap_udt(VECTOR_COLUMN)
    return vector_struct["indices"].alias("indices"), vector_struct["values"].alias(
        "values"
    )


def tfidf_entries(
    documents: DataFrame, vocabulary: Vocabulary, word_pairs: bool
) -> DataFrame:
    """Return the TF-IDF matrix of the reviews in long format, with one row per non-zero entry."""
    spark = documents.sparkSession
    schema = "ingest_order bigint, term string, weight double"
    if not vocabulary.terms:
        return spark.createDataFrame([], schema)
    terms = pa.array(vocabulary.terms, pa.string())
    idf = vocabulary.idf

    def compute_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ingest_orders, texts = batch.columns
            counts = known_term_counts(texts, terms, word_pairs)
            entries = [
                ingest_orders.take(counts.texts),
                terms.cast(texts.type).take(counts.terms),
                normalized_tfidf_weights(counts, idf),
            ]
            yield pa.record_batch(entries, ["ingest_order", "term", "weight"])

    ship_library(spark)
    texts = documents.select(
        F.col("ingest_order").cast("bigint"), F.col("review_text").cast("string")
    )
    return texts.mapInArrow(compute_entries, schema)
