"""Model input queries: splits, samples, terms, vocabularies and feature matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.models import rating_inputs, sentiment, tfidf
from shelfpulse.operators import sampling, terms
from shelfpulse.queries.inputs import ShopDataset
from shelfpulse.runtime.scratch import materialize

COMPLAINT_SAMPLE_SIZE = 50_000


def review_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic split, stratified by label, that holds out exactly 20% of the reviews."""
    labels = ShopDataset(spark, data_dir).stored_reviews("ingest_order", "negative")
    return sampling.holdout_split(labels, "ingest_order", "negative")


def product_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic split that holds out exactly 20% of the rated products."""
    rated_products = (
        ShopDataset(spark, data_dir)
        .products()
        .select("product_id", "rating")
        .dropna(subset=["rating"])
    )
    return sampling.holdout_split(rated_products, "product_id")


def negative_review_sample(
    spark: SparkSession, data_dir: str, size: int = COMPLAINT_SAMPLE_SIZE
) -> DataFrame:
    """Return a reproducible random sample of at most ``size`` negative reviews to speed up topic model training."""
    complaints = ShopDataset(spark, data_dir).stored_complaints(
        "ingest_order", "product_id", "review_text"
    )
    return sampling.sample_at_most(complaints, "ingest_order", size)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the ``negative`` label and the weights that balance it in training."""
    return sentiment.class_weights(ShopDataset(spark, data_dir).reviews())


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each cleaned review into unigrams, bigrams and unigrams with stop words removed."""
    dataset = ShopDataset(spark, data_dir)
    return terms.review_terms(dataset.reviews(), dataset.table("stop_words"))


def sentiment_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15,000 most frequent unigrams and bigrams across all reviews, with their IDF weights."""
    return terms.build_sentiment_vocabulary(ShopDataset(spark, data_dir).reviews())


def complaint_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10,000 most frequent content words in the negative reviews, with their IDF weights."""
    dataset = ShopDataset(spark, data_dir)
    return terms.build_complaint_vocabulary(
        dataset.complaints(), dataset.table("stop_words")
    )


def sentiment_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of the unigram and bigram TF-IDF matrix for all reviews."""
    documents = ShopDataset(spark, data_dir).stored_reviews(
        "ingest_order", "review_text"
    )
    vocabulary = tfidf.Vocabulary.from_table(
        terms.build_sentiment_vocabulary(documents).toArrow()
    )
    return tfidf.tfidf_entries(documents, vocabulary, word_pairs=True)


def complaint_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of the content-word TF-IDF matrix for the negative reviews."""
    dataset = ShopDataset(spark, data_dir)
    documents = dataset.stored_complaints("ingest_order", "review_text")
    vocabulary = tfidf.Vocabulary.from_table(
        terms.build_complaint_vocabulary(
            documents, dataset.table("stop_words")
        ).toArrow()
    )
    return tfidf.tfidf_entries(documents, vocabulary, word_pairs=False)


def rating_input_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imputation value and scale of each of the rating model's fourteen features over all products."""
    return rating_inputs.input_statistics(
        materialize(ShopDataset(spark, data_dir).features())
    )


def rating_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rating feature matrix: ten standardized numeric and four one-hot encoded features per product."""
    return rating_inputs.feature_entries(
        materialize(ShopDataset(spark, data_dir).features())
    )
