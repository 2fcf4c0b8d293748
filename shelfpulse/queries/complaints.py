"""Topic modelling queries for negative reviews, with breakdowns by product and brand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.models import topic_matching, topic_reports, topics
from shelfpulse.models.training import InsufficientDataError
from shelfpulse.operators import terms
from shelfpulse.operators.reviews import clean_reviews, filter_negative_reviews
from shelfpulse.queries.inputs import ShopDataset, output_path
from shelfpulse.runtime.scratch import materialize
from shelfpulse.runtime.session import run_concurrently


def _fit_topic_model(
    dataset: ShopDataset, *extra_columns: str
) -> tuple[topics.TopicModel, DataFrame]:
    """Fit a topic model and return it with the materialized negative reviews used for training."""
    complaints = dataset.stored_complaints(*topics.TRAINING_COLUMNS, *extra_columns)
    return topics.fit_topics(complaints, dataset.table("stop_words")), complaints


def train_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five complaint topics on the negative reviews and return each topic's term weights."""
    model, _ = _fit_topic_model(ShopDataset(spark, data_dir))
    return model.term_weights(spark)


def complaint_topic_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name each topic by its four highest-weighted terms and count the reviews in which it is dominant."""
    return topic_reports.topic_overview(*_fit_topic_model(ShopDataset(spark, data_dir)))


def assign_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned reviews, with topic weights and the dominant topic for negative reviews."""
    dataset = ShopDataset(spark, data_dir)
    reviews = dataset.stored_reviews(
        "ingest_order", "product_id", "negative", "review_text"
    )
    return (
        topics.fit_topics(reviews, dataset.table("stop_words"))
        .assign(reviews)
        .drop("review_text")
    )


def product_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative reviews by product and topic."""
    return topic_reports.product_topic_counts(
        *_fit_topic_model(ShopDataset(spark, data_dir), "product_id")
    )


def top_complaint_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent complaint topic for each product with a negative review."""
    return topic_reports.top_complaint_per_product(
        *_fit_topic_model(ShopDataset(spark, data_dir), "product_id")
    )


def brand_complaint_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's quarterly complaint topics with the shop-wide distribution."""
    dataset = ShopDataset(spark, data_dir)
    model, complaints = _fit_topic_model(dataset, "product_id", "submission_time")
    return topic_reports.brand_complaint_trend(
        model, dataset.listed_products(), complaints
    )


def topic_example_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most representative reviews for each topic."""
    return topic_reports.example_reviews(
        *_fit_topic_model(ShopDataset(spark, data_dir), "product_id")
    )


def complaint_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaint matrix's ten largest singular values, which indicate the number of strong topics."""
    dataset = ShopDataset(spark, data_dir)
    return topics.complaint_spectrum(
        dataset.stored_complaints(*topics.TRAINING_COLUMNS), dataset.table("stop_words")
    )


def compare_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models with three, five and eight topics to assess whether five is enough."""
    dataset = ShopDataset(spark, data_dir)
    return topics.compare_topic_counts(
        dataset.stored_complaints(*topics.TRAINING_COLUMNS), dataset.table("stop_words")
    )


def match_topics_across_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Identify topics that persisted, split, merged, appeared or retired after retraining with the newest shard."""
    dataset = ShopDataset(spark, data_dir)

    def fit_previous_model() -> topics.TopicModel | None:
        reviews = clean_reviews(
            dataset.raw_reviews().filter(F.col("shard") < dataset.newest_shard())
        )
        complaints = materialize(
            filter_negative_reviews(reviews).select(*topics.TRAINING_COLUMNS)
        )
        try:
            return topics.fit_topics(complaints, dataset.table("stop_words"))
        except InsufficientDataError:
            return None

    old_model, (new_model, complaints) = run_concurrently(
        spark, [fit_previous_model, lambda: _fit_topic_model(dataset)]
    )
    aligned_model = (
        new_model
        if old_model is None
        else topic_matching.inherit_stable_ids(old_model, new_model)
    )
    aligned_model.save(spark, output_path(spark, output, "topic_model"))
    return topic_matching.match_topics(old_model, new_model, complaints)


def product_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four terms most characteristic of each product's complaints."""
    dataset = ShopDataset(spark, data_dir)
    return terms.product_complaint_terms(
        dataset.stored_complaints("product_id", "review_text"),
        dataset.table("stop_words"),
    )


def emerging_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new or known complaint terms that spike in ``next_reviews``, with the most affected product for each."""
    dataset = ShopDataset(spark, data_dir)
    complaints = filter_negative_reviews(dataset.old_and_new_reviews()).select(
        "product_id", "review_text", "is_new"
    )
    return terms.emerging_terms(materialize(complaints), dataset.table("stop_words"))
