"""Product health job: load raw exports, fit three models and publish the report.

clean reviews -> sentiment model -> negative rates -> rating model -> rating gaps -+
      |                                                                            +-> report
      +-------> topic model -----> top complaint topics ---------------------------+
"""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass
from typing import NamedTuple

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse import schemas
from shelfpulse.functions.cells import ISO_ONLY, TimeFormats
from shelfpulse.models import (
    rating,
    rating_evaluation,
    sentiment,
    sentiment_evaluation,
    topic_reports,
    topics,
)
from shelfpulse.operators.features import with_model_rates
from shelfpulse.operators.health import health_report
from shelfpulse.operators.sampling import holdout_rows
from shelfpulse.plans.locations import InputLocation, OutputPaths, load_inputs
from shelfpulse.plans.metrics import build_metrics_document
from shelfpulse.plans.preparation import PreparedData, prepare_and_save
from shelfpulse.runtime import filesystem
from shelfpulse.runtime.scratch import materialize, scratch_scope
from shelfpulse.runtime.session import run_concurrently
from shelfpulse.sources.sinks import write_json_document, write_parquet, write_report

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSettings:
    """Settings for the three models and the accepted submission timestamp formats."""

    sentiment_model: sentiment.SentimentSettings = sentiment.SentimentSettings()
    rating_model: rating.Learner = rating.BoostedTrees()
    topic_model: topics.TopicSettings = topics.TopicSettings()
    time_formats: TimeFormats = ISO_ONLY


class HealthRun(NamedTuple):
    """The published report and metrics document, read back from their files."""

    report: DataFrame
    metrics: DataFrame


class RatedProducts(NamedTuple):
    """Persisted review scores, product features with model-based rates, and the rating model fitted on them."""

    scored_reviews: DataFrame
    features: DataFrame
    fit: rating.RatingFit


def load_stop_words(spark: SparkSession, path: str | None) -> DataFrame:
    """Load stop words from the Parquet table at ``path``, or Spark's English list if ``path`` is None."""
    if path is None:
        return spark.tvf.explode(
            F.lit(StopWordsRemover.loadDefaultStopWords("english"))
        ).toDF("word")
    stop_words = spark.read.parquet(path)
    schemas.require_columns(stop_words=(stop_words.columns, ["word"]))
    return stop_words


def fit_risk_models(
    data: PreparedData, paths: OutputPaths, settings: RunSettings
) -> RatedProducts:
    """Fit and save the sentiment and rating models that risk flags depend on.

    The rating model is trained on the negative rates predicted by the sentiment model.
    """
    spark = data.reviews.sparkSession
    sentiment_fit = sentiment.train_sentiment(data.reviews, settings.sentiment_model)
    sentiment_fit.model.save(spark, paths.sentiment_model)
    scored_reviews = write_parquet(
        sentiment_fit.model.score(data.reviews), paths.scored_reviews
    )
    log.info("Saved the sentiment model, and its scores in %s", paths.scored_reviews)

    features = materialize(with_model_rates(data.features, scored_reviews))
    rating_fit = rating.train_rating(features, settings.rating_model)
    rating_fit.model.save(spark, paths.rating_model)
    log.info("Saved the rating model in %s", paths.rating_model)
    return RatedProducts(scored_reviews, features, rating_fit)


def _fit_complaint_topics(
    data: PreparedData, stop_words: DataFrame, paths: OutputPaths, settings: RunSettings
) -> tuple[topics.TopicModel, DataFrame]:
    """Fit and save the topic model, and return it with each product's top complaint topic."""
    model = topics.fit_topics(data.reviews, stop_words, settings.topic_model)
    model.save(data.reviews.sparkSession, paths.topic_model)
    log.info("Saved the topic model; its topics are %s", model.names)
    return model, materialize(
        topic_reports.top_complaint_per_product(model, data.reviews)
    )


def _fit_and_publish(
    data: PreparedData, stop_words: DataFrame, paths: OutputPaths, settings: RunSettings
) -> HealthRun:
    rated, (topic_model, top_complaints) = run_concurrently(
        data.reviews.sparkSession,
        [
            lambda: fit_risk_models(data, paths, settings),
            lambda: _fit_complaint_topics(data, stop_words, paths, settings),
        ],
    )
    report = write_report(
        health_report(rated.fit.model.score(rated.features), top_complaints),
        paths.health_report,
    )
    log.info("Published the health report in %s", paths.health_report)

    holdout = holdout_rows(
        sentiment.split_reviews(rated.scored_reviews, settings.sentiment_model)
    )
    metrics = build_metrics_document(
        sentiment_evaluation.class_report(sentiment_evaluation.holdout_scores(holdout)),
        rating_evaluation.compute_holdout_errors(rated.fit).first(),
        topic_model.names,
        n_products=data.products.count(),
        n_reviews=data.reviews.count(),
    )
    return HealthRun(report, write_json_document(metrics, paths.metrics))


def run_product_health(
    spark: SparkSession,
    products: InputLocation,
    reviews: InputLocation,
    output: str | OutputPaths,
    stop_words: str | None = None,
    settings: RunSettings = RunSettings(),
) -> HealthRun:
    """Run the job and write every output listed in ``OutputPaths``.

    Inputs and output paths are validated before any output is modified. A rerun fully overwrites
    every output, including after an interrupted run. The metrics document is written last.
    """
    paths = OutputPaths.of(output)
    for path in astuple(paths):
        filesystem.require_safe_overwrite(spark, path)
    with scratch_scope(spark):
        raw_products, raw_reviews = load_inputs(
            spark, products, reviews, [stop_words] if stop_words else []
        )
        stop_words_df = load_stop_words(spark, stop_words)
        data = prepare_and_save(raw_products, raw_reviews, paths, settings.time_formats)
        return _fit_and_publish(data, stop_words_df, paths, settings)
