"""Batch inference job that refreshes the health report from saved models as the catalogue and reviews change."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfpulse import schemas
from shelfpulse.functions.cells import ISO_ONLY, TimeFormats
from shelfpulse.models.rating import RatingModel
from shelfpulse.models.sentiment import SentimentModel
from shelfpulse.models.topic_reports import top_complaint_per_product
from shelfpulse.models.topics import TopicModel
from shelfpulse.operators import catalogue, features
from shelfpulse.operators.health import health_report
from shelfpulse.operators.reviews import clean_successive_exports
from shelfpulse.plans.locations import InputLocation, OutputPaths, load_exports
from shelfpulse.runtime import filesystem
from shelfpulse.runtime.scratch import materialize, scratch_scope
from shelfpulse.runtime.session import run_concurrently
from shelfpulse.sources.sinks import is_finished, write_parquet, write_report

log = logging.getLogger(__name__)


class SavedModels(NamedTuple):
    """The three models saved by a product health run."""

    sentiment: SentimentModel
    rating: RatingModel
    topics: TopicModel

    @classmethod
    def load(cls, spark: SparkSession, run_output: str | OutputPaths) -> SavedModels:
        """Load all models, or raise a single ``FileNotFoundError`` listing every missing or incomplete model."""
        paths = OutputPaths.of(run_output)
        model_paths = (paths.sentiment_model, paths.rating_model, paths.topic_model)
        if invalid_paths := [
            path for path in model_paths if not is_finished(spark, path)
        ]:
            raise FileNotFoundError(
                f"Models are absent or unfinished: {', '.join(invalid_paths)}"
            )
        return cls(
            SentimentModel.load(spark, paths.sentiment_model),
            RatingModel.load(spark, paths.rating_model),
            TopicModel.load(spark, paths.topic_model),
        )


def rescore_products(
    spark: SparkSession,
    models: str | OutputPaths,
    products: InputLocation,
    review_exports: Sequence[InputLocation],
    output: str | OutputPaths,
    updates: str | None = None,
    time_formats: TimeFormats = ISO_ONLY,
) -> DataFrame:
    """Write ``scored_reviews`` and ``health_report`` without retraining, and return the report.

    ``models`` is the output of a product health run, ``review_exports`` are ordered oldest first, and ``updates`` is
    a Parquet table of catalogue updates. Models, inputs and output paths are validated before anything is
    written, and a rerun fully overwrites both outputs.
    """
    paths = OutputPaths.of(output)
    saved_models = SavedModels.load(spark, models)
    for path in (paths.scored_reviews, paths.health_report):
        filesystem.require_safe_overwrite(spark, path)

    with scratch_scope(spark):
        raw_products, *raw_reviews = load_exports(
            spark, products, review_exports, [updates] if updates else []
        )
        if updates:
            current_products = catalogue.updated_products(
                raw_products, spark.read.parquet(updates)
            )
        else:
            current_products = catalogue.clean_products(raw_products)
        reviews = saved_models.sentiment.score(
            clean_successive_exports(raw_reviews, time_formats)
        )
        reviews = write_parquet(reviews, paths.scored_reviews)

        def predict_ratings() -> DataFrame:
            stats = features.review_stats(reviews)
            label_features = features.product_features(
                current_products.select(*schemas.CLEAN_PRODUCTS), stats
            )
            return saved_models.rating.score(
                materialize(features.with_model_rates(label_features, reviews))
            )

        def find_top_complaints() -> DataFrame:
            return materialize(top_complaint_per_product(saved_models.topics, reviews))

        report = write_report(
            health_report(
                *run_concurrently(spark, [predict_ratings, find_top_complaints])
            ),
            paths.health_report,
        )
    log.info("Published the rescored health report in %s", paths.health_report)
    return report
