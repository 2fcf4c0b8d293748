"""Streaming queries. Each backfills a job from the review table and returns the job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.models import sentiment, topics
from shelfpulse.queries.inputs import ShopDataset, output_path
from shelfpulse.streaming import jobs
from shelfpulse.streaming.base import ReviewStreamJob, has_checkpoint
from shelfpulse.streaming.replay import replay


def _backfill(
    shop: ShopDataset, folder: str, job_class: type[ReviewStreamJob], *job_args: object
) -> DataFrame:
    return replay(
        shop.raw_reviews(), job_class(shop.spark, f"{folder}/inbox", folder, *job_args)
    )


def stream_clean_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean, label and deduplicate reviews as they arrive."""
    return _backfill(
        ShopDataset(spark, data_dir),
        output_path(spark, output, "clean_stream"),
        jobs.CleanReviewsJob,
    )


def stream_product_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each product's review volume, mean rating and negative rate."""
    return _backfill(
        ShopDataset(spark, data_dir),
        output_path(spark, output, "stats_stream"),
        jobs.ProductStatsJob,
    )


def stream_brand_daily_feedback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update daily counts per brand, correcting past days when late reviews arrive."""
    shop = ShopDataset(spark, data_dir)
    folder = output_path(spark, output, "brand_stream")
    return _backfill(shop, folder, jobs.BrandDailyFeedbackJob, shop.listed_products())


def stream_negative_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise and retract alerts as a product's four-week negative rate crosses the high-risk threshold."""
    return _backfill(
        ShopDataset(spark, data_dir),
        output_path(spark, output, "alert_stream"),
        jobs.NegativeAlertsJob,
    )


def stream_score_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming reviews with a sentiment model that is fitted and saved once, before the stream first starts."""
    shop = ShopDataset(spark, data_dir)
    folder = output_path(spark, output, "score_stream")
    model_path = f"{folder}/model"
    if not has_checkpoint(spark, folder):
        sentiment.train_sentiment(
            shop.stored_reviews(*sentiment.TRAINING_COLUMNS)
        ).model.save(spark, model_path)
    return _backfill(shop, folder, jobs.ScoreReviewsJob, model_path)


def stream_complaint_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain monthly complaint counts per topic, using a model fitted and saved before the stream first starts."""
    shop = ShopDataset(spark, data_dir)
    folder = output_path(spark, output, "topic_stream")
    model_path = f"{folder}/model"
    if not has_checkpoint(spark, folder):
        complaints = shop.stored_complaints(*topics.TRAINING_COLUMNS)
        topics.fit_topics(complaints, shop.table("stop_words")).save(spark, model_path)
    return _backfill(shop, folder, jobs.ComplaintTopicsJob, model_path)
