"""Streaming jobs. Late-arriving reviews are always included and attributed to their submission date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfpulse import schemas
from shelfpulse.functions.scores import HIGH_RISK_RATE
from shelfpulse.models.sentiment import SentimentModel
from shelfpulse.models.topic_reports import topic_counts
from shelfpulse.models.topics import TopicModel
from shelfpulse.operators.features import REVIEW_TOTALS_SCHEMA, review_stats
from shelfpulse.operators.reviews import dated_reviews
from shelfpulse.operators.trends import brand_daily_totals, four_week_feedback
from shelfpulse.runtime.scratch import materialize, scratch_scope
from shelfpulse.sources.stored import UpsertTable
from shelfpulse.streaming.base import ReviewStreamJob

# Minimum number of reviews in a window to raise an alert.
MIN_ALERT_REVIEWS = 5

SCORED_REVIEWS_SCHEMA = {
    "ingest_order": "bigint",
    "product_id": "string",
    "negative": "int",
    "negative_probability": "double",
    "pred_negative": "int",
}
PRODUCT_STATS_SCHEMA = {
    "product_id": "string",
    "review_volume": "bigint",
    **dict.fromkeys(
        ("avg_review_rating", "negative_rate", "avg_review_length", "positive_rate"),
        "double",
    ),
}
BRAND_DAILY_SCHEMA = {
    "brand_name": "string",
    "review_day": "date",
    **REVIEW_TOTALS_SCHEMA,
}
ALERTS_SCHEMA = {
    "product_id": "string",
    "window_start": "date",
    "n_reviews": "bigint",
    "n_negative": "bigint",
    "negative_rate": "double",
}
TOPIC_MONTHLY_SCHEMA = {
    "month_start": "date",
    "topic_id": "int",
    "topic_name": "string",
    "n_negative": "bigint",
    "n_reviews": "bigint",
}


def _append_to(path: str, df: DataFrame) -> DataStreamWriter:
    """Return a writer that appends via Spark's file sink, whose metadata log gives exactly-once output."""
    return df.writeStream.outputMode("append").format("parquet").option("path", path)


def _upsert_into(table: UpsertTable, aggregates: DataFrame) -> DataStreamWriter:
    """Return a writer that upserts the aggregates updated by each micro-batch."""
    return aggregates.writeStream.outputMode("update").foreachBatch(table.upsert)


class CleanReviewsJob(ReviewStreamJob):
    """Appends every new clean review to a Parquet table."""

    review_columns = tuple(schemas.CLEAN_REVIEWS)

    def _writer(self, reviews: DataFrame) -> DataStreamWriter:
        return _append_to(self.table_path, reviews)

    def result(self) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schemas.CLEAN_REVIEWS)).parquet(
            self.table_path
        )


class ScoreReviewsJob(ReviewStreamJob):
    """Scores new clean reviews with a saved sentiment model and appends the scores to a Parquet table."""

    review_columns = ("ingest_order", "product_id", "negative", "review_text")

    def __init__(
        self, spark: SparkSession, inbox: str, job_dir: str, model_path: str
    ) -> None:
        super().__init__(spark, inbox, job_dir)
        self._model = SentimentModel.load(spark, model_path)

    def _writer(self, reviews: DataFrame) -> DataStreamWriter:
        return _append_to(
            self.table_path, self._model.score(reviews).select(*SCORED_REVIEWS_SCHEMA)
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(SCORED_REVIEWS_SCHEMA)).parquet(
            self.table_path
        )


class ProductStatsJob(ReviewStreamJob):
    """Maintains the review volume, mean rating and negative rate of each reviewed product."""

    review_columns = ("product_id", "rating", "negative", "review_length")

    def __init__(self, spark: SparkSession, inbox: str, job_dir: str) -> None:
        super().__init__(spark, inbox, job_dir)
        self._table = UpsertTable(
            spark, self.table_path, PRODUCT_STATS_SCHEMA, ["product_id"]
        )

    def _writer(self, reviews: DataFrame) -> DataStreamWriter:
        return _upsert_into(self._table, review_stats(reviews))

    def result(self) -> DataFrame:
        return self._table.read()


class NegativeAlertsJob(ReviewStreamJob):
    """Maintains alerts for four-week windows in which a product's negative rate reaches the high-risk threshold.

    An alert is retracted when later reviews bring the rate back below the threshold.
    """

    review_columns = ("product_id", "submission_time", "negative")

    def __init__(self, spark: SparkSession, inbox: str, job_dir: str) -> None:
        super().__init__(spark, inbox, job_dir)
        is_high_risk = F.col("negative_rate") >= HIGH_RISK_RATE
        self._table = UpsertTable(
            spark,
            self.table_path,
            ALERTS_SCHEMA,
            ["product_id", "window_start"],
            keep=is_high_risk,
        )

    def _writer(self, reviews: DataFrame) -> DataStreamWriter:
        # Counts never decrease, so a window that fails this filter has no earlier alert to retract.
        may_have_alerted = (F.col("n_reviews") >= MIN_ALERT_REVIEWS) & (
            F.col("n_negative") > 0
        )
        return _upsert_into(
            self._table, four_week_feedback(reviews).filter(may_have_alerted)
        )

    def result(self) -> DataFrame:
        return self._table.read()


class ComplaintTopicsJob(ReviewStreamJob):
    """Maintains monthly negative review counts per topic, using a saved topic model."""

    review_columns = ("submission_time", "negative", "review_text")

    def __init__(
        self, spark: SparkSession, inbox: str, job_dir: str, model_path: str
    ) -> None:
        super().__init__(spark, inbox, job_dir)
        self._model = TopicModel.load(spark, model_path)
        self._table = UpsertTable(
            spark, self.table_path, TOPIC_MONTHLY_SCHEMA, ["month_start", "topic_id"]
        )

    def _slimmed(self, usable_reviews: DataFrame) -> DataFrame:
        return usable_reviews.withColumn(
            "review_text", F.when(F.col("negative") == 1, F.col("review_text"))
        )

    def _writer(self, reviews: DataFrame) -> DataStreamWriter:
        month = F.trunc("review_day", "month").alias("month_start")
        return _upsert_into(
            self._table, topic_counts(self._model, dated_reviews(reviews), month)
        )

    def result(self) -> DataFrame:
        return self._table.read()


class BrandDailyFeedbackJob(ReviewStreamJob):
    """Maintains daily review and complaint counts for each brand in a static catalogue.

    A direct stream-static join would be skewed, sending all reviews of a best seller to one task.
    Instead, each micro-batch is pre-aggregated by product and day, then merged into the stored daily totals.
    """

    review_columns = (
        "product_id",
        "submission_time",
        "rating",
        "negative",
        "review_length",
    )
    _keys = ("brand_name", "review_day")

    def __init__(
        self, spark: SparkSession, inbox: str, job_dir: str, products: DataFrame
    ) -> None:
        super().__init__(spark, inbox, job_dir)
        self._brands = materialize(products.select("product_id", "brand_name"))
        self._table = UpsertTable(
            spark, self.table_path, BRAND_DAILY_SCHEMA, self._keys
        )

    def _writer(self, reviews: DataFrame) -> DataStreamWriter:
        return reviews.writeStream.outputMode("append").foreachBatch(self._add_batch)

    def _add_batch(self, reviews: DataFrame, batch_id: int) -> None:
        previous_totals = self._table.read(before=batch_id).select(
            *self._keys, F.struct(*REVIEW_TOTALS_SCHEMA).alias("earlier")
        )
        merged_totals = {
            name: F.col(name) + F.zeroifnull(F.col("earlier")[name])
            for name in REVIEW_TOTALS_SCHEMA
        }
        with scratch_scope(self.spark):
            updates = brand_daily_totals(self._brands, reviews).join(
                previous_totals, list(self._keys), "left"
            )
            self._table.upsert(updates.withColumns(merged_totals), batch_id)

    def result(self) -> DataFrame:
        avg_rating = (F.col("rating_sum") / F.col("n_reviews")).alias("avg_rating")
        return self._table.read().select(
            *self._keys, "n_reviews", "n_negative", avg_rating
        )
