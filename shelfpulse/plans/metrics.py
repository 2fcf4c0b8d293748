"""The metrics document of a run: holdout scores, topic names and row counts in one nested JSON object."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfpulse.models.sentiment_evaluation import CLASS_COUNTS, CLASS_SCORES

RATING_METRICS = ("mae", "rmse", "r2", "model_type")


def build_metrics_document(
    class_report: DataFrame,
    rating_errors: Row,
    topic_names: Sequence[str],
    n_products: int,
    n_reviews: int,
) -> DataFrame:
    """Build the single-row metrics document from the sentiment classification report and other run metrics."""
    report_entries = F.sort_array(
        F.collect_list(F.struct("report_row", F.struct(*CLASS_SCORES, *CLASS_COUNTS)))
    )
    report = F.col("classification_report")

    def get_negative_class_score(metric: str) -> Column:
        return report["1"][f"{metric}_score"].alias(f"{metric}_negative")

    topic_ids = [str(topic_id) for topic_id in range(len(topic_names))]
    return class_report.agg(
        F.map_from_entries(report_entries).alias("classification_report")
    ).select(
        F.struct(
            *map(get_negative_class_score, ("f1", "precision", "recall")), report
        ).alias("sentiment"),
        F.struct(
            *(F.lit(rating_errors[name]).alias(name) for name in RATING_METRICS)
        ).alias("rating"),
        F.map_from_arrays(F.lit(topic_ids), F.lit(list(topic_names))).alias(
            "topic_names"
        ),
        F.lit(n_products).cast("bigint").alias("n_products"),
        F.lit(n_reviews).cast("bigint").alias("n_reviews"),
    )


def flatten_metrics(document: DataFrame) -> DataFrame:
    """Flatten a metrics document into one row, with topic names ordered by topic ID."""
    topic_ids = F.sequence(F.lit(0), F.size("topic_names") - 1)
    return document.select(
        "n_products",
        "n_reviews",
        "sentiment.f1_negative",
        "sentiment.precision_negative",
        "sentiment.recall_negative",
        "rating.*",
        F.transform(
            topic_ids, lambda topic_id: F.col("topic_names")[topic_id.cast("string")]
        ).alias("topic_names"),
    )
