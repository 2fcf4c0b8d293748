"""Approximate aggregations with known error bounds, for when an exact result does not justify the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators import reviews, sketches
from shelfpulse.queries.inputs import ShopDataset


def approx_category_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price and rating quartiles per category."""
    return sketches.category_quantiles(ShopDataset(spark, data_dir).products())


def approx_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct review count per product without deduplicating first."""
    return sketches.estimated_review_volume(
        reviews.usable_reviews(ShopDataset(spark, data_dir).raw_reviews())
    )


def approx_frequent_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that make up at least 0.2% of negative review tokens without counting the full vocabulary."""
    dataset = ShopDataset(spark, data_dir)
    return sketches.frequent_terms(dataset.complaints(), dataset.table("stop_words"))
