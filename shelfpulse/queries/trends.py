"""Queries for review trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators import trends
from shelfpulse.queries.inputs import ShopDataset


def rising_negative_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products whose negative review rate rose in the last 90 days of the data."""
    return trends.rising_negative_products(ShopDataset(spark, data_dir).reviews())


def monthly_product_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review volume, rating and negative rate per product and month."""
    return trends.monthly_product_feedback(ShopDataset(spark, data_dir).reviews())


def brand_rolling_negative_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's negative rate over a trailing 30-day window."""
    shop = ShopDataset(spark, data_dir)
    return trends.brand_rolling_negative_rate(shop.listed_products(), shop.reviews())
