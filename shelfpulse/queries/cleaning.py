"""Type casting, cleaning and feature engineering queries for products and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.cells import TIME_FORMATS, TimeFormats
from shelfpulse.operators import catalogue, features, reviews
from shelfpulse.queries.inputs import REVIEW_EXPORTS, ShopDataset, output_path
from shelfpulse.sources.sinks import write_csv, write_parquet


def typed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast catalogue columns to their types; missing-value markers and unparseable numbers become null."""
    return catalogue.cast_products(ShopDataset(spark, data_dir).table("raw_products"))


def typed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast review columns to their types; unparseable numbers and timestamps become null and no rows are dropped."""
    return reviews.cast_reviews(ShopDataset(spark, data_dir).table("raw_reviews"))


def parse_review_dates(
    spark: SparkSession, data_dir: str, time_formats: TimeFormats = TIME_FORMATS
) -> DataFrame:
    """Parse each submission time with the first matching format and include that format's name."""
    dataset = ShopDataset(spark, data_dir)
    earlier, later = (
        reviews.parse_submission_times(dataset.table(name), time_formats).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in REVIEW_EXPORTS
    )
    return earlier.unionByName(later)


def normalize_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase review text, strip links, tags and punctuation, and add a word count."""
    return reviews.normalize_reviews(ShopDataset(spark, data_dir).raw_reviews())


def clean_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one complete row per product with a valid price to CSV."""
    return write_csv(
        ShopDataset(spark, data_dir).products(),
        output_path(spark, output, "clean_products"),
    )


def clean_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize, label and deduplicate the usable reviews and write them to Parquet."""
    return write_parquet(
        ShopDataset(spark, data_dir).reviews(),
        output_path(spark, output, "clean_reviews"),
    )


def product_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review count, mean rating and negative rate per reviewed product, including unlisted products."""
    return features.review_stats(ShopDataset(spark, data_dir).reviews())


def product_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build catalogue, review, brand and category features for each product and write them to Parquet."""
    return write_parquet(
        ShopDataset(spark, data_dir).features(),
        output_path(spark, output, "product_features"),
    )
