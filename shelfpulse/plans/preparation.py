"""Data preparation job: load raw exports and write clean products, clean reviews and product features."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.cells import ISO_ONLY, TimeFormats
from shelfpulse.operators.catalogue import clean_products
from shelfpulse.operators.features import product_features, review_stats
from shelfpulse.operators.reviews import clean_reviews
from shelfpulse.plans.locations import InputLocation, OutputPaths, load_inputs
from shelfpulse.runtime.session import run_concurrently
from shelfpulse.sources.sinks import write_csv, write_parquet

log = logging.getLogger(__name__)


class PreparedData(NamedTuple):
    """The three prepared tables. All are materialized, so reusing them does not rerun the cleaning."""

    products: DataFrame
    reviews: DataFrame
    features: DataFrame


def prepare_and_save(
    raw_products: DataFrame,
    raw_reviews: DataFrame,
    paths: OutputPaths,
    time_formats: TimeFormats = ISO_ONLY,
) -> PreparedData:
    """Clean both inputs concurrently, derive the label-based features and save all three tables."""

    def save_products() -> DataFrame:
        cleaned = clean_products(raw_products)
        write_csv(cleaned, paths.clean_products)
        return cleaned

    def save_reviews() -> DataFrame:
        return write_parquet(
            clean_reviews(raw_reviews, time_formats=time_formats), paths.clean_reviews
        )

    products, reviews = run_concurrently(
        raw_products.sparkSession, [save_products, save_reviews]
    )
    features = write_parquet(
        product_features(products, review_stats(reviews)), paths.product_features
    )
    log.info(
        "Saved the clean tables, and the product features in %s", paths.product_features
    )
    return PreparedData(products, reviews, features)


def prepare_data(
    spark: SparkSession,
    products: InputLocation,
    reviews: InputLocation,
    output: str | OutputPaths,
    time_formats: TimeFormats = ISO_ONLY,
) -> PreparedData:
    """Run the job. Inputs are validated before any output is modified, and a rerun overwrites every output."""
    return prepare_and_save(
        *load_inputs(spark, products, reviews), OutputPaths.of(output), time_formats
    )
