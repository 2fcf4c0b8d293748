"""Data quality queries for rejected records, invalid values, conflicting duplicates and input mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse import schemas
from shelfpulse.operators import audits, catalogue, reviews
from shelfpulse.queries.inputs import ShopDataset, output_path
from shelfpulse.sources.sinks import write_parquet


def rejected_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the full catalogue records dropped during cleaning and return their rejection reasons."""
    rejected = audits.rejected_products(
        ShopDataset(spark, data_dir).table("raw_products")
    )
    quarantine = write_parquet(
        rejected, output_path(spark, output, "rejected_products")
    )
    return quarantine.select(
        "ingest_order", "product_id", "price_usd", "reason", "first_order"
    )


def rejected_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the full review records dropped during cleaning and return their rejection reasons."""
    rejected = audits.rejected_reviews(ShopDataset(spark, data_dir).raw_reviews())
    quarantine = write_parquet(rejected, output_path(spark, output, "rejected_reviews"))
    return quarantine.select(
        "ingest_order", "shard", "product_id", "reason", "kept_order"
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and values silently nulled by lenient casting in each input column."""
    dataset = ShopDataset(spark, data_dir)
    product_profile = audits.profile_columns(
        dataset.table("raw_products"),
        "raw_products",
        schemas.PRODUCT_COLUMNS,
        schemas.PRODUCT_COLUMN_TYPES,
    )
    return product_profile.unionByName(
        audits.profile_columns(
            dataset.table("raw_reviews"),
            "raw_reviews",
            schemas.REVIEW_COLUMNS,
            schemas.REVIEW_COLUMN_TYPES,
        )
    )


def conflicting_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reviews with conflicting ratings or labels, where keeping the first affects the result."""
    return audits.find_conflicting_duplicates(
        reviews.usable_reviews(ShopDataset(spark, data_dir).raw_reviews())
    )


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviewed products excluded from the report because their catalogue record is missing or rejected."""
    dataset = ShopDataset(spark, data_dir)
    return audits.orphan_reviews(
        catalogue.deduplicate_products(dataset.table("raw_products")), dataset.reviews()
    )


def catalogue_review_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's catalogue review count, rating, names and price with the values from its reviews."""
    dataset = ShopDataset(spark, data_dir)
    return audits.compare_catalogue_to_reviews(dataset.products(), dataset.reviews())


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained records and rejections by reason for each input, for monitoring across runs."""
    dataset = ShopDataset(spark, data_dir)
    return audits.cleaning_funnel(dataset.table("raw_products"), dataset.raw_reviews())


def brand_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brand names that differ only in case or whitespace and therefore split a brand's aggregates."""
    return audits.find_brand_name_variants(
        ShopDataset(spark, data_dir).listed_products()
    )
