"""Incremental processing of catalogue updates and new review shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.operators import catalogue, features, health, reviews
from shelfpulse.plans.incremental import StoredCatalogue, StoredFeatures, StoredReviews
from shelfpulse.queries.inputs import ShopDataset, output_path
from shelfpulse.runtime.scratch import materialize
from shelfpulse.runtime.session import run_concurrently


def merge_review_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge unprocessed shards into the stored clean reviews, oldest first, and return the full merge log."""
    store = StoredReviews(spark, output_path(spark, output, "stored_reviews"))
    store.merge_shards(ShopDataset(spark, data_dir).raw_reviews())
    return store.log()


def upsert_catalogue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert product updates, including late and duplicate ones, and return the cleaned stored catalogue."""
    shop = ShopDataset(spark, data_dir)
    store = StoredCatalogue(spark, output_path(spark, output, "stored_catalogue"))
    store.start(shop.table("raw_products"))
    store.apply(shop.table("product_updates"))
    return store.clean_products()


def refresh_product_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the initial features, then refresh them incrementally from the product updates and the latest shard."""
    shop = ShopDataset(spark, data_dir)
    raw_reviews = shop.raw_reviews()
    latest_shard = shop.newest_shard()
    store = StoredFeatures(spark, output_path(spark, output, "stored_features"))
    store.start(
        shop.table("raw_products"), raw_reviews.filter(F.col("shard") < latest_shard)
    )
    return store.refresh(
        shop.table("product_updates"),
        raw_reviews.filter(F.col("shard") == latest_shard),
    )


def risk_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or given a new baseline risk flag by the updates and the latest shard."""
    shop = ShopDataset(spark, data_dir)
    raw_products = shop.table("raw_products")
    updates = shop.table("product_updates")
    usable_reviews = materialize(
        reviews.usable_reviews(shop.raw_reviews(), ["shard"]).select(
            "review_key",
            "ingest_order",
            "shard",
            "product_id",
            "rating",
            "negative",
            "review_length",
        )
    )

    def flag_risk(products: DataFrame, reviews_df: DataFrame) -> DataFrame:
        stats = features.review_stats(reviews.deduplicate_reviews(reviews_df))
        return health.with_risk_flag(
            health.with_category_gap(features.product_features(products, stats))
        )

    def compute_previous_flags() -> DataFrame:
        return flag_risk(
            catalogue.clean_products(raw_products),
            usable_reviews.filter(F.col("shard") < shop.newest_shard()),
        )

    def compute_current_flags() -> DataFrame:
        return flag_risk(
            catalogue.updated_products(raw_products, updates), usable_reviews
        )

    return health.risk_flag_changes(
        *run_concurrently(spark, [compute_previous_flags, compute_current_flags])
    )
