"""Per-product features from catalogue attributes, review statistics, and brand and category aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse import schemas
from shelfpulse.operators.joins import join_lookup
from shelfpulse.runtime.scratch import materialize

# Sums rather than means, so that totals are additive across batches of reviews.
REVIEW_TOTALS_SCHEMA = {
    "n_reviews": "bigint",
    "n_negative": "bigint",
    "rating_sum": "double",
    "length_sum": "bigint",
}


def aggregate_review_totals(reviews: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate clean reviews by ``keys`` into the ``REVIEW_TOTALS_SCHEMA`` columns."""
    return reviews.groupBy(*keys).agg(
        F.count("*").alias("n_reviews"),
        F.sum("negative").alias("n_negative"),
        F.sum("rating").alias("rating_sum"),
        F.sum("review_length").alias("length_sum"),
    )


def roll_up_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up finer-grained totals to the grain of ``keys``."""
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in REVIEW_TOTALS_SCHEMA)
    )


def stats_from_totals(product_totals: DataFrame) -> DataFrame:
    """Derive review volume, means and rates from one row of totals per product."""
    volume = F.col("n_reviews")
    negative_rate = F.col("n_negative") / volume
    return product_totals.select(
        "product_id",
        volume.alias("review_volume"),
        (F.col("rating_sum") / volume).alias("avg_review_rating"),
        negative_rate.alias("negative_rate"),
        (F.col("length_sum") / volume).alias("avg_review_length"),
        (1 - negative_rate).alias("positive_rate"),
    )


def review_stats(reviews: DataFrame) -> DataFrame:
    """Compute review volume, means and rates for every reviewed product, whether or not it is in the catalogue."""
    return stats_from_totals(aggregate_review_totals(reviews, "product_id"))


def product_features(products: DataFrame, stats: DataFrame) -> DataFrame:
    """Build one row of ``PRODUCT_FEATURES`` per clean product, followed by any extra columns of ``products``.

    A product without reviews gets a negative rate of 0, and its mean review rating falls back to
    its catalogue rating.
    """
    joined = materialize(
        products.join(stats, "product_id", "left")
        .fillna(
            {
                "review_volume": 0,
                "negative_rate": 0.0,
                "avg_review_length": 0.0,
                "positive_rate": 1.0,
            }
        )
        .withColumns(
            {
                "avg_review_rating": F.coalesce("avg_review_rating", "rating"),
                "log_price": F.log1p("price_usd"),
                "popularity_score": F.try_divide(
                    "loves_count", F.col("review_count") + 1
                ),
            }
        )
    )
    brand_totals = joined.groupBy("brand_name").agg(
        F.sum("review_volume").alias("brand_total_reviews")
    )
    category_ratings = joined.groupBy("primary_category").agg(
        F.avg("rating").alias("category_avg_rating")
    )
    features = join_lookup(
        join_lookup(joined, brand_totals, ["brand_name"]),
        category_ratings,
        ["primary_category"],
    )
    passthrough_cols = [
        name for name in products.columns if name not in schemas.PRODUCT_FEATURES
    ]
    return features.select(*schemas.PRODUCT_FEATURES, *passthrough_cols)


def negative_review_count() -> Column:
    """Derive a product's negative review count from its label-based features."""
    return F.round(F.col("negative_rate") * F.col("review_volume")).cast("bigint")


def with_model_rates(features: DataFrame, scored_reviews: DataFrame) -> DataFrame:
    """Replace the label-based rates of reviewed products with rates from their mean ``negative_probability``."""
    model_rates = scored_reviews.groupBy("product_id").agg(
        F.avg("negative_probability").alias("_model_rate")
    )
    negative_rate = F.coalesce("_model_rate", "negative_rate")
    return (
        features.join(model_rates, "product_id", "left")
        .withColumns(
            {"negative_rate": negative_rate, "positive_rate": 1 - negative_rate}
        )
        .select(*features.columns)
    )
