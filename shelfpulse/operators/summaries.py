"""Product health aggregates by brand and category, plus reports on high-risk products and uncertain flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.scores import wilson_lower_bound, risk_flag
from shelfpulse.operators.features import negative_review_count
from shelfpulse.operators.health import health_sort_keys, with_quality_score
from shelfpulse.operators.medians import group_medians
from shelfpulse.operators.ranking import salted_top_per_group
from shelfpulse.schemas import CATEGORY_LEVELS


def _pooled_negative_rate() -> Column:
    return F.try_divide(F.sum(negative_review_count()), F.sum("review_volume")).alias(
        "negative_rate"
    )


def brand_scorecard(features: DataFrame) -> DataFrame:
    """Aggregate product counts, review volume, negative rate and the best and worst product by health per brand."""
    sort_key = F.struct(*health_sort_keys())
    return (
        with_quality_score(features)
        .groupBy("brand_name")
        .agg(
            F.count("*").alias("n_products"),
            F.count_if(F.col("review_volume") == 0).alias("n_unreviewed"),
            F.sum("review_volume").alias("brand_total_reviews"),
            _pooled_negative_rate(),
            F.avg("rating").alias("avg_rating"),
            F.avg("quality_score").alias("avg_quality_score"),
            F.min_by("product_id", sort_key).alias("best_product_id"),
            F.max_by("product_id", sort_key).alias("worst_product_id"),
        )
    )


def category_rollup(features: DataFrame) -> DataFrame:
    """Roll up ratings, prices and negative rates over the category hierarchy. Depth 0 is the grand total."""
    paths = F.array(
        *(
            F.array(*CATEGORY_LEVELS[:depth])
            for depth in range(len(CATEGORY_LEVELS) + 1)
        )
    )
    exploded = features.select(
        F.explode(paths).alias("path"),
        "rating",
        "price_usd",
        "review_volume",
        "negative_rate",
    )
    totals = exploded.groupBy("path").agg(
        F.count("*").alias("n_products"),
        F.avg("rating").alias("avg_rating"),
        F.sum("review_volume").alias("n_reviews"),
        _pooled_negative_rate(),
    )
    return totals.join(
        group_medians(exploded, ["path"], "price_usd", "median_price"), "path"
    ).select(
        F.size("path").alias("depth"),
        *(
            F.get("path", depth).alias(level)
            for depth, level in enumerate(CATEGORY_LEVELS)
        ),
        "n_products",
        "avg_rating",
        "median_price",
        "n_reviews",
        "negative_rate",
    )


def category_watchlist(report: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` high-risk products per primary category by negative review count.

    Requires label-based negative rates.
    """
    with_counts = report.withColumn("n_negative", negative_review_count())
    category_totals = with_counts.groupBy("primary_category").agg(
        F.sum("n_negative").alias("category_negative")
    )
    high_risk = with_counts.filter(F.col("risk_flag") == "High")
    top_high_risk = salted_top_per_group(
        high_risk, ["primary_category"], [F.desc("n_negative"), "product_id"], n
    )
    return top_high_risk.join(category_totals, "primary_category").select(
        "primary_category",
        "place",
        "product_id",
        "brand_name",
        "n_negative",
        (F.col("n_negative") / F.col("category_negative")).alias("negative_share"),
        "negative_rate",
        "rating_gap",
        "top_complaint_topic",
    )


def uncertain_flags(flagged_products: DataFrame) -> DataFrame:
    """Return products whose risk flag would be downgraded at the Wilson lower bound of their negative rate."""
    lower_bound = wilson_lower_bound(F.col("negative_rate"), F.col("review_volume"))
    return (
        flagged_products.select(
            "product_id", "review_volume", "negative_rate", "rating_gap", "risk_flag"
        )
        .withColumn("lowest_rate", lower_bound)
        .withColumn(
            "supported_flag", risk_flag(F.col("lowest_rate"), F.col("rating_gap"))
        )
        .filter(F.col("supported_flag") != F.col("risk_flag"))
    )
