"""Negative feedback trends by event time (review submission date) rather than ingestion time.

Reviews are pre-aggregated by day or month, so joins and windows process at most one row per key and
period, regardless of how many reviews a product or brand has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.operators.features import roll_up_totals, aggregate_review_totals
from shelfpulse.operators.reviews import dated_reviews
from shelfpulse.runtime.scratch import materialize


def rising_negative_products(
    reviews: DataFrame, recent_days: int = 90, min_reviews: int = 5
) -> DataFrame:
    """Return products whose negative rate is higher in the last ``recent_days`` of the data than before.

    Both periods must have at least ``min_reviews`` reviews.
    """
    daily = materialize(
        aggregate_review_totals(
            dated_reviews(reviews), "product_id", F.unix_date("review_day").alias("day")
        ).select("product_id", "day", "n_reviews", "n_negative")
    )
    last_day = daily.agg(F.max("day")).first()[0]
    is_recent = F.col("day") > F.lit(last_day) - recent_days

    def build_period_aggs(period: str, in_period: Column) -> tuple[Column, Column]:
        n_reviews, n_negative = (
            F.sum(F.when(in_period, F.col(column)))
            for column in ("n_reviews", "n_negative")
        )
        return n_reviews.alias(f"n_{period}"), (n_negative / n_reviews).alias(
            f"{period}_rate"
        )

    return (
        daily.groupBy("product_id")
        .agg(
            *build_period_aggs("earlier", ~is_recent),
            *build_period_aggs("recent", is_recent),
        )
        .withColumn("rise", F.col("recent_rate") - F.col("earlier_rate"))
        .filter(
            (F.col("n_earlier") >= min_reviews)
            & (F.col("n_recent") >= min_reviews)
            & (F.col("rise") > 0)
        )
        .select(
            "product_id", "n_earlier", "n_recent", "earlier_rate", "recent_rate", "rise"
        )
    )


def monthly_product_feedback(reviews: DataFrame) -> DataFrame:
    """Compute metrics per product and month with reviews, including previous-month and cumulative negative rates."""
    monthly = aggregate_review_totals(
        dated_reviews(reviews),
        "product_id",
        F.trunc("review_day", "month").alias("month_start"),
    )
    window = Window.partitionBy("product_id").orderBy("month_start")
    rate = F.col("n_negative") / F.col("n_reviews")
    is_consecutive_month = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return monthly.select(
        "product_id",
        "month_start",
        "n_reviews",
        (F.col("rating_sum") / F.col("n_reviews")).alias("avg_rating"),
        rate.alias("negative_rate"),
        F.when(is_consecutive_month, F.lag(rate).over(window)).alias("previous_rate"),
        (F.sum("n_negative").over(window) / F.sum("n_reviews").over(window)).alias(
            "running_rate"
        ),
    )


def brand_daily_totals(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review totals per brand and day, taking the brand from the catalogue rather than the review."""
    daily = aggregate_review_totals(dated_reviews(reviews), "product_id", "review_day")
    daily_with_brand = daily.join(
        products.select("product_id", "brand_name"), "product_id"
    )
    return roll_up_totals(daily_with_brand, "brand_name", "review_day")


def brand_rolling_negative_rate(
    products: DataFrame, reviews: DataFrame, days: int = 30
) -> DataFrame:
    """Compute each brand's negative rate over the trailing ``days`` calendar days, for each day it has reviews."""
    window = (
        Window.partitionBy("brand_name")
        .orderBy(F.unix_date("review_day"))
        .rangeBetween(1 - days, 0)
    )
    n_reviews = F.sum("n_reviews").over(window)
    n_negative = F.sum("n_negative").over(window)
    return brand_daily_totals(products, reviews).select(
        "brand_name",
        "review_day",
        "n_reviews",
        n_reviews.alias(f"n_reviews_{days}d"),
        (n_negative / n_reviews).alias(f"negative_rate_{days}d"),
    )


def four_week_feedback(reviews: DataFrame) -> DataFrame:
    """Compute each product's negative rate in 28-day sliding windows starting on Mondays. Supports streaming input."""
    # Windows align to the Unix epoch, a Thursday, so a four-day offset starts them on Mondays.
    window = F.window("submission_time", "28 days", "7 days", startTime="4 days")
    counts = reviews.groupBy("product_id", window).agg(
        F.count("*").alias("n_reviews"), F.sum("negative").alias("n_negative")
    )
    return counts.select(
        "product_id",
        F.col("window.start").cast("date").alias("window_start"),
        "n_reviews",
        "n_negative",
        (F.col("n_negative") / F.col("n_reviews")).alias("negative_rate"),
    )
