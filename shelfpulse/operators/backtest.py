"""Backtest the model-free risk flag by comparing monthly point-in-time flags with subsequent reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.scores import RISK_FLAGS
from shelfpulse.operators.features import aggregate_review_totals
from shelfpulse.operators.health import with_category_gap, with_risk_flag
from shelfpulse.operators.joins import join_lookup
from shelfpulse.operators.reviews import dated_reviews
from shelfpulse.runtime.scratch import materialize


def flag_history(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each product's start-of-month flag and review counts for every month with reviews except the first.

    Flags use event time: they cover the reviews submitted before the month, including late arrivals.
    """
    monthly_totals = aggregate_review_totals(
        dated_reviews(reviews),
        "product_id",
        F.trunc("review_day", "month").alias("month_start"),
    )
    monthly_totals = monthly_totals.select(
        "product_id", "month_start", "n_reviews", "n_negative"
    )
    monthly_totals = materialize(
        monthly_totals.join(products, "product_id", "left_semi")
    )
    # Safe to collect to the driver: there is at most one entry per calendar month.
    months = monthly_totals.agg(F.sort_array(F.collect_set("month_start"))).first()[0]
    exploded_months = F.posexplode(F.lit(months).cast("array<date>")).alias(
        "month_no", "month_start"
    )

    category_ratings = products.groupBy("primary_category").agg(
        F.avg("rating").alias("category_avg_rating")
    )
    rating_gaps = with_category_gap(
        join_lookup(products, category_ratings, ["primary_category"])
    )
    prior_months_window = (
        Window.partitionBy("product_id")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_negative_rate = F.try_divide(
        F.sum("n_negative").over(prior_months_window),
        F.sum("n_reviews").over(prior_months_window),
    )
    rates = (
        rating_gaps.select("product_id", "rating_gap", exploded_months)
        .join(monthly_totals, ["product_id", "month_start"], "left")
        .fillna({"n_reviews": 0, "n_negative": 0})
        .withColumn("negative_rate", F.zeroifnull(prior_negative_rate))
    )
    return with_risk_flag(rates.filter("month_no > 0")).select(
        "product_id",
        "month_start",
        "negative_rate",
        "rating_gap",
        "risk_flag",
        "n_reviews",
        "n_negative",
    )


def flag_outcomes(history: DataFrame) -> DataFrame:
    """Compute the observed negative rate and its lift over the monthly rate per month and flag, even unused flags."""
    keys = ["month_start", "risk_flag"]
    month_window = Window.partitionBy("month_start")
    counts = history.groupBy(keys).agg(
        F.count("*").alias("n_products"),
        F.sum("n_reviews").alias("n_reviews"),
        F.sum("n_negative").alias("n_negative"),
    )
    month_flag_grid = (
        counts.select("month_start")
        .distinct()
        .withColumn("risk_flag", F.explode(F.lit(list(RISK_FLAGS))))
    )
    month_rate = F.try_divide(
        F.sum("n_negative").over(month_window), F.sum("n_reviews").over(month_window)
    )
    return (
        month_flag_grid.join(counts, keys, "left")
        .fillna(0)
        .withColumn("outcome_rate", F.try_divide("n_negative", "n_reviews"))
        .withColumn("lift", F.try_divide("outcome_rate", month_rate))
    )
