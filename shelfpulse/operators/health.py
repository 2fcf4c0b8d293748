"""Build the product health report: a quality score, risk flag and top complaint for every product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse import schemas
from shelfpulse.functions.scores import round_for_comparison, risk_flag, risk_level
from shelfpulse.operators.features import (
    roll_up_totals,
    product_features,
    aggregate_review_totals,
    stats_from_totals,
)
from shelfpulse.operators.ranking import first_per_group, with_global_row_number

NO_COMPLAINT_LABEL = "no_major_negative_topic"

# Weights of the scaled quality score components. The resulting score ranges from -0.1 to 0.9.
QUALITY_WEIGHTS = {
    "rating_norm": 0.4,
    "review_norm": 0.3,
    "positive_norm": 0.2,
    "negative_norm": -0.1,
}


def with_min_max_scaled(df: DataFrame, **columns: Column) -> DataFrame:
    """Add each column min-max scaled to 0..1 over all rows. Nulls become 0 before scaling; a constant scales to 0."""
    filled = {name: F.coalesce(column, F.lit(0.0)) for name, column in columns.items()}
    bounds = df.agg(
        *(
            F.array(F.min(column), F.max(column)).alias(name)
            for name, column in filled.items()
        )
    ).first()

    def scale(name: str) -> Column:
        low, high = bounds[name]
        return F.lit(0.0) if low == high else (filled[name] - low) / (high - low)

    return df.withColumns({name: scale(name) for name in columns})


def with_quality_score(features: DataFrame) -> DataFrame:
    """Add ``quality_score`` and its four scaled components. The input is read twice."""
    scaled = with_min_max_scaled(
        features,
        rating_norm=F.col("rating"),
        review_norm=F.log1p("review_count"),
        positive_norm=F.col("positive_rate"),
        negative_norm=F.col("negative_rate"),
    )
    return scaled.withColumn(
        "quality_score",
        sum(weight * F.col(name) for name, weight in QUALITY_WEIGHTS.items()),
    )


def health_sort_keys() -> list[Column]:
    """Return ascending sort keys that put the highest quality score first, breaking ties by product id, nulls last."""
    return [
        -round_for_comparison(F.col("quality_score")),
        F.col("product_id").isNull(),
        F.col("product_id"),
    ]


def rank_products(features: DataFrame) -> DataFrame:
    """Return each product's quality score, score components and rank."""
    scores = with_quality_score(features).select(
        "product_id", *QUALITY_WEIGHTS, "quality_score"
    )
    return with_global_row_number(scores, health_sort_keys())


def with_rating_gap(features: DataFrame, predicted_rating: Column) -> DataFrame:
    """Add ``predicted_rating`` and ``rating_gap``, which is negative for an underperforming product."""
    return features.withColumn("predicted_rating", predicted_rating).withColumn(
        "rating_gap", F.col("rating") - F.col("predicted_rating")
    )


def with_category_gap(features: DataFrame) -> DataFrame:
    """Add the model-free rating gap, using the category average as the predicted rating."""
    return with_rating_gap(features, F.col("category_avg_rating"))


def with_risk_flag(scored_products: DataFrame) -> DataFrame:
    """Add ``risk_flag`` from the negative rate and the rating gap."""
    return scored_products.withColumn(
        "risk_flag", risk_flag(F.col("negative_rate"), F.col("rating_gap"))
    )


def get_top_complaint_per_product(complaint_counts: DataFrame) -> DataFrame:
    """Return each product's most frequent complaint from rows of ``product_id``, ``complaint`` and ``n_reviews``."""
    top_complaints = first_per_group(
        complaint_counts, ["product_id"], [F.desc("n_reviews"), "complaint"]
    )
    return top_complaints.withColumnsRenamed(
        {"complaint": "top_complaint_topic", "n_reviews": "n_top"}
    )


def health_report(scored_products: DataFrame, top_complaints: DataFrame) -> DataFrame:
    """Build the ``HEALTH_REPORT`` from products with a rating gap and their top complaints."""
    return (
        with_risk_flag(with_quality_score(scored_products))
        .join(
            top_complaints.select("product_id", "top_complaint_topic"),
            "product_id",
            "left",
        )
        .fillna({"top_complaint_topic": NO_COMPLAINT_LABEL})
        .select(*schemas.HEALTH_REPORT)
    )


def totals_by_title(reviews: DataFrame) -> DataFrame:
    """Aggregate review totals by product and ``complaint``: a negative review's non-empty title, otherwise null."""
    title = F.col("review_title")
    complaint = F.when((F.col("negative") == 1) & (title != ""), title).alias(
        "complaint"
    )
    return aggregate_review_totals(reviews, "product_id", complaint)


def baseline_report(products: DataFrame, totals: DataFrame) -> DataFrame:
    """Build the health report without fitted models, from materialized :func:`totals_by_title` output.

    Rates come from the labels, the category mean is the predicted rating, and titles are used as topics.
    """
    features = product_features(
        products, stats_from_totals(roll_up_totals(totals, "product_id"))
    )
    return health_report(
        with_category_gap(features),
        get_top_complaint_per_product(totals.dropna(subset=["complaint"])),
    )


def join_previous_report(report: DataFrame, previous_report: DataFrame) -> DataFrame:
    """Add ``old_negative_rate``, ``old_topic`` and ``old_flag``; null for products not in the previous report."""
    previous_values = previous_report.select(
        "product_id", "negative_rate", "top_complaint_topic", "risk_flag"
    ).toDF("old_id", "old_negative_rate", "old_topic", "old_flag")
    return report.join(
        previous_values, F.col("product_id").eqNullSafe(F.col("old_id")), "left"
    ).drop("old_id")


def risk_flag_changes(
    previous_report: DataFrame, current_report: DataFrame
) -> DataFrame:
    """Return the products that were added, were removed or changed risk flag between two reports."""

    def select_with_prefix(report: DataFrame, prefix: str) -> DataFrame:
        return report.select("product_id", "risk_flag", "negative_rate").toDF(
            f"{prefix}_id", f"{prefix}_flag", f"{prefix}_negative_rate"
        )

    old_flag = F.col("old_flag")
    new_flag = F.col("new_flag")
    change_kind = (
        F.when(old_flag.isNull(), "entered")
        .when(new_flag.isNull(), "left")
        .when(risk_level(new_flag) > risk_level(old_flag), "worse")
        .otherwise("better")
    )
    return (
        select_with_prefix(previous_report, "old")
        .join(
            select_with_prefix(current_report, "new"),
            F.col("old_id").eqNullSafe(F.col("new_id")),
            "full",
        )
        .filter(~old_flag.eqNullSafe(new_flag))
        .select(
            F.coalesce("old_id", "new_id").alias("product_id"),
            change_kind.alias("change_kind"),
            "old_flag",
            "new_flag",
            "old_negative_rate",
            "new_negative_rate",
        )
    )
