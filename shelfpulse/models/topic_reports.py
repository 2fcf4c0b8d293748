"""Complaint topic reports at shop, product and brand level."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.models.topics import TopicModel
from shelfpulse.operators.joins import join_lookup
from shelfpulse.operators.ranking import salted_top_per_group
from shelfpulse.operators.reviews import dated_reviews, filter_negative_reviews
from shelfpulse.runtime.scratch import materialize


def _count_reviews_by_topic(
    model: TopicModel, reviews: DataFrame, *keys: Column | str
) -> DataFrame:
    """Count negative reviews per group, as a total and an array of per-topic counts."""
    count_exprs = (
        F.count_if(F.col("complaint_topic_id") == topic_id)
        for topic_id in range(len(model.names))
    )
    assigned = model.assign(filter_negative_reviews(reviews))
    return assigned.groupBy(*keys).agg(
        F.count("*").alias("n_negative"), F.array(*count_exprs).alias("per_topic")
    )


def _explode_topic_counts(model: TopicModel, counts: DataFrame) -> DataFrame:
    keys = [name for name in counts.columns if name not in ("n_negative", "per_topic")]
    return counts.select(
        "*", F.posexplode_outer("per_topic").alias("topic_id", "n_reviews")
    ).select(
        *keys,
        "topic_id",
        model.name_of(F.col("topic_id")).alias("topic_name"),
        "n_negative",
        "n_reviews",
    )


def _with_topic_share(counts: DataFrame) -> DataFrame:
    return counts.withColumn("topic_share", F.col("n_reviews") / F.col("n_negative"))


def topic_counts(
    model: TopicModel, reviews: DataFrame, *keys: Column | str
) -> DataFrame:
    """Count negative reviews per group and topic, including zero counts. Supports streaming input."""
    return _explode_topic_counts(model, _count_reviews_by_topic(model, reviews, *keys))


def topic_overview(model: TopicModel, reviews: DataFrame) -> DataFrame:
    """Return each topic's name, the weights of the terms in that name, and the number of reviews assigned to it."""
    weights = F.lit(
        np.take_along_axis(model.topics, model.naming_terms, axis=1).tolist()
    )
    return topic_counts(model, reviews).select(
        "topic_id",
        "topic_name",
        weights[F.col("topic_id")].alias("term_weights"),
        "n_reviews",
    )


def product_topic_counts(model: TopicModel, reviews: DataFrame) -> DataFrame:
    """Return the count and share of each product's negative reviews by topic."""
    return _with_topic_share(topic_counts(model, reviews, "product_id"))


def top_complaint_per_product(model: TopicModel, reviews: DataFrame) -> DataFrame:
    """Return each product's most frequent topic, combining same-named topics and breaking ties alphabetically."""

    def build_candidate(name: str) -> Column:
        count = sum(
            F.col("per_topic")[topic_id]
            for topic_id, topic_name in enumerate(model.names)
            if topic_name == name
        )
        return F.struct(
            (-count).alias("rank"),
            F.lit(name).alias("top_complaint_topic"),
            count.alias("n_top"),
        )

    top_topic = F.array_min(F.array(*map(build_candidate, sorted(set(model.names)))))
    return (
        _count_reviews_by_topic(model, reviews, "product_id")
        .withColumn("winner", top_topic)
        .select(
            "product_id", "n_negative", "winner.top_complaint_topic", "winner.n_top"
        )
    )


def brand_complaint_trend(
    model: TopicModel, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each catalogue brand's quarterly complaint topic distribution alongside the shop-wide distribution."""
    quarter = F.trunc("review_day", "quarter").alias("quarter_start")
    product_counts = _count_reviews_by_topic(
        model, dated_reviews(reviews), "product_id", quarter
    )
    brand_counts = materialize(
        _explode_topic_counts(
            model,
            product_counts.join(
                products.select("product_id", "brand_name"), "product_id"
            ),
        )
        .groupBy("brand_name", "quarter_start", "topic_id", "topic_name")
        .agg(
            F.sum("n_negative").alias("n_negative"),
            F.sum("n_reviews").alias("n_reviews"),
        )
    )
    shop_shares = brand_counts.groupBy("quarter_start", "topic_id").agg(
        (F.sum("n_reviews") / F.sum("n_negative")).alias("shop_share")
    )
    trend = join_lookup(
        _with_topic_share(brand_counts), shop_shares, ["quarter_start", "topic_id"]
    )
    return trend.select(*brand_counts.columns, "topic_share", "shop_share")


def example_reviews(model: TopicModel, reviews: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` negative reviews per topic by cosine similarity."""
    similarities = (
        model.with_similarities(
            filter_negative_reviews(reviews).select(
                "ingest_order", "product_id", "review_text"
            )
        )
        .select("*", F.posexplode_outer("similarities").alias("topic_id", "cosine"))
        .withColumn("similarity", F.least("cosine", F.lit(1.0)))
    )
    top_reviews = salted_top_per_group(
        similarities, ["topic_id"], [F.desc("similarity"), "ingest_order"], n
    )
    topic_name = model.name_of(F.col("topic_id")).alias("topic_name")
    return top_reviews.select(
        "topic_id",
        "place",
        topic_name,
        "ingest_order",
        "product_id",
        "review_text",
        "similarity",
    )
