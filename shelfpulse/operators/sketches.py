"""Approximate aggregations using mergeable sketches: one pass, with a fixed-size shuffle per group and task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.text import tokens
from shelfpulse.operators.joins import join_lookup
from shelfpulse.operators.terms import stop_terms

# Bounds the rank error at 0.1%.
QUANTILE_ACCURACY = 1_000

# 2**14 HyperLogLog buckets: the standard error is below 1%, and negligible at low cardinality.
DISTINCT_SKETCH_BITS = 14

# Pre-merge the per-task term sketches into this many groups so that no single task receives them all.
SKETCH_MERGE_GROUPS = 256


def category_quantiles(
    products: DataFrame, percentiles: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Compute approximate price and rating quantiles per primary category."""
    measures = products.unpivot(
        "primary_category", ["price_usd", "rating"], "measure_name", "value"
    )
    aggregated = (
        measures.dropna(subset=["value"])
        .groupBy("primary_category", "measure_name")
        .agg(
            F.count("*").alias("n_products"),
            F.percentile_approx(
                "value", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
            ).alias("estimates"),
        )
    )
    quantiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("quantile_pct", "estimate")
    return aggregated.select("*", quantiles).select(
        "primary_category", "measure_name", "quantile_pct", "n_products", "estimate"
    )


def estimated_review_volume(usable_reviews: DataFrame) -> DataFrame:
    """Return the usable record count and approximate distinct review count per product."""
    sketch = F.hll_sketch_agg("text_hash", DISTINCT_SKETCH_BITS)
    return (
        usable_reviews.select(
            "product_id", F.xxhash64("review_text").alias("text_hash")
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_records"),
            F.least(F.hll_sketch_estimate(sketch), F.count("*")).alias(
                "estimated_volume"
            ),
        )
    )


def frequent_terms(
    reviews: DataFrame, stop_words: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find frequent terms, excluding stop words, with a frequent-items sketch.

    The result includes every term with at least ``min_share`` of all occurrences and none with less
    than half of that. The sketch is sized for an error below ``min_share / 8``, and the reporting
    threshold is ``0.75 * min_share``.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(32 / min_share)
    terms = reviews.select(F.explode(tokens(F.col("review_text"))).alias("term"))
    aggregated = (
        join_lookup(terms, stop_terms(stop_words), ["term"], "left_anti")
        .groupBy(F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {max_tracked})").alias("sketch"),
            F.count("*").alias("n_tokens"),
        )
        # Without a grouping key, approx_top_k_combine fails on a partition that has no sketch.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
            ).alias("top"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    estimates = aggregated.select(
        F.inline("top").alias("term", "estimated_count"), "n_tokens"
    )
    return estimates.filter(
        F.col("estimated_count") >= 0.75 * min_share * F.col("n_tokens")
    )
