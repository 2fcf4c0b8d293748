"""Health report views: filter options, filtered products, summary metrics and chart data.

Filtering never recomputes scores or flags. Selected rows carry a ``filter_id`` and every summary
is grouped by it, so a single pass over the report serves many saved selections.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.operators.health import health_sort_keys
from shelfpulse.operators.joins import join_lookup
from shelfpulse.operators.ranking import with_group_row_number, salted_top_per_group

# Maps each array column of a saved selection to the report column it filters.
FACETS = {
    "brands": "brand_name",
    "categories": "primary_category",
    "risks": "risk_flag",
}


def facet_options(report: DataFrame) -> DataFrame:
    """Return the distinct non-null values of each facet, numbered in code point order."""
    options = (
        report.unpivot([], list(FACETS.values()), "facet", "facet_value")
        .dropna()
        .distinct()
    )
    return with_group_row_number(options, ["facet"], ["facet_value"]).withColumn(
        "place", F.col("place").cast("int")
    )


def select_products(
    report: DataFrame,
    brands: Sequence[str] = (),
    categories: Sequence[str] = (),
    risks: Sequence[str] = (),
) -> DataFrame:
    """Return the rows matching an ad hoc selection, with ``filter_id`` 0. An empty list applies no filter."""
    for column, allowed_values in zip(FACETS.values(), (brands, categories, risks)):
        if allowed_values:
            report = report.filter(F.col(column).isin(*allowed_values))
    return report.select(F.lit(0).cast("bigint").alias("filter_id"), "*")


def _facet_values_or_wildcard(values: Column) -> Column:
    """Return the distinct non-null values of an array, or a single null wildcard if it is empty or null."""
    return F.when(
        F.size(values) > 0, F.array_distinct(F.array_compact(values))
    ).otherwise(F.array(F.lit(None)))


def match_selections(report: DataFrame, selections: DataFrame) -> DataFrame:
    """Return one row per matching pair of saved selection and product.

    Each selection is exploded into (brand, category, risk flag) patterns, with null as a wildcard.
    A product matches exactly eight patterns, so an equi-join produces only the matching pairs.
    """
    patterns = selections
    for facet in FACETS:
        patterns = patterns.withColumn(
            facet, F.explode(_facet_values_or_wildcard(F.col(facet)))
        )
    patterns = patterns.select("filter_id", F.array(*FACETS).alias("_pattern"))

    value_or_wildcard = [
        (F.col(column), F.lit(None).cast("string")) for column in FACETS.values()
    ]
    product_patterns = F.array_distinct(
        F.array(*(F.array(*pattern) for pattern in product(*value_or_wildcard)))
    )
    exploded_report = report.withColumn("_pattern", F.explode(product_patterns))
    return join_lookup(exploded_report, patterns, ["_pattern"], "inner").select(
        "filter_id", *report.columns
    )


def summary_metrics(selected: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute product count and mean rating, negative rate and quality score per selection, including empty ones."""
    metrics = selected.groupBy("filter_id").agg(
        F.count("*").alias("n_products"),
        *(
            F.avg(name).alias(f"avg_{name}")
            for name in ("rating", "negative_rate", "quality_score")
        ),
    )
    return (
        selections.select("filter_id")
        .join(metrics, "filter_id", "left")
        .fillna({"n_products": 0})
    )


def top_products(selected: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` products per selection, ranked by health."""
    return salted_top_per_group(selected, ["filter_id"], health_sort_keys(), n).select(
        "filter_id",
        "place",
        "product_id",
        "product_name",
        "brand_name",
        "primary_category",
        "price_usd",
        "rating",
        "negative_rate",
        "rating_gap",
        "top_complaint_topic",
        "quality_score",
        "risk_flag",
    )


def ranked_products(selected: DataFrame) -> DataFrame:
    """Add each product's rank within its selection as ``place``, ordered as in :func:`top_products`."""
    return with_group_row_number(selected, ["filter_id"], health_sort_keys())


def risk_distribution(selected: DataFrame) -> DataFrame:
    """Count products per selection and risk flag."""
    return selected.groupBy("filter_id", "risk_flag").agg(
        F.count("*").alias("n_products")
    )


def gap_chart_points(selected: DataFrame) -> DataFrame:
    """Return one point per selected product for the rating gap vs. negative rate chart."""
    return selected.select(
        "filter_id",
        "product_id",
        "product_name",
        "rating_gap",
        "negative_rate",
        "risk_flag",
        "review_count",
    )


def complaint_frequencies(selected: DataFrame) -> DataFrame:
    """Count products per selection and top complaint topic."""
    topic = F.col("top_complaint_topic").alias("topic")
    return selected.groupBy("filter_id", topic).agg(F.count("*").alias("n_products"))


def top_complaints(selected: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent top complaint topics per selection, by product count."""
    top_topics = salted_top_per_group(
        complaint_frequencies(selected),
        ["filter_id"],
        [F.desc("n_products"), "topic"],
        n,
    )
    return top_topics.select("filter_id", "place", "topic", "n_products")
