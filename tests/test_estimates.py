"""Tests that sketch estimates stay within their documented error bounds."""

from collections import Counter

from pyspark.sql import functions as F

from shelfpulse.operators import sketches
from shelfpulse.queries import estimates
from tests.builders import LARGE_INPUT_SETTINGS, settings, table
from tests.comparison import run_reference_query


def assert_quantiles_within_one_percent(estimated, products):
    assert len(estimated) == 6 * products["primary_category"].nunique()
    for row in estimated:
        values = products.loc[
            products["primary_category"] == row.primary_category, row.measure_name
        ]
        quantile = row.quantile_pct / 100
        assert row.n_products == len(values) and (values == row.estimate).any()
        assert (values < row.estimate).mean() <= quantile + 0.01 and (
            values <= row.estimate
        ).mean() >= quantile - 0.01


def assert_frequent_terms_found(estimated, exact_counts):
    total = sum(exact_counts.values())
    estimated_counts = {row.term: row.estimated_count for row in estimated}
    assert {row.n_tokens for row in estimated} == {total}
    assert {
        term for term, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimated_counts)
    for term, estimate in estimated_counts.items():
        assert (
            exact_counts[term] >= 0.001 * total
            and abs(estimate - exact_counts[term]) <= 0.001 * total
        )


def test_category_quantiles(spark, awkward_dir):
    estimated = estimates.approx_category_quantiles(spark, awkward_dir).collect()
    assert_quantiles_within_one_percent(
        estimated, run_reference_query("clean_products", awkward_dir).to_pandas()
    )


def test_category_quantiles_for_large_category(spark):
    products = spark.range(0, 200_000, numPartitions=8).select(
        F.lit("Skin").alias("primary_category"),
        F.sqrt("id").alias("price_usd"),
        (F.col("id") % 5).cast("double").alias("rating"),
    )
    assert_quantiles_within_one_percent(
        sketches.category_quantiles(products).collect(), products.toArrow().to_pandas()
    )


def test_review_volume(spark, data_dir):
    texts_by_product = (
        run_reference_query("usable_reviews", data_dir)
        .to_pandas()
        .groupby("product_id")["review_text"]
    )
    record_counts = texts_by_product.size()
    volumes = texts_by_product.nunique()
    estimated = estimates.approx_review_volume(spark, data_dir).collect()
    assert {
        row.product_id: row.n_records for row in estimated
    } == record_counts.to_dict()
    for product_id, n_records, estimate in estimated:
        assert 1 <= estimate <= n_records and abs(
            estimate - volumes[product_id]
        ) <= max(2, 0.05 * volumes[product_id])


def test_review_volume_for_high_volume_product(spark):
    usable_reviews = spark.range(0, 600_000, numPartitions=8).select(
        F.lit("P1").alias("product_id"),
        (F.col("id") % 250_000).cast("string").alias("review_text"),
    )
    assert (
        abs(
            sketches.estimated_review_volume(usable_reviews).first().estimated_volume
            - 250_000
        )
        < 0.03 * 250_000
    )


def test_frequent_terms(spark, data_dir):
    exact_counts = (
        run_reference_query("complaint_term_counts", data_dir)
        .to_pandas()
        .groupby("term")["n"]
        .sum()
        .to_dict()
    )
    assert_frequent_terms_found(
        estimates.approx_frequent_complaint_terms(spark, data_dir).collect(),
        exact_counts,
    )


def test_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark):
    text = F.format_string(
        "the once%d common%d", "id", F.floor(F.sqrt(F.col("id") * 7919 % 90_000))
    )
    reviews = spark.range(0, 300_000, numPartitions=4).select(text.alias("review_text"))
    exact_counts = Counter(
        word
        for line in reviews.toArrow()["review_text"].to_pylist()
        for word in line.split()[1:]
    )
    estimated = sketches.frequent_terms(
        reviews, table(spark, "stop_words", [{"word": "the"}])
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert_frequent_terms_found(estimated.collect(), exact_counts)
    assert (
        sketches.frequent_terms(
            reviews.limit(0), table(spark, "stop_words", [])
        ).count()
        == 0
    )
