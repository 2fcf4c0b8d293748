"""End-to-end tests from raw records to quality scores, on a synthetic dataset small enough to verify by hand."""

import pytest

from shelfpulse.operators import catalogue, features, health, reviews, selections, terms
from tests.builders import table
from tests.comparison import assert_same_rows


def make_records(column_names, *rows):
    return [dict(zip(column_names.split(), row)) for row in rows]


PRODUCTS = make_records(
    "product_id brand_name loves_count rating reviews price_usd primary_category",
    ("P1", "A", "100", "4.5", "9", "20", "Skin"),
    ("P2", "A", "50", "3.0", "99", "500", "Hair"),
    ("P3", None, None, "unrated", None, "1", "Skin"),
    ("P1", "B", "1", "1.0", "1", "30", "Skin"),
    ("P4", "B", "5", "5.0", "5", "501", "Hair"),
    ("P4", "B", "5", "5.0", "5", "40", "Hair"),
    ("P5", "B", "5", "5.0", "5", "ask", "Hair"),
)
REVIEWS = make_records(
    "product_id rating is_recommended review_text",
    ("P1", "5", "1", "Love this cream, so soft!"),
    ("P1", "1", "0", "LOVE this cream... so soft"),
    ("P1", "3", None, "It is just okay"),
    ("P1", "5", "0", "Nice but too pricey"),
    ("P2", "2", "1", "<b>Burned</b> my skin"),
    ("P2", "4", "1", "abcde fghi"),
    ("P2", "4", "1", "abcde fghij"),
    ("P9", "1", "0", "Orphan review text"),
    (None, "5", "1", "No product on this row"),
    ("P2", "bad", "1", "Rating does not parse"),
    ("P2", "5", "1", None),
)


@pytest.fixture(scope="module")
def clean_reviews(spark):
    return reviews.clean_reviews(table(spark, "raw_reviews", REVIEWS))


@pytest.fixture(scope="module")
def report(spark, clean_reviews):
    products = catalogue.clean_products(table(spark, "raw_products", PRODUCTS))
    return health.baseline_report(products, health.totals_by_title(clean_reviews))


def test_reviews_are_deduplicated_to_first_valid_record_and_labelled(clean_reviews):
    assert dict(clean_reviews.select("ingest_order", "negative").collect()) == {
        1: 0,
        3: 0,
        4: 1,
        5: 1,
        7: 0,
        8: 1,
    }


def test_features_scores_and_flags(report):
    columns = report.toArrow().sort_by("product_id").to_pydict()
    assert columns["product_id"] == ["P1", "P2", "P3"]
    assert columns["brand_name"] == ["A", "A", "Unknown"]
    assert columns["risk_flag"] == ["Medium", "Medium", "Medium"]
    assert columns["top_complaint_topic"] == ["Fine", "Fine", health.NO_COMPLAINT_LABEL]
    expected_metrics = {
        "rating": [4.5, 3, 3.75],
        "review_volume": [3, 2, 0],
        "avg_review_rating": [13 / 3, 3, 3.75],
        "negative_rate": [1 / 3, 0.5, 0],
        "avg_review_length": [13 / 3, 2.5, 0],
        "popularity_score": [10, 0.5, 0],
        "brand_total_reviews": [5, 5, 0],
        "category_avg_rating": [4.125, 3, 4.125],
        "rating_gap": [0.375, 0, -0.375],
        "quality_score": [0.55, 0.2, 0.4],
    }
    for name, values in expected_metrics.items():
        assert columns[name] == pytest.approx(values), name


def test_select_products_ignores_empty_filter_list(report):
    def get_selected_ids(**filters):
        return sorted(
            row.product_id
            for row in selections.select_products(report, **filters).collect()
        )

    assert get_selected_ids() == ["P1", "P2", "P3"]
    assert get_selected_ids(brands=["A", "A"], categories=["Skin"], risks=[]) == ["P1"]
    assert get_selected_ids(brands=["a"]) == []


def test_min_max_scaling_treats_null_as_zero_and_maps_constant_column_to_zero(spark):
    df = spark.createDataFrame(
        [(2.0, 7.0), (None, 7.0), (4.0, 7.0)], "varied double, constant double"
    )
    scaled_df = health.with_min_max_scaled(df, first=df.varied, second=df.constant)
    assert [(row.first, row.second) for row in scaled_df.collect()] == [
        (0.5, 0.0),
        (0.0, 0.0),
        (1.0, 0.0),
    ]


def test_model_rates_replace_label_rates_only_for_reviewed_products(spark):
    labelled = spark.createDataFrame(
        [("P1", 1.0, 0.0), (None, 0.0, 1.0)],
        "product_id string, negative_rate double, positive_rate double",
    )
    scored = spark.createDataFrame(
        [("P1", 0.125), ("P1", 0.375), ("P9", 0.9)],
        "product_id string, negative_probability double",
    )
    assert set(map(tuple, features.with_model_rates(labelled, scored).collect())) == {
        ("P1", 0.25, 0.75),
        (None, 0, 1),
    }


def test_joined_and_inlined_stop_words_produce_same_terms(spark, clean_reviews):
    stop_words = table(
        spark,
        "stop_words",
        [{"word": word} for word in ("it", "is", "just", "okay", "my")],
    )
    joined_df = terms.review_terms(clean_reviews, stop_words, max_inline=2)
    assert_same_rows(joined_df, terms.review_terms(clean_reviews, stop_words))


def test_ties_at_vocabulary_size_limit_are_broken_alphabetically(spark):
    texts = spark.createDataFrame(
        [("zz zz cc bb aa",), ("zz cc bb",), ("x",)], "review_text string"
    )
    vocabulary = terms.build_complaint_vocabulary(
        texts, table(spark, "stop_words", []), max_terms=2, min_reviews=2
    )
    assert [tuple(row)[:4] for row in vocabulary.collect()] == [
        ("bb", 0, 2, 2),
        ("zz", 1, 3, 2),
    ]


def test_schema_validation_reports_all_missing_columns(spark):
    products = (
        table(spark, "raw_products", PRODUCTS)
        .drop("reviews")
        .withColumnRenamed("rating", "Rating")
    )
    with pytest.raises(ValueError, match="products: rating, reviews"):
        catalogue.clean_products(products)
    with pytest.raises(ValueError, match="reviews: review_text, price_usd"):
        reviews.clean_reviews(
            table(spark, "raw_reviews", REVIEWS).drop("price_usd", "review_text")
        )
