"""Test audits, reports and trends against hand-computed results on small synthetic datasets."""

import math
from datetime import date, datetime, timedelta

import pytest

from shelfpulse.functions.cells import TIME_FORMATS
from shelfpulse.operators.health import NO_COMPLAINT_LABEL
from shelfpulse.operators.reviews import clean_reviews
from shelfpulse.queries.index import all_queries
from tests.builders import table, write_shop_dataset

# Both categories average 4 stars, so the rating gaps are 1, -1 and 0. The quality scores are 0.6, -0.1 and 0.4.
PRODUCTS = [
    {"product_id": "A", "rating": "5", "price_usd": "10"},
    {"product_id": "B", "rating": "3", "price_usd": "30", "tertiary_category": "Oil"},
    {"product_id": "C", "brand_name": "aster ", "primary_category": "Hair"},
    {"product_id": "A", "price_usd": "NA"},
    {"product_id": "D", "price_usd": "$5"},
    {"product_id": "E", "price_usd": "501"},
    {"product_id": "D"},
]
REVIEWS = [
    {"product_id": "A", "review_text": "lovely and very soft"},
    {"product_id": "A", "review_text": "Lovely, and VERY soft!", "rating": "1"},
    {
        "product_id": "B",
        "review_text": "the pump leaks badly",
        "rating": "1",
        "review_title": "Leaks",
        "shard": 2,
    },
    {"product_id": "B", "review_text": "works well for me", "price_usd": "30.0"},
    {
        "product_id": "D",
        "review_text": "never arrived at all",
        "rating": "2",
        "brand_name": "Old",
    },
    {"product_id": "D", "review_text": "second try was fine", "brand_name": "New"},
    {"product_id": "a", "review_text": "wrong case in the id"},
    {"product_id": "A", "rating": "five"},
]
EXPECTED_ROWS = {
    "rejected_products": [
        (4, "A", "NA", "repeated_id", 1),
        (5, "D", "$5", "no_price", None),
        (6, "E", "501", "price_out_of_range", None),
        (7, "D", "20", "repeated_id", 5),
    ],
    "conflicting_duplicate_reviews": [(1, "A", 5, 0, 2, 1, 1, 5)],
    "orphan_reviews": [
        ("D", "dropped", 2, 1, "Day Cream", "New"),
        ("a", "unlisted", 1, 0, "Day Cream", "Aster"),
    ],
    "catalogue_review_mismatch": [("A", 1, -1, 0, 0, 0, 1), ("B", 2, -2, 0, 0, 0, 1)],
    "brand_name_variants": [("aster ", 1, "Aster", 2)],
    "risk_flag_changes": [("B", "worse", "Medium", "High", 0, 0.5)],
    "uncertain_risk_flags": [("B", 2, 0.5, -1, "High", 0.094529, "Medium")],
    "category_risk_watchlist": [("Skin", 1, "B", "Aster", 1, 1, 0.5, -1, "Leaks")],
    "brand_scorecard": [
        ("Aster", 2, 0, 3, 1 / 3, 4, 0.25, "A", "B"),
        ("aster ", 1, 1, 0, None, 4, 0.4, "C", "C"),
    ],
    "category_rollup": [
        (0, None, None, None, 3, 4, 20, 3, 1 / 3),
        (1, "Skin", None, None, 2, 4, 20, 3, 1 / 3),
        (2, "Skin", "Moisture", None, 2, 4, 20, 3, 1 / 3),
        (3, "Skin", "Moisture", "Cream", 1, 5, 10, 1, 0),
        (3, "Skin", "Moisture", "Oil", 1, 3, 30, 2, 0.5),
        (1, "Hair", None, None, 1, 4, 20, 0, None),
        (2, "Hair", "Moisture", None, 1, 4, 20, 0, None),
        (3, "Hair", "Moisture", "Cream", 1, 4, 20, 0, None),
    ],
    "facet_options": [
        *[
            ("brand_name", "Aster", 1),
            ("brand_name", "aster ", 2),
            ("risk_flag", "High", 1),
            ("risk_flag", "Low", 2),
        ],
        *[("primary_category", "Hair", 1), ("primary_category", "Skin", 2)],
    ],
    "report_kpis": [
        (1, 3, 4, 1 / 6, 0.3),
        (2, 1, 3, 0.5, -0.1),
        (3, 0, None, None, None),
    ],
    "risk_distribution": [(1, "High", 1), (1, "Low", 2), (2, "High", 1)],
    "gap_vs_negative": [
        (1, "A", "Day Cream", 1, 0, "Low", 0),
        (1, "B", "Day Cream", -1, 0.5, "High", 0),
        (1, "C", "Day Cream", 0, 0, "Low", 0),
        (2, "B", "Day Cream", -1, 0.5, "High", 0),
    ],
    "topic_frequency": [(1, NO_COMPLAINT_LABEL, 2), (1, "Leaks", 1), (2, "Leaks", 1)],
    "top_complaints": [
        (1, 1, NO_COMPLAINT_LABEL, 2),
        (1, 2, "Leaks", 1),
        (2, 1, "Leaks", 1),
    ],
}


def round_rows(rows):
    return {
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in rows
    }


def collect_report_rows(spark, query_name, data_dir):
    rows = all_queries()[query_name](spark, data_dir).collect()
    assert len(round_rows(rows)) == len(rows)
    return round_rows(rows)


def make_daily_reviews(*entries):
    """Build one review with unique text for each rating in the (product_id, day, ratings) entries."""
    flattened = [
        (product_id, day, rating)
        for product_id, day, ratings in entries
        for rating in ratings
    ]
    return [
        {
            "product_id": product_id,
            "submission_time": str(day),
            "rating": rating,
            "review_text": f"review number {i}",
        }
        for i, (product_id, day, rating) in enumerate(flattened)
    ]


def complaints(product_id, text, n):
    return [
        {
            "product_id": product_id,
            "rating": "1",
            "review_text": f"{text} {'x ' * count}",
        }
        for count in range(n)
    ]


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_shop_dataset(
        tmp_path_factory.mktemp("worked"),
        raw_products=[{"reviews": "0", **product} for product in PRODUCTS],
        raw_reviews=REVIEWS,
        report_filters=[{}, {"risks": ["High"]}, {"brands": ["Nobody"]}],
    )


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(spark, worked_dir, name):
    assert collect_report_rows(spark, name, worked_dir) == round_rows(
        EXPECTED_ROWS[name]
    )


def test_column_profile_and_cleaning_funnel(spark, worked_dir):
    profile = [
        ("raw_products", "price_usd", 7, 1, 1, 10, 501),
        ("raw_reviews", "rating", 8, 0, 1, 1, 5),
    ]
    assert round_rows(profile) < collect_report_rows(
        spark, "raw_column_profile", worked_dir
    )
    funnel = [
        ("raw_products", "kept", 3, 3 / 7),
        ("raw_products", "repeated_id", 2, 2 / 7),
    ]
    funnel += [
        ("raw_reviews", "kept", 6, 0.75),
        ("raw_reviews", "repeated_text", 1, 0.125),
    ]
    assert round_rows(funnel) < collect_report_rows(
        spark, "cleaning_funnel", worked_dir
    )


def test_top_n_breaks_ties_alphabetically(spark, tmp_path):
    ids = [f"P{i:02}" for i in range(22)]
    data_dir = write_shop_dataset(
        tmp_path,
        raw_products=[{"product_id": pid, "rating": "1"} for pid in ids[::-1]]
        + [{"product_id": "Z", "rating": "9"}],
        raw_reviews=[
            {"product_id": pid, "rating": "1", "review_title": pid} for pid in ids
        ],
        report_filters=[{}],
    )
    assert sorted(
        row[1:3] for row in collect_report_rows(spark, "top_products", data_dir)
    ) == list(enumerate(["Z", *ids[:19]], 1))
    assert sorted(
        row[1:3] for row in collect_report_rows(spark, "top_complaints", data_dir)
    ) == list(enumerate(ids[:10], 1))
    assert sorted(
        row[1:3]
        for row in collect_report_rows(spark, "category_risk_watchlist", data_dir)
    ) == list(enumerate(ids[:20], 1))


def test_rising_negative_products_uses_90_day_window(spark, tmp_path):
    recent_end = date(2024, 6, 30)
    recent_start = recent_end - timedelta(89)
    baseline_end = f"{recent_end - timedelta(90)} 23:59:59"
    reviews = make_daily_reviews(
        *[("rising", baseline_end, "15555"), ("rising", recent_start, "11555")],
        *[("level", baseline_end, "15555"), ("level", recent_end, "15555")],
        *[("few", baseline_end, "5555"), ("few", recent_end, "11111")],
    )
    rising = collect_report_rows(
        spark,
        "rising_negative_products",
        write_shop_dataset(tmp_path, raw_reviews=reviews),
    )
    assert rising == {("rising", 5, 5, 0.2, 0.4, 0.2)}


def test_rolling_rate_monthly_feedback_and_backtest_with_date_gaps(spark, tmp_path):
    days = [
        date(2024, 1, 1),
        date(2024, 1, 30),
        date(2024, 1, 31),
        date(2024, 2, 1),
        date(2024, 4, 1),
    ]
    january, _, _, february, april = days
    reviews = make_daily_reviews(
        *(
            ("P1", day, ratings)
            for day, ratings in zip(days, ["1", "5", "55", "5555", "15"])
        )
    )
    data_dir = write_shop_dataset(
        tmp_path, raw_products=[{}], raw_reviews=reviews[::-1]
    )
    window_metrics = [(1, 1, 1), (1, 2, 0.5), (2, 3, 0), (4, 7, 0), (2, 2, 0.5)]
    expected_rolling = {
        ("Aster", day, *metrics) for day, metrics in zip(days, window_metrics)
    }
    assert (
        collect_report_rows(spark, "brand_rolling_negative_rate", data_dir)
        == expected_rolling
    )
    assert collect_report_rows(spark, "monthly_product_feedback", data_dir) == {
        ("P1", january, 4, 4, 0.25, None, 0.25),
        ("P1", february, 4, 5, 0, 0.25, 0.125),
        ("P1", april, 2, 3, 0.5, None, 0.2),
    }
    empty_groups = [
        (february, "High"),
        (february, "Low"),
        (april, "High"),
        (april, "Medium"),
    ]
    assert collect_report_rows(spark, "risk_flag_backtest", data_dir) == {
        (february, "Medium", 1, 4, 0, 0, None),
        (april, "Low", 1, 2, 1, 0.5, 1),
        *((month, flag, 0, 0, 0, None, None) for month, flag in empty_groups),
    }


def test_product_and_emerging_complaint_terms(spark, tmp_path):
    old_reviews = complaints("P1", "the pump pump leaks", 5) + complaints(
        "P2", "greasy sticky heavy dull film", 14
    )
    new_reviews = complaints("P9", "the parcel leaks", 3) + complaints(
        "P10", "parcel parcel leaks", 3
    )
    new_reviews += complaints("P1", "the courier was greasy", 4) + old_reviews[:3]
    data_dir = write_shop_dataset(
        tmp_path,
        raw_reviews=old_reviews,
        next_reviews=new_reviews,
        stop_words=[{"word": "the"}],
    )
    # With 19 old and 10 new complaints, "leaks" has a lift of exactly (6 / 10) / (6 / 20).
    assert collect_report_rows(spark, "emerging_complaint_terms", data_dir) == {
        ("parcel", 0, 6, 12, False, 2, "P10"),
        ("leaks", 5, 6, 2, True, 2, "P10"),
    }
    rare_idf = math.log(20 / 6) + 1
    common_idf = math.log(20 / 15) + 1
    tied_rows = [
        ("P2", rank, term, 14, 14 * common_idf)
        for rank, term in enumerate(["dull", "film", "greasy", "heavy"], 1)
    ]
    expected = [
        ("P1", 1, "pump", 10, 10 * rare_idf),
        ("P1", 2, "leaks", 5, 5 * rare_idf),
        *tied_rows,
    ]
    assert collect_report_rows(
        spark, "product_complaint_terms", data_dir
    ) == round_rows(expected)


def test_input_drift(spark, tmp_path):
    data_dir = write_shop_dataset(
        tmp_path,
        raw_products=[
            {"price_usd": "10", "reviews": "-1"},
            {"product_id": "P2", "price_usd": "20", "reviews": "-1"},
        ],
        product_updates=[
            {"price_usd": "15"},
            {"product_id": "P3", "price_usd": "40", "brand_name": "Birch"},
        ],
        raw_reviews=[{"ingest_order": 9}],
        next_reviews=[{"rating": "1"}, {"product_id": "P3", "rating": "1"}],
    )
    drift = collect_report_rows(spark, "rating_input_drift", data_dir)
    expected = [
        ("price_usd", 2, 3, 0.5, 1),
        ("negative_rate", 2, 3, 1 / 3, 1),
        ("review_volume", 2, 3, 1 / 6, 0),
        ("popularity_score", 0, 2, None, None),
        ("brand_name", 2, 3, 1 / 3, 1),
        ("primary_category", 2, 3, 0, 0),
    ]
    assert len(drift) == 14 and round_rows(expected) < drift


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("emerging_complaint_terms", 0),
        ("risk_flag_backtest", 0),
        ("rating_input_drift", 14),
    ],
)
def test_empty_tables(spark, tmp_path, name, n_rows):
    assert len(collect_report_rows(spark, name, write_shop_dataset(tmp_path))) == n_rows


def test_time_formats_are_tried_in_order(spark, tmp_path):
    cases = {
        "2024-03-10T02:30:00": (datetime(2024, 3, 10, 2, 30), "iso"),
        "2024-03-10 02:30:00.25": (
            datetime(2024, 3, 10, 2, 30, 0, 250_000),
            "iso_fraction",
        ),
        " 01/02/2025\n": (datetime(2025, 1, 2), "month_first"),
        "14/03/2024 23:59:59": (datetime(2024, 3, 14, 23, 59, 59), "day_first"),
        "N/A": (None, "missing"),
    }
    unparseable = ["1/5/25", "30/02/2024", "01/02/2025T10:00:00", "01/02/2025 24:00:00"]
    unparseable += ["2024-03-10 02:30:00.1234567", " "]
    cases |= dict.fromkeys(unparseable, (None, "unreadable"))
    records = make_daily_reviews(
        *(("P1", raw_timestamp, "5") for raw_timestamp in cases)
    )
    expected = {
        ("next_reviews", ingest_order, *parsed)
        for ingest_order, parsed in enumerate(cases.values(), 1)
    }
    assert (
        collect_report_rows(
            spark,
            "parse_review_dates",
            write_shop_dataset(tmp_path, next_reviews=records),
        )
        == expected
    )
    day_first_df = clean_reviews(
        table(spark, "raw_reviews", records[2:3]), time_formats=TIME_FORMATS[::-1]
    )
    assert day_first_df.first().submission_time == datetime(2025, 2, 1)
