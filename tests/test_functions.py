"""Tests for column expressions on hand-picked and generated values. The malformed texts are synthetic."""

import time
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfpulse.functions import cells, scores, text
from shelfpulse.queries.cleaning import normalize_review_text
from tests.builders import write_shop_dataset
from tests.comparison import assert_same_rows, run_reference_query


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_missing_markers_are_matched_exactly(spark):
    cases = dict.fromkeys([None, *cells.MISSING_MARKERS]) | {
        value: value for value in (" ", "NA ", "none", "NA,NULL")
    }
    assert evaluate(spark, cells.as_text, cases) == cases


def test_number_parsing(spark):
    valid = {
        "24": 24,
        " 24.0\t": 24,
        "+24.0": 24,
        "1.2E4": 12_000,
        "3.": 3,
        ".5": 0.5,
        "-1\n": -1,
        "053.5": 53.5,
    }
    invalid = [
        "$24",
        "1,204",
        "4f",
        "5d",
        "0x1p3",
        "inf",
        "Infinity",
        "NaN",
        "1e999",
        "-1e999",
        ".",
        "1e",
        "1 2",
    ]
    cases = valid | dict.fromkeys([*invalid, "\xa05", "\x015", "٣", "", None])
    assert evaluate(spark, cells.as_number, cases) == cases


def test_timestamp_parsing(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "\t2024-03-14T23:59:59 ": datetime(2024, 3, 14, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "1582-10-10": datetime(1582, 10, 10),
    }
    invalid_dates = [
        "2023-02-29",
        "14/03/2024",
        "2024-3-14",
        "2024",
        "0000-01-01",
        "now",
        None,
    ]
    invalid_times = [
        f"2024-03-14{suffix}"
        for suffix in (
            " 24:00:00",
            " 10:00:60",
            " 10:00",
            "T10:00:00Z",
            "  10:00:00",
            "T",
        )
    ]
    cases = valid | dict.fromkeys(invalid_dates + invalid_times)
    assert evaluate(spark, cells.as_timestamp, cases) == cases


def test_normalization(spark):
    cases = {
        None: "",
        "Great!! See HTTPS://x.example/a?b=1 now": "great see now",
        "<b>Don't</b> buy": "don t buy",
        "Crème &amp;": "cr me amp",
        "WWW.x.example\xa0kept": "kept",
        "a <b\rc> d": "a d",
        "a <b\nc> d": "a b c d",
        "I <3 it, 5 > 4": "i 4",
        "so <3 <3 $1\n<i>nice": "so 3 3 1 nice",
        "<a href='http://x.example'>link</a> end": "a href end",
        "awww.so cute": "a cute",
        "http:// and www. stay": "http and www stay",
        "\u212aelvin \u0130s": "kelvin i s",
        " two  spaces ! ": "two spaces",
    }
    assert evaluate(spark, text.normalize_text, cases) == cases
    assert (
        evaluate(
            spark, lambda value: text.normalize_text(text.normalize_text(value)), cases
        )
        == cases
    )


TEXT_FRAGMENTS = [
    "<",
    ">",
    "\n",
    "\r",
    " ",
    "  ",
    "\xa0",
    "\u2003",
    "\u200b",
    "www.",
    "Http://",
    "s",
    "A",
    "7",
    "é",
    "😍",
    "$1",
]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=100,
        max_size=150,
    )
)
def test_normalization_matches_reference_sql(spark, tmp_path_factory, texts):
    dataset_dir = write_shop_dataset(
        tmp_path_factory.mktemp("texts"),
        raw_reviews=[{"review_text": value} for value in texts],
    )
    assert_same_rows(
        normalize_review_text(spark, dataset_dir),
        run_reference_query("normalize_review_text", dataset_dir),
    )


def test_normalization_handles_unclosed_brackets_in_linear_time(spark):
    start_time = time.monotonic()
    assert list(
        evaluate(spark, text.normalize_text, ["<" * 2_000_000 + "end"]).values()
    ) == ["end"]
    assert time.monotonic() - start_time < 60


def test_word_counts_tokens_and_bigrams(spark):
    texts = ["", "a b", "one", "it s a dud dud"]
    assert list(evaluate(spark, text.word_count, texts).values()) == [0, 2, 1, 5]
    assert list(evaluate(spark, text.tokens, texts).values()) == [
        [],
        [],
        ["one"],
        ["it", "dud", "dud"],
    ]
    bigrams = evaluate(spark, lambda value: text.bigrams(text.tokens(value)), texts)
    assert list(bigrams.values()) == [[], [], [], ["it dud", "dud dud"]]


@pytest.mark.parametrize(
    ("rule", "cases"),
    [
        (
            scores.negative_label,
            [
                (2.9, 1.0, 1),
                (3.0, None, 0),
                (5.0, 0.0, 1),
                (1.0, None, 1),
                (4.0, 2.0, 0),
            ],
        ),
        (
            scores.risk_flag,
            [
                (0.25, -0.25, "High"),
                (0.25 - 1e-15, -0.25 + 1e-15, "High"),
                (0.25, -0.24, "Medium"),
                (0.24, -0.25, "Medium"),
                (0.15, 1.0, "Medium"),
                (0.0, -0.15, "Medium"),
                (0.14, -0.14, "Low"),
                (0.3, None, "Medium"),
                (None, None, "Low"),
            ],
        ),
    ],
)
def test_scoring_rules_at_boundary_values(spark, rule, cases):
    df = spark.createDataFrame(
        [case[:2] for case in cases], "first double, second double"
    )
    assert [
        tuple(row)
        for row in df.select("*", rule(F.col("first"), F.col("second"))).collect()
    ] == cases
