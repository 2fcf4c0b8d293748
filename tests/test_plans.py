"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from shelfpulse.operators import features, ranking, reviews, terms, trends


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def cleaned(spark, data_dir):
    return reviews.clean_reviews(spark.read.parquet(f"{data_dir}/raw_reviews.parquet"))


def test_cleaning_uses_one_shuffle_and_no_python_udfs(plan_of, cleaned):
    plan = plan_of(cleaned)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_partial_deduplication_runs_before_shuffle(plan_of, cleaned):
    assert re.search(
        r"row_number\(\), 1, Partial.*\) Exchange", plan_of(cleaned), re.DOTALL
    )


def test_both_salted_ranking_stages_apply_limit_before_shuffle(plan_of, cleaned):
    plan = plan_of(
        ranking.salted_top_per_group(cleaned, ["negative"], ["ingest_order"], 100)
    )
    assert plan.count("row_number(), 100, Partial") == 2


def test_text_is_normalized_once(plan_of, cleaned):
    assert plan_of(cleaned).count("https?://") == 1


def test_review_stats_prunes_unused_columns_and_does_not_shuffle_text(plan_of, cleaned):
    plan = plan_of(features.review_stats(cleaned))
    read_schema = re.search(r"ReadSchema: (.*)", plan).group(1)
    assert not any(
        name in read_schema
        for name in ("review_title", "product_name", "submission_time")
    )
    assert all(
        "review_text" not in columns
        for columns in re.findall(r"Exchange\nInput (.*)", plan)
    )


def test_window_functions_run_after_monthly_aggregation(plan_of, cleaned):
    plan_tree = plan_of(trends.monthly_product_feedback(cleaned)).split("\n\n")[0]
    assert re.search(
        r"Window .*Sort .*Exchange .*HashAggregate .*Exchange .*HashAggregate",
        plan_tree,
        re.DOTALL,
    )


def test_vocabulary_uses_one_scan_and_no_global_sort(plan_of, cleaned):
    plan = plan_of(terms.build_sentiment_vocabulary(cleaned))
    assert plan.count("ReadSchema") == 1
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_word_count_does_not_split_text(plan_of, cleaned):
    assert "split(" not in plan_of(features.review_stats(cleaned))
