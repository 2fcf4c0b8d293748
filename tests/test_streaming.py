"""Tests for streaming jobs across micro-batches, restarts and lost commits. All review texts are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfpulse.models.sentiment import SentimentModel
from shelfpulse.models.topic_reports import topic_counts
from shelfpulse.models.topics import TopicModel
from shelfpulse.operators.reviews import dated_reviews
from shelfpulse.queries import streams
from shelfpulse.queries.inputs import ShopDataset
from shelfpulse.sources.stored import UpsertTable
from shelfpulse.streaming import jobs
from shelfpulse.streaming.base import STATE_SETTINGS
from shelfpulse.streaming.replay import Inbox, split_by_ingest_order, replay
from tests.builders import LARGE_INPUT_SETTINGS, settings, table, write_shop_dataset
from tests.comparison import assert_same_rows, run_reference_query


def simulate_crash_before_commit(job, batch_id):
    """Delete a batch's checkpoint commit files to simulate a crash between writing its output and committing."""
    for filename in (str(batch_id), f".{batch_id}.crc"):
        Path(job.checkpoint_path, "commits", filename).unlink()


def test_replay_resumes_after_partially_written_input_batch(
    spark, awkward_dir, tmp_path
):
    raw_df = ShopDataset(spark, awkward_dir).raw_reviews()
    job = jobs.CleanReviewsJob(spark, f"{tmp_path}/inbox", str(tmp_path))
    first_batch, _, last_batch = split_by_ingest_order(raw_df, 3)
    replay(first_batch, job, min_deliveries=1)
    Inbox(spark, job.inbox).deliver(last_batch)
    (tmp_path / "inbox" / "batch=1" / "_SUCCESS").unlink()

    assert_same_rows(
        replay(raw_df, job, min_deliveries=1),
        run_reference_query("clean_reviews", awkward_dir),
    )
    assert spark.read.parquet(job.inbox).count() == raw_df.count()


def test_backlog_is_processed_in_micro_batches_and_keeps_earliest_duplicate(
    spark, awkward_dir, tmp_path
):
    job = jobs.CleanReviewsJob(spark, f"{tmp_path}/inbox", str(tmp_path))
    for batch_df in reversed(
        split_by_ingest_order(ShopDataset(spark, awkward_dir).raw_reviews(), 4)
    ):
        Inbox(spark, job.inbox).deliver(batch_df)
    with settings(spark, LARGE_INPUT_SETTINGS):
        job.start(max_batch_bytes=1).awaitTermination()
    assert Path(job.state_path, "commits", "3").exists()
    assert_same_rows(job.result(), run_reference_query("clean_reviews", awkward_dir))
    assert not list((tmp_path / "staged").iterdir())


def test_failure_between_upsert_and_commit_does_not_double_count(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def upsert_then_fail(
        table, changes_df, batch_id, original_upsert=UpsertTable.upsert
    ):
        original_upsert(table, changes_df, batch_id)
        raise RuntimeError("stopped")

    shop = ShopDataset(spark, awkward_dir)
    job = jobs.BrandDailyFeedbackJob(
        spark, f"{tmp_path}/inbox", str(tmp_path), shop.listed_products()
    )
    first_batch, second_batch = split_by_ingest_order(shop.raw_reviews(), 2)
    replay(first_batch, job, min_deliveries=1)
    Inbox(spark, job.inbox).deliver(second_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        job.catch_up()
    job.catch_up()
    assert_same_rows(
        job.result(), run_reference_query("stream_brand_daily_feedback", awkward_dir)
    )


def test_running_job_emits_and_retracts_alert(spark, tmp_path):
    def make_reviews(ingest_orders, rating):
        rows = [
            {"ingest_order": i, "rating": rating, "review_text": f"review number {i}"}
            for i in ingest_orders
        ]
        return table(spark, "raw_reviews", rows).coalesce(1)

    job = jobs.NegativeAlertsJob(spark, f"{tmp_path}/inbox", str(tmp_path))
    inbox = Inbox(spark, job.inbox)
    inbox.deliver(
        make_reviews(range(2), "1").unionByName(make_reviews(range(2, 8), "5"))
    )
    query = job.start(interval="100 milliseconds")
    try:
        assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)
        query.processAllAvailable()
        mondays = [
            date(2024, 2, 19),
            date(2024, 2, 26),
            date(2024, 3, 4),
            date(2024, 3, 11),
        ]
        assert sorted(map(tuple, job.result().collect())) == [
            ("P1", monday, 8, 2, 0.25) for monday in mondays
        ]
        inbox.deliver(make_reviews([8], "5"))
        # The first call may return after an inbox poll that started before the new batch was written.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().count() == 0


def test_streaming_scores_match_batch_scores_and_restart_reuses_model(
    spark, awkward_dir, tmp_path
):
    streams.stream_score_reviews(spark, awkward_dir, str(tmp_path))
    model_path = tmp_path / "score_stream" / "model"
    model_files = set(model_path.rglob("*"))
    actual = streams.stream_score_reviews(spark, awkward_dir, str(tmp_path))
    assert set(model_path.rglob("*")) == model_files
    expected = SentimentModel.load(spark, str(model_path)).score(
        ShopDataset(spark, awkward_dir).reviews()
    )
    assert_same_rows(actual, expected.select(*jobs.SCORED_REVIEWS_SCHEMA))


def test_streaming_topic_counts_match_batch_counts(spark, awkward_dir, tmp_path):
    actual = streams.stream_complaint_topics(spark, awkward_dir, str(tmp_path))
    model = TopicModel.load(spark, f"{tmp_path}/topic_stream/model")
    month = F.trunc("review_day", "month").alias("month_start")
    assert_same_rows(
        actual,
        topic_counts(
            model, dated_reviews(ShopDataset(spark, awkward_dir).reviews()), month
        ),
    )
    n_complaints = sum(
        run_reference_query("dated_reviews", awkward_dir)["negative"].to_pylist()
    )
    assert actual.agg(F.sum("n_reviews")).first()[0] == n_complaints


@pytest.mark.parametrize(
    "products", [[], [{"product_id": "P2"}]], ids=["no_catalogue", "one_brand"]
)
def test_batches_that_update_no_daily_aggregates_still_commit(
    spark, tmp_path, products
):
    reviews = [
        {"product_id": product_id}
        for product_id in ("P1", "P1", "P2", "P2", "P2", "P2", "P1", "P1", "P1")
    ]
    data_dir = write_shop_dataset(tmp_path, raw_products=products, raw_reviews=reviews)
    actual = streams.stream_brand_daily_feedback(spark, data_dir)
    assert_same_rows(
        actual, run_reference_query("stream_brand_daily_feedback", data_dir)
    )
