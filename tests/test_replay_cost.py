"""Tests that per-record backfill cost does not grow with table size. The review texts are synthetic."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from shelfpulse.streaming import jobs, replay
from tests.builders import settings, table


def make_numbered_reviews(spark, n):
    return table(
        spark,
        "raw_reviews",
        [{"review_text": f"review number {i % 5}"} for i in range(n)],
    )


@pytest.mark.parametrize("n", [1, 3])
def test_small_batch_count_skips_materialization_and_yields_same_batches(
    spark, monkeypatch, n
):
    records = spark.range(30, numPartitions=2).selectExpr(
        "id", "nullif(id % 20, 7) AS ingest_order"
    )
    lazy_batches = replay.split_by_ingest_order(records, n)
    assert not any(batch.inputFiles() for batch in lazy_batches)
    monkeypatch.setattr(replay, "FEW_DELIVERIES", 0)
    materialized_batches = [
        sorted(batch.collect()) for batch in replay.split_by_ingest_order(records, n)
    ]
    assert [sorted(batch.collect()) for batch in lazy_batches] == materialized_batches
    assert (len(materialized_batches), sum(map(len, materialized_batches))) == (n, 30)


def test_large_table_scales_task_count_not_batch_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "MAX_TASK_RECORDS", 1)
    job = Mock(spark=spark, inbox=f"{tmp_path}/inbox")
    n_records = 8 * spark.sparkContext.defaultParallelism
    n_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.unset("spark.sql.shuffle.partitions")
    try:
        replay.replay(make_numbered_reviews(spark, n_records), job)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", n_partitions)
    assert job.catch_up.call_count == 4
    assert spark.read.parquet(job.inbox).count() == n_records


def test_resumed_job_uses_state_snapshots_instead_of_changelogs(spark, tmp_path):
    job = jobs.CleanReviewsJob(spark, f"{tmp_path}/inbox", str(tmp_path))
    with settings(
        spark,
        {
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
        },
    ):
        replay.replay(make_numbered_reviews(spark, 3), job, min_deliveries=1)
    assert (
        replay.replay(make_numbered_reviews(spark, 12), job, min_deliveries=1).count()
        == 5
    )
    assert list(Path(job.state_path, "state").rglob("2.zip"))
    assert not list(Path(job.state_path, "state").rglob("2.changelog"))
