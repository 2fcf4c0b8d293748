"""Shared base for streaming jobs: an inbox of review files, a checkpoint and an output table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfpulse import schemas
from shelfpulse.operators.reviews import deduplicate_reviews, usable_reviews
from shelfpulse.runtime import filesystem
from shelfpulse.runtime.session import session_defaults
from shelfpulse.sources.stored import BatchFolders
from shelfpulse.streaming.cleaning import read_raw_review_stream, read_new_reviews

# State grows with every review, so use RocksDB: it keeps state on disk and uploads only each batch's new files.
# The store is reopened for every input batch, so changelog checkpointing would replay all earlier keys each time.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
}


def has_checkpoint(spark: SparkSession, job_dir: str) -> bool:
    """Return whether a job has a checkpoint in ``job_dir``. Once it does, its model must not change."""
    return filesystem.exists(spark, f"{job_dir}/checkpoint")


def _await_and_stop(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


class ReviewStreamJob(ABC):
    """Incrementally updates a table in ``job_dir`` with the reviews that arrive in ``inbox``.

    A job restarted on the same directory resumes from its checkpoint without losing or
    duplicating reviews.
    """

    # Clean review columns required by the job; the rest are pruned before the shuffle.
    review_columns: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, inbox: str, job_dir: str) -> None:
        self.spark, self.inbox = spark, inbox
        self.table_path = f"{job_dir}/table"
        self.checkpoint_path = f"{job_dir}/checkpoint"
        self.state_path = f"{job_dir}/state"
        self._staged_path = f"{job_dir}/staged"
        self._columns = {"review_key": "binary"} | {
            name: schemas.CLEAN_REVIEWS[name] for name in self.review_columns
        }
        self._staged = BatchFolders(spark, self._staged_path, self._columns)

    def _slimmed(self, usable_reviews: DataFrame) -> DataFrame:
        """Prune values the job does not need from the usable reviews. A no-op by default."""
        return usable_reviews

    @abstractmethod
    def _writer(self, reviews: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to the clean review stream and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed batch."""

    def start(
        self, interval: str | None = None, max_batch_bytes: int | None = None
    ) -> StreamingQuery:
        """Start a query that polls for files every ``interval`` or, if unset, processes available files and stops.

        ``max_batch_bytes`` commits a backlog in micro-batches of about that size without affecting the result.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            is_new = not self._staged.is_finished(batch_id)
            if is_new:
                self._staged.write(
                    deduplicate_reviews(self._slimmed(usable_reviews(batch_df))),
                    batch_id,
                )
            new_reviews = read_new_reviews(
                batch_df.sparkSession, self._staged_path, self._columns, max_batch_bytes
            )
            self._update_table(new_reviews)
            if is_new:
                filesystem.delete_folder(self.spark, self._staged.folder(batch_id))

        writer = read_raw_review_stream(
            self.spark, self.inbox
        ).writeStream.foreachBatch(process_batch)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", self.checkpoint_path).start()

    def _update_table(self, reviews: DataFrame) -> None:
        writer = (
            self._writer(reviews)
            .trigger(availableNow=True)
            .option("checkpointLocation", self.state_path)
        )
        with session_defaults(reviews.sparkSession, STATE_SETTINGS):
            query = writer.start()
        _await_and_stop(query)

    def catch_up(self) -> None:
        """Process all available files, blocking until done."""
        _await_and_stop(self.start())
