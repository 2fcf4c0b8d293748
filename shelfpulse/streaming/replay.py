"""Backfill a streaming job from a table of historical review records."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse import schemas
from shelfpulse.runtime.scratch import materialize, scratch_scope
from shelfpulse.runtime.session import session_defaults
from shelfpulse.sources.stored import BatchFolders
from shelfpulse.streaming.base import ReviewStreamJob

MIN_DELIVERIES = 3
MAX_FILE_RECORDS = 50_000

# Maximum number of records per task in one batch.
MAX_TASK_RECORDS = 500_000

# Every delivery reloads the accumulated state, so larger tables get more tasks rather than more deliveries.
# Scanning a table this many times is also cheaper than materializing it.
FEW_DELIVERIES = 4

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


class Inbox:
    """The producer side of a job's inbox, with one directory per delivery.

    Deliveries are not atomic: files appear one by one. Deliver between job runs to guarantee a single micro-batch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folders = BatchFolders(spark, path, schemas.RAW_REVIEWS)

    def deliver(self, raw_reviews: DataFrame) -> None:
        """Write review records as the next delivery, overwriting any incomplete attempt."""
        schemas.require_columns(reviews=(raw_reviews.columns, schemas.RAW_REVIEWS))
        records = raw_reviews.select(
            *(
                F.col(name).cast(data_type)
                for name, data_type in schemas.RAW_REVIEWS.items()
            )
        )
        batch_id = max(self._folders.finished(), default=-1) + 1
        self._folders.write(records, batch_id, maxRecordsPerFile=MAX_FILE_RECORDS)

    def undelivered(self, raw_reviews: DataFrame) -> DataFrame:
        """Return the records above the ``ingest_order`` high-water mark of the completed deliveries."""
        batch_ids = self._folders.finished()
        high_water_mark = (
            self._folders.read(batch_ids).agg(F.max("ingest_order")).first()[0]
            if batch_ids
            else None
        )
        return (
            raw_reviews
            if high_water_mark is None
            else raw_reviews.filter(F.col("ingest_order") > high_water_mark)
        )


def _range_index(lower_bounds: Sequence[int], first: int = 0) -> Column:
    """Binary-search the sorted ``lower_bounds`` for each record's range index; values below them all get ``first``."""
    mid = len(lower_bounds) // 2
    if mid == 0:
        return F.lit(first)
    left = _range_index(lower_bounds[:mid], first)
    right = _range_index(lower_bounds[mid:], first + mid)
    return F.when(F.col("ingest_order") < lower_bounds[mid], left).otherwise(right)


def _stretch(
    raw_reviews: DataFrame, lower_bounds: Sequence[int], index: int
) -> DataFrame:
    """Return the records whose :func:`_range_index` is ``index``, using filters that allow predicate pushdown."""
    order = F.col("ingest_order")
    filtered = (
        raw_reviews.filter((order >= lower_bounds[index]) | order.isNull())
        if index
        else raw_reviews
    )
    return (
        filtered.filter(order < lower_bounds[index + 1])
        if index + 1 < len(lower_bounds)
        else filtered
    )


def split_by_ingest_order(raw_reviews: DataFrame, n: int) -> list[DataFrame]:
    """Split the table into at most ``n`` ascending ``ingest_order`` ranges of roughly equal size.

    Up to ``FEW_DELIVERIES`` ranges are read directly. More are materialized in one pass, partitioned by range.
    """
    quantiles = [i / n for i in range(n)]
    lower_bounds = sorted(
        set(
            raw_reviews.agg(
                F.percentile_approx("ingest_order", quantiles, 100 * n)
            ).first()[0]
            or [0]
        )
    )
    if len(lower_bounds) <= FEW_DELIVERIES:
        return [
            _stretch(raw_reviews, lower_bounds, i) for i in range(len(lower_bounds))
        ]
    materialized = materialize(
        raw_reviews.withColumn("stretch_no", _range_index(lower_bounds)),
        partition_by=["stretch_no"],
    )
    return [
        materialized.filter(F.col("stretch_no") == i).drop("stretch_no")
        for i in range(len(lower_bounds))
    ]


def replay(
    raw_reviews: DataFrame, job: ReviewStreamJob, min_deliveries: int = MIN_DELIVERIES
) -> DataFrame:
    """Backfill a job with the records it has not yet received and return its result.

    Each delivery is one micro-batch, for which the job resumes from its checkpoint as it would
    under a scheduler. The number of state partitions is fixed when a stream first starts; unless the
    session sets ``spark.sql.shuffle.partitions``, it is derived from the table size and core count.
    """
    spark = job.spark
    inbox = Inbox(job.spark, job.inbox)
    pending = inbox.undelivered(raw_reviews)
    n_records = pending.count()
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = n_cores * max(
        1, math.ceil(n_records / (n_cores * FEW_DELIVERIES * MAX_TASK_RECORDS))
    )
    with session_defaults(
        spark, {_SHUFFLE_PARTITIONS_SETTING: str(n_partitions)}
    ), scratch_scope(spark):
        records_per_batch = (
            int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)) * MAX_TASK_RECORDS
        )
        for delivery in split_by_ingest_order(
            pending, max(min_deliveries, math.ceil(n_records / records_per_batch))
        ):
            inbox.deliver(delivery)
            job.catch_up()
    return job.result()
