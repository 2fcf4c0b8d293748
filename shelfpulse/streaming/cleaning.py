"""Clean a stream of review records in two steps, both of which run entirely in the JVM.

Spark's streaming deduplication keeps whichever duplicate it sees first, and a stream cannot be sorted. Each input batch
is therefore deduplicated first, keeping the earliest record per review, and staged. Staged batches have no duplicates,
so a stateful stream can read them in micro-batches of any size and only has to drop reviews seen in earlier batches.

As long as batches arrive in ``ingest_order``, the result matches cleaning all records in a single batch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfpulse import schemas
from shelfpulse.runtime import filesystem


def read_raw_review_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream raw reviews from the Parquet files under ``inbox``. Each micro-batch reads all available files."""
    filesystem.require_paths(spark, [inbox])
    return (
        spark.readStream.schema(schemas.to_ddl(schemas.RAW_REVIEWS))
        .option("recursiveFileLookup", True)
        .parquet(inbox)
    )


def read_new_reviews(
    spark: SparkSession,
    staged_path: str,
    columns: Mapping[str, str],
    max_bytes: int | None,
) -> DataFrame:
    """Stream staged reviews, deduplicated by ``review_key``, reading about ``max_bytes`` per trigger.

    The state holds one 32-byte key per review. There is deliberately no watermark: duplicates can
    arrive arbitrarily late, and late reviews must not be dropped.
    """
    reader = spark.readStream.schema(schemas.to_ddl(columns))
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(staged_path).dropDuplicates(["review_key"]).drop("review_key")
