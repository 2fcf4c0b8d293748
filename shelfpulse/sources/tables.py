"""Read input tables from Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.runtime import filesystem

# Spark's minimum split size for a file scan.
MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Minimum amount of compressed review text that justifies a separate cleaning task.
MIN_TEXT_TASK_BYTES = 256 * 1024


def read_review_table(spark: SparkSession, path: str) -> DataFrame:
    """Read review records, repartitioning if the table is too small for the scan to use all cores.

    Text cleaning costs far more than reading. A table with a few splits per core is not repartitioned.
    """
    reviews = spark.read.parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    n_bytes = filesystem.get_size_bytes(spark, path)
    n_tasks = min(n_cores, n_bytes // MIN_TEXT_TASK_BYTES)
    if (
        n_tasks < 2
        or n_bytes >= n_cores * MIN_SPLIT_BYTES
        or "ingest_order" not in reviews.columns
    ):
        return reviews
    return reviews.repartition(n_tasks, "ingest_order")
