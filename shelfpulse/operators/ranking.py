"""Rank rows within groups or globally, without sending an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.operators.joins import join_lookup
from shelfpulse.runtime.scratch import materialize

Ordering = Sequence[Column | str]

SALT_BUCKETS_PER_GROUP = 1_024


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies a limit of up to 1,000 both before and after the shuffle, so even the
    largest group shuffles only ``n`` rows per input partition.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def salted_top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, n: int
) -> DataFrame:
    """Apply :func:`top_per_group` in two stages, for groups that span every partition of a large table.

    Each group is salted by input partition and ranked within each salt bucket first, so the final
    task for a group receives a bounded number of rows regardless of the partition count.
    """
    salted = df.withColumn("_salt", F.spark_partition_id() % SALT_BUCKETS_PER_GROUP)
    top_per_salt = top_per_group(salted, [*keys, "_salt"], order_by, n, "_place").drop(
        "_salt", "_place"
    )
    return top_per_group(top_per_salt, keys, order_by, n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Return the first row of each group. Null keys form their own group."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def with_global_row_number(
    df: DataFrame, order_by: Ordering, rank_col: str = "place"
) -> DataFrame:
    """Add a global row number starting at 1. ``order_by`` must define a total order.

    Sorting range-partitions the data. Rows are numbered within each partition, then shifted by a
    per-partition offset that accounts for the rows in preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_stretch": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy("_stretch").agg(
        F.count("*").alias("n_rows"), F.max("_position").alias("last")
    )
    partition_stats = partition_stats.toArrow().sort_by("_stretch")
    offsets = pa.table(
        {
            "_stretch": partition_stats["_stretch"],
            "_shift": partition_stats["n_rows"].to_numpy().cumsum()
            - partition_stats["last"].to_numpy(),
        }
    )
    joined = sorted_df.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), "_stretch"
    )
    return joined.select(
        *df.columns, (F.col("_position") + F.col("_shift")).alias(rank_col)
    )


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, rank_col: str = "place"
) -> DataFrame:
    """Number the rows of each group from 1, for groups of any size. The keys must not be null."""
    ranked = with_global_row_number(df, [*keys, *order_by], "_overall")
    group_starts = ranked.groupBy(*keys).agg(F.min("_overall").alias("_start"))
    group_row_number = F.col("_overall") - F.col("_start") + 1
    return join_lookup(ranked, group_starts, keys, "inner").select(
        *df.columns, group_row_number.alias(rank_col)
    )


def with_running_total(
    df: DataFrame, order_by: Ordering, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the inclusive running sum of ``value_col`` over a total order, using partition offsets."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_stretch", F.spark_partition_id())
    )
    partition_sums = sorted_df.groupBy("_stretch").agg(F.sum(value_col).alias("sum"))
    offsets = partition_sums.select(
        "_stretch",
        (F.sum("sum").over(Window.orderBy("_stretch")) - F.col("sum")).alias("_shift"),
    )
    partition_running_sum = F.sum(value_col).over(
        Window.partitionBy("_stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = sorted_df.join(F.broadcast(offsets), "_stretch")
    return joined.select(
        *df.columns, (partition_running_sum + F.col("_shift")).alias(output_col)
    )
