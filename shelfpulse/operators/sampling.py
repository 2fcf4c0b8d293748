"""Deterministic splits, folds and samples of exact size.

``randomSplit`` and ``sample`` give approximate sizes and depend on the physical data layout. Here a
seeded hash of a unique key defines a random order, and two passes over a narrow projection find the
boundary rows at the split points. Each row is assigned by comparison with those boundaries, so the
full table is never sorted or shuffled. Inputs are read three times, so pass materialized tables.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

SEED = 42
TEST_FRACTION = Fraction(1, 5)
TRAIN, TEST = "train", "test"

# The hash histogram has 2**16 buckets per class; only buckets that contain a split point are sorted.
BUCKET_BITS = 16


class _RandomOrder:
    """A seeded random ordering of rows within each class of a 0/1 label. Without a label, all rows are class 0."""

    def __init__(self, df: DataFrame, key: str, label: str | None, seed: int) -> None:
        self._key_type = df.schema[key].dataType
        self._class = (F.col(label).eqNullSafe(1) if label else F.lit(False)).cast(
            "int"
        )
        key_hash = F.xxhash64(F.lit(seed), key)
        self._ticket = F.struct(key_hash.alias("draw"), F.col(key).alias("key"))
        self._tickets = df.select(
            self._class.alias("label"),
            F.shiftright(key_hash, 64 - BUCKET_BITS).alias("bucket"),
            self._ticket.alias("ticket"),
        )
        histogram = (
            self._tickets.groupBy("label", "bucket").count().toArrow().to_pandas()
        )
        self._running_counts = {
            int(label_value): buckets.set_index("bucket")["count"].sort_index().cumsum()
            for label_value, buckets in histogram.groupby("label")
        }

    def size(self, label: int = 0) -> int:
        """Return the number of rows in a class."""
        return (
            int(self._running_counts[label].iloc[-1])
            if label in self._running_counts
            else 0
        )

    def pile(self, split_points: Mapping[int, Sequence[int]]) -> Column:
        """Return each row's zero-based split index, given each class's split points as row offsets."""
        split_index = F.lit(0)
        for row in self._rows_after(split_points):
            boundary = F.struct(
                F.lit(row.ticket.draw).cast("long").alias("draw"),
                F.lit(row.ticket.key).cast(self._key_type).alias("key"),
            )
            split_index += F.when(
                (self._class == row.label) & (self._ticket >= boundary), 1
            ).otherwise(0)
        return split_index

    def _rows_after(self, split_points: Mapping[int, Sequence[int]]) -> list[Row]:
        """Collect the first row after each split point, skipping points with no rows after them."""
        locations = [
            self._address(label, offset)
            for label in split_points
            for offset in split_points[label]
            if offset < self.size(label)
        ]
        if not locations:
            return []
        _, buckets, ranks = zip(*locations)
        descending_window = Window.partitionBy("label", "bucket").orderBy(
            F.desc("ticket")
        )
        candidates = (
            self._tickets.filter(F.col("bucket").isin(*buckets))
            .withColumn("place", F.row_number().over(descending_window))
            .filter(F.col("place").isin(*ranks))
        )
        rows_by_location = {
            (row.label, row.bucket, row.place): row for row in candidates.collect()
        }
        return [rows_by_location[location] for location in locations]

    def _address(self, label: int, offset: int) -> tuple[int, int, int]:
        """Return the class, bucket and descending in-bucket rank of the row at zero-based ``offset`` in its class."""
        running_counts = self._running_counts[label]
        index = running_counts.searchsorted(offset, side="right")
        return (
            label,
            int(running_counts.index[index]),
            int(running_counts.iloc[index]) - offset,
        )


def holdout_split(
    df: DataFrame,
    key: str,
    label: str | None = None,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name``: 'test' for exactly ``test_fraction`` of the rows, rounded up, and 'train' for the rest.

    With a 0/1 ``label``, the split is stratified: the test set preserves the overall class balance
    up to rounding. A class with exactly one row cannot be in both sets and raises ``ValueError``.
    """
    random_order = _RandomOrder(df, key, label, seed)
    n_ones = random_order.size(1)
    n_rows = random_order.size(0) + random_order.size(1)
    if label and 1 in (n_ones, n_rows - n_ones):
        raise ValueError(
            f"Cannot keep the balance of '{label}' in a split: a class has only one row"
        )
    n_test = math.ceil(n_rows * test_fraction)
    n_test_ones = math.floor(Fraction(n_test * n_ones, max(n_rows, 1)) + Fraction(1, 2))
    split_index = random_order.pile({0: [n_test - n_test_ones], 1: [n_test_ones]})
    return df.withColumn("split_name", F.when(split_index == 0, TEST).otherwise(TRAIN))


def training_rows(split_df: DataFrame) -> DataFrame:
    """Return the 'train' rows of a holdout split."""
    return split_df.filter(F.col("split_name") == TRAIN)


def holdout_rows(split_df: DataFrame) -> DataFrame:
    """Return the 'test' rows of a holdout split."""
    return split_df.filter(F.col("split_name") == TEST)


def assign_folds(
    df: DataFrame, key: str, n_folds: int, label: str | None = None, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold``. Fold sizes differ by at most one, per class if stratified by a 0/1 ``label``."""
    random_order = _RandomOrder(df, key, label, seed)
    split_points = {
        label_value: [
            random_order.size(label_value) * fold // n_folds
            for fold in range(1, n_folds)
        ]
        for label_value in (0, 1)
    }
    return df.withColumn("fold", random_order.pile(split_points))


def sample_at_most(df: DataFrame, key: str, n: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or return all rows if there are at most ``n``."""
    return df.filter(_RandomOrder(df, key, None, seed).pile({0: [n]}) == 0)
