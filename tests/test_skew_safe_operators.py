"""Skew-safe joins, ranking, medians and splits, checked against reference implementations on skewed data."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfpulse.operators import joins, medians, ranking, sampling
from tests.builders import LARGE_INPUT_SETTINGS, settings
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 3,000 rows, about half with key 0 and a tenth with a null key."""
    row_id = F.col("id")
    return spark.range(3_000).withColumn(
        "key", F.when(row_id % 2 == 0, 0).when(row_id % 10 != 1, row_id % 97)
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(60).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    salted_df = joins.salted_join(skewed, lookup, ["key"], how, rows_per_salt=50)
    assert_same_rows(salted_df, skewed.join(lookup, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, lookup):
    with settings(spark, LARGE_INPUT_SETTINGS):
        salted_df = joins.salted_join(skewed, lookup, ["key"], "left", rows_per_salt=20)
        partition_sizes = Counter(
            row.task
            for row in salted_df.withColumn("task", F.spark_partition_id()).collect()
        )
    assert max(partition_sizes.values()) < 0.35 * 3_000


def test_lookup_is_broadcast_only_below_size_limit(
    spark, skewed, lookup, capsys, monkeypatch
):
    with settings(spark, LARGE_INPUT_SETTINGS):
        joins.join_lookup(skewed, lookup, ["key"]).explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
        sort_merge_df = joins.join_lookup(skewed, lookup, ["key"])
        sort_merge_df.explain()
        assert "SortMergeJoin" in capsys.readouterr().out
        assert_same_rows(sort_merge_df, skewed.join(lookup, "key", "left"))


@pytest.mark.parametrize("n", [3, 1_200])
def test_salted_top_per_group_matches_unsalted(skewed, n):
    order_by = [F.xxhash64("id")]
    assert_same_rows(
        ranking.salted_top_per_group(skewed, ["key"], order_by, n),
        ranking.top_per_group(skewed, ["key"], order_by, n),
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark, skewed):
    with settings(spark, LARGE_INPUT_SETTINGS):
        numbered_rows = ranking.with_global_row_number(
            skewed, [F.desc_nulls_last("key"), "id"]
        ).collect()
    sorted_rows = sorted(
        numbered_rows, key=lambda row: (row.key is None, -(row.key or 0), row.id)
    )
    assert [row.place for row in sorted_rows] == list(range(1, 3_001))


@pytest.mark.parametrize(
    "values", [[1, 2, 4, 5, None], [7], [1, 9], [3, 3, 3, 8], [None]]
)
def test_column_medians_on_small_inputs(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "value bigint")
    non_null = [value for value in values if value is not None]
    assert medians.column_medians(df, ["value"]) == {
        "value": statistics.median(non_null) if non_null else None
    }


def test_medians_are_exact_when_quantile_sketch_is_approximate(spark):
    df = spark.range(0, 400_000, numPartitions=8).select(
        F.least(F.col("id") % 10, F.lit(2)).alias("group"),
        F.exp(F.xxhash64("id") / 2**62).alias("value"),
    )
    pandas_df = df.toArrow().to_pandas()
    assert medians.column_medians(df, ["value"])["value"] == pandas_df["value"].median()
    medians_by_group = dict(
        medians.group_medians(df, ["group"], "value", "median").collect()
    )
    assert medians_by_group == pandas_df.groupby("group")["value"].median().to_dict()


def make_labelled_df(spark, n_rows, n_ones):
    return spark.range(n_rows).withColumn("label", (F.col("id") < n_ones).cast("int"))


@pytest.mark.parametrize(
    ("n_rows", "n_ones", "test_ones"),
    [
        (4, 2, 1),
        (11, 2, 1),
        (20, 2, 0),
        (9, 0, 0),
        (9, 9, 2),
        (200_001, 50_000, 10_000),
    ],
)
def test_stratified_split_has_exact_class_sizes(spark, n_rows, n_ones, test_ones):
    test_df = sampling.holdout_rows(
        sampling.holdout_split(make_labelled_df(spark, n_rows, n_ones), "id", "label")
    )
    assert tuple(test_df.agg(F.count("*"), F.sum("label")).first()) == (
        math.ceil(n_rows / 5),
        test_ones,
    )


def test_stratified_split_rejects_single_row_class(spark):
    with pytest.raises(ValueError, match="only one row"):
        sampling.holdout_split(make_labelled_df(spark, 10, 1), "id", "label")


def test_split_depends_on_seed_not_row_order_or_partitioning(spark):
    keys = [(None,), *((f"P{i}",) for i in range(499))]

    def get_holdout_keys(rows, n_partitions, seed):
        df = spark.createDataFrame(rows, "key string").repartition(n_partitions)
        return {
            row.key
            for row in sampling.holdout_rows(
                sampling.holdout_split(df, "key", seed=seed)
            ).collect()
        }

    holdout_keys = get_holdout_keys(keys, 1, seed=42)
    assert len(holdout_keys) == 100
    assert (
        get_holdout_keys(random.Random(1).sample(keys, len(keys)), 7, seed=42)
        == holdout_keys
    )
    assert len(get_holdout_keys(keys, 1, seed=43) & holdout_keys) < 40


@pytest.mark.parametrize(("n_rows", "n_ones"), [(103, 31), (5, 2)])
def test_fold_sizes_differ_by_at_most_one_per_class(spark, n_rows, n_ones):
    folds_df = sampling.assign_folds(
        make_labelled_df(spark, n_rows, n_ones), "id", 5, "label"
    )
    sizes = Counter((row.label, row.fold) for row in folds_df.collect())
    for label, class_size in ((0, n_rows - n_ones), (1, n_ones)):
        fold_sizes = [sizes[label, fold] for fold in range(5)]
        assert sum(fold_sizes) == class_size and max(fold_sizes) - min(fold_sizes) <= 1


def test_assign_folds_handles_null_key_on_fold_boundary(spark):
    df = spark.createDataFrame([(None,), ("a",), ("b",), ("c",)], "key string")
    assert sorted(
        row.fold for row in sampling.assign_folds(df, "key", 4).collect()
    ) == [0, 1, 2, 3]


def test_sample_has_exact_size_and_is_uniform(spark):
    df = spark.range(10_000)
    sampled_ids = [row.id for row in sampling.sample_at_most(df, "id", 2_000).collect()]
    assert len(set(sampled_ids)) == len(sampled_ids) == 2_000
    assert all(
        150 < size < 250
        for size in Counter(key // 1_000 for key in sampled_ids).values()
    )
    assert sampling.sample_at_most(df, "id", 10_000).count() == 10_000


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 40_000, numPartitions=8).select(
        F.lit(0).cast("long").alias("id")
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        joined_df = joins.salted_join(
            df, spark.range(1), ["id"], "inner", rows_per_salt=1_000
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) <= 20_000


def test_lookup_under_byte_limit_but_over_row_limit_is_not_broadcast(spark):
    assert not joins.LookupTable(
        spark.range(joins.MAX_BROADCAST_ROWS + 1).select(F.lit(1).alias("key"))
    ).is_small


def test_running_totals_and_group_row_numbers_match_window_functions(spark, skewed):
    df = skewed.dropna()
    with settings(spark, LARGE_INPUT_SETTINGS):
        actual = ranking.with_group_row_number(
            ranking.with_running_total(df, ["id"], "key", "total"), ["key"], ["id"]
        )
    row_number = (
        F.row_number().over(Window.partitionBy("key").orderBy("id")).cast("long")
    )
    assert_same_rows(
        actual,
        df.withColumns(
            {"total": F.sum("key").over(Window.orderBy("id")), "place": row_number}
        ),
    )
