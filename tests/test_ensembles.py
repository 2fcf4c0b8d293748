"""Tests for histogram-based tree ensembles: parity with MLlib and invariance to partitioning."""

import io

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from shelfpulse.models import ensembles, histograms

N_EXAMPLES, CATEGORY_SIZES = 1_500, (40, 3)


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(0)
    numeric_values = rng.integers(0, 20, (N_EXAMPLES, 2)) / 4
    codes = [rng.integers(0, size, N_EXAMPLES) for size in CATEGORY_SIZES]
    one_hot = [np.eye(size)[code] for size, code in zip(CATEGORY_SIZES, codes)]
    columns = {
        "key": np.arange(N_EXAMPLES),
        "inputs": np.column_stack([numeric_values, *codes]).tolist(),
        "features": np.column_stack([numeric_values, *one_hot]).tolist(),
        "target": np.sin(numeric_values).sum(axis=1)
        + 4 * (codes[0] == 7)
        + codes[1] % 2
        + rng.random(N_EXAMPLES),
    }
    df = spark.createDataFrame(pa.table(columns))
    return df.withColumn("features", array_to_vector(df["features"])).coalesce(2)


def collect_predictions(model, examples):
    return (
        model.transform(examples)
        .select("key", "prediction")
        .toArrow()
        .sort_by("key")["prediction"]
        .to_numpy()
    )


def fit_and_predict(estimator, examples):
    return collect_predictions(
        ensembles.fit_ensemble(estimator, examples, 2, CATEGORY_SIZES), examples
    )


@pytest.mark.parametrize(
    "kind, settings",
    [
        (GBTRegressor, {"maxIter": 4, "stepSize": 0.2}),
        (RandomForestRegressor, {"numTrees": 2, "bootstrap": False}),
    ],
)
def test_predictions_match_mllib_without_sampling(examples, kind, settings):
    estimator = kind(
        labelCol="target", maxDepth=4, featureSubsetStrategy="all", **settings
    )
    np.testing.assert_allclose(
        fit_and_predict(estimator, examples),
        collect_predictions(estimator.fit(examples), examples),
        atol=1e-8,
    )


@pytest.mark.parametrize(
    "kind, settings",
    [
        (GBTRegressor, {"maxIter": 4, "subsamplingRate": 0.9}),
        (RandomForestRegressor, {"numTrees": 9}),
    ],
)
def test_predictions_are_independent_of_slice_count(
    examples, monkeypatch, kind, settings
):
    estimator = kind(maxDepth=4, featureSubsetStrategy="0.9", seed=1, **settings)
    single_slice_predictions = fit_and_predict(estimator, examples)
    monkeypatch.setattr(ensembles, "MAX_SLICE_EXAMPLES", 500)
    monkeypatch.setattr(ensembles, "TREES_PER_CHECKPOINT", 2)
    np.testing.assert_array_equal(
        fit_and_predict(estimator, examples), single_slice_predictions
    )


def test_histogram_size_scales_with_examples_not_category_cardinality():
    growth = histograms.Growth(
        (10**9,), 0, 1, 1, 1.0, np.array([0, 2**histograms.DRAW_BITS]), 2.0**-20
    )
    bins = np.array([[5, 5, 70, 999_999_999]], np.uint32)
    data_slice = histograms.Slice(
        np.arange(4, dtype=np.uint64), np.array([4.0, 5.0, 4.5, 1.0]), bins
    )
    root = histograms.Tree.root(0)
    histogram = histograms.sum_slice(growth, root, data_slice)
    assert (list(histogram.sizes), list(histogram.totals)) == ([2, 1, 1], [9, 4.5, 1])
    tree = histograms.split_open_nodes(growth, root, histogram)
    assert list(histograms.subtract_tree(tree, 1.0, data_slice).targets) == [
        -0.5,
        0.5,
        0,
        0,
    ]


def test_high_cardinality_category_does_not_widen_other_input_dtypes(
    examples, monkeypatch
):
    original_grow = ensembles._grow
    captured_slices = []

    def spy_grow(slices, *args):
        captured_slices.extend(slices.collect())
        return original_grow(slices, *args)

    monkeypatch.setattr(ensembles, "_grow", spy_grow)
    ensembles.fit_ensemble(
        GBTRegressor(maxIter=1, featureSubsetStrategy="all"), examples, 2, (70_000, 3)
    )
    assert [
        [input_bins.itemsize for input_bins in data_slice.bins]
        for data_slice in captured_slices
    ] == [[1, 1, 4, 1]]


def test_non_root_levels_aggregate_at_most_half_the_examples_with_exact_leaf_stats():
    rng = np.random.default_rng(1)
    widths = (20, 20, 300)
    n = 4_000
    growth = histograms.Growth(
        widths, 2, 9, 1, 1.0, np.array([0, 2**histograms.DRAW_BITS]), 1.0
    )
    bins = np.array([rng.integers(0, width, n) for width in widths], np.uint16)
    targets = 1.0 * bins[0] * bins[1] + 90 * (bins[2] % 50 == 0) + rng.integers(0, 9, n)
    data_slice = histograms.Slice(np.arange(n, dtype=np.uint64), targets, bins)
    tree = histograms.Tree.root(0)
    inherited_histograms = []
    while tree.n_open:
        histogram = histograms.sum_slice(growth, tree, data_slice)
        assert histogram.sizes.sum() / len(widths) <= (n / 2 if tree.depth else n)
        tree, inherited_histograms = histograms.grow_tree_level(
            growth, tree, histograms.merge_histograms(histogram, *inherited_histograms)
        )
    leaf_ids = tree.descend(bins)
    is_leaf = tree.nodes["gain"] == 0
    assert tree.depth == 9
    np.testing.assert_array_equal(np.bincount(leaf_ids), tree.nodes["size"] * is_leaf)
    np.testing.assert_array_equal(
        np.bincount(leaf_ids, targets), tree.nodes["total"] * is_leaf
    )


def test_task_closures_do_not_serialize_the_whole_forest(examples, monkeypatch):
    original_map_partitions = RDD.mapPartitionsWithIndex
    serialized_tree_counts = []

    class TreeCounter(cloudpickle.Pickler):
        def persistent_id(self, value):
            serialized_tree_counts[-1] += isinstance(value, histograms.Tree)

    def spy_map_partitions(rdd, function, *args, **kwargs):
        serialized_tree_counts.append(0)
        TreeCounter(io.BytesIO()).dump(function)
        return original_map_partitions(rdd, function, *args, **kwargs)

    monkeypatch.setattr(RDD, "mapPartitionsWithIndex", spy_map_partitions)
    monkeypatch.setattr(ensembles, "MAX_SLICE_EXAMPLES", 800)
    monkeypatch.setattr(ensembles, "MAX_TASK_TREES", 2)
    fit_and_predict(
        RandomForestRegressor(numTrees=4, maxDepth=2, featureSubsetStrategy="all"),
        examples,
    )
    assert max(serialized_tree_counts) == 2


def test_boosting_persists_residuals_deserialized(examples, monkeypatch):
    original_grow = ensembles._grow
    storage_levels = []

    def spy_grow(slices, *args):
        storage_levels.append(slices.getStorageLevel())
        return original_grow(slices, *args)

    monkeypatch.setattr(ensembles, "_grow", spy_grow)
    ensembles.fit_ensemble(
        GBTRegressor(maxIter=2, featureSubsetStrategy="all"),
        examples,
        2,
        CATEGORY_SIZES,
    )
    assert [(level.deserialized, level.useDisk) for level in storage_levels] == [
        (True, True)
    ] * 2
