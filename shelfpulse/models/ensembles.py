"""Growing MLlib's regression ensembles on inputs whose categories have many values.

MLlib's own fit stores and visits every indicator of every example, set or not, at every level of every tree. Here an
example stays one bin number per input. Examples lie in slices of bounded size; a level is one Spark job, in which
tasks sum their slice into histograms and these are added up per tree. The result is an ordinary MLlib model.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfpulse.models import histograms
from shelfpulse.models.histograms import Growth, Histogram, Slice, Tree
from shelfpulse.runtime import filesystem
from shelfpulse.runtime.scratch import new_scratch_path
from shelfpulse.runtime.shipping import ship_library

Estimator = GBTRegressor | RandomForestRegressor
Ensemble = GBTRegressionModel | RandomForestRegressionModel

# A tree travels with its histograms, so that no task has to be sent the whole forest.
TreeWithHistograms = tuple[Tree, list[Histogram]]

MIN_SLICE_EXAMPLES = 50_000
MAX_SLICE_EXAMPLES = 500_000
MAX_TASK_TREES = 8

# Every boosted tree adds a step to the lineage of the residuals, which each task has to be sent.
TREES_PER_CHECKPOINT = 20

# One tree's histograms from up to this many slices are fetched as they are; more are first added up in a shuffle.
MAX_UNMERGED_SLICES = 32

# A slice describes each number by at most this many of its exact quantiles.
QUANTILES_PER_SLICE = 1_024

# How far a running sum over all inputs, with repeated draws and overshooting residuals, may exceed that of the targets.
SUM_HEADROOM = 256


def count_slices(n_examples: int, n_cores: int) -> int:
    """Enough slices to bound their size, and to use ``n_cores`` if the examples are worth that many tasks."""
    busy_cores = min(n_cores, math.ceil(n_examples / MIN_SLICE_EXAMPLES))
    return max(busy_cores, math.ceil(n_examples / MAX_SLICE_EXAMPLES))


def _compute_bin_edges(
    quantiles: Sequence[tuple[np.ndarray, np.ndarray]], n_bins: int
) -> np.ndarray:
    """Midpoints that cut a number into bins of about equal size, given values and their weights from every slice."""
    values, weights = map(np.concatenate, zip(*quantiles))
    values, places = np.unique(values, return_inverse=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    running = np.cumsum(np.bincount(places, weights))
    steps = np.arange(1, n_bins)
    # The cuts that a very common value swallows move on to the values after it.
    cuts = (
        np.maximum.accumulate(
            np.searchsorted(running, running[-1] * steps / n_bins) - steps
        )
        + steps
    )
    return midpoints[np.unique(np.minimum(cuts, len(midpoints) - 1))]


def _build_binned_slices(
    examples: DataFrame,
    n_slices: int,
    n_numeric: int,
    category_sizes: Sequence[int],
    n_bins: int,
) -> tuple[RDD, list[np.ndarray], float]:
    """The checkpointed slices, the bin edges of each number, and the largest absolute target."""
    layout = np.dtype(
        [
            ("hash", np.int64),
            ("target", float),
            ("inputs", float, (n_numeric + len(category_sizes),)),
        ]
    )
    bin_types = [
        np.min_scalar_type(width) for width in [*[n_bins] * n_numeric, *category_sizes]
    ]
    n_quantiles = QUANTILES_PER_SLICE

    def gather(rows: Iterator[Row]) -> list[np.ndarray]:
        block = np.fromiter(map(tuple, rows), layout)
        return [block] if len(block) else []

    def describe(block: np.ndarray) -> list:
        described = [np.abs(block["target"]).max()]
        for numbers in block["inputs"].T[:n_numeric]:
            values, counts = np.unique(numbers, return_counts=True)
            running, kept = np.cumsum(counts), slice(None)
            if len(values) > n_quantiles:
                kept = np.unique(
                    np.searchsorted(running, np.linspace(1, len(block), n_quantiles))
                )
            described.append((values[kept], np.diff(running[kept], prepend=0)))
        return described

    def in_bins(block: np.ndarray) -> Slice:
        inputs = block["inputs"].T
        numbers = [*map(np.searchsorted, edges, inputs), *inputs[n_numeric:]]
        bins = [
            of_input.astype(bin_type) for of_input, bin_type in zip(numbers, bin_types)
        ]
        return Slice(block["hash"].astype(np.uint64), block["target"].copy(), bins)

    rows = examples.select(
        F.xxhash64("key").alias("hash"), F.col("target").cast("double"), "inputs"
    )
    blocks = (
        rows.repartition(n_slices, "hash")
        .rdd.mapPartitions(gather)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        extremes, *quantiles = zip(*blocks.map(describe).collect())
        if not np.isfinite(extremes).all():
            raise ValueError("Every example needs a finite target")
        edges = [_compute_bin_edges(of_number, n_bins) for of_number in quantiles]
        slices = blocks.map(in_bins)
        slices.checkpoint()
        slices.count()
    finally:
        blocks.unpersist()
    return slices, edges, max(extremes)


def _grow(slices: RDD, growth: Growth, roots: Sequence[Tree]) -> list[Tree]:
    """Grow trees side by side, one level per job. A task takes one slice and a group of trees.

    A lone slice has no other sums to wait for, so its tasks go through all levels in one job.
    """
    context = slices.context
    n_slices = slices.getNumPartitions()

    def sum_for(
        group: Mapping[int, Tree], examples: Slice
    ) -> Iterator[tuple[int, TreeWithHistograms]]:
        return (
            (number, (tree, [histograms.sum_slice(growth, tree, examples)]))
            for number, tree in group.items()
        )

    def merge(some: TreeWithHistograms, more: TreeWithHistograms) -> TreeWithHistograms:
        return some[0], [histograms.merge_histograms(*some[1], *more[1])]

    def advance(merged: TreeWithHistograms) -> TreeWithHistograms:
        return histograms.grow_tree_level(growth, merged[0], *merged[1])

    def finish(tree: Tree, sum_slices: Callable[[Tree], list[Histogram]]) -> Tree:
        handed_down = []
        while tree.n_open:
            tree, handed_down = histograms.grow_tree_level(
                growth,
                tree,
                histograms.merge_histograms(*sum_slices(tree), *handed_down),
            )
        return tree

    def finish_alone(
        group: Mapping[int, Tree], examples: Slice
    ) -> Iterator[tuple[int, Tree]]:
        for number, root in group.items():
            yield number, finish(
                root, lambda tree: [histograms.sum_slice(growth, tree, examples)]
            )

    if len(roots) == 1 and 1 < n_slices <= MAX_UNMERGED_SLICES:
        return [
            finish(
                roots[0],
                lambda tree: slices.map(
                    partial(histograms.sum_slice, growth, tree)
                ).collect(),
            )
        ]

    trees, levels = dict(enumerate(roots)), []
    try:
        while growing := {
            number: tree for number, tree in trees.items() if tree.n_open
        }:
            n_groups = math.ceil(len(growing) / MAX_TASK_TREES)
            groups = [
                dict(list(growing.items())[first::n_groups])
                for first in range(n_groups)
            ]
            if n_slices == 1:
                finished = [
                    slices.flatMap(partial(finish_alone, group)) for group in groups
                ]
                trees.update(context.union(finished).collect())
                break
            sums = [slices.flatMap(partial(sum_for, group)) for group in groups]
            sums += [level.filter(lambda entry: entry[1][0].n_open) for level in levels]
            merged = context.union(sums).reduceByKey(
                merge, min(len(growing), n_groups * n_slices)
            )
            levels.append(
                merged.mapValues(advance).persist(StorageLevel.MEMORY_AND_DISK)
            )
            trees.update(levels[-1].mapValues(itemgetter(0)).collect())
            if len(levels) > 1:
                levels.pop(0).unpersist()
    finally:
        for level in levels:
            level.unpersist()
    return list(trees.values())


def _fit_boosted_trees(
    slices: RDD, growth: Growth, estimator: GBTRegressor, shares: Sequence[float]
) -> list[Tree]:
    """Grow each tree on what the shares of the earlier ones leave of the targets."""
    # A serialized cache would be compressed for every tree and unpacked again for every level.
    trees = []
    cached = [slices.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
    try:
        for number in range(len(shares)):
            if trees:
                slices = slices.map(
                    partial(histograms.subtract_tree, trees[-1], shares[number - 1])
                )
                cached.append(slices.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                if number % TREES_PER_CHECKPOINT == 0:
                    slices.checkpoint()
            trees += _grow(slices, growth, [Tree.root(estimator.getSeed(), number)])
            if len(cached) > 1:
                cached.pop(0).unpersist()
    finally:
        for residuals in cached:
            residuals.unpersist()
    return trees


def _bagging_distribution(row_share: float, with_replacement: bool) -> np.ndarray:
    """In how many of all possible draws a tree takes an example not at all, once, twice and so on."""
    n_draws = 2**histograms.DRAW_BITS
    chances = [1 - row_share]
    if with_replacement:
        chances = [
            math.exp(-row_share) * row_share**times / math.factorial(times)
            for times in range(8)
        ]
    bounds = np.minimum(np.rint(np.cumsum(chances) * n_draws), n_draws - 1)
    return np.diff(bounds, prepend=0, append=n_draws).astype(int)


def _build_node_table(
    spark: SparkSession,
    trees: Sequence[Tree],
    growth: Growth,
    edges: Sequence[np.ndarray],
) -> DataFrame:
    """The nodes as MLlib saves them. No prediction needs a node's variance, which is left unknown."""
    nodes = np.concatenate([tree.nodes for tree in trees])
    lengths = [len(tree.nodes) for tree in trees]
    is_split = nodes["gain"] > 0
    bins = np.where(is_split, nodes["high"], 0)
    boundaries = np.ones(len(nodes))
    for index, of_number in enumerate(edges):
        asks = is_split & (nodes["asked"] == index)
        boundaries[asks] = of_number[bins[asks]]
    numbering = {
        "treeID": np.repeat(np.arange(len(trees)), lengths),
        "id": np.concatenate([np.arange(length) for length in lengths]),
        "leftChild": np.where(is_split, nodes["left"], -1),
        "rightChild": np.where(is_split, nodes["left"] + 1, -1),
        "featureIndex": np.where(is_split, growth.slots(nodes["asked"], bins), -1),
        "numCategories": np.where(
            is_split & (nodes["asked"] >= growth.n_numeric), 2, -1
        ),
    }
    columns = {name: values.astype(np.int32) for name, values in numbering.items()}
    columns |= {
        "boundary": boundaries,
        **{name: nodes[name].copy() for name in ("size", "total", "gain")},
    }
    unknown = F.lit(math.nan)
    boundary = F.array_compact(F.array(F.when(F.col("gain") > 0, F.col("boundary"))))
    node = F.struct(
        "id",
        (F.col("total") / F.col("size")).alias("prediction"),
        unknown.alias("impurity"),
        F.array("size", "total", unknown).alias("impurityStats"),
        F.col("size").cast("long").alias("rawCount"),
        "gain",
        "leftChild",
        "rightChild",
        F.struct(
            "featureIndex", boundary.alias("leftCategoriesOrThreshold"), "numCategories"
        ).alias("split"),
    )
    return spark.createDataFrame(pa.table(columns)).select(
        "treeID", node.alias("nodeData")
    )


def _to_mllib_model(
    estimator: Estimator, nodes: DataFrame, weights: Sequence[float], n_slots: int
) -> Ensemble:
    """Pass the trees through MLlib's saved form, the only way in which PySpark accepts given nodes."""
    spark = nodes.sparkSession
    model_type = (
        GBTRegressionModel
        if isinstance(estimator, GBTRegressor)
        else RandomForestRegressionModel
    )

    def metadata(class_name: str, settings: Mapping[str, object]) -> str:
        origin = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "sparkVersion": spark.version,
        }
        state = {
            "uid": estimator.uid,
            "timestamp": 0,
            "paramMap": settings,
            "defaultParamMap": {},
        }
        return json.dumps(
            {**origin, **state, "numFeatures": n_slots, "numTrees": len(weights)}
        )

    of_model = metadata(
        model_type.__name__,
        {key.name: value for key, value in estimator.extractParamMap().items()},
    )
    of_tree = F.lit(
        metadata("DecisionTreeRegressionModel", {"impurity": estimator.getImpurity()})
    )
    numbered = spark.createDataFrame(
        pa.table({"tree": np.arange(len(weights), dtype=np.int32), "weight": weights})
    )
    listed = numbered.select("tree", of_tree, "weight").toDF(
        "treeID", "metadata", "weights"
    )
    folder = new_scratch_path(spark, "ensemble")
    try:
        spark.range(1, numPartitions=1).select(
            F.lit(of_model).alias("value")
        ).write.text(f"{folder}/metadata")
        listed.coalesce(1).write.parquet(f"{folder}/treesMetadata")
        nodes.write.parquet(f"{folder}/data")
        return model_type.read().session(spark).load(folder)
    finally:
        filesystem.delete_folder(spark, folder)


def fit_ensemble(
    estimator: Estimator,
    examples: DataFrame,
    n_numeric: int,
    category_sizes: Sequence[int],
    concurrent_fits: int = 1,
) -> Ensemble:
    """Grow the ensemble that ``estimator`` describes on all ``examples``: a ``key``, ``inputs`` and a ``target``.

    ``inputs`` holds ``n_numeric`` numbers and then one code per category. The model reads a vector of those numbers
    followed by one indicator per code. Which trees draw an example follows from its key and the seed alone.
    """
    spark = examples.sparkSession
    is_boosted = isinstance(estimator, GBTRegressor)
    n_trees = estimator.getMaxIter() if is_boosted else estimator.getNumTrees()
    row_share = estimator.getSubsamplingRate()
    strategy = estimator.getFeatureSubsetStrategy()
    input_share = 1.0 if strategy == "all" else float(strategy)
    # MLlib's step applies to twice the residual.
    rate = 2 * estimator.getStepSize() if is_boosted else 1.0
    if not (0 < row_share <= 1 and 0 < input_share <= 1 and 0 < rate <= 2):
        raise ValueError(
            "The step and the shares of rows and inputs must be above 0 and at most 1"
        )
    if (
        n_trees < 1
        or estimator.getMinInstancesPerNode() < 1
        or estimator.getMaxDepth() < 0
    ):
        raise ValueError(
            "An ensemble needs a tree, a depth of 0 or more, and at least one example per leaf"
        )

    ship_library(spark)
    # A forest keeps the cores busy with its groups of trees, and has less to add up from fewer slices.
    n_cores = (
        math.ceil(spark.sparkContext.defaultParallelism / concurrent_fits)
        if is_boosted
        else 1
    )
    n_examples = examples.count()
    slices, edges, largest_target = _build_binned_slices(
        examples,
        count_slices(n_examples, n_cores),
        n_numeric,
        category_sizes,
        estimator.getMaxBins(),
    )
    growth = Growth(
        widths=(*(len(of_number) + 1 for of_number in edges), *category_sizes),
        n_numeric=n_numeric,
        max_depth=estimator.getMaxDepth(),
        min_leaf_size=estimator.getMinInstancesPerNode(),
        input_share=input_share,
        copies=_bagging_distribution(
            row_share, with_replacement=not is_boosted and estimator.getBootstrap()
        ),
        grain=math.ulp(SUM_HEADROOM * n_examples * (largest_target or 1.0)),
    )
    weights = [1.0] + [rate] * (n_trees - 1)
    if is_boosted:
        trees = _fit_boosted_trees(slices, growth, estimator, weights)
    else:
        trees = _grow(
            slices,
            growth,
            [Tree.root(estimator.getSeed(), number) for number in range(n_trees)],
        )
    return _to_mllib_model(
        estimator,
        _build_node_table(spark, trees, growth, edges),
        weights,
        growth.n_slots,
    )
