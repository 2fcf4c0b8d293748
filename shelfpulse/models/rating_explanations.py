"""Explain each predicted rating as a sum of feature contributions.

At every split on a product's decision path, the difference between the child's and the parent's
value is attributed to the split feature. The baseline, which is the prediction of the root nodes,
and the fourteen contributions sum exactly to the prediction.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.models import rating_inputs
from shelfpulse.models.rating import RatingModel, read_tree_nodes
from shelfpulse.models.rating_inputs import INPUTS, NUMERIC_INPUTS
from shelfpulse.operators.health import with_rating_gap, with_risk_flag


class _FlattenedTrees(NamedTuple):
    """All trees as flat arrays. A split tests ``low < features[asked] <= high``; leaves have ``asked == -1``."""

    roots: np.ndarray
    value: np.ndarray
    asked: np.ndarray
    low: np.ndarray
    high: np.ndarray
    if_yes: np.ndarray
    if_no: np.ndarray


def _read_nodes(spark: SparkSession, model: RatingModel) -> _FlattenedTrees:
    nodes = (
        read_tree_nodes(spark, model.trees)
        .select(
            "*",
            "split.featureIndex",
            F.get("split.leftCategoriesOrThreshold", 0).alias("boundary"),
        )
        .withColumn("size", F.get("impurityStats", 0))
        .select(
            "treeID",
            "id",
            "prediction",
            "leftChild",
            "rightChild",
            "featureIndex",
            "boundary",
            "size",
        )
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    tree_id, node_id, prediction, left, right, slot, threshold, size = (
        column.to_numpy() for column in nodes.columns
    )
    roots = np.flatnonzero(node_id == 0)
    weights = np.array(model.trees.treeWeights)
    if not isinstance(model.trees, GBTRegressionModel):
        weights /= np.count_nonzero(size[roots])

    feature_id, category_code = (
        np.array(values)[slot]
        for values in zip(*rating_inputs.vector_slots(model.pipeline))
    )
    is_indicator = feature_id >= len(NUMERIC_INPUTS)
    # Numeric values up to the threshold go left. For a one-hot indicator, ``threshold`` is the value that goes left.
    match_goes_left = ~is_indicator | (threshold == 1)
    return _FlattenedTrees(
        roots=roots,
        value=prediction * weights[tree_id],
        asked=np.where(left < 0, -1, feature_id),
        low=np.where(is_indicator, category_code - 1, -np.inf),
        high=np.where(is_indicator, category_code, threshold),
        if_yes=np.where(match_goes_left, left, right) + roots[tree_id],
        if_no=np.where(match_goes_left, right, left) + roots[tree_id],
    )


def _compute_contributions(nodes: _FlattenedTrees, compact_inputs: Column) -> Column:
    """Return an array column of feature contributions. Tree traversal is vectorized over each batch of products."""
    roots, node_values, feature_ids, low, high, if_yes, if_no = nodes
    n_features = len(INPUTS)
    is_split = feature_ids >= 0
    # Leaves point to themselves and contribute zero, so finished rows need not be filtered out of the batch.
    children = np.where(is_split, [if_no, if_yes], np.arange(len(feature_ids))).T
    deltas, children, columns = (
        (node_values[children] - node_values[:, None]).ravel(),
        children.ravel(),
        np.maximum(feature_ids, 0),
    )

    def explain_batch(products: pa.Array) -> pa.Array:
        features = products.flatten().to_numpy()
        contributions = np.zeros_like(features)
        row_offsets = np.arange(0, len(features), n_features)
        for root in roots:
            node_ids = np.full(len(row_offsets), root)
            while is_split.take(node_ids).any():
                flat_idx = row_offsets + columns.take(node_ids)
                values = features.take(flat_idx)
                branch = 2 * node_ids + (
                    (low.take(node_ids) < values) & (values <= high.take(node_ids))
                )
                np.add.at(contributions, flat_idx, deltas.take(branch))
                node_ids = children.take(branch)
        return pa.FixedSizeListArray.from_arrays(contributions, n_features).cast(
            pa.list_(pa.float64())
        )

    return F.arrow_udf(explain_batch, "array<double>")(compact_inputs)


def explain_ratings(model: RatingModel, features: DataFrame) -> DataFrame:
    """Return fourteen rows per product, one per feature, with ``place`` 1 for the largest absolute contribution."""
    nodes = _read_nodes(features.sparkSession, model)
    scored = with_risk_flag(
        with_rating_gap(model.pipeline.transform(features), F.col("prediction"))
    )
    with_contributions = scored.withColumn(
        "credit", _compute_contributions(nodes, rating_inputs.compact_inputs())
    )
    feature_structs = (
        F.struct(
            (-F.abs(F.col("credit")[index])).alias("weakness"),
            F.lit(name).alias("input_name"),
            F.col(name).cast("string").alias("input_value"),
            F.col("credit")[index].alias("contribution"),
        )
        for index, name in enumerate(INPUTS)
    )
    return with_contributions.select(
        "*",
        F.posexplode(F.sort_array(F.array(*feature_structs))).alias("index", "part"),
    ).select(
        "product_id",
        (F.col("index") + 1).alias("place"),
        "part.input_name",
        "part.input_value",
        "part.contribution",
        F.lit(float(nodes.value[nodes.roots].sum())).alias("baseline_rating"),
        "predicted_rating",
        "rating",
        "rating_gap",
        "risk_flag",
    )
