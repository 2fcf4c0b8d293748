"""Connected components over an edge list, and grouping of documents by component."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.documents import join_on_row_key, row_key, wrap_documents
from shelfpulse.operators.joins import LookupTable, join_lookup
from shelfpulse.operators.ranking import first_per_group
from shelfpulse.runtime.scratch import materialize_and_clean_up, materialize


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node ``0..n_nodes - 1``. Runs locally within one task."""
    roots = np.arange(n_nodes)
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    )
    return oriented.filter("high != low")


def connected_components(input_edges: DataFrame) -> LookupTable:
    """Given edges (``one``, ``other``), return the ``root`` of every ``node`` except the smallest in each component.

    In each iteration, a node takes its smallest neighbor as its parent. Its edge to the parent is redirected to the
    grandparent, and every other edge is redirected to the parents of its endpoints, until each component is a star.
    The edge count never grows, and a chain converges in a logarithmic number of iterations (Liu and Tarjan, 2019).
    """
    edges = materialize(_orient_edges(input_edges))
    while True:
        parents = LookupTable(
            edges.groupBy("high").agg(F.min("low")).toDF("node", "root")
        )
        edges_with_parents = parents.join(
            edges, ["high"], "inner", names=["high", "above_high"]
        )
        edges_with_parents = parents.join(
            edges_with_parents, ["low"], names=["low", "above_low"]
        )
        is_parent_edge = F.col("low") == F.col("above_high")
        updated_edges = edges_with_parents.select(
            F.when(is_parent_edge, F.col("high"))
            .otherwise(F.col("above_high"))
            .alias("one"),
            F.coalesce("above_low", "low").alias("other"),
            (~is_parent_edge | F.col("above_low").isNotNull()).alias("has_moved"),
        )
        if updated_edges.filter("has_moved").isEmpty():
            return parents
        edges = materialize(_orient_edges(updated_edges))


def group_documents(
    fingerprints_df: DataFrame, find_edges: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Group rows (``row_key``, ``node``, ...) into connected components using the edges from ``find_edges``.

    Rows that share a node are duplicates and need no edge. Returns ``row_key``, ``doc_id``, ``node``, ``component_id``
    (the group's smallest id, null only if all are null) and ``is_first``, which marks the group's smallest row key.
    """

    def assign_components() -> DataFrame:
        nodes_df = materialize(fingerprints_df)
        components_df = connected_components(find_edges(nodes_df)).join(
            nodes_df.select("row_key", "node"), ["node"]
        )
        components_df = components_df.withColumn("root", F.coalesce("root", "node"))
        groups = components_df.groupBy("root").agg(
            F.min("row_key").alias("first"), F.count("*").alias("n_rows")
        )
        first_key = F.coalesce("first", "row_key")
        return join_lookup(components_df, groups.filter("n_rows > 1"), ["root"]).select(
            "row_key",
            "row_key.doc_id",
            "node",
            first_key["doc_id"].alias("component_id"),
            (first_key == F.col("row_key")).alias("is_first"),
        )

    return materialize_and_clean_up(fingerprints_df.sparkSession, assign_components)


def keep_first_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to the row with the smallest id in each group, keeping one copy if that row is repeated."""
    keyed_df = wrap_documents(
        docs, row_key=row_key(), tie_break=F.xxhash64(F.struct("*").cast("string"))
    )
    deduped_df = first_per_group(keyed_df, ["row_key"], ["tie_break"])
    return join_on_row_key(
        deduped_df, groups.filter("is_first").select("row_key").distinct(), "left_semi"
    ).select("doc.*")
