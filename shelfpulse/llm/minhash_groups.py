"""Near-duplicate grouping that generates candidates with MinHash LSH and verifies them by exact Jaccard similarity.

Document pairs are never materialized. Texts that share an LSH bucket are assigned to blocks of bounded size. Each
task compares the texts in one or two blocks and emits at most one edge per text.

1. Compare every text with its pivot, the text with the highest centrality in its buckets. This connects a group of
   near-duplicates in linear time, regardless of its size.
2. In buckets whose texts are not yet all connected or compared, compare the texts outside the largest group with
   all the others, so no candidate is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.batches import map_texts
from shelfpulse.llm.components import (
    group_documents,
    keep_first_per_group,
    find_local_roots,
)
from shelfpulse.llm.documents import row_key, sanitized_text
from shelfpulse.llm.minhash import MinHasher
from shelfpulse.llm.tiles import assign_tiles
from shelfpulse.llm.word_arrays import mix64
from shelfpulse.operators.joins import join_lookup
from shelfpulse.runtime.scratch import materialize


@dataclass(frozen=True)
class LSHSettings:
    """LSH settings. The default 25 bands of 5 permutations miss 1 in 20,000 pairs at similarity 0.8, and fewer above.

    A block holds about ``block_texts`` texts or ``block_shingles`` shingles, whichever is reached first.
    """

    hasher: MinHasher = MinHasher()
    min_similarity: float = 0.8
    band_width: int = 5
    block_texts: int = 512
    block_shingles: int = 500_000


def _node_id() -> Column:
    return F.unhex(F.md5(sanitized_text())).alias("node")


def _compute_lsh_buckets(docs: DataFrame, settings: LSHSettings) -> DataFrame:
    n_bands = settings.hasher.n_permutations // settings.band_width

    def hash_bands(texts: pa.Array) -> list:
        shingles, offsets = settings.hasher.shingles(texts)
        signatures = settings.hasher.signatures(shingles, offsets)[
            :, : n_bands * settings.band_width
        ]
        buckets = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
        for min_hashes in np.split(signatures, settings.band_width, axis=1):
            buckets = mix64(buckets + min_hashes)
        bucket_offsets = np.arange(len(texts) + 1, dtype=np.int32) * n_bands
        return [
            np.diff(offsets),
            pa.ListArray.from_arrays(bucket_offsets, buckets.ravel().view(np.int64)),
        ]

    texts = docs.select(
        row_key().alias("row_key"), _node_id(), sanitized_text().alias("text")
    )
    return map_texts(texts, hash_bands, "n_shingles long, buckets array<long>")


def _explode_buckets(texts: DataFrame) -> DataFrame:
    return texts.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _find_candidates(bucketed: DataFrame) -> DataFrame:
    """Return ``node``, ``n_shingles``, shared ``buckets`` and ``pivot`` for each distinct text that shares a bucket."""
    # Deduplicate on node alone so that the later per-text aggregation can reuse the partitioning.
    members = _explode_buckets(
        bucketed.select("node", "n_shingles", "buckets").dropDuplicates(["node"])
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    group_keys = ["node", "n_shingles"]
    bucket_list = F.collect_list("bucket").alias("buckets")
    sizes_by_node = join_lookup(members, shared_buckets, ["bucket"], "inner").groupBy(
        group_keys
    )
    members = _explode_buckets(
        materialize(
            sizes_by_node.agg(bucket_list, F.sum("n_members").alias("centrality"))
        )
    )
    bucket_pivots = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("leader")
    )
    pivots_by_node = join_lookup(members, bucket_pivots, ["bucket"], "inner").groupBy(
        group_keys
    )
    return materialize(
        pivots_by_node.agg(bucket_list, F.max("leader")["node"].alias("pivot"))
    )


def _block_fraction(settings: LSHSettings) -> Column:
    return F.greatest(
        F.lit(1 / settings.block_texts), F.col("n_shingles") / settings.block_shingles
    )


def _assign_blocks(candidates: DataFrame, settings: LSHSettings) -> DataFrame:
    """Add a ``block`` column by hash-partitioning each pivot's texts into blocks of about the configured size."""
    sizes = candidates.groupBy("pivot").agg(
        F.ceil(F.sum(_block_fraction(settings))).alias("n_blocks")
    )
    block = F.xxhash64(
        "pivot", F.pmod(F.xxhash64("node"), F.coalesce("n_blocks", F.lit(1)))
    )
    return (
        join_lookup(candidates, sizes.filter("n_blocks > 1"), ["pivot"])
        .withColumn("block", block)
        .drop("n_blocks")
    )


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, settings: LSHSettings
) -> DataFrame:
    """Link each ``node`` to the ``label`` of its component within a ``tile``: the pivot, or else the smallest node."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_pivot", "descending"), ("node", "ascending")])
        is_similar = (
            settings.hasher.similarities(tile["text"].combine_chunks())
            >= settings.min_similarity
        )
        roots = find_local_roots(len(tile), *np.nonzero(is_similar))
        non_roots = np.flatnonzero(roots != np.arange(len(tile)))
        return pa.table(
            {
                "node": tile["node"].take(non_roots),
                "label": tile["node"].take(roots[non_roots]),
            }
        )

    return (
        assignments.join(texts, "node")
        .groupBy("tile")
        .applyInArrow(compare_tile, "node binary, label binary")
    )


def _assign_pivot_tiles(blocks: DataFrame) -> DataFrame:
    members = blocks.select(
        F.col("block").alias("tile"),
        "pivot",
        F.explode(F.array("node", "pivot")).alias("node"),
    )
    return members.select(
        "tile", "node", (F.col("node") == F.col("pivot")).alias("is_pivot")
    ).distinct()


def _assign_unresolved_bucket_tiles(
    labelled: DataFrame, settings: LSHSettings
) -> DataFrame:
    """Assign texts to tiles for every bucket that has multiple labels and spans multiple blocks."""
    members = _explode_buckets(labelled)
    groups = members.groupBy("bucket", "label").agg(
        F.sum(_block_fraction(settings)).alias("share"),
        F.min("block").alias("lowest"),
        F.max("block").alias("highest"),
    )
    grids = groups.groupBy("bucket").agg(
        ((F.count("*") > 1) & (F.min("lowest") < F.max("highest"))).alias("is_open"),
        F.max(F.struct("share", "label"))["label"].alias("largest"),
        F.ceil(F.sum("share") - F.max("share")).alias("n_rows"),
        F.ceil(F.sum("share")).alias("n_columns"),
    )
    members = join_lookup(members, grids.filter("is_open"), ["bucket"], "inner")
    assignments = assign_tiles(
        members.withColumn("is_seeker", F.col("label") != F.col("largest"))
    )
    return assignments.select("tile", "node", F.lit(False).alias("is_pivot"))


def _build_edges(
    docs: DataFrame, bucketed: DataFrame, settings: LSHSettings
) -> DataFrame:
    candidates = _find_candidates(bucketed)
    texts = docs.select(_node_id(), sanitized_text().alias("text"))
    texts = materialize(
        join_lookup(
            texts, candidates.select("node"), ["node"], "left_semi"
        ).dropDuplicates(["node"])
    )

    blocks = _assign_blocks(candidates, settings)
    pivot_edges = _verify_candidates(_assign_pivot_tiles(blocks), texts, settings)
    labelled = materialize(
        blocks.join(pivot_edges, "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )
    )
    remaining_edges = _verify_candidates(
        _assign_unresolved_bucket_tiles(labelled, settings), texts, settings
    )
    return labelled.select("node", "label").union(remaining_edges).toDF("one", "other")


def find_near_duplicate_groups(
    docs: DataFrame, settings: LSHSettings = LSHSettings()
) -> DataFrame:
    """Return ``row_key``, ``doc_id``, ``component_id`` and ``is_first`` for every row.

    ``component_id`` is the smallest id in the connected component, and is null only if all of its ids are null. Null
    texts and texts with no words form one group. Rows with duplicate ids are grouped by text like any other rows.
    """
    return group_documents(
        _compute_lsh_buckets(docs, settings),
        lambda bucketed: _build_edges(docs, bucketed, settings),
    ).drop("node")


def drop_near_duplicates(
    docs: DataFrame, settings: LSHSettings = LSHSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    return keep_first_per_group(docs, find_near_duplicate_groups(docs, settings))
