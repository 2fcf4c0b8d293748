"""SimHash near-duplicate detection with anchor-point candidate generation (Afrati et al., 2014).

Two fingerprints within Hamming distance ``d`` differ by at most ``d // 2`` bits in one of their 32-bit halves. The
anchors for each half are the codewords of the Hamming code, which has covering radius 1. A fingerprint's home anchor is
its nearest one. It is replicated to every anchor within ``1 + d // 2`` bits, which includes the home anchors of all its
neighbors. For ``d = 3`` this gives 33 replicas over 2**28 anchors; the same code on all 64 bits would give 10,600.
"""

from __future__ import annotations

import functools
import itertools
import operator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.batches import (
    Batches,
    flatten_lists,
    map_batches,
    map_texts,
    offsets_to_parent_indices,
    concat_ranges,
    slice_batch,
)
from shelfpulse.llm.components import (
    group_documents,
    keep_first_per_group,
    find_local_roots,
)
from shelfpulse.llm.documents import row_key, sanitized_text
from shelfpulse.llm.tiles import assign_tiles
from shelfpulse.operators.joins import join_lookup

HASH_SEED = 42
HALF_BITS = 32
SYNDROME_BITS = 5
COVERING_RADIUS = 1
COMPARISONS_PER_SLICE = 1_000_000


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash settings. ``block_size`` limits the fingerprints compared per tile and does not affect results."""

    shingle_words: int = 3
    max_distance: int = 3
    block_size: int = 1_024


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = b"".join(
        map(xxhash.xxh64_digest, map(b" ".join, shingles), itertools.repeat(HASH_SEED))
    )
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    return int.from_bytes(
        np.packbits(2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)), signed=True
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SimHashSettings.shingle_words
) -> DataFrame:
    """Return ``row_key`` and a 64-bit ``fingerprint``, the bitwise majority vote of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [
                    _compute_simhash(text, shingle_words)
                    for text in texts.cast(pa.binary()).to_pylist()
                ],
                pa.int64(),
            )
        ]

    return map_texts(
        docs.select(row_key().alias("row_key"), sanitized_text().alias("text")),
        fingerprint_batch,
        "fingerprint long",
    )


def build_anchor_masks(radius: int) -> list[list[int]]:
    """Return, for each syndrome, the XOR masks of at most ``radius`` bits that map a 32-bit half to a codeword.

    Masks are in ascending order of Hamming weight. The syndrome is the XOR of the set bit positions (0 for a codeword).
    """
    masks_by_syndrome: list[list[int]] = [[] for _ in range(2**SYNDROME_BITS)]
    for weight in range(radius + 1):
        for positions in itertools.combinations(range(HALF_BITS), weight):
            masks_by_syndrome[functools.reduce(operator.xor, positions, 0)].append(
                sum(1 << pos for pos in positions)
            )
    return masks_by_syndrome


def _syndrome(half: Column) -> Column:
    parity_masks = (
        sum(1 << pos for pos in range(HALF_BITS) if pos >> bit & 1)
        for bit in range(SYNDROME_BITS)
    )
    return sum(
        F.bit_count(half.bitwiseAND(mask)) % 2 * 2**bit
        for bit, mask in enumerate(parity_masks)
    )


def _replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    lower_half = F.col("fingerprint").bitwiseAND(2**HALF_BITS - 1)
    tagged_upper_half = F.shiftrightunsigned("fingerprint", HALF_BITS) + 2**HALF_BITS
    halves = fingerprints.select(
        "fingerprint", F.explode(F.array(lower_half, tagged_upper_half)).alias("half")
    )
    masks_by_syndrome = build_anchor_masks(COVERING_RADIUS + max_distance // 2)
    mask_lookup = F.array(
        *(F.lit(np.array(masks, np.int64)) for masks in masks_by_syndrome)
    )
    replicas = halves.select(
        "*",
        F.posexplode(mask_lookup[_syndrome(F.col("half"))]).alias("nearness", "step"),
    )
    return replicas.select(
        F.col("half").bitwiseXOR(F.col("step")).alias("anchor"),
        "fingerprint",
        (F.col("nearness") == 0).alias("at_home"),
    )


def _build_tiles(replicas: DataFrame, block_size: int) -> DataFrame:
    """Pair every block of queries (``residents``) with every block of candidates (``visitors``) for each anchor.

    Queries are the fingerprints at their home anchor. Candidates are all fingerprints at the anchor, including queries.
    """
    members = replicas.toDF("bucket", "node", "is_seeker")
    bucket_sizes = members.groupBy("bucket").agg(
        F.count("*").alias("n_members"),
        F.ceil(F.count_if("is_seeker") / block_size).alias("n_rows"),
        F.ceil(F.count("*") / block_size).alias("n_columns"),
    )
    grid_sizes = bucket_sizes.filter("n_members > 1 AND n_rows > 0").drop("n_members")
    assignments = assign_tiles(join_lookup(members, grid_sizes, ["bucket"], "inner"))
    return assignments.groupBy("tile").agg(
        F.collect_list(F.when(F.col("seeks"), F.col("node"))).alias("residents"),
        F.collect_list(F.when(F.col("is_sought"), F.col("node"))).alias("visitors"),
    )


def _compare_tiles(max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        n_queries, n_candidates = (
            batch[side].value_lengths().to_numpy() for side in ("residents", "visitors")
        )
        for tiles in slice_batch(
            batch, n_queries.astype(np.int64) * n_candidates, COMPARISONS_PER_SLICE
        ):
            queries, query_offsets = flatten_lists(tiles["residents"])
            candidates, candidate_offsets = flatten_lists(tiles["visitors"])
            tile_indices = offsets_to_parent_indices(query_offsets)
            pair_counts = np.diff(candidate_offsets)[tile_indices]
            left = np.repeat(queries, pair_counts)
            right = candidates[
                concat_ranges(candidate_offsets[tile_indices], pair_counts)
            ]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            nodes, endpoints = np.unique(
                np.concatenate([left[is_match], right[is_match]]), return_inverse=True
            )
            roots = nodes[find_local_roots(len(nodes), *np.split(endpoints, 2))]
            yield pa.record_batch(
                {"one": nodes[nodes != roots], "other": roots[nodes != roots]}
            )


def build_fingerprint_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all near-duplicate fingerprint pairs.

    Fingerprints are deduplicated first. Instead of emitting every matching pair, each fingerprint is linked to the
    smallest one in its locally computed connected component.
    """
    # An explicit partition count stops Spark from coalescing small partitions just before their rows are replicated.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_fingerprints = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(n_partitions, F.xxhash64("fingerprint"))
    )
    tiles = _build_tiles(
        _replicate_to_anchors(distinct_fingerprints, settings.max_distance),
        settings.block_size,
    )
    compare = functools.partial(_compare_tiles, settings.max_distance)
    return map_batches(
        tiles.select("residents", "visitors"), compare, "one long, other long"
    ).distinct()


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``row_key``, ``doc_id``, ``fingerprint``, ``component_id`` and ``is_first`` for every row.

    ``component_id`` is the smallest ID in the row's connected component, where edges join fingerprints within Hamming
    distance ``max_distance``. It is null only if all IDs in the component are null. Null texts and texts with no words
    have fingerprint 0, so they share a group. Rows with duplicate IDs are grouped by text like any other rows.
    """
    groups = group_documents(
        compute_fingerprints(docs, settings.shingle_words).toDF("row_key", "node"),
        lambda nodes: build_fingerprint_edges(
            nodes.select(F.col("node").alias("fingerprint")), settings
        ),
    )
    return groups.withColumnRenamed("node", "fingerprint")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group, preserving all columns of ``docs``."""
    return keep_first_per_group(docs, near_duplicate_groups(docs, settings))
