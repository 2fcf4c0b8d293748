"""Tests for SimHash near-duplicate groups against brute-force pairwise comparison."""

import functools
import operator
import random

import pytest
import xxhash

from shelfpulse.llm import queries, simhash
from shelfpulse.llm.components import connected_components
from shelfpulse.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    ascii_lower,
    to_multiset,
    component_ids,
    documents,
    replace_random_words,
    generate_prose,
    words,
    write_documents,
)


def reference_fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within_hamming_distance(max_distance):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= max_distance


def test_groups_match_brute_force_reference(spark, tmp_path):
    docs = [
        (i, replace_random_words(generate_prose(i % 4, 300), i, i % 5))
        for i in range(120)
    ] + EDGE_CASE_DOCS
    fingerprints = [reference_fingerprint(doc[1]) for doc in docs]
    groups = component_ids(docs, fingerprints, within_hamming_distance(3))
    assert len(set(groups)) < len(set(fingerprints))
    expected = [
        (doc[0], f"{value:016x}", group)
        for doc, value, group in zip(docs, fingerprints, groups)
    ]
    assert to_multiset(
        queries.simhash_groups(spark, write_documents(tmp_path, docs))
    ) == to_multiset(expected)


def test_anchor_masks_cover_every_syndrome():
    masks_by_syndrome = simhash.build_anchor_masks(2)
    assert sum(map(len, masks_by_syndrome)) == 1 + 32 + 496
    for syndrome, masks in enumerate(masks_by_syndrome):
        assert masks[0].bit_count() <= simhash.COVERING_RADIUS
        for mask in masks:
            assert (
                functools.reduce(
                    operator.xor, (bit for bit in range(32) if mask >> bit & 1), 0
                )
                == syndrome
            )


@pytest.mark.parametrize(("max_distance", "block_size"), [(3, 7), (5, 1_024)])
def test_edges_preserve_connectivity_in_skewed_buckets(spark, max_distance, block_size):
    rng = random.Random(max_distance)

    def flip_random_bits(value, bit_positions, n_bits):
        return (
            value ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))
        ) - 2**63

    centers = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {
        flip_random_bits(center, range(64), n)
        for center in centers
        for n in (0, max_distance + rng.randint(0, 1))
    }
    fingerprints = sorted(
        fingerprints
        | {
            flip_random_bits(centers[0], range(30, 64), rng.randint(2, 7))
            for _ in range(300)
        }
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = simhash.build_fingerprint_edges(
        fingerprints_df, simhash.SimHashSettings(3, max_distance, block_size)
    ).collect()
    nodes = [(value,) for value in fingerprints]
    edge_set = {frozenset(edge) for edge in edges}
    actual_components = component_ids(
        nodes, fingerprints, lambda *pair: frozenset(pair) in edge_set
    )
    assert actual_components == component_ids(
        nodes, fingerprints, within_hamming_distance(max_distance)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = [
        (7, generate_prose(1)),
        (3, generate_prose(1).replace(" ", "\n")),
        (3, generate_prose(1).replace(" ", "\n")),
        (None, generate_prose(1)),
    ]
    docs += [
        (8, None),
        (9, ""),
        (None, generate_prose(2)),
        (None, generate_prose(2)),
        (7, generate_prose(3)),
    ]
    expected = [docs[1], docs[4], docs[6], docs[8]]
    assert to_multiset(
        simhash.drop_near_duplicates(documents(spark, docs))
    ) == to_multiset(documents(spark, expected))


def test_connected_components_of_path_and_star_graphs_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    path_nodes = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (600, 600),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    ).table
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 40), 0
    ) | dict.fromkeys([*range(101, 200), 500], 100)
