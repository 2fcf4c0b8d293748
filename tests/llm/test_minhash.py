"""Tests for MinHash fingerprints and near-duplicate groups against exact pairwise Jaccard similarities."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfpulse.llm import minhash, minhash_groups
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    ascii_lower,
    to_multiset,
    component_ids,
    documents,
    replace_random_words,
    generate_prose,
    words,
)


def shingle_set(text):
    tokens = words(ascii_lower(text))
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    }


def jaccard(left, right):
    return len(left & right) / len(left | right)


def test_similarities_are_exact_and_signatures_approximate_jaccard(monkeypatch):
    texts = [
        replace_random_words(generate_prose(0, 400), seed, seed) for seed in range(40)
    ] + ["", " ", "a b", "A  b", "b a", "x " * 50]
    hasher = minhash.MinHasher()
    shingle_sets = list(map(shingle_set, texts))
    exact_jaccard = np.array(
        [[jaccard(left, right) for right in shingle_sets] for left in shingle_sets]
    )
    signatures = hasher.signatures(*hasher.shingles(pa.array(texts)))
    errors = (signatures[:, None] == signatures).mean(axis=2) - exact_jaccard
    assert abs(errors.mean()) < 0.04 and np.abs(errors).max() < 0.2

    monkeypatch.setattr(minhash, "SHINGLES_PER_STEP", 396)
    monkeypatch.setattr(minhash, "COLUMNS_PER_STEP", 50)
    np.testing.assert_array_equal(
        hasher.signatures(*hasher.shingles(pa.array(texts[::-1]))), signatures[::-1]
    )
    np.testing.assert_array_equal(hasher.similarities(pa.array(texts)), exact_jaccard)


def test_estimates_jaccard_similarity_from_fingerprints(spark):
    pairs = [
        (generate_prose(1), generate_prose(1)),
        (None, ""),
        (generate_prose(1), generate_prose(2)),
        (generate_prose(1, 400), generate_prose(1, 400)[:1_200]),
    ]
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)],
        "id int, text string, other string",
    )
    fingerprints_df = minhash.with_fingerprints(
        pairs_df, {"print": "text", "other": "other"}
    )
    rows = sorted(
        fingerprints_df.select(
            "id",
            minhash.estimate_jaccard_similarity(F.col("print"), F.col("other")),
            "text",
        ).collect()
    )
    assert [row[1] for row in rows] == [
        1,
        1,
        0,
        pytest.approx(jaccard(*map(shingle_set, pairs[3])), abs=0.15),
    ]
    assert [row.text for row in rows] == [text for text, _ in pairs]


@pytest.mark.parametrize("block_texts", [512, 6], ids=["whole_families", "many_blocks"])
def test_groups_match_brute_force_reference(spark, block_texts):
    edit_chain = [generate_prose(7, 200)]
    for step in range(15):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    texts = [
        *edit_chain,
        *(
            replace_random_words(generate_prose(seed % 2, 200), seed, seed % 7)
            for seed in range(70)
        ),
    ]
    texts += [
        f"{generate_prose(8, 100)} {generate_prose(100 + seed, 5 + seed)}"
        for seed in range(40)
    ]
    docs = [*enumerate(texts[::-1]), *EDGE_CASE_DOCS]
    expected_groups = component_ids(
        docs, [shingle_set(doc[1]) for doc in docs], lambda *pair: jaccard(*pair) >= 0.8
    )
    lsh_settings = minhash_groups.LSHSettings(block_texts=block_texts)
    groups_df = minhash_groups.find_near_duplicate_groups(
        documents(spark, docs), lsh_settings
    )
    assert to_multiset(groups_df.select("doc_id", "component_id")) == to_multiset(
        (doc[0], group) for doc, group in zip(docs, expected_groups)
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    docs_df = documents(spark, [])
    deduped_df = minhash_groups.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and deduped_df.isEmpty()
