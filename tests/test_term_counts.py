"""Batched term counting, checked against the reference Spark expressions."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import functions as F

from shelfpulse.functions import term_arrays, text
from shelfpulse.models import tfidf, topics

# Synthetic review texts.
TEXTS = [
    "not a good cream not good",
    None,
    "",
    "a b",
    "good",
    "cream  é cream cream ",
    "so good " * 300,
]


def build_reference_terms_df(spark, include_bigrams):
    tokens = text.tokens(F.coalesce("review_text", F.lit("")))
    reviews = spark.createDataFrame(pa.table({"review_text": TEXTS}))
    return reviews.withColumn(
        "terms", F.concat(tokens, text.bigrams(tokens)) if include_bigrams else tokens
    )


@pytest.mark.parametrize("word_pairs", [False, True])
def test_term_count_vectors_match_count_vectorizer(spark, word_pairs):
    vocabulary = [
        "absent",
        "cream",
        "cream cream",
        "good",
        "good cream",
        "not good",
        "é",
    ]
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "wanted")
    for n_partitions in (1, len(TEXTS)):
        reviews = build_reference_terms_df(spark, word_pairs).repartition(n_partitions)
        rows = vectorizer.transform(
            tfidf.with_term_counts(reviews, vocabulary, word_pairs)
        ).collect()
        assert [row[tfidf.COUNTS_COLUMN] for row in rows] == [
            row.wanted for row in rows
        ]


@pytest.mark.parametrize("word_pairs", [False, True])
def test_term_totals_returns_count_and_document_frequency_once_per_term(
    spark, word_pairs
):
    term_lists = [
        row.terms for row in build_reference_terms_df(spark, word_pairs).collect()
    ]
    term_counts = Counter(term for terms in term_lists for term in terms)
    expected = [
        (term, n, sum(term in terms for terms in term_lists))
        for term, n in term_counts.items()
    ]
    unique_terms, *totals = term_arrays.term_totals(pa.array(TEXTS), word_pairs)
    assert sorted(zip(unique_terms.to_pylist(), *totals)) == sorted(expected)


@pytest.mark.parametrize("word_pairs", [False, True])
def test_tfidf_entries_match_vectors_and_require_no_join(spark, capsys, word_pairs):
    vocabulary = tfidf.Vocabulary(
        ["cream", "good", "not good"], np.ones(3), np.array([1.5, 1.1, 2.3])
    )
    reviews = spark.createDataFrame(
        pa.table({"ingest_order": np.arange(len(TEXTS)), "review_text": TEXTS})
    )
    expected = [
        (row.ingest_order, vocabulary.terms[index], weight)
        for row in vocabulary.vectorize(reviews, word_pairs).collect()
        for index, weight in zip(
            row[tfidf.VECTOR_COLUMN].indices, row[tfidf.VECTOR_COLUMN].values
        )
    ]
    for n_partitions in (1, len(TEXTS)):
        entries = tfidf.tfidf_entries(
            reviews.repartition(n_partitions), vocabulary, word_pairs
        )
        entries.explain()
        assert "Join" not in capsys.readouterr().out
        assert sorted(map(tuple, entries.collect())) == sorted(expected)


def test_topic_assignment_evaluates_python_udf_once(spark, capsys):
    model = topics.TopicModel(
        tfidf.Vocabulary(["cream", "good"], np.ones(2), np.array([3.0, 2.0])), np.eye(2)
    )
    assigned_df = model.assign(
        spark.createDataFrame(
            pa.table({"review_text": TEXTS[:3], "negative": [1, 1, 0]})
        )
    )
    assigned_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [row.topic_weights for row in assigned_df.collect()] == [
        [0.6, 0.8],
        [0, 0],
        None,
    ]


def test_vocabulary_bigrams_are_counted_without_building_bigram_strings(monkeypatch):
    monkeypatch.delattr(term_arrays.pc, "binary_join_element_wise")
    vocabulary = pa.array(
        [
            "cream not",
            "good",
            "good cream not",
            "good not",
            "good so",
            "not a",
            "not good",
        ]
    )
    actual = term_arrays.known_term_counts(
        pa.array(TEXTS[:1] + TEXTS), vocabulary, word_pairs=True
    )
    expected_first_two_docs = [
        (doc_index, *entry)
        for doc_index in (0, 1)
        for entry in [(0, 1), (1, 2), (6, 2)]
    ]
    assert list(zip(*actual)) == [
        *expected_first_two_docs,
        (5, 1, 1),
        (7, 1, 300),
        (7, 4, 299),
    ]
