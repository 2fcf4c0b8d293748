"""Tests for the label model on votes of known accuracy and the classifier on held-out text. Low-quality text is synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfpulse.llm import queries, weak_labels
from shelfpulse.llm.quality_classifier import (
    QualityTrainingSettings,
    train_quality_model,
)
from shelfpulse.llm.text_signals import SIGNALS, TextBatch, word_shapes
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    generate_prose,
    words,
    write_documents,
)


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    true_labels = rng.random((50_000, 1)) < 0.7
    abstains = rng.random((50_000, 5)) < 0.3
    is_correct = rng.random((50_000, 5)) < accuracies
    votes = np.where(abstains, weak_labels.ABSTAIN, true_labels == is_correct)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = weak_labels.estimate(
        list(map(weak_labels.LabelingFunction, "abcde")), vote_patterns, counts
    )
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)
    assert model.class_shares[weak_labels.GOOD] == pytest.approx(0.7, abs=0.02)
    majority_vote = (votes == weak_labels.GOOD).sum(axis=1) >= (
        votes == weak_labels.BAD
    ).sum(axis=1)
    assert ((model.posterior_of(votes) > 0.5) == true_labels[:, 0]).mean() > (
        majority_vote == true_labels[:, 0]
    ).mean() + 0.03


def test_word_shapes_and_text_signals():
    shapes = word_shapes(
        pa.array(["Hello,", "ÉTÉ!!!", "a", "aa", "x2025", "“美”", "😍"])
    )
    assert shapes.to_pylist() == ["Aaa,", "AA!!", "a", "aa", "a00", "'a'", "~"]
    signals = TextBatch(
        pa.array(["so so so the END!! | 7 done.", "", "done."])
    ).signals(["the"])
    expected_counts = dict(zip(SIGNALS, [64, 5, 6, 1, 1, 1, 1, 1, 2, 7]))
    assert {
        name: values[0] * 8 for name, values in zip(SIGNALS, signals)
    } == expected_counts
    assert (
        not any(values[1] for values in signals)
        and signals[SIGNALS.index("stuttered")][2] == 0
    )


@pytest.fixture(scope="module")
def model(spark, data_dir):
    """Train a quality model on a subsample of the unlabeled documents."""
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    unlabeled_df = queries.read_documents(spark, data_dir).join(
        labels_df, "doc_id", "anti"
    )
    return train_quality_model(unlabeled_df, QualityTrainingSettings(max_examples=500))


def test_held_out_accuracy(spark, data_dir, model):
    predictions = dict(
        model.score(queries.read_documents(spark, data_dir))
        .select("doc_id", "kept")
        .collect()
    )
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    retention_rates = [
        np.mean(
            [predictions[row["doc_id"]] for row in labels if row["quality"] == quality]
        )
        for quality in (0, 1)
    ]
    assert retention_rates[0] < 0.1 and retention_rates[1] > 0.98
    assert all(accuracy > 0.8 for accuracy in model.label_model.accuracies().values())


def test_scores_edge_case_documents(spark, model):
    rows = model.score(documents(spark, EDGE_CASE_DOCS)).collect()
    assert to_multiset((row.doc_id, row.score == 0) for row in rows) == to_multiset(
        (doc[0], not words(doc[1])) for doc in EDGE_CASE_DOCS
    )
    assert all(row.kept for row in rows if row.doc_id in (900, 901, 2**62))


def test_clean_corpus_retains_all_nonempty_documents(spark, tmp_path):
    docs = [(i, generate_prose(i, 5 + i)) for i in range(300)] + [
        (None, None),
        (300, ""),
    ]
    rows = queries.classified_quality(spark, write_documents(tmp_path, docs)).collect()
    assert to_multiset((row.doc_id, row.kept) for row in rows) == to_multiset(
        (doc_id, bool(text)) for doc_id, text in docs
    )
