"""Tests for the logistic regression solver used on large review datasets."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from shelfpulse.models import logistic, sentiment
from tests.comparison import assert_same_rows


@pytest.fixture(autouse=True)
def every_fit_is_large(monkeypatch):
    monkeypatch.setattr(sentiment, "MAX_MLLIB_REVIEWS", 0)
    monkeypatch.setattr(LogisticRegression, "fit", None)


def test_each_penalty_produces_a_standard_mllib_model(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(logistic, "MAX_UNMERGED_TASKS", 0)
    # Synthetic review text.
    text_expr = "array('lovely gentle cream', 'awful sticky mess', NULL, '')[id % 4] AS review_text"
    reviews = spark.range(40, numPartitions=2).selectExpr(
        text_expr, "int(id % 2) AS negative"
    )
    settings = sentiment.SentimentSettings()
    vocabulary = sentiment.build_vocabulary(reviews, settings)
    low_penalty_model, high_penalty_model = sentiment.fit_for_penalties(
        reviews, vocabulary, [1, 9], settings
    )
    assert (
        low_penalty_model.classifier.coefficients.norm(2)
        > 2 * high_penalty_model.classifier.coefficients.norm(2)
        > 0
    )
    low_penalty_model.save(spark, str(tmp_path / "model"))
    loaded_model = sentiment.SentimentModel.load(spark, str(tmp_path / "model"))
    assert_same_rows(
        loaded_model.score_counts(loaded_model.count_terms(reviews)),
        low_penalty_model.score(reviews),
    )
