"""Tests for sentiment model training and scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from shelfpulse.models import sentiment
from shelfpulse.queries.inputs import ShopDataset
from tests.comparison import assert_same_rows, run_reference_query


class ReferenceObjective:
    """Class-balanced, L2-regularized log loss over all of a shop's reviews, using the reference SQL TF-IDF matrix."""

    def __init__(self, data_dir):
        reviews = (
            run_reference_query("clean_reviews", data_dir)
            .to_pandas()
            .set_index("ingest_order")
        )
        entries = run_reference_query("sentiment_tfidf", data_dir).to_pandas()
        matrix = (
            entries.pivot(index="ingest_order", columns="term", values="weight")
            .reindex(reviews.index)
            .fillna(0)
        )
        self.orders = reviews.index
        self.terms = [*matrix.columns, sentiment.INTERCEPT_TERM]
        self.inputs = np.column_stack([matrix.to_numpy(), np.ones(len(matrix))])
        self.labels = reviews["negative"].to_numpy()
        self.weights = len(self.labels) / (2 * np.bincount(self.labels))[self.labels]
        self.penalized = np.append(np.ones(matrix.shape[1]), 0)

    def probabilities(self, coefficients):
        return 1 / (1 + np.exp(-self.inputs @ coefficients))

    def value(self, coefficients):
        margins = self.inputs @ coefficients
        return (
            self.weights @ (np.logaddexp(0, margins) - self.labels * margins)
            + self.penalized @ coefficients**2 / 2
        )

    def newton_optimum(self):
        coefficients = np.zeros(len(self.terms))
        for _ in range(8):
            p = self.probabilities(coefficients)
            gradient = (
                self.inputs.T @ (self.weights * (p - self.labels))
                + self.penalized * coefficients
            )
            hessian = (
                self.inputs.T * self.weights * p * (1 - p)
            ) @ self.inputs + np.diag(self.penalized)
            coefficients -= np.linalg.solve(hessian, gradient)
        return coefficients


def compute_baseline_f1(n_reviews, n_negative):
    return 2 * n_negative / (n_reviews + n_negative)


@pytest.fixture(scope="module")
def reviews(spark, awkward_dir):
    return ShopDataset(spark, awkward_dir).stored_reviews(*sentiment.TRAINING_COLUMNS)


@pytest.fixture(scope="module")
def fit(reviews):
    return sentiment.train_sentiment(reviews)


def test_holdout_reviews_do_not_leak_into_training(fit, reviews):
    altered_text = F.when(
        F.col("split_name") == "test", "entirely different words"
    ).otherwise(F.col("review_text"))
    refit = sentiment.train_sentiment(fit.split.withColumn("review_text", altered_text))
    assert_same_rows(refit.model.score(reviews), fit.model.score(reviews))


def test_invalid_training_data_raises_descriptive_error(reviews):
    with pytest.raises(ValueError, match="both negative and other"):
        sentiment.fit_sentiment(reviews.filter("negative = 0"))
    with pytest.raises(ValueError, match="vocabulary is empty"):
        sentiment.fit_sentiment(reviews.withColumn("review_text", F.lit("a b c d e f")))


def test_scoring_matches_mllib_stages_without_building_vectors(
    spark, fit, reviews, capsys
):
    # Synthetic review text.
    edge_cases_df = spark.createDataFrame(
        pa.table({"review_text": [None, "", "zzzz qqqq"]})
    )
    texts_df = reviews.select("review_text").union(edge_cases_df).repartition(2)
    scored_df = fit.model.score(texts_df)
    scored_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "UDF(" not in plan
    assert_same_rows(scored_df, fit.model.score_counts(fit.model.count_terms(texts_df)))
