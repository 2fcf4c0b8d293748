"""Tests for per-task memory bounds when fitting the sentiment model with MLlib."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfpulse.models import sentiment, tfidf

N_REVIEWS, TASK_ENTRIES = 120, 600


@pytest.mark.parametrize("n_words", [20, 100])
def test_longer_reviews_use_more_partitions(spark, monkeypatch, n_words):
    monkeypatch.setattr(sentiment, "MAX_TASK_ENTRIES", TASK_ENTRIES)
    # Synthetic review text.
    words = [f"w{i}" for i in range(n_words)]
    ids_df = spark.range(N_REVIEWS, numPartitions=1)
    reviews = ids_df.selectExpr(
        f"'{' '.join(words)}' AS review_text", "int(id % 2) AS negative"
    )
    vocabulary = tfidf.Vocabulary(words, np.full(n_words, N_REVIEWS), np.ones(n_words))
    partitions = (
        sentiment._build_training_examples(reviews, vocabulary, F.lit(1.0), N_REVIEWS)
        .rdd.glom()
        .collect()
    )
    reviews_per_partition = [
        sum(example.weight == 1 for example in partition) for partition in partitions
    ]
    assert sum(reviews_per_partition) == N_REVIEWS
    assert max(reviews_per_partition) * n_words <= 1.2 * TASK_ENTRIES
