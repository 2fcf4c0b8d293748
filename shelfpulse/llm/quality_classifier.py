"""A weakly supervised document quality classifier that needs no labeled data.

Labeling functions vote on every document, a label model combines the votes, and its posteriors train a logistic
regression on hashed features. The classifier can also score documents on which all labeling functions abstain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfpulse.llm.batches import map_texts
from shelfpulse.llm.documents import select_id_and_text
from shelfpulse.llm.text_signals import SIGNAL_SCHEMA, SparseRows, TextBatch
from shelfpulse.llm.weak_labels import LabelingFunction, LabelModel, fit_label_model
from shelfpulse.operators.joins import join_lookup
from shelfpulse.operators.sampling import sample_at_most
from shelfpulse.runtime.scratch import materialize, scratch_scope

MIN_EXAMPLE_WEIGHT = 1e-3

LABELING_FUNCTIONS = (
    LabelingFunction("plain words", bad="plain < 0.6", good="plain >= 0.8"),
    LabelingFunction("letters", bad="lettered < 0.7"),
    LabelingFunction("capitals", bad="capitalized > 0.3"),
    LabelingFunction("exclamations", bad="exclaimed > 0.25"),
    LabelingFunction("symbols", bad="symbolic > 0.15"),
    LabelingFunction("stutter", bad="stuttered > 0.25"),
    LabelingFunction(
        "variety", bad="distinct_pairs < 0.5", good="distinct_pairs >= 0.75"
    ),
    LabelingFunction(
        "function words",
        bad="n_words >= 50 AND function_words < 0.03",
        good="function_words >= 0.1 AND stuttered < 0.1",
    ),
    LabelingFunction(
        "sentences",
        bad="n_words >= 100 AND sentence_ends < 0.01",
        good="sentence_ends BETWEEN 0.02 AND 0.3",
    ),
)


@dataclass(frozen=True)
class QualityTrainingSettings:
    """Training settings for the quality classifier.

    The label model is fit on all documents; the classifier uses a hash-based sample of at most ``max_examples``
    distinct texts. Labeling functions read the ``text_signals.SIGNALS`` columns. The defaults assume languages with
    space-separated words.
    """

    labellers: Sequence[LabelingFunction] = LABELING_FUNCTIONS
    languages: Sequence[str] = (
        "english",
        "french",
        "german",
        "spanish",
        "italian",
        "portuguese",
        "dutch",
        "russian",
    )
    max_examples: int = 20_000
    n_features: int = 2**16
    penalty: float = 1e-4
    max_iterations: int = 100


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier over hashed features, with the label model that produced its training labels."""

    weights: np.ndarray
    intercept: float
    label_model: LabelModel

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``kept`` per row. Null texts and texts with no words score 0."""
        weights, intercept = self.weights, self.intercept

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            rows, columns, values = TextBatch(texts).features(len(weights))
            margins = intercept + np.bincount(
                rows, weights[columns] * values, len(texts)
            )
            return [
                np.isin(np.arange(len(texts)), rows) * (1 + np.tanh(margins / 2)) / 2
            ]

        return map_texts(
            select_id_and_text(docs), score_batch, "score double"
        ).withColumn("kept", F.col("score") >= threshold)


def _to_sparse_vectors(
    features: SparseRows, n_rows: int, n_features: int
) -> pa.StructArray:
    """Convert feature rows to Arrow structs in MLlib's sparse vector layout."""
    offsets = np.searchsorted(features.rows, np.arange(n_rows + 1))
    fields = {
        "type": np.zeros(n_rows, np.int8),
        "size": np.full(n_rows, n_features, np.int32),
        "indices": pa.ListArray.from_arrays(offsets, features.columns.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, features.values),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _sample_distinct_texts(texts: DataFrame, max_texts: int) -> DataFrame:
    hashed_texts = texts.select(F.xxhash64("text").alias("text_hash"), "text")
    sampled_hashes = sample_at_most(
        materialize(hashed_texts.select("text_hash").distinct()), "text_hash", max_texts
    )
    return (
        join_lookup(hashed_texts, sampled_hashes, ["text_hash"], "left_semi")
        .dropDuplicates(["text_hash"])
        .select("text")
    )


def train_quality_model(
    docs: DataFrame, settings: QualityTrainingSettings = QualityTrainingSettings()
) -> QualityModel:
    """Train a quality model on unlabeled ``docs``. Empty input yields a model that scores any text with words 0.5."""
    stop_words = [
        word
        for language in settings.languages
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    texts = select_id_and_text(docs).select("text")
    signals = map_texts(
        texts,
        lambda batch_texts: TextBatch(batch_texts).signals(stop_words),
        SIGNAL_SCHEMA,
    )
    label_model = fit_label_model(signals, settings.labellers)

    def featurize_batch(batch_texts: pa.Array) -> list:
        batch = TextBatch(batch_texts)
        vectors = _to_sparse_vectors(
            batch.features(settings.n_features), len(batch_texts), settings.n_features
        )
        return [*batch.signals(stop_words), vectors]

    with scratch_scope(docs.sparkSession):
        schema = StructType.fromDDL(SIGNAL_SCHEMA).add("features", VectorUDT())
        featurized = map_texts(
            _sample_distinct_texts(texts, settings.max_examples),
            featurize_batch,
            schema,
        )
        labeled = materialize(
            featurized.select("features", label_model.posterior().alias("good"))
        )
        if labeled.isEmpty():
            return QualityModel(np.zeros(settings.n_features), 0.0, label_model)
        # Expand each soft label into a negative and a positive example whose weights sum to 1.
        weighted_labels = F.posexplode(F.array(1 - F.col("good"), "good")).alias(
            "label", "weight"
        )
        examples = labeled.select("features", weighted_labels)
        classifier = LogisticRegression(
            weightCol="weight",
            regParam=settings.penalty,
            standardization=False,
            maxIter=settings.max_iterations,
            tol=1e-4,
        ).fit(examples.filter(F.col("weight") >= MIN_EXAMPLE_WEIGHT))
    return QualityModel(
        classifier.coefficients.toArray(), classifier.intercept, label_model
    )
