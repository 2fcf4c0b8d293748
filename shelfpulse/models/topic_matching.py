"""Match complaint topics across model versions to keep stable ids when retraining renumbers them."""

from __future__ import annotations

from dataclasses import replace
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.models.topics import TopicIdentities, TopicModel
from shelfpulse.operators.reviews import filter_negative_reviews

# Cosine similarity is near 0 for unrelated topics, and 1/sqrt(n) between a topic and each of its n equal parts.
MIN_SIMILARITY = 0.4

_SCHEMA = pa.schema(
    {
        "change_kind": pa.string(),
        "stable_topic_id": pa.int32(),
        "old_topic_id": pa.int32(),
        "old_topic_name": pa.string(),
        "new_topic_id": pa.int32(),
        "new_topic_name": pa.string(),
        "similarity": pa.float64(),
        "n_old_reviews": pa.int64(),
        "n_new_reviews": pa.int64(),
        "n_shared_reviews": pa.int64(),
    }
)


class TopicLink(NamedTuple):
    """A matched pair of old and new topics, or an unmatched topic from either model."""

    change_kind: str
    stable_topic_id: int
    old_topic_id: int | None
    new_topic_id: int | None
    similarity: float | None


def topic_similarities(old_model: TopicModel, new_model: TopicModel) -> np.ndarray:
    """Return the pairwise cosine similarities of old and new topics, aligning the vocabularies by term."""
    _, old_indices, new_indices = np.intersect1d(
        np.array(old_model.vocabulary.terms, dtype=object),
        np.array(new_model.vocabulary.terms, dtype=object),
        return_indices=True,
    )
    return np.minimum(
        old_model.topics[:, old_indices] @ new_model.topics[:, new_indices].T, 1.0
    )


def link_topics(
    similarities: np.ndarray,
    min_similarity: float = MIN_SIMILARITY,
    old_identities: TopicIdentities | None = None,
) -> list[TopicLink]:
    """Link old topics to new ones and classify each change, in descending order of similarity.

    A link is 'persisted' (one-to-one), 'split' (one-to-many), 'merged' (many-to-one) or 'regrouped'
    (many-to-many). An unmatched topic is 'retired' if old and 'appeared' if new. A new topic inherits
    the stable id of its most similar linked topic whose id is still available, or else gets a new id.
    """
    old_stable_ids, next_free_id = old_identities or TopicIdentities.fresh(
        len(similarities)
    )
    is_linked = similarities >= min_similarity
    n_successors = is_linked.sum(axis=1)
    n_predecessors = is_linked.sum(axis=0)
    pairs = sorted(
        np.argwhere(is_linked).tolist(), key=lambda pair: -similarities[tuple(pair)]
    )

    inherited_ids: dict[int, int] = {}
    for old, new in pairs:
        if (
            new not in inherited_ids
            and old_stable_ids[old] not in inherited_ids.values()
        ):
            inherited_ids[new] = old_stable_ids[old]
    unused_ids = count(next_free_id)
    stable_ids = [
        inherited_ids[new] if new in inherited_ids else next(unused_ids)
        for new in range(len(n_predecessors))
    ]

    change_kinds = {
        (False, False): "persisted",
        (True, False): "split",
        (False, True): "merged",
        (True, True): "regrouped",
    }
    links = [
        TopicLink(
            change_kinds[n_successors[old] > 1, n_predecessors[new] > 1],
            stable_ids[new],
            old,
            new,
            similarities[old, new],
        )
        for old, new in pairs
    ]
    links += [
        TopicLink("appeared", stable_ids[new], None, new, None)
        for new, n in enumerate(n_predecessors)
        if n == 0
    ]
    links += [
        TopicLink("retired", old_stable_ids[old], old, None, None)
        for old, n in enumerate(n_successors)
        if n == 0
    ]
    return links


def inherit_stable_ids(
    old_model: TopicModel, new_model: TopicModel, min_similarity: float = MIN_SIMILARITY
) -> TopicModel:
    """Return ``new_model`` with stable ids from ``old_model``. Save the result and match the next fit against it."""
    links = link_topics(
        topic_similarities(old_model, new_model), min_similarity, old_model.identities
    )
    stable_id_by_topic = {link.new_topic_id: link.stable_topic_id for link in links}
    stable_ids = tuple(
        stable_id_by_topic[topic_id] for topic_id in range(len(new_model.topics))
    )
    return replace(
        new_model,
        inherited=TopicIdentities(
            stable_ids, max(old_model.identities.next_free_id, max(stable_ids) + 1)
        ),
    )


def _count_topic_transitions(
    old_model: TopicModel | None, new_model: TopicModel, reviews: DataFrame
) -> np.ndarray:
    """Count negative reviews by old topic (rows) and new topic (columns). Without an old model, return one row."""
    complaints = filter_negative_reviews(reviews).select("review_text", "negative")
    with_old_topic = (
        complaints.withColumn("complaint_topic_id", F.lit(0))
        if old_model is None
        else old_model.assign(complaints)
    )
    with_both_topics = new_model.assign(
        with_old_topic.select(
            *complaints.columns, F.col("complaint_topic_id").alias("old_topic_id")
        )
    )
    transitions = np.zeros(
        (1 if old_model is None else len(old_model.names), len(new_model.names)),
        dtype=np.int64,
    )
    for old_id, new_id, n_reviews in (
        with_both_topics.groupBy("old_topic_id", "complaint_topic_id").count().collect()
    ):
        transitions[old_id, new_id] = n_reviews
    return transitions


def match_topics(
    old_model: TopicModel | None,
    new_model: TopicModel,
    reviews: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the topic links between two models, with negative review counts for each topic and their overlap.

    Without an old model, every topic is marked 'appeared'.
    """
    transitions = _count_topic_transitions(old_model, new_model, reviews)
    similarities = (
        np.empty((0, len(new_model.names)))
        if old_model is None
        else topic_similarities(old_model, new_model)
    )

    def build_row(link: TopicLink) -> dict[str, object]:
        row = link._asdict()
        old_id = link.old_topic_id
        new_id = link.new_topic_id
        if old_id is not None:
            row.update(
                old_topic_name=old_model.names[old_id],
                n_old_reviews=transitions[old_id].sum(),
            )
        if new_id is not None:
            row.update(
                new_topic_name=new_model.names[new_id],
                n_new_reviews=transitions[:, new_id].sum(),
            )
        if link.similarity is not None:
            row.update(n_shared_reviews=transitions[old_id, new_id])
        return row

    rows = [
        build_row(link)
        for link in link_topics(
            similarities, min_similarity, old_model and old_model.identities
        )
    ]
    return reviews.sparkSession.createDataFrame(pa.Table.from_pylist(rows, _SCHEMA))
