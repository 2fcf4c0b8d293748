"""Complaint topic models checked against a dense TF-IDF matrix, and topic reports against pandas aggregations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfpulse.models import topic_matching, topic_reports, topics
from shelfpulse.models.tfidf import Vocabulary
from shelfpulse.operators.sampling import sample_at_most
from shelfpulse.queries import complaints as queries
from shelfpulse.queries.inputs import ShopDataset
from tests.builders import table, write_shop_dataset
from tests.comparison import assert_same_rows, run_reference_query


def build_dense_matrix(data_dir):
    reviews = run_reference_query("clean_reviews", data_dir).to_pandas()
    entries = run_reference_query("complaint_tfidf", data_dir).to_pandas()
    matrix = entries.pivot(index="ingest_order", columns="term", values="weight")
    return matrix.reindex(
        sorted(reviews["ingest_order"][reviews["negative"] == 1])
    ).fillna(0)


def compute_optimal_explained_shares(matrix):
    squared_singular_values = np.linalg.svd(matrix, compute_uv=False) ** 2
    return np.cumsum(squared_singular_values) / squared_singular_values.sum()


def make_topic_model(terms, *topic_rows):
    weights = np.array(topic_rows, dtype=float)
    vocabulary = Vocabulary(terms, np.full(len(terms), 5), np.ones(len(terms)))
    return topics.TopicModel(
        vocabulary, weights / np.linalg.norm(weights, axis=1, keepdims=True)
    )


@pytest.fixture(scope="module")
def matrix(shop_dir):
    return build_dense_matrix(shop_dir)


@pytest.fixture(scope="module")
def fitted(spark, shop_dir):
    weights = queries.train_topic_model(spark, shop_dir).toArrow().to_pandas()
    return weights.pivot(index="topic_id", columns="term", values="weight")


@pytest.fixture(scope="module")
def assigned(spark, shop_dir):
    return (
        queries.assign_complaint_topics(spark, shop_dir)
        .toArrow()
        .to_pandas()
        .set_index("ingest_order")
        .sort_index()
    )


@pytest.fixture(scope="module")
def complaints(assigned):
    return assigned[assigned["negative"] == 1]


def test_five_topic_factorization_is_near_optimal(matrix, fitted, complaints):
    assert (
        list(fitted.columns) == list(matrix.columns) and (fitted.to_numpy() >= 0).all()
    )
    residual = (
        matrix.to_numpy() - np.stack(complaints["topic_weights"]) @ fitted.to_numpy()
    )
    assert (
        1 - np.sum(residual**2) / np.sum(matrix.to_numpy() ** 2)
        > 0.95 * compute_optimal_explained_shares(matrix)[4]
    )


def test_each_review_gets_optimal_non_negative_weights(matrix, fitted, complaints):
    weights = np.stack(complaints["topic_weights"])
    gradient = (weights @ fitted.to_numpy() - matrix.to_numpy()) @ fitted.to_numpy().T
    assert (
        weights.min() >= 0
        and gradient.min() > -1e-6
        and np.abs(weights * gradient).max() < 1e-6
    )
    assert list(complaints["complaint_topic_id"]) == list(weights.argmax(axis=1))


def test_non_complaints_have_no_topic(assigned):
    non_complaints = assigned[assigned["negative"] == 0]
    assert (
        non_complaints["topic_weights"].isna().all()
        and non_complaints["complaint_topic_id"].isna().all()
    )
    assert set(non_complaints["complaint_topic_name"]) == {topics.NON_COMPLAINT_LABEL}


def test_topic_names(spark, shop_dir, fitted, complaints):
    rows = queries.complaint_topic_names(spark, shop_dir).collect()
    assert {row.topic_name: row.n_reviews for row in rows} == dict(
        complaints["complaint_topic_name"].value_counts()
    )
    for row in rows:
        weights = fitted.loc[row.topic_id]
        assert row.term_weights == pytest.approx(list(weights.nlargest(4)))
        assert row.term_weights == pytest.approx(
            list(weights[row.topic_name.split(", ")])
        )


def test_topic_counts_per_product(spark, shop_dir, complaints):
    counts = complaints.groupby(["product_id", "complaint_topic_name"]).size()
    rows = queries.product_topic_counts(spark, shop_dir).collect()
    assert len(rows) == 5 * complaints["product_id"].nunique()
    assert {
        (row.product_id, row.topic_name): row.n_reviews for row in rows if row.n_reviews
    } == counts.to_dict()

    top_complaints = queries.top_complaint_per_product(spark, shop_dir).collect()
    assert len(top_complaints) == complaints["product_id"].nunique()
    for row in top_complaints:
        product_counts = counts[row.product_id]
        assert tuple(row)[1:] == (
            product_counts.sum(),
            product_counts.idxmax(),
            product_counts.max(),
        )


def test_brand_trend(spark, shop_dir, complaints):
    days = (
        run_reference_query("dated_reviews", shop_dir)
        .to_pandas()
        .set_index("ingest_order")["review_day"]
    )
    brands = run_reference_query("clean_products", shop_dir).to_pandas()[
        ["product_id", "brand_name"]
    ]
    df = complaints.join(days, how="inner").merge(brands)
    df["quarter"] = [
        day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1)
        for day in df["review_day"]
    ]
    brand_shares = (
        df.groupby(["brand_name", "quarter"])["complaint_topic_name"]
        .value_counts(normalize=True)
        .to_dict()
    )
    shop_shares = (
        df.groupby("quarter")["complaint_topic_name"]
        .value_counts(normalize=True)
        .to_dict()
    )

    rows = queries.brand_complaint_trend(spark, shop_dir).collect()
    assert len(rows) == 5 * len({key[:2] for key in brand_shares})
    for row in rows:
        assert row.topic_share == pytest.approx(
            brand_shares.get((row.brand_name, row.quarter_start, row.topic_name), 0)
        )
        assert row.shop_share == pytest.approx(
            shop_shares.get((row.quarter_start, row.topic_name), 0)
        )


def test_example_reviews(spark, shop_dir, matrix, fitted):
    examples = (
        queries.topic_example_reviews(spark, shop_dir)
        .orderBy("place")
        .toArrow()
        .to_pandas()
    )
    for topic_id, similarities in (matrix @ fitted.T).items():
        topic_examples = examples[examples["topic_id"] == topic_id]
        assert list(topic_examples["similarity"]) == pytest.approx(
            list(similarities.nlargest(10))
        )
        assert list(topic_examples["similarity"]) == pytest.approx(
            list(similarities[topic_examples["ingest_order"]])
        )


def test_spectrum_matches_numpy_svd(spark, shop_dir, matrix):
    spectrum = (
        queries.complaint_spectrum(spark, shop_dir).orderBy("component").toArrow()
    )
    np.testing.assert_allclose(
        spectrum["singular_value"],
        np.linalg.svd(matrix, compute_uv=False)[:10],
        rtol=1e-9,
    )
    np.testing.assert_allclose(
        spectrum["explained_share"],
        compute_optimal_explained_shares(matrix)[:10],
        rtol=1e-9,
    )


def test_explained_share_is_near_optimal_for_each_topic_count(spark, shop_dir, matrix):
    rows = queries.compare_topic_counts(spark, shop_dir).collect()
    bounds = compute_optimal_explained_shares(matrix)
    assert [tuple(row)[:3] for row in rows] == [
        (n_topics, *matrix.shape) for n_topics in (3, 5, 8)
    ]
    for row in rows:
        assert (
            0.95 * bounds[row.n_topics - 1]
            < row.explained_share
            <= bounds[row.n_topics - 1]
        )
        assert len(row.topic_names) == row.n_topics and row.topic_names == sorted(
            row.topic_names
        )


def test_handles_ties_out_of_vocabulary_terms_and_duplicate_topic_names(
    spark, tmp_path
):
    terms = ["cap", "leak", "pump", "rash", "tube", "wrap"]
    model = make_topic_model(
        terms, [0, 0, 0, 1, 0, 0], [2, 2, 2, 0, 2, 0], [2, 2, 2, 0, 2, 1]
    )
    assert model.names == [
        "rash, cap, leak, pump",
        "cap, leak, pump, tube",
        "cap, leak, pump, tube",
    ]
    records = [
        ("P1", "no known word"),
        ("P1", "rash"),
        ("P1", "pump leak"),
        ("P1", "wrap"),
    ]
    reviews = spark.createDataFrame(records, ["product_id", "review_text"]).withColumn(
        "negative", F.lit(1)
    )
    rows = model.assign(reviews).collect()
    assert [row.complaint_topic_id for row in rows] == [0, 0, 1, 2] and rows[
        0
    ].topic_weights == [0, 0, 0]
    assert tuple(topic_reports.top_complaint_per_product(model, reviews).first()) == (
        "P1",
        4,
        model.names[1],
        2,
    )

    model.save(spark, str(tmp_path))
    assert_same_rows(
        topics.TopicModel.load(spark, str(tmp_path)).assign(reviews),
        model.assign(reviews),
    )


def test_fit_on_sample_uses_only_sampled_rows(spark, data_dir):
    shop = ShopDataset(spark, data_dir)
    tagged_df = shop.stored_complaints(*topics.TRAINING_COLUMNS).withColumn(
        "review_text", F.concat("review_text", F.lit(" everywhere"))
    )
    sample_df = sample_at_most(tagged_df, "ingest_order", 300)
    model = topics.fit_topics(
        sample_df, shop.table("stop_words"), topics.TopicSettings(n_topics=2)
    )
    assert model.vocabulary.n_reviews[model.vocabulary.terms.index("everywhere")] == 300


def test_empty_tfidf_matrix_fails_to_fit_and_has_zero_spectrum(spark):
    reviews = spark.createDataFrame(
        [(1, "a single review", 0), (2, "another one", 1)],
        list(topics.TRAINING_COLUMNS),
    )
    stop_words = table(spark, "stop_words", [])
    with pytest.raises(ValueError, match="no negative review"):
        topics.fit_topics(reviews.filter("negative = 0"), stop_words)
    with pytest.raises(ValueError, match="vocabulary is empty"):
        topics.fit_topics(reviews, stop_words)
    assert {
        tuple(row)[1:]
        for row in topics.complaint_spectrum(reviews, stop_words).collect()
    } == {(0.0, 0.0)}


def test_match_topics_classifies_every_change_kind(spark):
    basis = np.eye(6)
    old_terms = "cap gone itch pump rash smell".split()
    new_terms = "cap itch price pump rash smell".split()
    old_model = make_topic_model(
        old_terms, basis[5], 2 * basis[0] + basis[3], basis[2], basis[4], basis[1]
    )
    new_model = make_topic_model(
        new_terms, basis[2], basis[3], basis[0], basis[1] + 2 * basis[4], basis[5]
    )
    texts = ["smell", "smell", "cap", "pump", "itch", "rash", "price"]
    reviews = spark.createDataFrame(
        [(text, 1) for text in texts], ["review_text", "negative"]
    )
    matches = topic_matching.match_topics(old_model, new_model, reviews)
    columns = [
        "old_topic_id",
        "new_topic_id",
        "change_kind",
        "stable_topic_id",
        "n_shared_reviews",
    ]
    assert set(map(tuple, matches.select(columns).collect())) == {
        (0, 4, "persisted", 0, 2),
        (1, 2, "split", 1, 1),
        (1, 1, "split", 6, 1),
        (3, 3, "merged", 3, 1),
        (2, 3, "merged", 3, 1),
        (None, 0, "appeared", 5, None),
        (4, None, "retired", 4, None),
    }


def test_topics_persist_when_similar_shard_is_added(spark, data_dir):
    matches = queries.match_topics_across_runs(spark, data_dir).collect()
    persisted = [row for row in matches if row.change_kind == "persisted"]
    assert len(persisted) >= 4 and all(
        row.n_shared_reviews > 0.8 * row.n_new_reviews for row in persisted
    )


def test_all_topics_are_new_with_single_shard(spark, tmp_path):
    reviews = [{"product_id": f"P{i}", "rating": "1"} for i in range(6)]
    matches = queries.match_topics_across_runs(
        spark, write_shop_dataset(tmp_path, raw_reviews=reviews)
    ).collect()
    assert [(row.change_kind, row.stable_topic_id) for row in matches] == [
        ("appeared", n) for n in range(5)
    ]
    assert sum(row.n_new_reviews for row in matches) == 6


def test_stable_ids_are_preserved_across_topic_renumbering_and_model_reloads(
    spark, tmp_path
):
    vocabulary = Vocabulary(list("abcde"), np.ones(5, dtype=np.int64), np.ones(5))

    def make_one_hot_model(*terms):
        return topics.TopicModel(
            vocabulary, np.eye(5)[[vocabulary.terms.index(term) for term in terms]]
        )

    model = make_one_hot_model(*"abc")
    stable_id_history = []
    for terms in ("cab", "bdc", "cb", "ecb"):
        topic_matching.inherit_stable_ids(model, make_one_hot_model(*terms)).save(
            spark, str(tmp_path)
        )
        model = topics.TopicModel.load(spark, str(tmp_path))
        stable_id_history.append(model.identities.stable_ids)
    assert stable_id_history == [(2, 0, 1), (1, 3, 2), (2, 1), (4, 2, 1)]
