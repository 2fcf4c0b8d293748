"""Term extraction and vocabulary building for review text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.term_arrays import term_totals
from shelfpulse.functions.text import bigrams, tokens
from shelfpulse.operators.joins import join_lookup
from shelfpulse.operators.ranking import top_per_group
from shelfpulse.runtime.shipping import ship_library

# Maximum vocabulary sizes, and the minimum document frequency for a term to be included.
SENTIMENT_TERMS = 15_000
COMPLAINT_TERMS = 10_000
MIN_REVIEWS_PER_TERM = 5

MAX_INLINE_STOP_WORDS = 5_000

# Each task emits a full vocabulary of candidates, so the task count bounds the input to the final top-k.
MAX_CANDIDATE_TASKS = 1_024

# Sentinel term counted once per review, so the term-counting pass also yields the total review count.
_ALL_REVIEWS_SENTINEL = ""


def stop_terms(stop_words: DataFrame) -> DataFrame:
    """Select the stop word table's ``word`` column as ``term`` for use as a join key."""
    return stop_words.select(F.col("word").alias("term"))


def review_terms(
    reviews: DataFrame, stop_words: DataFrame, max_inline: int = MAX_INLINE_STOP_WORDS
) -> DataFrame:
    """Extract each review's tokens, bigrams and tokens without stop words, preserving text order.

    Up to ``max_inline`` stop words are inlined in the expression; a longer list uses an anti join.
    """
    terms = reviews.select(
        "ingest_order", tokens(F.col("review_text")).alias("tokens")
    ).withColumn("bigrams", bigrams(F.col("tokens")))
    stop_list = [
        row.word for row in stop_words.dropna(subset=["word"]).take(max_inline + 1)
    ]
    if len(stop_list) <= max_inline:
        return terms.withColumn(
            "content_tokens", F.filter("tokens", lambda token: ~token.isin(stop_list))
        )

    occurrences = terms.select(
        "ingest_order", F.posexplode("tokens").alias("position", "term")
    )
    content_tokens = (
        join_lookup(occurrences, stop_terms(stop_words), ["term"], "left_anti")
        .groupBy("ingest_order")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "term")))["term"].alias(
                "content_tokens"
            )
        )
    )
    joined = terms.join(content_tokens, "ingest_order", "left")
    return joined.withColumn("content_tokens", F.coalesce("content_tokens", F.array()))


def _count_terms(reviews: DataFrame, word_pairs: bool) -> DataFrame:
    """Compute term and document frequencies, pre-aggregating per batch and per task before a single shuffle."""
    columns = ["term", "n_occurrences", "n_reviews"]

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["review_text"]
            terms, *totals = term_totals(texts, word_pairs)
            yield pa.record_batch([terms.cast(texts.type), *totals], columns)
            yield pa.record_batch(
                [pa.array([_ALL_REVIEWS_SENTINEL], texts.type), [0], [len(texts)]],
                columns,
            )

    ship_library(reviews.sparkSession)
    texts = reviews.select(F.col("review_text").cast("string"))
    counts = texts.mapInArrow(
        count_batch_terms, "term string, n_occurrences long, n_reviews long"
    )
    return counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in columns[1:])
    )


def _select_vocabulary_terms(
    counts: DataFrame, max_terms: int, min_reviews: int
) -> DataFrame:
    """Select the most frequent terms, index them alphabetically and compute their smoothed IDF."""
    is_term = F.col("term") != _ALL_REVIEWS_SENTINEL
    top_terms = (
        counts.filter(F.col("n_reviews") >= min_reviews)
        .coalesce(MAX_CANDIDATE_TASKS)
        .orderBy(is_term, F.desc("n_occurrences"), "term")
        .limit(max_terms + 1)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.when(is_term, F.struct("term", "n_occurrences", "n_reviews"))
                )
            ).alias("all"),
            F.max("n_reviews").alias("n_documents"),
        )
    )
    return top_terms.select(
        "n_documents", F.posexplode("all").alias("term_index", "entry")
    ).select(
        "entry.term",
        "term_index",
        "entry.n_occurrences",
        "entry.n_reviews",
        (F.log((1 + F.col("n_documents")) / (1 + F.col("entry.n_reviews"))) + 1).alias(
            "idf"
        ),
    )


def build_sentiment_vocabulary(
    reviews: DataFrame,
    max_terms: int = SENTIMENT_TERMS,
    min_reviews: int = MIN_REVIEWS_PER_TERM,
) -> DataFrame:
    """Build a vocabulary of at most ``max_terms`` unigrams and bigrams.

    Stop words are kept because words such as "not" carry sentiment.
    """
    return _select_vocabulary_terms(
        _count_terms(reviews, word_pairs=True), max_terms, min_reviews
    )


def build_complaint_vocabulary(
    complaints: DataFrame,
    stop_words: DataFrame,
    max_terms: int = COMPLAINT_TERMS,
    min_reviews: int = MIN_REVIEWS_PER_TERM,
) -> DataFrame:
    """Build a vocabulary of at most ``max_terms`` unigrams from the given negative reviews, excluding stop words."""
    excluded_terms = stop_terms(stop_words).filter(
        F.col("term") != _ALL_REVIEWS_SENTINEL
    )
    counts = _count_terms(complaints, word_pairs=False).join(
        excluded_terms, "term", "left_anti"
    )
    return _select_vocabulary_terms(counts, max_terms, min_reviews)


def product_complaint_terms(
    complaints: DataFrame, stop_words: DataFrame, n: int = 4
) -> DataFrame:
    """Return the top ``n`` terms in each product's negative reviews, ranked by TF-IDF."""
    idf = build_complaint_vocabulary(
        complaints, stop_words, max_terms=COMPLAINT_TERMS
    ).select("term", "idf")
    scores = (
        complaints.select(
            "product_id", F.explode(tokens(F.col("review_text"))).alias("term")
        )
        .join(F.broadcast(idf), "term")
        .groupBy("product_id", "term", "idf")
        .agg(F.count("*").alias("n_occurrences"))
        .withColumn("term_score", F.col("n_occurrences") * F.col("idf"))
    )
    top_terms = top_per_group(scores, ["product_id"], [F.desc("term_score"), "term"], n)
    return top_terms.select(
        "product_id", "place", "term", "n_occurrences", "term_score"
    )


def emerging_terms(
    complaints: DataFrame,
    stop_words: DataFrame,
    min_reviews: int = 5,
    min_lift: int = 2,
) -> DataFrame:
    """Find terms that are more frequent in new complaints (``is_new``) than in earlier ones.

    A term must occur in at least ``min_reviews`` new complaints and reach ``min_lift`` times its earlier share.
    The earlier share uses add-one smoothing, so lift is also defined for unseen terms. The input is scanned
    three times. Counts are pre-aggregated per product to avoid skew on frequent terms.
    """
    is_new = F.col("is_new")
    product = F.col("new_product")
    n_reviews = F.col("count")
    total_old, total_new = complaints.agg(
        F.count_if(~is_new), F.count_if(is_new)
    ).first()
    terms = F.explode(F.array_distinct(tokens(F.col("review_text")))).alias("term")
    product_terms = complaints.select(
        terms, F.when(is_new, F.col("product_id")).alias("new_product")
    )
    counts = product_terms.groupBy("term", "new_product").count().groupBy("term")
    counts = counts.agg(
        F.sum(F.when(product.isNull(), n_reviews).otherwise(0)).alias("n_old"),
        F.sum(F.when(product.isNotNull(), n_reviews).otherwise(0)).alias("n_new"),
        F.count(product).alias("n_products"),
        F.min_by(
            product, F.when(product.isNotNull(), F.struct(-n_reviews, product))
        ).alias("top_product_id"),
    )
    lift_numerator = F.col("n_new").cast("decimal(19, 0)") * (total_old + 1)
    lift_denominator = (F.col("n_old") + 1).cast("decimal(19, 0)") * total_new
    old_vocabulary = build_complaint_vocabulary(
        complaints.filter(~is_new), stop_words, max_terms=COMPLAINT_TERMS
    )
    return (
        counts.filter(
            (F.col("n_new") >= min_reviews)
            & (lift_numerator >= min_lift * lift_denominator)
        )
        .join(stop_terms(stop_words), "term", "left_anti")
        .join(F.broadcast(old_vocabulary.select("term", "term_index")), "term", "left")
        .withColumn(
            "lift",
            F.try_divide(
                lift_numerator.cast("double"), lift_denominator.cast("double")
            ),
        )
        .withColumn("is_known", F.col("term_index").isNotNull())
        .select(
            "term", "n_old", "n_new", "lift", "is_known", "n_products", "top_product_id"
        )
    )
