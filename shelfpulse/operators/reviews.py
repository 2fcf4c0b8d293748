"""Cast, normalize, label and deduplicate exported review records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse import schemas
from shelfpulse.functions.cells import (
    ISO_ONLY,
    TimeFormats,
    as_timestamp,
    detect_time_format,
    parse_column,
    parse_columns,
)
from shelfpulse.functions.scores import negative_label
from shelfpulse.functions.text import normalize_text, word_count
from shelfpulse.operators.ranking import first_per_group

# Reviews whose normalized text has this many characters or fewer are dropped as uninformative.
SHORT_TEXT_LENGTH = 10


def cast_reviews(
    raw_reviews: DataFrame,
    passthrough_cols: Sequence[str] = (),
    time_formats: TimeFormats = ISO_ONLY,
) -> DataFrame:
    """Cast the review columns. Extra columns are dropped unless listed in ``passthrough_cols``."""
    schemas.require_columns(
        reviews=(raw_reviews.columns, [*schemas.RAW_REVIEWS, *passthrough_cols])
    )
    parsed_cols = parse_columns(
        schemas.REVIEW_COLUMNS, schemas.REVIEW_COLUMN_TYPES, time_formats
    )
    return raw_reviews.select("ingest_order", *parsed_cols, *passthrough_cols)


def parse_submission_times(
    raw_reviews: DataFrame, time_formats: TimeFormats
) -> DataFrame:
    """Return each record's parsed submission time and matching format, to show which formats an export needs."""
    schemas.require_columns(
        reviews=(raw_reviews.columns, ["ingest_order", "submission_time"])
    )
    raw_time = F.col("submission_time").cast("string")
    return raw_reviews.select(
        "ingest_order",
        as_timestamp(raw_time, time_formats).alias("submission_time"),
        detect_time_format(raw_time, time_formats).alias("time_format"),
    )


def normalize_without_inlining(text: Column) -> Column:
    """Normalize text without letting the optimizer inline the expression into downstream filters.

    Predicate pushdown copies an ordinary column's expression into every filter on that column, which
    would run the regular expressions twice. A generator acts as an optimization barrier.
    """
    return F.explode(F.array(normalize_text(text)))


def review_key(product_id: Column, normalized_text: Column) -> Column:
    """Return a review's deduplication key: the SHA-256 digest of its normalized text and product id.

    Shuffles, persisted tables and streaming state use this 32-byte key, so jobs that only count
    reviews never move the text.
    """
    return F.unhex(F.sha2(F.concat(normalized_text, F.lit("|"), product_id), 256))


def normalize_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Return the normalized text and word count of every record, including unusable ones."""
    schemas.require_columns(
        reviews=(raw_reviews.columns, ["ingest_order", "review_text"])
    )
    normalized = raw_reviews.select(
        "ingest_order", normalize_text(parse_column("review_text")).alias("review_text")
    )
    return normalized.withColumn("review_length", word_count(F.col("review_text")))


def usable_reviews(
    raw_reviews: DataFrame,
    passthrough_cols: Sequence[str] = (),
    time_formats: TimeFormats = ISO_ONLY,
) -> DataFrame:
    """Keep records with a product id, a rating and enough text, and add labels and keys without deduplicating.

    Every transformation is stateless, so the input may be a streaming DataFrame.
    """
    text = F.col("review_text")
    return (
        cast_reviews(raw_reviews, passthrough_cols, time_formats)
        .dropna(subset=["product_id", "rating", "review_text"])
        .withColumn("review_text", normalize_without_inlining(text))
        .filter(F.octet_length(text) > SHORT_TEXT_LENGTH)
        .withColumns(
            {
                "review_title": F.coalesce("review_title", F.lit("")),
                "negative": negative_label(F.col("rating"), F.col("is_recommended")),
                "review_length": word_count(text),
                "review_key": review_key(F.col("product_id"), text),
            }
        )
    )


def deduplicate_reviews(usable_reviews: DataFrame) -> DataFrame:
    """Keep the earliest record for each ``review_key``, even if later duplicates have different values."""
    return first_per_group(usable_reviews, ["review_key"], ["ingest_order"])


def clean_reviews(
    raw_reviews: DataFrame,
    passthrough_cols: Sequence[str] = (),
    time_formats: TimeFormats = ISO_ONLY,
) -> DataFrame:
    """Return one row per distinct usable review, including reviews of products not in the catalogue."""
    return deduplicate_reviews(
        usable_reviews(raw_reviews, passthrough_cols, time_formats)
    ).select(*schemas.CLEAN_REVIEWS, *passthrough_cols)


def clean_successive_exports(
    exports: Sequence[DataFrame], time_formats: TimeFormats = ISO_ONLY
) -> DataFrame:
    """Clean and deduplicate reviews across exports, preferring earlier exports. ``export_no`` is zero-based."""
    usable_exports = (
        usable_reviews(raw_reviews, time_formats=time_formats).withColumn(
            "export_no", F.lit(export_no)
        )
        for export_no, raw_reviews in enumerate(exports)
    )
    deduplicated = first_per_group(
        reduce(DataFrame.unionByName, usable_exports),
        ["review_key"],
        ["export_no", "ingest_order"],
    )
    return deduplicated.select(*schemas.CLEAN_REVIEWS, "export_no")


def filter_negative_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews labelled negative by their rating or recommendation; model predictions are not used."""
    return reviews.filter(F.col("negative") == 1)


def dated_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a submission time and add its date as ``review_day``."""
    submission_time = F.col("submission_time")
    return reviews.filter(submission_time.isNotNull()).withColumn(
        "review_day", submission_time.cast("date")
    )
