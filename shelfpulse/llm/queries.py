"""Predefined queries that run each corpus operator with default settings on a directory's ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.llm import (
    byte_pairs,
    licenses,
    line_templates,
    packing,
    pii,
    quality_rules,
    simhash,
)
from shelfpulse.llm.encoding import load_tokenizer
from shelfpulse.llm.license_templates import CORE_MENTIONS
from shelfpulse.llm.quality_classifier import train_quality_model
from shelfpulse.llm.token_store import write_token_store
from shelfpulse.runtime import filesystem
from shelfpulse.runtime.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
EOS_TOKEN_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of ``filename`` in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {filename}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(directory, filename)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span count per core PII type, a hash of those spans, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    core_kinds = [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS]
    return pii.find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.array_max("spans.score").alias("top_score"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as a token store, and read back each document's position, length and checksum.

    If ``output`` is omitted, the store is written to the shared scratch directory and deleted on application exit.
    """
    encoder = load_tokenizer(spark, vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    scratch_path = new_scratch_path(spark, "token-store")
    store = write_token_store(
        read_documents(spark, data_dir), output or scratch_path, encoder, EOS_TOKEN_ID
    )
    filesystem.delete_on_exit(spark, scratch_path)
    return store.checksums()


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token IDs and decoded bytes."""
    round_trips = byte_pairs.round_trip_documents(
        read_documents(spark, data_dir), vocabulary_path(RANKS_FILE, tokenizer_dir)
    )
    return round_trips.select(
        "doc_id",
        (F.length("packed_ids") / packing.TOKEN_ID_BYTES)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def classified_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus's weak labels and return each document's score and ``kept`` flag."""
    docs = read_documents(spark, data_dir)
    return train_quality_model(docs).score(docs)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without template or duplicate lines, plus the dropped line count and line numbers."""
    return line_templates.line_dedup_report(read_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        F.size("dropped").cast("long").alias("n_dropped_lines"),
        F.array_join(F.col("dropped.line_no").cast("array<string>"), ",").alias(
            "dropped_lines"
        ),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's core license mention positions and labels, all license labels, and top match score."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    scanned = licenses.scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumn(
        "core",
        F.filter("matches", lambda match: match["template"] < len(CORE_MENTIONS)),
    ).select(
        "doc_id",
        "n_words",
        F.size("core").cast("long").alias("n_base"),
        F.array_min("core.start").alias("first_word"),
        F.array_max("core.start").alias("last_word"),
        format_labels("core").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's training sequence, its position there, and a checksum of its packed token IDs."""
    encoder = load_tokenizer(spark, vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    return packing.explode_pieces(
        packing.pack_documents(read_documents(spark, data_dir), encoder)
    ).drop("packed_ids")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, its boilerplate line count, and whether it passes the quality rules."""
    report = quality_rules.quality_report(read_documents(spark, data_dir))
    return report.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    ).drop("removed_lines")
