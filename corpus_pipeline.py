"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
preserve the input schema and update ``text`` and ``n_chars``. Null texts are filtered out by the first stage and
treated as empty by the others, duplicate rows are removed by the third, and empty input produces empty output.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.llm import line_templates, packing, pii, quality_rules, simhash
from shelfpulse.llm.encoding import load_tokenizer
from shelfpulse.llm.queries import TOKENIZER_FILE, read_documents, vocabulary_path
from shelfpulse.runtime.scratch import materialize_and_clean_up


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and filter out documents that are short, repetitive or lose too much content."""
    return quality_rules.apply_quality_rules(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop recurring lines and templates except in their first document, so heavily revised texts retain one copy."""
    return line_templates.drop_recurring_lines(
        docs, line_templates.LineDedupSettings(keep_first=True)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders."""
    return pii.redact_pii(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences and return one row per piece, with its ids and its position in the sequence."""
    encoder = load_tokenizer(spark, vocabulary_path(TOKENIZER_FILE))
    return packing.explode_pieces(packing.pack_documents(docs, encoder))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared directory."""

    def run_stages() -> DataFrame:
        docs = read_documents(spark, sf_dir)
        for _, stage in STAGES[:-1]:
            docs = materialize_and_clean_up(
                spark, functools.partial(stage, spark, docs, sf_dir)
            )
        _, last_stage = STAGES[-1]
        return last_stage(spark, docs, sf_dir)

    return materialize_and_clean_up(spark, run_stages)
