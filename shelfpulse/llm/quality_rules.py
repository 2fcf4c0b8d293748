"""Rule-based filtering in SQL expressions: strip each host's boilerplate lines, and reject what has little else.

Only hashes of lines are shuffled to count them; texts move at most once, to have their lines taken out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.documents import (
    WORD_PATTERN,
    join_on_row_key,
    let,
    explode_lines,
    row_key,
    unwrap_documents,
    sanitized_text,
    remove_lines,
    words,
    wrap_documents,
)
from shelfpulse.operators.joins import join_lookup
from shelfpulse.runtime.scratch import materialize_and_clean_up, materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityRules:
    """A line is boilerplate if over ``max_line_documents`` of its host's documents have it, however large the host.

    A document fails by itself with under ``min_words`` words, or over ``max_repeat_percent`` of them in repeated
    windows. It is depleted if, without its boilerplate, under ``min_words`` or ``min_share_left`` of its words remain.
    """

    host_column: str = "source"
    max_line_documents: int = 3
    min_words: int = 10
    max_repeat_percent: int = 20
    min_share_left: float = 0.3


def _array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("long"), lambda total, value: total + value
    )


def _count_repeated_words(tokens: Column) -> Column:
    """How many words lie in a window of ``WINDOW_WORDS`` words that occurs more than once."""

    def repeated_starts(by_hash: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window["hash"].isin(
                F.get(by_hash, at - 1)["hash"], F.get(by_hash, at + 1)["hash"]
            )

        return F.sort_array(F.filter(by_hash, has_twin)["start"])

    def n_covered(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda start, at: F.least(
                F.get(starts, at + 1) - start, F.lit(WINDOW_WORDS)
            ),
        )
        return _array_sum(gaps)

    def count(hashes: Column) -> Column:
        by_hash = F.sort_array(
            F.transform(
                hashes,
                lambda value, at: F.struct(value.alias("hash"), at.alias("start")),
            )
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            let(let(by_hash, repeated_starts), n_covered),
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - WINDOW_WORDS),
        lambda start: F.xxhash64(
            *(tokens[start + shift] for shift in range(WINDOW_WORDS))
        ),
    )
    return F.coalesce(
        F.when(F.size(tokens) > WINDOW_WORDS, let(windows, count)), F.lit(0)
    )


def compute_text_metrics(text: Column) -> Column:
    """A struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def measure(tokens: Column) -> Column:
        figures = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                worded_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return F.struct(
            *(figure.cast("long").alias(name) for name, figure in figures.items())
        )

    return let(words(text), measure)


def normalize_line(line: Column) -> Column:
    """The line in lower case, with single spaces between its words and none around them."""
    return F.lower(F.trim(F.regexp_replace(line, r"[\x09-\x0D]\s*| \s+", " ")))


def _host_key(docs: DataFrame, rules: QualityRules) -> Column:
    return (
        F.xxhash64(rules.host_column) if rules.host_column in docs.columns else F.lit(0)
    )


def _find_boilerplate(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """``row_key``, ``removed_lines`` and ``n_removed_words`` of the documents that have boilerplate."""
    host = _host_key(docs, rules)
    lines = materialize(
        explode_lines(docs, row_key=row_key(host), host=host).select(
            "row_key",
            "host",
            "line_no",
            F.xxhash64(normalize_line(F.col("line"))).alias("line_hash"),
            F.size(words(F.col("line"))).alias("n_words"),
        )
    )
    n_documents = F.count_distinct("row_key.text_hash")
    repeated = lines.groupBy("host", "line_hash").agg(n_documents.alias("n_with_line"))
    frequent = repeated.filter(F.col("n_with_line") > rules.max_line_documents)
    removed = join_lookup(
        lines, frequent.select("host", "line_hash"), ["host", "line_hash"], "left_semi"
    )
    found = F.collect_set(F.struct("line_no", "n_words"))
    return removed.groupBy("row_key").agg(
        found["line_no"].alias("removed_lines"),
        _array_sum(found["n_words"]).alias("n_removed_words"),
    )


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    def verdict(facts: Column) -> Column:
        n_words = facts["n_words"]
        n_left = facts["n_words"] - F.coalesce(facts["n_removed_words"], F.lit(0))
        failed = (n_words < rules.min_words) | (
            100 * facts["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        depleted = (n_left < rules.min_words) | (
            n_left < rules.min_share_left * n_words
        )
        return F.struct(
            failed.alias("base_failed"),
            (~failed & ~depleted).alias("kept"),
            n_left.alias("n_words_left"),
        )

    boilerplate = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_boilerplate(docs, rules)
    )
    rows = wrap_documents(
        docs,
        row_key=row_key(_host_key(docs, rules)),
        measures=compute_text_metrics(sanitized_text()),
    )
    # As one expression over both sides, a filter on the verdict stays above the join and measures no text twice.
    facts = F.struct("measures.n_words", "measures.n_repeat_words", "n_removed_words")
    return join_on_row_key(rows, boilerplate).withColumn("verdict", let(facts, verdict))


def quality_report(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Every row's ``doc_id``, :func:`text_measures`, ``base_failed``, ``kept``, ``n_words_left`` and ``removed_lines``.

    A host's documents are its distinct texts that have a word. Copies count once, so that a much-copied article is
    left to deduplication instead of being taken for boilerplate. Rows without a host form one host, as do all rows of
    a table without that column. A null or empty text has measures of 0 and fails.
    """
    removed_lines = F.coalesce(F.sort_array("removed_lines"), F.array()).alias(
        "removed_lines"
    )
    return _evaluate_rules(docs, rules).select(
        "row_key.doc_id", "measures.*", "verdict.*", removed_lines
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that :func:`quality_report` keeps, with all their columns and without their boilerplate lines."""
    kept = _evaluate_rules(docs, rules).filter("verdict.kept")
    return unwrap_documents(
        kept, remove_lines(F.col("doc.text"), F.col("removed_lines"))
    )
