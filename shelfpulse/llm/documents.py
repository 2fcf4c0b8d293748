"""Column expressions and DataFrame helpers shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and :func:`sanitized_text`."""
    return docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))


def row_key(*extra_cols: Column) -> Column:
    """Build a composite key from the id and a hash of the text and ``extra_cols``, to handle null or duplicate ids.

    Keys sort by id, nulls last. Their type exactly matches a materialized key's, so joins can reuse a shuffle on them.
    """
    key = F.struct(
        F.col("doc_id").isNull(),
        "doc_id",
        F.xxhash64(F.coalesce("text", F.lit("")), *extra_cols),
    )
    return key.cast("struct<is_anonymous boolean, doc_id long, text_hash long>")


def words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An expression referenced directly inside a higher-order array function is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def wrap_documents(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``doc`` struct and add ``columns``, so temporary columns cannot collide with input columns."""
    return docs.select(
        F.struct("*").alias("doc"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unwrap_documents(wrapped_df: DataFrame, new_text: Column) -> DataFrame:
    """Reverse :func:`wrap_documents`, replacing ``text`` with ``new_text`` and recomputing ``n_chars`` if present."""
    docs = wrapped_df.select(
        F.col("doc").withField("text", new_text).alias("doc")
    ).select("doc.*")
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def join_on_row_key(
    df: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Sort-merge join the materialized ``results_df`` on ``row_key``.

    It grows with the corpus, so it is never broadcast.
    """
    return df.join(results_df.hint("merge"), "row_key", how)


def explode_lines(docs: DataFrame, **columns: Column) -> DataFrame:
    """Return one row per non-blank line, with the document-level ``columns``, a zero-based ``line_no`` and ``line``."""
    # Project the columns first. In the same select as posexplode, they would be evaluated per line, not per document.
    projected_df = docs.select(
        sanitized_text().alias("text"),
        *(column.alias(name) for name, column in columns.items()),
    )
    lines_df = projected_df.select(
        *columns, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines_df.filter(F.col("line").rlike(WORD_PATTERN))


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from ``text``, or return it unchanged if ``line_numbers`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )
