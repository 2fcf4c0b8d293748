"""Line deduplication using a log-template parse tree (based on He et al., 2017), implemented in Spark SQL expressions.

The tree has a fixed depth: a line's token count and leading tokens determine its leaf. Tokens containing a digit or
``@`` are always variable fields. Within a leaf, a token's support is the number of distinct lines that contain it at
the same position. A token with much lower support than most tokens in its line is also a variable field. Unlike
sequential clustering, this produces the same templates regardless of row order and partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.documents import (
    join_on_row_key,
    let,
    explode_lines,
    row_key,
    unwrap_documents,
    remove_lines,
    words,
    wrap_documents,
)
from shelfpulse.operators.joins import LookupTable, join_lookup
from shelfpulse.runtime.scratch import materialize_and_clean_up, materialize

WILDCARD = "<*>"
VARIABLE_TOKEN_PATTERN = "[0-9@]"


@dataclass(frozen=True)
class LineDedupSettings:
    """Line deduplication settings. A template is recurring if it appears in at least ``min_documents`` distinct texts.

    A template retains at least ``min_constant_percent`` of a line's tokens that have no digit or ``@``. With
    ``keep_first``, a template's lines are kept in the lowest-id document containing it and in its exact duplicates.

    A line with a rarer template is still recurring if it appears verbatim in at least ``min_equal_documents`` distinct
    texts. It is more likely content than boilerplate, so its first document and any exact duplicates always keep it.
    """

    leading_tokens: int = 2
    min_constant_percent: int = 70
    min_documents: int = 5
    keep_first: bool = False
    min_equal_documents: int = 2


def _parse_lines(lines: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Replace ``line`` with its ``line_hash``, ``tokens`` and parse tree ``leaf``."""
    lines = lines.withColumns(
        {"line_hash": F.xxhash64("line"), "tokens": words(F.col("line"))}
    ).drop("line")
    prefix = F.transform(
        F.slice("tokens", 1, settings.leading_tokens),
        lambda token: F.when(token.rlike(VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(
            token
        ),
    )
    return lines.withColumn("leaf", F.xxhash64(F.size("tokens"), prefix))


def _extract_template(fields: Column, settings: LineDedupSettings) -> Column:
    """Build a line's template, masking tokens with at most half the minimum support of the required constants."""

    def min_constant_support(supports: Column) -> Column:
        n_required = F.ceil(
            F.size(supports) * settings.min_constant_percent / 100
        ).cast("int")
        return F.get(supports, n_required - 1)

    def mask_variables(threshold: Column) -> Column:
        return F.transform(
            fields,
            lambda x: F.when(2 * x["support"] <= threshold, WILDCARD).otherwise(
                x["token"]
            ),
        )

    sorted_supports = F.sort_array(F.array_remove(fields["support"], 0), asc=False)
    return F.array_join(
        let(let(sorted_supports, min_constant_support), mask_variables), " "
    )


def _templates(distinct_lines: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Compute the ``template`` of each distinct line from its ``leaf``, ``line_hash`` and ``tokens``."""
    fields = distinct_lines.select(
        "leaf", "line_hash", F.posexplode("tokens").alias("position", "token")
    )
    fields = fields.withColumn("field", F.xxhash64("leaf", "position", "token"))
    shared_fields = (
        fields.groupBy("field").agg(F.count("*").alias("n_lines")).filter("n_lines > 1")
    )
    support = F.when(F.col("token").rlike(VARIABLE_TOKEN_PATTERN), 0).otherwise(
        F.coalesce("n_lines", F.lit(1))
    )
    lines = join_lookup(fields, shared_fields, ["field"]).groupBy("leaf", "line_hash")
    field = F.struct("position", "token", support.alias("support"))
    lines = lines.agg(F.sort_array(F.collect_list(field)).alias("fields"))
    return lines.select(
        "leaf",
        "line_hash",
        _extract_template(F.col("fields"), settings).alias("template"),
    )


def find_recurring_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return one row per line to drop, with ``row_key``, ``line_no``, ``template`` and the template's ``n_documents``.

    Identical texts count as one document regardless of id, so duplicate documents alone never make a line recurring.
    Blank lines are ignored. A line with only variable fields, such as a row of numbers, matches only lines with the
    same tokens. A line that recurs only as an exact duplicate uses its own tokens as its template.
    """
    n_documents = F.count_distinct("row_key.text_hash").alias("n_documents")
    first_row_key = F.min("row_key").alias("first")
    is_recurring = F.col("n_documents") >= settings.min_documents
    is_repeated = F.col("n_documents") >= settings.min_equal_documents
    is_later_doc = F.col("row_key.text_hash") != F.col("first.text_hash")
    line_key = ["leaf", "line_hash"]

    def find_lines_to_drop() -> DataFrame:
        lines = materialize(
            _parse_lines(explode_lines(docs, row_key=row_key()), settings).drop(
                "tokens"
            )
        )
        repeated = materialize(
            lines.groupBy(line_key).agg(n_documents, first_row_key).filter(is_repeated)
        )
        # A template can only recur if its leaf does, so this filter avoids re-tokenizing and shuffling most line text.
        recurring_leaves = (
            lines.groupBy("leaf").agg(n_documents).filter(is_recurring).select("leaf")
        )
        candidates = join_lookup(
            lines.select("leaf", "line_hash"), recurring_leaves, ["leaf"], "left_semi"
        ).select("line_hash")
        candidates = candidates.union(repeated.select("line_hash"))
        texts = explode_lines(docs).select(
            "line", F.xxhash64("line").alias("line_hash")
        )
        distinct_lines = (
            join_lookup(texts, candidates.distinct(), ["line_hash"], "left_semi")
            .select("line")
            .distinct()
        )
        distinct_lines = materialize(_parse_lines(distinct_lines, settings))
        templates = LookupTable(_templates(distinct_lines, settings))
        templated_lines = templates.join(lines, line_key, "inner")
        recurring = LookupTable(
            templated_lines.groupBy("template")
            .agg(n_documents, first_row_key)
            .filter(is_recurring)
        )
        template_matches = recurring.join(templated_lines, ["template"], "inner")
        if settings.keep_first:
            template_matches = template_matches.filter(is_later_doc)

        matched_keys = recurring.join(
            templates.table, ["template"], "left_semi"
        ).select(line_key)
        exact_templates = distinct_lines.select(
            *line_key, F.array_join("tokens", " ").alias("template")
        )
        exact_templates = join_lookup(
            exact_templates,
            repeated.join(matched_keys, line_key, "left_anti"),
            line_key,
            "inner",
        )
        exact_matches = join_lookup(lines, exact_templates, line_key, "inner").filter(
            is_later_doc
        )
        return template_matches.unionByName(exact_matches).select(
            "row_key", "line_no", "template", "n_documents"
        )

    return materialize_and_clean_up(docs.sparkSession, find_lines_to_drop)


def _with_dropped_lines(docs: DataFrame, settings: LineDedupSettings) -> DataFrame:
    dropped = find_recurring_lines(docs, settings).groupBy("row_key")
    dropped = dropped.agg(
        F.sort_array(F.collect_set(F.struct("line_no", "template"))).alias("dropped")
    )
    # Heavily duplicated rows skew the join. Spark splits skewed partitions only if the other side is a plain table.
    return join_on_row_key(
        wrap_documents(docs, row_key=row_key()), materialize(dropped)
    )


def _remaining_text() -> Column:
    return remove_lines(F.col("doc.text"), F.col("dropped.line_no"))


def line_dedup_report(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text`` and ``dropped`` lines (see :func:`find_recurring_lines`)."""
    dropped = F.coalesce("dropped", F.array()).alias("dropped")
    return _with_dropped_lines(docs, settings).select(
        "row_key.doc_id", _remaining_text().alias("text"), dropped
    )


def drop_recurring_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove :func:`find_recurring_lines` matches, keeping all rows and columns. Text may become empty; nulls remain."""
    return unwrap_documents(_with_dropped_lines(docs, settings), _remaining_text())
