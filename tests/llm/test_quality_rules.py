"""Tests for rule-based quality filtering against a pure-Python reference implementation."""

import random
import re
from collections import Counter, defaultdict

from shelfpulse.llm import queries
from shelfpulse.llm.quality_rules import apply_quality_rules, quality_report
from shelfpulse.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    read_generated_docs,
    generate_prose,
    has_no_python_udfs,
    words,
    write_documents,
)


def reference_rows(docs):
    docs = [
        (doc_id, text or "", source)
        for doc_id, text, source, *_ in ((*doc, "site") for doc in docs)
    ]
    texts_by_source_line = defaultdict(set)
    for _, text, source in docs:
        for line in filter(words, text.split("\n")):
            texts_by_source_line[source, *words(line.lower())].add(text)

    for doc_id, text, source in docs:
        tokens, lines = words(text), list(filter(words, text.split("\n")))
        ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
        base_failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(
            tokens
        )
        retained_lines = [
            line
            for line in lines
            if len(texts_by_source_line[source, *words(line.lower())]) <= 3
        ]
        n_retained_words = len(words(" ".join(retained_lines)))
        metrics = (
            len(tokens),
            len("".join(tokens)),
            len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
        )
        is_retained = not base_failed and n_retained_words >= max(10, 0.3 * len(tokens))
        yield doc_id, *metrics, len(
            repeated_positions
        ), base_failed, is_retained, n_retained_words, len(lines) - len(retained_lines)


def test_rule_results_match_reference(spark, small_dir, tmp_path, capsys):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "a b a b a ",
        "\n",
        "\r\n",
        "é# ",
        "<😍> ",
        f"\n{generate_prose(1, 12)}\n",
        "\nHome | About\n",
    ]
    docs = [
        (
            5_000 + i,
            "".join(rng.choices(fragments, k=i % 30)) + generate_prose(i, i % 41),
            f"s{i % 3}",
        )
        for i in range(1_000)
    ]
    docs += [
        (4_999, "again " * 100_000),
        *EDGE_CASE_DOCS,
        *read_generated_docs(small_dir),
    ]
    result_df = queries.rule_verdicts(spark, write_documents(tmp_path, docs))
    assert to_multiset(result_df) == to_multiset(reference_rows(docs))
    assert has_no_python_udfs(result_df, capsys)


def test_strips_boilerplate_and_drops_documents_with_insufficient_content(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    footer = generate_prose(50, 30)
    stripped = [(i, generate_prose(i), "shop") for i in range(3)]
    unchanged = [(10 + i, f"{generate_prose(i)}\n{footer}", "blog") for i in range(3)]
    unchanged += [(20 + i, generate_prose(60), "shop") for i in range(6)] + [
        (None, generate_prose(61), None)
    ] * 2
    footer_variants = [footer, f"  {footer.upper()}\r", footer.replace(" ", "\t")]
    docs = [
        (doc_id, f"{text}\n{line}", source)
        for (doc_id, text, source), line in zip(stripped, footer_variants)
    ]
    docs += [
        *unchanged,
        (30, f"{footer}\nToo little", "shop"),
        (31, f"{footer}\n{generate_prose(62, 11)}", "shop"),
        (32, None),
    ]
    assert to_multiset(apply_quality_rules(documents(spark, docs))) == to_multiset(
        documents(spark, stripped + unchanged)
    )


def test_boilerplate_threshold_applies_globally_without_source_column(spark):
    texts = [
        generate_prose(i) + "\nin three" * (i < 3) + "\nin four" * (i < 4)
        for i in range(10)
    ]
    report_df = quality_report(documents(spark, enumerate(texts)).drop("source"))
    assert [row.removed_lines for row in sorted(report_df.collect())] == [[2]] * 3 + [
        [1]
    ] + [[]] * 6


def test_boilerplate_threshold_is_independent_of_source_size(spark):
    footer = generate_prose(20_000, 40)
    mostly_boilerplate = [f"{generate_prose(i, 11)}\n{footer}" for i in range(18)]
    stripped = [f"{generate_prose(i)}\n{footer}" for i in range(18, 36)]
    unchanged = [generate_prose(i, 11) for i in range(36, 20_000)]
    report_rows = quality_report(
        documents(spark, enumerate(mostly_boilerplate + stripped + unchanged))
    ).collect()
    affected = {
        row.doc_id: (row.kept, row.removed_lines)
        for row in report_rows
        if row.removed_lines or not row.kept
    }
    assert affected == {doc_id: (doc_id >= 18, [1]) for doc_id in range(36)}
    assert len(report_rows) == 20_000 and not any(
        row.base_failed for row in report_rows
    )
