"""Tests for template-based line deduplication, using synthetic log lines and a pure-Python reference."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from shelfpulse.llm import queries
from shelfpulse.llm.line_templates import (
    LineDedupSettings,
    drop_recurring_lines,
    find_recurring_lines,
)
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

NAMES = ["Ada", "Ben", "Cleo", "Dan", "Eve", "Finn"]


def reference_templates(lines):
    def extract_fields(line):
        masked = [
            "<*>" if re.search("[0-9@]", token) else token for token in words(line)
        ]
        return [
            (len(masked), *masked[:2], position, token)
            for position, token in enumerate(masked)
        ]

    support = Counter(
        field for line in lines for field in extract_fields(line) if field[-1] != "<*>"
    )
    for line in lines:
        supports = sorted(
            (support[field] for field in extract_fields(line) if field in support),
            reverse=True,
        )
        threshold = (
            supports[math.ceil(len(supports) * 70 / 100) - 1] if supports else -1
        )
        constant_mask = (
            2 * support[field] > threshold for field in extract_fields(line)
        )
        yield line, tuple(
            token if is_constant else "<*>"
            for token, is_constant in zip(words(line), constant_mask)
        )


def reference_rows(docs):
    texts = {doc[1] or "" for doc in docs}
    template_by_line = dict(
        reference_templates(
            {line for text in texts for line in text.split("\n") if words(line)}
        )
    )
    texts_by_template = defaultdict(set)
    first_text_by_line = {}
    for _, text, *_ in sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0)):
        for line in filter(words, (text or "").split("\n")):
            texts_by_template[template_by_line[line]].add(text)
            first_text_by_line.setdefault(line, text)
    for doc_id, text, *_ in docs:
        lines = (text or "").split("\n")
        dropped_indices = [
            i
            for i, line in enumerate(lines)
            if len(texts_by_template[template_by_line.get(line)]) >= 5
            or first_text_by_line.get(line, text) != text
        ]
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in dropped_indices
        )
        yield doc_id, deduped_text, len(dropped_indices), ",".join(
            map(str, dropped_indices)
        )


def test_line_deduplication_matches_reference(spark, small_dir, tmp_path, capsys):
    rng = random.Random(0)

    def generate_line():
        tokens = ["get", "put", "ok", "7", "x9", *NAMES]
        weights = [9, 5, 3, 2, 1, *[0.3] * 6]
        return " ".join(rng.choices(tokens, weights, k=rng.randint(0, 7)))

    docs = [
        (5_000 + i, "\n".join(generate_line() for _ in range(6))) for i in range(500)
    ]
    docs += [*EDGE_CASE_DOCS, *read_generated_docs(small_dir)]
    result_df = queries.deduplicated_lines(spark, write_documents(tmp_path, docs))
    assert to_multiset(result_df) == to_multiset(reference_rows(docs))
    assert has_no_python_udfs(result_df, capsys)


def test_templates_mask_variable_fields_but_not_prose(spark):
    texts = [
        "\n".join(
            [
                f"Posted by {name} in the forum on 2024-03-0{i}",
                f"10:0{i} session closed for {name.lower()}@example.com",
                f"It was {generate_prose(i, 6)}",
                f"{i} 17 4",
                "",
                "Only four documents have this line" * (i < 4),
            ]
        )
        for i, name in enumerate(NAMES)
    ]
    texts += [generate_prose(9)] * 6 + ["Twice or more in one document\n" * 9]
    assert to_multiset(
        find_recurring_lines(documents(spark, enumerate(texts))).drop("row_key")
    ) == {
        (0, "Posted by <*> in the forum on <*>", 6): 6,
        (1, "<*> session closed for <*>", 6): 6,
        (5, "Only four documents have this line", 4): 3,
    }


def test_keep_first_retains_line_in_first_document_and_its_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    docs = [
        (doc_id, f"{generate_prose(seed)}\nPage {seed} of 9")
        for seed, doc_id in enumerate([3, 4, 4, 6, None])
    ]
    docs += [(8, docs[0][1]), (9, "Page 7 of 9"), (10, None)]
    expected = [
        docs[0],
        (4, generate_prose(1)),
        (4, generate_prose(2)),
        (6, generate_prose(3)),
        (None, generate_prose(4)),
        docs[5],
        (9, ""),
        (10, None),
    ]
    deduped_df = drop_recurring_lines(
        documents(spark, docs), LineDedupSettings(keep_first=True)
    )
    assert to_multiset(deduped_df) == to_multiset(documents(spark, expected))


@pytest.mark.parametrize("keep_first", [False, True])
def test_exact_duplicate_line_is_kept_only_in_first_text(spark, keep_first):
    passage = generate_prose(50, 67)
    shared_lines = (
        [passage] * 2
        + ["Share"] * 4
        + ["Page 1 of 9"] * 2
        + [f"Page {page} of 9" for page in (2, 2, 3)]
    )
    shared_lines += [f"Seen {i} times" for i in range(4)]
    docs = [
        (doc_id, f"{generate_prose(doc_id)}\n{line}")
        for doc_id, line in enumerate(shared_lines)
    ]
    unchanged_ids = {0, 2, 11, 12, 13, 14} | ({6} if keep_first else set())
    expected = [
        (doc_id, text if doc_id in unchanged_ids else generate_prose(doc_id))
        for doc_id, text in docs
    ]
    docs += [
        (20, docs[0][1]),
        (21, docs[1][1]),
        (None, f"{passage}\n{generate_prose(22)}\n{passage}"),
    ]
    expected += [(20, docs[0][1]), (21, generate_prose(1)), (None, generate_prose(22))]
    deduped_df = drop_recurring_lines(
        documents(spark, docs), LineDedupSettings(keep_first=keep_first)
    )
    assert to_multiset(deduped_df) == to_multiset(documents(spark, expected))
