"""Tests for license scanning against a sliding-window reference implementation. All notices are synthetic."""

import random
import re

import pytest

from shelfpulse.llm import queries
from shelfpulse.llm.license_templates import TEMPLATES, LicenseTemplate
from shelfpulse.llm.licenses import LicenseScanSettings, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    ascii_lower,
    to_multiset,
    documents,
    read_generated_docs,
    generate_prose,
    write_documents,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_row(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_every_occurrence_of_core_phrases(spark, small_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Under the ",
        "MIT",
        "mit_",
        " License",
        ", Version 2",
        ".0",
        "Apache",
        "CC BY",
        "-NC ",
        "cc ",
        "é",
        "\n",
    ]
    docs = [
        (5_000 + i, "".join(rng.choices(fragments, k=rng.randint(1, 25))))
        for i in range(3_000)
    ]
    docs += [
        (4_999, "cc by nc " * 3_000),
        *EDGE_CASE_DOCS,
        *read_generated_docs(small_dir),
    ]
    rows = queries.license_labels(spark, write_documents(tmp_path, docs)).collect()
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        reference_row(*doc[:2]) for doc in docs
    )
    for row in rows:
        assert set(filter(None, row.base_labels.split(","))) <= set(
            row.labels.split(",")
        )
        assert 0.7 <= row.score <= 1 if row.labels else row.score == 0


def test_each_template_matches_its_own_text(spark):
    texts = [
        f"{generate_prose(i, 20)}\n{template.text}\n{generate_prose(i, 9)}"
        for i, template in enumerate(TEMPLATES)
    ]
    for row in scan_licenses(documents(spark, enumerate(texts))).collect():
        assert (
            TEMPLATES[row.doc_id].label,
            row.doc_id,
            20,
            row.n_words - 9,
            1.0,
        ) in row.matches


def test_fuzzy_match_requires_exact_key_phrases(spark):
    notice = "Redistribution and use in source and binary forms, {}, {} provided that the following conditions are met"
    texts = [
        notice.format("with or without modification", "are permitted"),
        notice.format("as of now with or without changes", "are permitted"),
        notice.format("with or without modification", "are not permitted"),
        notice.format(generate_prose(1, 30), "are permitted"),
        "Redistribution and use in source and binary forms are permitted",
    ]
    rows = sorted(scan_licenses(documents(spark, enumerate(texts))).collect())
    assert [[match.label for match in row.matches] for row in rows] == [
        ["bsd"],
        ["bsd"],
        [],
        [],
        [],
    ]
    assert rows[0].matches[0].score == 1 > rows[1].matches[0].score


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        scan_licenses(
            documents(spark, []),
            LicenseScanSettings([LicenseTemplate("own", "free for all")]),
        )
