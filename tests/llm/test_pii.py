"""Tests for PII detection and redaction, with a Python regex reference. All addresses, numbers and keys are fake."""

import hashlib
import random
import re

from shelfpulse.llm import pii, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    read_generated_docs,
    has_no_python_udfs,
    write_documents,
)


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def luhn(match):
    total = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(match)))
    )
    return 14 <= len(extract_digits(match)) <= 19 and total % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_row(doc_id, text):
    spans = sorted(
        (match.start(), rank, match.end(), pii_type)
        for rank, (pii_type, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{pii_type}:{start}:{end}" for start, _, end, pii_type in spans
    )
    counts = (
        sum(span[3] == pii_type for span in spans) for pii_type in REFERENCE_RULES
    )
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_core_spans_match_regex_reference(spark, small_dir, tmp_path, capsys):
    rng = random.Random(1)
    fragments = [
        *"_x@.- (😍",
        "a@b.c",
        "+1",
        "1.2.3.4",
        "256",
        "0000000000001",
        "4111111111111111",
    ]
    docs = [
        (5_000 + i, "".join(rng.choices(fragments, k=rng.randint(1, 14))))
        for i in range(1_500)
    ]
    docs += [*EDGE_CASE_DOCS, *read_generated_docs(small_dir)]
    result_df = queries.personal_data(spark, write_documents(tmp_path, docs))

    def filter_to_core_spans(row):
        return *row[:6], ",".join(
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_RULES
        )

    assert to_multiset(map(filter_to_core_spans, result_df.collect())) == to_multiset(
        reference_row(*doc[:2]) for doc in docs
    )
    assert has_no_python_udfs(result_df, capsys)


def test_context_words_adjust_confidence_score(spark):
    texts = [
        "at 10.0.0.1 now",
        "the server 10.0.0.1",
        "Version 10.0.0.1",
        f"{'server':56}10.0.0.1",
        "observer 1.1.1.1",
    ]
    result_df = pii.find_pii(
        documents(spark, enumerate(texts)), pii.CORE_RECOGNIZERS[1:2]
    )
    assert [row.spans[0].score for row in sorted(result_df.collect())] == [
        0.75,
        1.0,
        0.55,
        0.75,
        0.75,
    ]


def test_context_window_extends_past_adjacent_candidates(spark):
    # These SSNs and the access key are fake.
    cases = {
        "SSN: 123-45-6789, 234-56-7890": "SSN: [SSN], [SSN]",
        "123-45-6789, 234-56-7890 (SSN)": "[SSN], [SSN] (SSN)",
        "SSN: 666-45-6789, 234-56-7890": "SSN: 666-45-6789, [SSN]",
        "aws_secret_access_key = 0123456789abcdef0123456789abcdef": "aws_secret_access_key = [SECRET]",
        f"é SSN 666-45-6789{'😍' * 25}234-56-7890": f"é SSN 666-45-6789{'😍' * 25}[SSN]",
        f"é SSN 666-45-6789{'😍' * 26}234-56-7890": f"é SSN 666-45-6789{'😍' * 26}234-56-7890",
        f"234-56-7890{'😍' * 25}666-45-6789 SSN é": f"[SSN]{'😍' * 25}666-45-6789 SSN é",
        f"234-56-7890{'😍' * 26}666-45-6789 SSN é": f"234-56-7890{'😍' * 26}666-45-6789 SSN é",
    }
    redacted_df = pii.redact_pii(documents(spark, enumerate(cases)))
    assert to_multiset(redacted_df.select("doc_id", "text")) == to_multiset(
        enumerate(cases.values())
    )


def test_redaction(spark):
    cases = {
        "😍 Write to ann@example.com.": "😍 Write to [EMAIL].",
        "﻿a@b.c﻿z": "﻿[EMAIL]﻿z",
        "pay GB82 WEST 1234 5698 7654 32 today": "pay [IBAN] today",
        "pay GB83WEST12345698765433 today": "pay GB83WEST12345698765433 today",
        "4111 1111 1111 1112 fails its checksum": "4111 1111 1111 1112 fails its checksum",
        "4111111111111111 5500005555555559": "[CARD_NUMBER] [CARD_NUMBER]",
        "+1 (843) 555-7672 170.106.47.218": "[PHONE_NUMBER] [IP]",
        "1.2.3.4@example.com!": "[EMAIL]!",
        "SSN 123-45-6789": "SSN [SSN]",
        "part 123-45-6789": "part 123-45-6789",
        "SSN 666-45-6789": "SSN 666-45-6789",
        "Téléphone: 030 555 0199": "Téléphone: [LOCAL_PHONE]",
        'api_key = "0123456789abcdef0123456789abcdef"': 'api_key = "[SECRET]"',
        "commit 0123456789abcdef0123456789abcdef": "commit 0123456789abcdef0123456789abcdef",
        "é a@b.c " * 30_000: "é [EMAIL] " * 30_000,
        "a@" + "b." * 100_000 + "c": "[EMAIL]",
        "7" * 200_000 + " " + "x" * 200_000: "7" * 200_000 + " " + "x" * 200_000,
    }
    docs_df = documents(spark, [*enumerate(cases), *EDGE_CASE_DOCS])
    redacted_df = pii.redact_pii(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert to_multiset(redacted_df) == to_multiset(
        documents(spark, [*enumerate(cases.values()), *EDGE_CASE_DOCS])
    )
