"""End-to-end test of the five-stage pipeline, plus empty-input tests for the queries. All PII is fake."""

import numpy as np
import pytest

import corpus_pipeline
from shelfpulse.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    reference_token_ids,
    generate_prose,
    write_documents,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    docs = [(i, f"{generate_prose(i)}\nAll about our shop", "shop") for i in range(4)]
    docs += [
        (10 + i, f"Seen {i} times today\n{generate_prose(10 + i)}", f"blog {i}")
        for i in range(5)
    ]
    docs += [(20, generate_prose(20)), (21, generate_prose(20).replace(" ", "  "))]
    docs += [(22, "buy now " * 40), (23, f"{generate_prose(23)} a@b.example")]
    expected_texts = {
        doc_id: generate_prose(doc_id) for doc_id in (0, 1, 2, 3, 11, 12, 13, 14, 20)
    }
    expected_texts |= {
        10: docs[4][1],
        23: f"{generate_prose(23)} [EMAIL]",
        None: generate_prose(901),
        900: generate_prose(902),
        901: generate_prose(903),
    }
    docs += [doc for doc in EDGE_CASE_DOCS[:-2] if doc != (901, generate_prose(904))]

    token_ids_by_doc = {}
    for piece in (
        corpus_pipeline.run(spark, write_documents(tmp_path, docs))
        .orderBy("start")
        .collect()
    ):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.packed_ids, "<u4")
        )
    assert token_ids_by_doc == {
        doc_id: [*ids, 0]
        for doc_id, ids in zip(
            expected_texts, reference_token_ids(expected_texts.values())
        )
    }


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.stored_tokens,
        queries.byte_pair_round_trip,
        queries.classified_quality,
        queries.license_labels,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_documents(tmp_path, [])).collect() == []
