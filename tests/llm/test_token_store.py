"""Tests for token store round trips and Parquet file layout."""

import itertools
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfpulse.llm import queries
from shelfpulse.llm.encoding import load_tokenizer
from shelfpulse.llm.token_store import StoreLayout, TokenStore, write_token_store
from tests.builders import LARGE_INPUT_SETTINGS, settings
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    read_generated_docs,
    reference_token_ids,
    write_documents,
)


@pytest.fixture(scope="module")
def stored(spark, small_dir, tmp_path_factory):
    """Write a multi-shard token store and return its directory and the expected token IDs per document."""
    docs = read_generated_docs(small_dir)
    store_dir = str(tmp_path_factory.mktemp("store"))
    tokenizer = load_tokenizer(spark, queries.vocabulary_path(queries.TOKENIZER_FILE))
    with settings(spark, LARGE_INPUT_SETTINGS):
        write_token_store(
            documents(spark, docs[::-1]),
            store_dir,
            tokenizer,
            2,
            StoreLayout(40_000, page_documents=8),
        )
    return store_dir, [
        [*ids, 2] for ids in reference_token_ids(text for _, text, _ in sorted(docs))
    ]


def test_documents_round_trip_with_contiguous_offsets(spark, stored):
    store_dir, token_ids_by_doc = stored
    offsets = itertools.accumulate(map(len, token_ids_by_doc), initial=0)
    expected = [
        (doc_id, start, len(ids), ids)
        for doc_id, (start, ids) in enumerate(zip(offsets, token_ids_by_doc))
    ]
    assert (
        sorted(map(tuple, TokenStore(spark, store_dir).documents().collect()))
        == expected
    )


@pytest.mark.parametrize(
    ("start", "end"), [(0, 1), (30_000, 120_000), (150_000, 10**9), (10**9, 10**10)]
)
def test_reads_token_range(spark, stored, start, end):
    store_dir, token_ids_by_doc = stored
    rows = sorted(TokenStore(spark, store_dir).stretch(start, end).collect())
    assert [token for row in rows for token in row.token_ids] == list(
        itertools.chain(*token_ids_by_doc)
    )[start:end]


def test_reads_use_predicate_pushdown_and_column_pruning(spark, stored, capsys):
    TokenStore(spark, stored[0]).documents().filter("doc_id = 7").select(
        "start", "n_tokens"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,7)" in plan and "token_ids" not in plan


def test_parquet_files_have_expected_layout(stored):
    files = [
        pq.ParquetFile(path)
        for path in sorted(Path(stored[0], "documents").glob("*.parquet"))
    ]
    assert len(files) > 1 and sum(file.num_row_groups for file in files) > len(files)
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == list(range(len(stored[1])))
    row_group = files[0].metadata.row_group(0)
    doc_id_column = row_group.column(0)
    token_ids_column = row_group.column(4)
    assert (
        "DELTA_BINARY_PACKED" in doc_id_column.encodings
        and "RLE_DICTIONARY" in token_ids_column.encodings
    )
    assert doc_id_column.has_column_index and token_ids_column.has_offset_index


def test_checksums_and_offsets_of_edge_case_documents(spark, tmp_path):
    rows = (
        queries.stored_tokens(spark, write_documents(tmp_path, EDGE_CASE_DOCS))
        .orderBy("start")
        .collect()
    )
    token_ids_by_doc = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids(doc[1] for doc in EDGE_CASE_DOCS)
    ]
    expected = to_multiset(
        (doc[0], len(ids), zlib.crc32(ids))
        for doc, ids in zip(EDGE_CASE_DOCS, token_ids_by_doc)
    )
    assert (
        to_multiset((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows)
        == expected
    )
    assert [row.start for row in rows] == list(
        itertools.accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc[0] for doc in EDGE_CASE_DOCS if doc[0] is not None),
    ]


def test_rejects_incomplete_store(spark, tmp_path):
    (tmp_path / "documents").mkdir()
    with pytest.raises(FileNotFoundError, match="no finished token store"):
        TokenStore(spark, str(tmp_path))
