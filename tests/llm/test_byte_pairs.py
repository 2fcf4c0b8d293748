"""Test the backtracking BPE encoder against tiktoken, and the piece cache against full-text encoding."""

import functools
import hashlib
import itertools
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.llm import byte_pairs, encoding, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    read_generated_docs,
    reference_token_ids,
    write_documents,
)

PIECES = [
    *" \n\t\x00\x1c\x85\xa0  　aZé×ß中😍.,=1'",
    "  ",
    "\r\n",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def build_reference_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=encoding.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@functools.cache
def codec_and_library(file=queries.RANKS_FILE):
    ranks = byte_pairs.parse_ranks(Path(queries.vocabulary_path(file)).read_bytes())
    return byte_pairs.BytePairCodec(ranks), build_reference_encoding(ranks)


def edge_case_texts():
    rng = random.Random(0)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(5_000)]


@pytest.mark.parametrize("file", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encodes_and_decodes_edge_cases_and_long_words(file):
    codec, reference = codec_and_library(file)
    texts = [
        *edge_case_texts(),
        "a" * 20_001,
        "=" * 9_999,
        "".join(random.Random(1).choices("etaoin", k=20_000)),
    ]
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, derandomize=True)
@given(st.lists(st.text()))
def test_matches_tiktoken_on_arbitrary_text(texts):
    codec, reference = codec_and_library()
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_unicode_splitting_matches_tiktoken():
    codec, reference = codec_and_library()
    code_points = itertools.chain(
        range(0xD800), range(0xE000, 0x20000), range(0x2A000, 0x34000, 7)
    )
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert codec.encode_text(text) == reference.encode_ordinary(text)


@pytest.mark.parametrize("seed", range(5))
def test_matches_tiktoken_with_shuffled_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    multibyte_tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)}
    )
    tokens = [bytes([value]) for value in range(256)] + rng.sample(
        multibyte_tokens, len(multibyte_tokens)
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    codec = byte_pairs.BytePairCodec(ranks)
    reference = build_reference_encoding(ranks)
    for text in ("".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(500)):
        assert codec.encode_text(text) == reference.encode_ordinary(text)


def test_rejects_invalid_ranks_and_token_ids():
    with pytest.raises(ValueError, match="256 bytes"):
        byte_pairs.BytePairCodec({b"a": 0})
    for invalid_id in (-1, 50_256, None):
        with pytest.raises(ValueError, match="not in the vocabulary"):
            codec_and_library()[0].decode(
                pa.array([[invalid_id]], pa.list_(pa.int32()))
            )


def test_full_piece_cache_does_not_affect_output():
    codec, reference = codec_and_library()
    encoder = encoding.CachingEncoder(codec.encode_text, codec.encode_word, 50_000)
    texts = edge_case_texts()
    batches = (
        pa.array(texts)[start : start + 100] for start in range(0, len(texts), 100)
    )
    token_ids = [ids for batch in batches for ids in encoder(batch).to_pylist()]
    assert token_ids == [reference.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("file", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_loaded_tokenizer_matches_reference_on_full_texts(spark, file):
    encoder = encoding.load_tokenizer(spark, queries.vocabulary_path(file))
    assert encoder(pa.array(edge_case_texts())).to_pylist() == reference_token_ids(
        edge_case_texts(), file
    )


def test_corpus_digests_match_reference(spark, small_dir, tmp_path):
    def build_expected_row(doc_id, text):
        token_ids = np.array(codec_and_library()[1].encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    docs = [*EDGE_CASE_DOCS, *read_generated_docs(small_dir)]
    result = queries.byte_pair_round_trip(spark, write_documents(tmp_path, docs))
    assert to_multiset(result) == to_multiset(
        build_expected_row(doc[0], doc[1] or "") for doc in docs
    )


def test_encode_decode_round_trip(spark):
    path = queries.vocabulary_path(queries.RANKS_FILE)
    decoded = byte_pairs.decode_documents(
        byte_pairs.encode_documents(documents(spark, EDGE_CASE_DOCS), path), path
    )
    assert to_multiset(decoded) == to_multiset(
        (doc[0], (doc[1] or "").encode()) for doc in EDGE_CASE_DOCS
    )
