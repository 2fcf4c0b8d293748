"""Tests for vectorized word splitting and hashing against a per-text reference implementation."""

import itertools

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.llm.word_arrays import LOWERCASE_TABLE, hash_words, split_words
from tests.llm.corpus import ascii_lower, words

PARTS = st.sampled_from(
    [" ", "\n", "a", "A", "\x00", "é", "😍", "abcdefgh", "hgfedcba"]
)
TEXTS = st.lists(st.lists(PARTS, max_size=12).map("".join), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_match_if_and_only_if_words_are_equal(texts):
    words_by_text = [words(ascii_lower(text)) for text in texts]
    expected_words = list(itertools.chain(*words_by_text))
    sliced = pa.array(["before", *texts, "after"])[1:-1]
    tokenized, (hashes, offsets) = split_words(sliced, LOWERCASE_TABLE), hash_words(
        sliced, LOWERCASE_TABLE
    )
    assert tokenized.vocabulary.take(tokenized.codes).to_pylist() == expected_words
    assert (
        np.diff(offsets).tolist()
        == np.diff(tokenized.offsets).tolist()
        == list(map(len, words_by_text))
    )
    assert (
        len(set(hashes))
        == len(set(expected_words))
        == len(set(zip(expected_words, hashes, strict=True)))
    )


def test_hash_depends_on_every_byte_and_chunk_order():
    variants = {
        "x" * position + "y" + "x" * (length - position)
        for length in range(40)
        for position in range(length + 1)
    }
    variants |= {"x" + "\x00" * length for length in range(40)}
    variants |= set(
        map("".join, itertools.permutations(["a" * 8, "b" * 8, "c" * 8, "d" * 8]))
    )
    hashes, _ = hash_words(pa.array(sorted(variants)), LOWERCASE_TABLE)
    assert len(set(hashes)) == len(variants)
