"""Vectorized word tokenization into dictionary codes or hashes, without allocating a Python object per word."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfpulse.llm.batches import (
    build_binary_array,
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
)

SPACE = 0x20
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

CHUNK_BYTES = 8
LOW_BYTE_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(CHUNK_BYTES + 1)], np.uint64
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray


def make_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a byte table that maps the ASCII regex class ``separators`` to spaces and optionally lowercases A-Z."""
    table = re.sub(separators, b" ", bytes(range(256)))
    return table.lower() if lower_case else table


CASE_PRESERVING_TABLE = make_translation_table(rb"[\x09-\x0D]", lower_case=False)
LOWERCASE_TABLE = make_translation_table(rb"[\x09-\x0D]", lower_case=True)


def _find_word_spans(
    texts: pa.Array, table: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the translated bytes, each word's start and length in bytes, and the per-text word offsets."""
    data, offsets = flatten_strings(texts)
    data = np.frombuffer(data.tobytes().translate(table), np.uint8)
    in_word = data != SPACE
    is_boundary = np.ones(len(data) + 1, np.bool_)
    is_boundary[1:-1] = ~(in_word[:-1] & in_word[1:])
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    inclusive_ends = np.flatnonzero(in_word & is_boundary[1:])
    return data, starts, inclusive_ends + 1 - starts, np.searchsorted(starts, offsets)


def split_words(texts: pa.Array, table: bytes) -> TokenizedTexts:
    """Split texts on spaces after applying a table from :func:`make_translation_table`."""
    data, _, lengths, offsets = _find_word_spans(texts, table)
    encoded = build_binary_array(
        data[data != SPACE], lengths_to_offsets(lengths)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary.view(pa.string()), encoded.indices.to_numpy(), offsets
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span by summing its 8-byte chunk hashes, each salted with its distance from the span's end."""
    chunk_view = np.ndarray(
        len(data) + 1, "<u8", np.pad(data, (0, CHUNK_BYTES)), strides=(1,)
    )

    def hash_chunks(offsets: np.ndarray, n_left: np.ndarray) -> np.ndarray:
        return mix64(
            (chunk_view[offsets] & LOW_BYTE_MASKS.take(n_left, mode="clip"))
            + n_left.astype(np.uint64) * GOLDEN_RATIO
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > CHUNK_BYTES)
    n_extra = (lengths[long_spans] - 1) // CHUNK_BYTES
    span_ids = np.repeat(long_spans, n_extra)
    n_skipped = CHUNK_BYTES * concat_ranges(np.ones_like(long_spans), n_extra)
    np.add.at(
        hashes,
        span_ids,
        hash_chunks(starts[span_ids] + n_skipped, lengths[span_ids] - n_skipped),
    )
    return hashes


def hash_words(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word that :func:`split_words` finds, and the per-text word offsets."""
    data, starts, lengths, offsets = _find_word_spans(texts, table)
    return _hash_spans(data, starts, lengths), offsets


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, offsets = flatten_strings(strings)
    return _hash_spans(data, offsets[:-1], np.diff(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
