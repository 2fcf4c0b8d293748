"""Text feature extraction: word-level signals for labeling functions and hashed features for the quality classifier."""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfpulse.llm.batches import (
    build_binary_array,
    flatten_strings,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from shelfpulse.llm.word_arrays import (
    CASE_PRESERVING_TABLE,
    hash_strings,
    mix64,
    split_words,
)

# Regexes over word shapes: "A" is an uppercase letter, "a" any other letter, "0" a digit and "~" a non-ASCII symbol.
SHAPE_SIGNALS = {
    "plain": r"""^["'(]?(A|A?a+)(['-]A?a+)*["')]?[.,;:?!]?["')]?$""",
    "lettered": "[Aa]",
    "capitalized": "^[^a]*AA[^a]*$",
    "exclaimed": "!",
    "symbolic": r"[#*$%&|<>{}=^~\\]",
    "sentence_ends": r"""a["')]?[.?!]["')]?$""",
}
SIGNALS = ("n_words", *SHAPE_SIGNALS, "function_words", "stuttered", "distinct_pairs")
SIGNAL_SCHEMA = ", ".join(f"{name} double" for name in SIGNALS)


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row and then column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@functools.cache
def _build_shape_table() -> np.ndarray:
    shape_by_category = {
        "Lu": "A",
        "L": "a",
        "M": "a",
        "N": "0",
        "Pd": "-",
        "Pi": "'",
        "Pf": "'",
        "P": ".",
    }

    def to_shape_char(character: str) -> str:
        if character.isascii() and not character.isalnum():
            return character
        category = unicodedata.category(character)
        return shape_by_category.get(category) or shape_by_category.get(
            category[0], "~"
        )

    return np.frombuffer(
        "".join(map(to_shape_char, map(chr, range(sys.maxunicode + 1)))).encode(),
        np.uint8,
    )


def word_shapes(words: pa.StringArray) -> pa.StringArray:
    """Map each word to its character-class shape, truncating runs to length two: ``Hello,`` becomes ``Aaa,``."""
    code_points = np.frombuffer(
        flatten_strings(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    shape_chars = _build_shape_table()[code_points]
    offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
    is_repeat = np.zeros(len(shape_chars) + 1, np.bool_)
    is_repeat[1:-1] = shape_chars[1:] == shape_chars[:-1]
    is_repeat[offsets] = False
    keep_mask = ~(is_repeat & np.roll(is_repeat, 1))[:-1]
    return build_binary_array(
        shape_chars[keep_mask], lengths_to_offsets(keep_mask)[offsets]
    ).view(pa.string())


class TextBatch:
    """A batch of texts tokenized on ASCII whitespace, with precomputed word shapes."""

    def __init__(self, texts: pa.Array) -> None:
        self._vocabulary, self._codes, offsets = split_words(
            texts, CASE_PRESERVING_TABLE
        )
        self._owners = offsets_to_parent_indices(offsets)
        self._n_words = np.diff(offsets)
        self._openings = offsets[:-1][self._n_words > 0]
        shapes = word_shapes(self._vocabulary).dictionary_encode()
        self._shapes, self._shape_codes = (
            shapes.dictionary,
            shapes.indices.to_numpy()[self._codes],
        )
        self._hashes = hash_strings(self._vocabulary)[self._codes]
        self._stutters = self._hashes == self._previous(self._hashes)

    def _previous(self, values: np.ndarray) -> np.ndarray:
        lagged = np.roll(values, 1)
        lagged[self._openings] = 0
        return lagged

    def _per_word(self, text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(self._n_words)) / np.maximum(
            self._n_words, 1
        )

    def _cells(self, hashes: np.ndarray, n_columns: int) -> np.ndarray:
        return self._owners * n_columns + (hashes % np.uint64(n_columns)).astype(
            np.int64
        )

    def signals(self, stop_words: Sequence[str]) -> list[np.ndarray]:
        """Compute ``SIGNALS`` for each text: the word count, followed by ratios normalized by that count."""
        shape_masks = (
            pc.match_substring_regex(self._shapes, pattern).to_numpy(False)
            for pattern in SHAPE_SIGNALS.values()
        )
        is_stop_word = pc.is_in(
            self._vocabulary, pa.array(stop_words, pa.string())
        ).to_numpy(False)
        word_masks = [
            *(mask[self._shape_codes] for mask in shape_masks),
            is_stop_word[self._codes],
            self._stutters,
        ]
        bigram_keys = np.sort(
            self._cells(self._hashes + mix64(self._previous(self._hashes)), 2**40)
        )
        distinct_bigram_ratio = self._per_word(
            self._owners[np.diff(bigram_keys, prepend=-1) != 0]
        )
        ratios = (self._per_word(self._owners[mask]) for mask in word_masks)
        return [self._n_words.astype(np.float64), *ratios, distinct_bigram_ratio]

    def features(self, n_features: int) -> SparseRows:
        """Return hashed word and shape-bigram features, weighted by the square root of their relative frequency."""
        shape_hashes = hash_strings(self._shapes)[self._shape_codes]
        shape_bigrams = mix64(
            shape_hashes + self._stutters + mix64(self._previous(shape_hashes))
        )
        flat_indices = np.concatenate(
            [
                self._cells(self._hashes, n_features),
                self._cells(shape_bigrams, n_features),
            ]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, columns = np.divmod(flat_indices, n_features)
        return SparseRows(rows, columns, np.sqrt(counts / self._n_words[rows]))
