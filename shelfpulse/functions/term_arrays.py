"""Term counting for an Arrow batch of normalized texts, with terms as defined in :mod:`shelfpulse.functions.text`.

Words are integer-encoded once. Bigrams and counts are computed on the codes, so each term string is built only once
per batch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfpulse.runtime.memory import reuse_freed_memory


class TermCounts(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format, sorted by text index and then term index."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all words in text order, the positions of those that are tokens, and each token's text index."""
    reuse_freed_memory()
    word_lists = pc.split_pattern(texts.cast(pa.large_string()), " ")
    words = word_lists.flatten()
    token_positions = np.flatnonzero(pc.binary_length(words).to_numpy() > 1)
    return (
        words,
        token_positions,
        pc.list_parent_indices(word_lists).to_numpy().take(token_positions),
    )


def _extract_term_occurrences(
    texts: pa.Array, word_pairs: bool
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, plus the text index and term index of each occurrence."""
    words, token_positions, text_indices = _tokens(texts)
    tokens = words.take(token_positions).dictionary_encode()
    unigrams = tokens.dictionary
    codes = tokens.indices.to_numpy().astype(np.int64)
    if not word_pairs or not len(unigrams):
        return unigrams, text_indices, codes
    has_next = text_indices[:-1] == text_indices[1:]
    bigrams = pa.array(
        (codes[:-1] * len(unigrams) + codes[1:])[has_next]
    ).dictionary_encode()
    left, right = (
        unigrams.take(word_codes)
        for word_codes in np.divmod(bigrams.dictionary.to_numpy(), len(unigrams))
    )
    return (
        pa.concat_arrays(
            [
                unigrams,
                pc.binary_join_element_wise(left, right, pa.scalar(" ", unigrams.type)),
            ]
        ),
        np.concatenate([text_indices, text_indices[:-1][has_next]]),
        np.concatenate([codes, bigrams.indices.to_numpy() + len(unigrams)]),
    )


def _count_occurrences(
    text_indices: np.ndarray, codes: np.ndarray, n_texts: int, n_terms: int
) -> TermCounts:
    term_bits = n_terms.bit_length()
    packed_keys = (text_indices << term_bits | codes).astype(
        np.int32 if n_texts << term_bits < 2**31 else np.int64
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    return TermCounts(
        packed_keys >> term_bits, packed_keys & (2**term_bits - 1), counts
    )


def term_totals(
    texts: pa.Array, word_pairs: bool
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms with their total counts and document frequencies."""
    terms, text_indices, codes = _extract_term_occurrences(texts, word_pairs)
    return (
        terms,
        np.bincount(codes),
        np.bincount(
            _count_occurrences(text_indices, codes, len(texts), len(terms)).terms
        ),
    )


def _lookup_indices(values: pa.Array | np.ndarray, dictionary: pa.Array) -> np.ndarray:
    """Return the index of each value in ``dictionary``, or ``len(dictionary)`` if it is not found."""
    return (
        pc.index_in(values, dictionary)
        .fill_null(len(dictionary))
        .to_numpy()
        .astype(np.int64)
    )


def known_term_counts(
    texts: pa.Array, vocabulary: pa.Array, word_pairs: bool
) -> TermCounts:
    """Count each vocabulary term per text. Bigrams are looked up by integer code without building their strings."""
    words, token_positions, text_indices = _tokens(texts)
    terms = vocabulary.cast(words.type)
    term_words = pc.split_pattern(terms, " ")
    bigram_indices = np.flatnonzero(
        (term_words.value_lengths().to_numpy() == 2) & word_pairs
    )
    bigram_words = term_words.take(bigram_indices).flatten()
    # A word's code is its vocabulary index. Words that only appear in bigrams get codes after the last term.
    dictionary = pa.concat_arrays([terms, bigram_words.unique()])
    codes = _lookup_indices(words, dictionary).take(token_positions)
    if len(bigram_indices):
        base = len(dictionary) + 1
        bigram_starts = np.flatnonzero(text_indices[:-1] == text_indices[1:])
        bigram_keys = pa.array(
            _lookup_indices(bigram_words, dictionary).reshape(-1, 2) @ [base, 1]
        )
        matches = _lookup_indices(
            codes.take(bigram_starts) * base + codes.take(bigram_starts + 1),
            bigram_keys,
        )
        codes = np.concatenate(
            [codes, np.append(bigram_indices, len(terms)).take(matches)]
        )
        text_indices = np.concatenate([text_indices, text_indices.take(bigram_starts)])
    valid_positions = np.flatnonzero(codes < len(terms))
    return _count_occurrences(
        text_indices.take(valid_positions),
        codes.take(valid_positions),
        len(texts),
        len(terms),
    )


def normalized_tfidf_weights(term_counts: TermCounts, idf: np.ndarray) -> np.ndarray:
    """Return the TF-IDF weight of each entry, L2-normalized per text."""
    weights = term_counts.counts * idf.take(term_counts.terms)
    return weights / np.sqrt(np.bincount(term_counts.texts, weights * weights)).take(
        term_counts.texts
    )
