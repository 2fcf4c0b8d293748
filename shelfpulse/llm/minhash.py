"""MinHash fingerprints of word shingles (Broder, 1997), and the exact Jaccard similarity that they estimate."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.batches import (
    build_binary_array,
    map_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from shelfpulse.llm.word_arrays import GOLDEN_RATIO, LOWERCASE_TABLE, hash_words, mix64

SLOT_BYTES = 4

# Chunk sizes that keep the inner-loop arrays small enough to fit in the CPU cache.
SHINGLES_PER_STEP = 65_536
COLUMNS_PER_STEP = 4_096


@dataclass(frozen=True)
class MinHasher:
    """MinHash over words split on ASCII whitespace, with A-Z lowercased. Short or empty texts yield one shingle."""

    shingle_words: int = 5
    n_permutations: int = 128
    seed: int = 42

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all shingles and the per-text offsets."""
        word_hashes, offsets = hash_words(texts, LOWERCASE_TABLE)
        n_words = np.diff(offsets)
        starts = lengths_to_offsets(np.maximum(n_words, self.shingle_words))
        padded = np.zeros(starts[-1] + self.shingle_words, np.uint64)
        padded[concat_ranges(starts[:-1], n_words)] = word_hashes
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(self.shingle_words):
            rolling_hashes *= GOLDEN_RATIO
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        n_shingles = np.diff(starts) - self.shingle_words + 1
        return mix64(
            rolling_hashes[concat_ranges(starts[:-1], n_shingles)]
        ), lengths_to_offsets(n_shingles)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the minimum ``(a * x + b) % 2**32`` per text and permutation, for random ``a`` (odd) and ``b``."""
        coeffs = mix64(
            np.arange(1, 2 * self.n_permutations + 1, dtype=np.uint64) * GOLDEN_RATIO
            + np.uint64(self.seed)
        )
        multipliers, increments = np.split(coeffs.astype(np.uint32), 2)
        keys = shingles.astype(np.uint32)
        min_hashes = np.full(
            (self.n_permutations, len(offsets) - 1), np.iinfo(np.uint32).max, np.uint32
        )
        for start in range(0, len(keys), SHINGLES_PER_STEP):
            chunk = keys[start : start + SHINGLES_PER_STEP]
            first = np.searchsorted(offsets, start, "right") - 1
            end = np.searchsorted(offsets, start + len(chunk))
            chunk_offsets = np.maximum(offsets[first:end] - start, 0)
            permuted = np.empty_like(chunk)
            for multiplier, increment, running_min in zip(
                multipliers | 1, increments, min_hashes[:, first:end]
            ):
                np.add(
                    np.multiply(chunk, multiplier, out=permuted),
                    increment,
                    out=permuted,
                )
                np.minimum(
                    running_min,
                    np.minimum.reduceat(permuted, chunk_offsets),
                    out=running_min,
                )
        return min_hashes.T

    def similarities(self, texts: pa.Array) -> np.ndarray:
        """Return the exact Jaccard similarity matrix of the shingle sets. The number of texts must be bounded."""
        shingles, offsets = self.shingles(texts)
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        text_indices = offsets_to_parent_indices(offsets)[order]
        is_new_shingle = np.concatenate([[True], shingles[1:] != shingles[:-1]])
        is_first_in_text = is_new_shingle | (np.diff(text_indices, prepend=-1) != 0)
        text_indices = text_indices[is_first_in_text]
        is_new_shingle = is_new_shingle[is_first_in_text]
        set_sizes = np.bincount(text_indices)
        is_shared = ~(is_new_shingle & np.append(is_new_shingle[1:], True))
        text_indices = text_indices[is_shared]
        columns = np.cumsum(is_new_shingle[is_shared]) - 1

        intersections = np.zeros((len(texts), len(texts)))
        for start in range(0, columns.max(initial=-1) + 1, COLUMNS_PER_STEP):
            chunk = slice(*np.searchsorted(columns, [start, start + COLUMNS_PER_STEP]))
            incidence = np.zeros(
                (len(texts), columns[chunk][-1] + 1 - start), np.float32
            )
            incidence[text_indices[chunk], columns[chunk] - start] = 1
            intersections += incidence @ incidence.T
        np.fill_diagonal(intersections, set_sizes)
        return intersections / (set_sizes[:, None] + set_sizes - intersections)


def with_fingerprints(
    df: DataFrame, texts: Mapping[str, Column | str], hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Add a binary fingerprint column (four bytes per permutation) for each output name and text column in ``texts``.

    Existing columns with the same name are overwritten, so ``{"text": "text"}`` replaces the text with its fingerprint.
    Identical texts have identical fingerprints, and null is treated as an empty string.
    """

    def compute_fingerprints(*columns: pa.Array) -> list[pa.Array]:
        encoded = pa.concat_arrays(columns).dictionary_encode()
        signatures = hasher.signatures(*hasher.shingles(encoded.dictionary)).astype(
            "<u4"
        )[encoded.indices.to_numpy()]
        offsets = np.arange(len(columns[0]) + 1) * hasher.n_permutations
        return [
            build_binary_array(part.ravel(), offsets)
            for part in np.split(signatures, len(columns))
        ]

    sanitized = df.withColumns(
        {
            name: F.coalesce(F.make_valid_utf8(text), F.lit(""))
            for name, text in texts.items()
        }
    )
    return map_texts(
        sanitized,
        compute_fingerprints,
        ", ".join(f"`{name}` binary" for name in texts),
        list(texts),
    )


def estimate_jaccard_similarity(one: Column, other: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of matching MinHash values in two fingerprints."""
    positions = F.sequence(F.lit(1), F.length(one), F.lit(SLOT_BYTES))
    matches = F.filter(
        positions,
        lambda pos: F.substring(one, pos, SLOT_BYTES)
        == F.substring(other, pos, SLOT_BYTES),
    )
    return F.size(matches) * SLOT_BYTES / F.length(one)
