"""License scanning with a positional index of rare words.

The first pass computes the document frequency of each template word. For every template, the index stores the
highest-IDF words of its most selective key phrase, with their positions. The second pass looks up only those words in
each document, intersects the postings by relative position, and verifies the template at each candidate position.
Every match must contain the indexed words, so the index introduces no false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    offsets_to_parent_indices,
    slice_text_batches,
)
from shelfpulse.llm.documents import select_id_and_text
from shelfpulse.llm.license_templates import TEMPLATES, LicenseTemplate
from shelfpulse.llm.word_arrays import make_translation_table, split_words

ALPHANUMERIC_TABLE = make_translation_table(rb"[^0-9A-Za-z\x80-\xFF]", lower_case=True)
UNKNOWN_WORD_ID = -1
INDEXED_WORDS_PER_TEMPLATE = 3

MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "template": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
    }
)
SCAN_SCHEMA = "n_words long, matches array<struct<label string, template int, start long, end long, score double>>"


@dataclass(frozen=True)
class LicenseScanSettings:
    """License matching settings. A match needs all key phrases and IDF-weighted coverage of at least ``min_score``.

    Words and phrases may be shifted by up to ``slack`` words from their expected positions.
    """

    templates: Sequence[LicenseTemplate] = TEMPLATES
    min_score: float = 0.7
    slack: int = 6


def _encode_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's index in ``vocabulary`` (``UNKNOWN_WORD_ID`` if absent) and the per-text offsets."""
    words = split_words(texts, ALPHANUMERIC_TABLE)
    return (
        pc.index_in(words.vocabulary, vocabulary)
        .fill_null(UNKNOWN_WORD_ID)
        .to_numpy()[words.codes],
        words.offsets,
    )


def _compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    n_terms = len(vocabulary)

    def count_document_frequencies(batches: Batches) -> Batches:
        n_documents = 0
        doc_freq = np.zeros(n_terms, np.int64)
        for batch in slice_text_batches(batches):
            word_ids, offsets = _encode_words(batch["text"], vocabulary)
            pairs = np.unique(
                (offsets_to_parent_indices(offsets) * n_terms + word_ids)[
                    word_ids != UNKNOWN_WORD_ID
                ]
            )
            n_documents = n_documents + len(batch)
            doc_freq = doc_freq + np.bincount(pairs % n_terms, minlength=n_terms)
        total_docs = np.full(n_terms, n_documents)
        yield pa.record_batch(
            {"code": np.arange(n_terms), "n_holding": doc_freq, "n_all": total_docs}
        )

    counts = map_batches(
        texts.select("text"),
        count_document_frequencies,
        "code long, n_holding long, n_all long",
    ).groupBy("code")
    idf_table = counts.agg(
        (F.log((1 + F.sum("n_all")) / (1 + F.sum("n_holding"))) + 1).alias("idf")
    ).toArrow()
    idf = np.ones(n_terms)
    idf[idf_table["code"].to_numpy()] = idf_table["idf"].to_numpy()
    return idf


class _IndexedTemplate:
    def __init__(
        self, template: LicenseTemplate, vocabulary: pa.Array, idf: np.ndarray
    ) -> None:
        self.label = template.label
        self.codes, offsets = _encode_words(
            pa.array(re.split("[{}]", template.text)), vocabulary
        )
        self.weights = idf[self.codes]
        self.key_phrases = [
            np.arange(start, end)
            for start, end in zip(offsets[1::2], offsets[2::2])
            if start < end
        ]
        if not self.key_phrases:
            raise ValueError(
                f"A template of {template.label} has no key phrase in braces"
            )
        self.anchor_phrase = max(
            self.key_phrases,
            key=lambda phrase: self.weights[self._rarest(phrase)].sum(),
        )
        self.posted = self._rarest(self.anchor_phrase)

    def _rarest(self, phrase: np.ndarray) -> np.ndarray:
        return phrase[
            np.argsort(-self.weights[phrase], kind="stable")[
                :INDEXED_WORDS_PER_TEMPLATE
            ]
        ]

    def alignments(self, positions: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the start positions where all indexed words align, given a batch's rare-word positions and ids."""
        candidates = np.concatenate(
            [
                positions[word_ids == self.codes[offset]] - offset
                for offset in self.posted
            ]
        )
        starts, counts = np.unique(candidates, return_counts=True)
        return starts[counts == len(self.posted)]

    def verify(
        self, word_ids: np.ndarray, start: int, slack: int
    ) -> tuple[int, int, float] | None:
        """Align the template at ``start`` and return ``(start, end, score)``, or None if a key phrase is missing."""
        shifts = sorted(range(-slack, slack + 1), key=abs)
        positions = start + np.add.outer(shifts, np.arange(len(self.codes)))
        matches = (
            (positions >= 0)
            & (positions < len(word_ids))
            & (word_ids.take(positions, mode="clip") == self.codes)
        )
        has_key_phrases = all(
            matches[:, phrase].all(axis=1).any() for phrase in self.key_phrases
        )
        if not (has_key_phrases and matches[0, self.anchor_phrase].all()):
            return None
        is_matched = matches.any(axis=0)
        nearest = np.take_along_axis(
            positions, matches.argmax(axis=0, keepdims=True), axis=0
        )[0, is_matched]
        return (
            int(nearest.min()),
            int(nearest.max()) + 1,
            float(self.weights[is_matched].sum() / self.weights.sum()),
        )


class _LicenseIndex:
    def __init__(
        self, settings: LicenseScanSettings, vocabulary: pa.Array, idf: np.ndarray
    ) -> None:
        self._scan = settings
        self._vocabulary = vocabulary
        self._templates = [
            _IndexedTemplate(template, vocabulary, idf)
            for template in settings.templates
        ]
        self._posted_codes = np.unique(
            np.concatenate([tmpl.codes[tmpl.posted] for tmpl in self._templates])
        )

    def _matches(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, dict]]:
        positions = np.flatnonzero(np.isin(word_ids, self._posted_codes))
        rare_word_ids = word_ids[positions]
        for template_index, template in enumerate(self._templates):
            starts = template.alignments(positions, rare_word_ids)
            for start, row in zip(
                starts,
                np.searchsorted(offsets, starts + template.posted[0], "right") - 1,
            ):
                match = template.verify(
                    word_ids[offsets[row] : offsets[row + 1]],
                    start - offsets[row],
                    self._scan.slack,
                )
                if match and match[-1] >= self._scan.min_score:
                    yield row, dict(
                        zip(MATCH_TYPE.names, (template.label, template_index, *match))
                    )

    def scan(self, texts: pa.Array) -> list:
        word_ids, offsets = _encode_words(texts, self._vocabulary)
        matches_by_text: list[list[dict]] = [[] for _ in range(len(texts))]
        for row, match in sorted(
            self._matches(word_ids, offsets), key=lambda item: item[1]["start"]
        ):
            matches_by_text[row].append(match)
        return [np.diff(offsets), pa.array(matches_by_text, pa.list_(MATCH_TYPE))]


def scan_licenses(
    docs: DataFrame, settings: LicenseScanSettings = LicenseScanSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and position-ordered ``matches`` per row (0 and [] for null or empty text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each match has a ``label``,
    a ``template`` index, zero-based ``start`` and exclusive ``end`` word positions, and a ``score`` of at most 1.
    """
    texts = select_id_and_text(docs)
    vocabulary = split_words(
        pa.array([tmpl.text for tmpl in settings.templates]), ALPHANUMERIC_TABLE
    ).vocabulary
    index = _LicenseIndex(settings, vocabulary, _compute_idf(texts, vocabulary))
    return map_texts(texts, index.scan, SCAN_SCHEMA)
