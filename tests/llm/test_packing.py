"""Tests that harmonic bin packing places every token exactly once and keeps padding low."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from shelfpulse.llm import queries
from shelfpulse.llm.packing import HarmonicBinPacker, PackingSettings
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    read_generated_docs,
    reference_token_ids,
    write_documents,
)


@pytest.mark.parametrize(("max_padding", "least_fill"), [(0.1, 0.96), (0.5, 0.85)])
def test_piece_count_per_sequence_matches_size_class(max_padding, least_fill):
    rng = random.Random(0)
    packer = HarmonicBinPacker(PackingSettings(max_padding=max_padding))
    lengths = [*range(1, 2_100), *(rng.randint(1, 3_000) for _ in range(1_000))]
    full_sequences = [
        sequence
        for doc_id, length in enumerate(lengths)
        for sequence in packer.add(doc_id, bytes(4 * length))
    ]
    assert all(
        1_024 // piece.length == len(sequence)
        for sequence in full_sequences
        for piece in sequence
    )
    token_counts = [
        sum(piece.length for piece in sequence)
        for sequence in full_sequences + packer.leftovers()
    ]
    assert max(token_counts) <= 1_024 and sum(token_counts) == sum(
        lengths
    ) >= least_fill * 1_024 * len(token_counts)


def test_splits_documents_into_expected_piece_lengths():
    assert list(PackingSettings().piece_lengths(2_048)) == [1_024, 1_024]
    assert list(PackingSettings().piece_lengths(1_000)) == [1_000]
    assert list(PackingSettings().piece_lengths(1_724)) == [1_024, 512, 188]
    assert all(
        list(PackingSettings(max_padding=0.5).piece_lengths(length)) == [length]
        for length in range(1, 1_025)
    )


def test_packs_corpus_losslessly_without_shuffle(spark, small_dir, tmp_path, capsys):
    docs = [*EDGE_CASE_DOCS, *read_generated_docs(small_dir)]
    result_df = queries.packed_pieces(spark, write_documents(tmp_path, docs))
    pieces = result_df.collect()

    expected = []
    for doc, token_ids in zip(docs, reference_token_ids(doc[1] for doc in docs)):
        token_ids = np.array([*token_ids, 0], "<u4")
        start = 0
        for length in PackingSettings().piece_lengths(len(token_ids)):
            expected.append(
                (
                    doc[0],
                    start,
                    length,
                    zlib.crc32(token_ids[start : start + length]),
                    len(token_ids),
                )
            )
            start += length
        assert start == len(token_ids)
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(expected)

    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert max(token_counts.values()) <= 1_024 and sum(
        token_counts.values()
    ) > 0.97 * 1_024 * len(token_counts)

    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out
