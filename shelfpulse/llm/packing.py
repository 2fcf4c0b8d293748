"""Pack documents into training sequences using Harmonic bin packing (Lee and Lee, 1985).

A piece with more than ``capacity / (k + 1)`` and at most ``capacity / k`` tokens is in size class ``k``, and a
sequence of that class holds exactly ``k`` pieces. Placement does not depend on other sequences, so each task packs
its own documents as it tokenizes them, with one open sequence per class and no shuffle.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.batches import Batches, map_batches, slice_text_batches
from shelfpulse.llm.documents import select_id_and_text
from shelfpulse.llm.encoding import Encoder, pack_token_ids, append_eos_token

TOKEN_ID_BYTES = 4
SEQUENCES_PER_PARTITION = 2**32

PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
PIECE_TYPE = pa.struct([(name, pa.int64()) for name in PIECE_FIELDS])
SEQUENCE_SCHEMA = f"sequence_id long, packed_ids binary, pieces array<struct<{', '.join(f'{name}: long' for name in PIECE_FIELDS)}>>"


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing settings. ``max_padding`` is the maximum fraction of its slot that a piece may leave unused.

    A piece that would exceed it is split to fill a slot of the next size class. At 0.5 or above,
    only documents longer than ``capacity`` are split, at the cost of more padding.
    """

    capacity: int = 1_024
    end_id: int = 0
    max_padding: float = 0.1

    def piece_lengths(self, n_tokens: int) -> Iterator[int]:
        """Yield the piece lengths for a document of ``n_tokens`` tokens, in order."""
        n_full, remaining = divmod(n_tokens, self.capacity)
        yield from itertools.repeat(self.capacity, n_full)
        while remaining:
            size_class = self.capacity // remaining
            within_padding_limit = remaining >= (1 - self.max_padding) * (
                self.capacity // size_class
            )
            length = (
                remaining if within_padding_limit else self.capacity // (size_class + 1)
            )
            yield length
            remaining -= length


class DocumentPiece(NamedTuple):
    """A slice of ``length`` token ids beginning at ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    packed_ids: bytes


class HarmonicBinPacker:
    """Per-task bin packer that keeps one open sequence per size class."""

    def __init__(self, settings: PackingSettings) -> None:
        self._packing = settings
        self._open: dict[int, list[DocumentPiece]] = defaultdict(list)

    def add(
        self, doc_id: int | None, packed_ids: bytes
    ) -> Iterator[list[DocumentPiece]]:
        """Add a document and yield any sequences it completes."""
        start = 0
        doc_tokens = len(packed_ids) // TOKEN_ID_BYTES
        for length in self._packing.piece_lengths(doc_tokens):
            size_class = self._packing.capacity // length
            id_bytes = packed_ids[
                start * TOKEN_ID_BYTES : (start + length) * TOKEN_ID_BYTES
            ]
            self._open[size_class].append(
                DocumentPiece(doc_id, start, length, doc_tokens, id_bytes)
            )
            if len(self._open[size_class]) == size_class:
                yield self._open.pop(size_class)
            start += length

    def leftovers(self) -> list[list[DocumentPiece]]:
        """Repack the pieces of the incomplete sequences (at most one per size class) using first-fit decreasing."""
        sequences: list[list[DocumentPiece]] = []
        free_space: list[int] = []
        for piece in sorted(
            itertools.chain(*self._open.values()), key=lambda piece: -piece.length
        ):
            bin_index = next(
                (i for i, free in enumerate(free_space) if free >= piece.length),
                len(free_space),
            )
            if bin_index == len(free_space):
                sequences.append([])
                free_space.append(self._packing.capacity)
            sequences[bin_index].append(piece)
            free_space[bin_index] -= piece.length
        return sequences


def _build_piece_records(sequence: list[DocumentPiece]) -> list[tuple]:
    offsets = itertools.accumulate((piece.length for piece in sequence), initial=0)
    return [
        (piece.doc_id, piece.start, piece.length, piece.doc_tokens, pos)
        for piece, pos in zip(sequence, offsets)
    ]


def _to_record_batch(
    sequences: list[list[DocumentPiece]], sequence_ids: Iterable[int]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "sequence_id": pa.array(
                itertools.islice(sequence_ids, len(sequences)), pa.int64()
            ),
            "packed_ids": pa.array(
                [b"".join(piece.packed_ids for piece in seq) for seq in sequences],
                pa.binary(),
            ),
            "pieces": pa.array(
                [_build_piece_records(seq) for seq in sequences], pa.list_(PIECE_TYPE)
            ),
        }
    )


def pack_documents(
    docs: DataFrame, encoder: Encoder, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, unpadded ``packed_ids`` (little-endian uint32) and ``pieces``.

    Every input row, including duplicates, contributes its token ids followed by ``end_id``; a null text contributes
    only ``end_id``. Each token belongs to exactly one piece. Sequence ids are unique but not consecutive.
    Each partition is sorted first so that task retries produce the same sequences.
    """

    def pack_partition(batches: Batches) -> Batches:
        packer = HarmonicBinPacker(settings)
        sequence_ids = None
        for batch in slice_text_batches(batches):
            sequence_ids = sequence_ids or itertools.count(
                batch["partition"][0].as_py() * SEQUENCES_PER_PARTITION
            )
            id_bytes = pack_token_ids(
                append_eos_token(encoder(batch["text"]), settings.end_id)
            )
            completed = map(
                packer.add, batch["doc_id"].to_pylist(), id_bytes.to_pylist()
            )
            yield _to_record_batch(
                list(itertools.chain.from_iterable(completed)), sequence_ids
            )
        if sequence_ids:
            yield _to_record_batch(packer.leftovers(), sequence_ids)

    sorted_docs = (
        select_id_and_text(docs)
        .sortWithinPartitions("doc_id", "text")
        .withColumn("partition", F.spark_partition_id())
    )
    return map_batches(sorted_docs, pack_partition, SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its slice of the sequence's ``packed_ids`` and an ``ids_crc32`` checksum."""
    pieces = sequences.select("sequence_id", "packed_ids", F.inline("pieces"))
    byte_offset, n_bytes = (
        (F.col(name) * TOKEN_ID_BYTES).cast("int") for name in ("offset", "length")
    )
    pieces = pieces.withColumn(
        "packed_ids", F.substring("packed_ids", byte_offset + 1, n_bytes)
    )
    checksum = F.crc32("packed_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "packed_ids",
    )
