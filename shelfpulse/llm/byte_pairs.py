"""Byte-level BPE in linear time, by backtracking from longest matches (van Antwerpen and Neubeck, 2024).

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning that merging the
pair's bytes by rank reproduces the pair. The encoder therefore picks the longest token compatible with the previous
one, and backtracks to a shorter token at a dead end. Each position is marked as a dead end at most once.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable, Mapping
from pathlib import Path

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.llm.batches import (
    build_binary_array,
    flatten_strings,
    flatten_lists,
    map_texts,
)
from shelfpulse.llm.documents import select_id_and_text
from shelfpulse.llm.encoding import SPLIT_PATTERN, CachingEncoder, pack_token_ids

MAX_CACHED_PAIRS = 400_000
NO_MERGE = 2**31


class BytePairCodec:
    """BPE encoder and decoder. The merge ``ranks`` also serve as token ids and must cover all 256 single bytes.

    Tokens are stored as Latin-1 strings, one character per byte, because the Aho-Corasick automaton matches strings.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._shorter = {
            token: self._longest_proper_prefix(token) for token in self._ranks
        }
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()
        # This regex engine classifies letters and digits the same way as tiktoken's.
        self._split = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(SPLIT_PATTERN), "isolated"
        ).pre_tokenize_str
        self._compatible = functools.lru_cache(MAX_CACHED_PAIRS)(
            self._merges_into_itself
        )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        self._ids = pa.array(ranks.values(), pa.int32())
        self._encoder = CachingEncoder(self.encode_text, self.encode_word)

    def _longest_proper_prefix(self, token: str) -> str:
        return next(
            (
                token[:end]
                for end in range(len(token) - 1, 0, -1)
                if token[:end] in self._ranks
            ),
            "",
        )

    def _merges_into_itself(self, left: str, right: str) -> bool:
        get_rank = self._ranks.get
        parts = list(left + right)
        ranks = [
            get_rank(first + second, NO_MERGE)
            for first, second in zip(parts, parts[1:])
        ]
        while ranks and (min_rank := min(ranks)) != NO_MERGE:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index > 0:
                ranks[index - 1] = get_rank(parts[index - 1] + parts[index], NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank(parts[index] + parts[index + 1], NO_MERGE)
        return parts == ([left, right] if left else [right])

    def encode_word(self, word_bytes: bytes) -> list[int]:
        """Encode one pre-token (a match of the split pattern) as token ids."""
        word = word_bytes.decode("latin-1")
        if word in self._ranks:
            return [self._ranks[word]]
        longest_match_at = [""] * (len(word) + 1)
        for end_index, (end_offset, token) in self._automaton.iter(word):
            longest_match_at[end_index - end_offset] = token

        is_compatible = self._compatible
        longest_prefixes = self._shorter
        tokens = [""]
        dead_ends: set[int] = set()
        position, token = 0, longest_match_at[0]
        while position < len(word):
            if not token:
                dead_ends.add(position)
                position -= len(tokens[-1])
                token = longest_prefixes[tokens.pop()]
            elif position + len(token) not in dead_ends and is_compatible(
                tokens[-1], token
            ):
                tokens.append(token)
                position += len(token)
                token = longest_match_at[position]
            else:
                token = longest_prefixes[token]
        return [self._ranks[token] for token in tokens[1:]]

    def encode_text(self, text: str) -> list[int]:
        """Encode one text as token ids, processing each pre-token independently."""
        return [
            rank
            for word, _ in self._split(text)
            for rank in self.encode_word(word.encode())
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._encoder(texts)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Raise ``ValueError`` if an id is not in the vocabulary."""
        if not pc.all(pc.is_in(id_lists.flatten(), self._ids), min_count=0).as_py():
            raise ValueError("An id is not in the vocabulary")
        ids, offsets = flatten_lists(id_lists)
        data, byte_offsets = flatten_strings(self._tokens.take(ids))
        return build_binary_array(data, byte_offsets[offsets])


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ranks file with one Base64-encoded token and its rank per line."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, content.splitlines()))
    }


@functools.lru_cache(maxsize=1)
def _load_codec(content: bytes) -> BytePairCodec:
    return BytePairCodec(parse_ranks(content))


def _broadcast_codec(
    spark: SparkSession, ranks_path: str
) -> Callable[[], BytePairCodec]:
    content = spark.sparkContext.broadcast(Path(ranks_path).read_bytes())
    return lambda: _load_codec(content.value)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` (empty for null or empty text) per row. Special tokens are not recognized."""
    get_codec = _broadcast_codec(docs.sparkSession, ranks_path)
    return map_texts(
        select_id_and_text(docs),
        lambda texts: [get_codec().encode(texts)],
        "token_ids array<int>",
    )


def decode_documents(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` and return ``doc_id`` and the ``decoded`` bytes per row. Null arrays decode to empty bytes.

    The output stays binary because a truncated token sequence may end in the middle of a character.
    """
    get_codec = _broadcast_codec(encoded_df.sparkSession, ranks_path)
    ids_df = encoded_df.select(
        "doc_id",
        F.coalesce("token_ids", F.array()).cast("array<int>").alias("token_ids"),
    )
    return map_texts(
        ids_df, lambda ids: [get_codec().decode(ids)], "decoded binary", ["token_ids"]
    )


def round_trip_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode in one pass to audit a vocabulary. Return ``doc_id``, 32-bit ``packed_ids`` and ``decoded``."""
    get_codec = _broadcast_codec(docs.sparkSession, ranks_path)

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        id_lists = get_codec().encode(texts)
        return [pack_token_ids(id_lists), get_codec().decode(id_lists)]

    return map_texts(
        select_id_and_text(docs), round_trip_batch, "packed_ids binary, decoded binary"
    )
