"""Batch tokenization that encodes each distinct pre-token once and caches its token ids."""

from __future__ import annotations

import array
import codecs
import functools
import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from shelfpulse.llm.batches import build_binary_array, flatten_strings, flatten_lists
from shelfpulse.llm.word_arrays import hash_strings

Encoder = Callable[[pa.Array], pa.ListArray]

# Pre-tokenization regex used by GPT-2-style byte-level tokenizers.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

CACHE_SLOTS = 2**23
MAX_CACHE_BYTES = 48 * 1024 * 1024


def _make_byte_matcher(pattern: bytes) -> Callable[[bytes], np.ndarray]:
    table = bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))
    return lambda data: np.frombuffer(data.translate(table), np.bool_)


_is_ascii_space = _make_byte_matcher(rb"[\x09-\x0D\x20]")
_is_ascii_letter = _make_byte_matcher(rb"[A-Za-z]")
_is_ascii_punctuation = _make_byte_matcher(rb"[!-/:-@\[-`{-~]")
# The last four excluded bytes are the UTF-8 lead bytes of non-ASCII whitespace.
_is_non_space_start = _make_byte_matcher(rb"[^\x09-\x0D\x1C-\x20\xC2\xE1\xE2\xE3]")
# UTF-8 continuation bytes that encode a letter in U+00C0-U+00FF when preceded by 0xC3.
_is_accented_letter_end = _make_byte_matcher(rb"[\x80-\x96\x98-\xB6\xB8-\xBF]")


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts without changing their ``SPLIT_PATTERN`` matches, returning the pre-tokens and per-text offsets.

    Splits occur before the last whitespace character preceding a word, also after it unless it is a plain space,
    and between a letter and punctuation. Boundaries that are ambiguous at the byte level are left unsplit.
    """
    values, offsets = flatten_strings(texts)
    data = values.tobytes()
    is_boundary = np.zeros(len(data) + 1, np.bool_)
    is_boundary[offsets] = True
    precedes_word = (
        _is_ascii_space(data)[:-1] & _is_non_space_start(data)[1:] & ~is_boundary[1:-1]
    )
    is_letter_end = _is_ascii_letter(data).copy()
    is_letter_end[1:] |= (values[:-1] == 0xC3) & _is_accented_letter_end(data)[1:]
    is_boundary[:-2] |= precedes_word
    is_boundary[1:-1] |= (
        precedes_word & (values[:-1] != 0x20)
        | is_letter_end[:-1] & _is_ascii_punctuation(data)[1:]
    )
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(values, boundaries), np.searchsorted(boundaries, offsets)


class _ByteStringBuffer:
    """Append-only byte string buffer that avoids the copy made by concatenating Arrow arrays. Entry 0 is empty."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = array.array("i", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets) * self._offsets.itemsize

    def extend(self, strings: pa.Array) -> None:
        data, offsets = flatten_strings(strings)
        self._offsets.frombytes(
            (len(self._data) + offsets[1:]).astype(np.int32).tobytes()
        )
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)


class CachingEncoder:
    """An :data:`Encoder` that caches token ids per pre-token and clears the cache once it exceeds ``max_bytes``.

    ``encode_text`` must split on ``SPLIT_PATTERN``; ``encode_word`` receives the bytes of a single match. The cache is
    direct-mapped by hash, and hits are verified by equality. On a collision, the newer entry overwrites the slot.
    """

    def __init__(
        self,
        encode_text: Callable[[str], list[int]],
        encode_word: Callable[[bytes], list[int]],
        max_bytes: int = MAX_CACHE_BYTES,
    ) -> None:
        self._encode_text = encode_text
        self._encode_word = encode_word
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._entry_by_slot = np.zeros(CACHE_SLOTS, np.int32)
        self._pieces, self._id_bytes = _ByteStringBuffer(), _ByteStringBuffer()

    def _encode(self, pretokens: pa.Array) -> pa.Array:
        word_mask = pc.match_substring_regex(
            pretokens.view(pa.string()), SINGLE_WORD_PATTERN
        ).to_numpy(False)
        token_ids, offsets = array.array("i"), [0]
        for pretoken, is_word in zip(pretokens.to_numpy(False), word_mask.tolist()):
            token_ids.fromlist(
                self._encode_word(pretoken)
                if is_word
                else self._encode_text(pretoken.decode())
            )
            offsets.append(len(token_ids))
        return build_binary_array(np.asarray(token_ids), np.array(offsets))

    def _entries(self, unique_pretokens: pa.Array) -> np.ndarray:
        slots = hash_strings(unique_pretokens) % CACHE_SLOTS
        entries = self._entry_by_slot[slots]
        is_miss = pc.not_equal(self._pieces.take(entries), unique_pretokens).to_numpy(
            False
        )
        new_pretokens = unique_pretokens.filter(is_miss)
        entries[is_miss] = self._entry_by_slot[slots[is_miss]] = len(
            self._pieces
        ) + np.arange(len(new_pretokens))
        self._pieces.extend(new_pretokens)
        self._id_bytes.extend(self._encode(new_pretokens))
        return entries

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._pieces.nbytes + self._id_bytes.nbytes > self._max_bytes:
            self._forget()
        pretokens, offsets = pretokenize(texts)
        dict_encoded = pretokens.dictionary_encode()
        entries = self._entries(dict_encoded.dictionary)
        values, byte_offsets = flatten_strings(
            self._id_bytes.take(entries).take(dict_encoded.indices)
        )
        token_ids = values.view(np.int32)
        return pa.ListArray.from_arrays(
            byte_offsets[offsets] // token_ids.itemsize, token_ids
        )


def _build_byte_alphabet() -> str:
    """Build the byte-to-Unicode table: visible Latin-1 bytes map to themselves, the rest to U+0100 onwards."""
    remapped = [
        value for value in range(256) if not chr(value).isprintable() or value == 0x20
    ]
    return "".join(
        chr(256 + remapped.index(value) if value in remapped else value)
        for value in range(256)
    )


@functools.lru_cache(maxsize=1)
def _build_encoder(definition: str) -> Encoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model
    alphabet = _build_byte_alphabet()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_word(word: bytes) -> list[int]:
        return [
            token.id
            for token in model.tokenize(
                codecs.charmap_decode(word, "strict", alphabet)[0]
            )
        ]

    config = json.loads(definition)
    pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
    supports_caching = (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
    )
    if supports_caching:
        return CachingEncoder(encode_text, encode_word)
    return lambda texts: pa.array(
        map(encode_text, texts.to_pylist()), pa.list_(pa.int32())
    )


def load_tokenizer(spark: SparkSession, path: str) -> Encoder:
    """Broadcast a Hugging Face tokenizer JSON file from the driver and return an :data:`Encoder` for executors.

    The encoder adds no special tokens and treats special-token strings in the input as ordinary text.
    """
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    return lambda texts: _build_encoder(definition.value)(texts)


def pack_token_ids(id_lists: pa.ListArray) -> pa.Array:
    """Serialize each list of token ids as little-endian uint32 bytes, so Spark SQL can slice and hash it."""
    token_ids, offsets = flatten_lists(id_lists)
    return build_binary_array(token_ids.astype("<u4"), offsets)


def append_eos_token(id_lists: pa.ListArray, eos_id: int) -> pa.ListArray:
    """Append ``eos_id`` to each list of token ids."""
    token_ids, offsets = flatten_lists(id_lists)
    return pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets)), np.insert(token_ids, offsets[1:], eos_id)
    )
