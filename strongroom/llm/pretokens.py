"""Tokenize texts by pre-token, using a cache that persists for the lifetime of the Python worker.

A byte-level BPE tokenizer first splits a text into pre-tokens (roughly words) and encodes each independently.
Pre-tokens repeat heavily across a corpus, so caching lets the tokenizer encode each one only once.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from strongroom.llm.buffers import (
    RaggedArray,
    TextBuffer,
    sizes_to_offsets,
    concat_ranges,
)

CACHED_PRETOKENS = 1 << 20
"""A worker clears its cache at this many pre-tokens, or eight times as many token ids. A full cache uses 64 MB."""


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, broadcast so that executors don't need access to the file."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a ``.json`` file from the tokenizers library or a SentencePiece ``.model`` file."""
        file = Path(path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(
                f"a tokenizer file ends in .json or .model, and {path} doesn't"
            )
        return cls(file.suffix, file.read_bytes())


class HashTable:
    """An open-addressing hash table from 64-bit hashes to non-negative integers, with vectorised probing."""

    def __init__(self, capacity: int, value_type: type = np.int64):
        bits = max(2 * capacity - 1, 1).bit_length()
        self.capacity = capacity
        self.size = 0
        self._shift = 64 - bits
        self._keys = np.zeros(1 << bits, np.uint64)
        self._values = np.full(1 << bits, -1, value_type)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        return self._values[self._slots(keys)]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert distinct new keys, dropping any that exceed the capacity."""
        keys = keys[: self.capacity - self.size]
        values = values[: self.capacity - self.size]
        self.size += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys >> self._shift).astype(np.int64)
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys != 0))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._keys)
            stored_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys != 0)
            ]
        return slots


@dataclass(frozen=True)
class Pretokens:
    """Texts split at guaranteed pre-token boundaries. Pre-tokens stay merged where a boundary is ambiguous."""

    texts: TextBuffer
    bounds: np.ndarray
    keys: RaggedArray

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the pre-tokens at the given indices."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.texts.raw)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        ).take(indices)


class Encoder:
    """A caching encoder that matches the tokenizer library's ids, without special tokens, truncation or padding added.

    Only plain byte-level tokenizers are known to split on word boundaries. All others receive unsplit texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        load = _load_tokenizer if vocabulary.suffix == ".json" else _load_sentencepiece
        self._encode, self._cuts_words, self._added_tokens = load(vocabulary.content)
        self._forget()

    def split(self, strings: pa.Array) -> Pretokens:
        """Split texts into pre-tokens. A text containing one of the tokenizer's added tokens is not split."""
        texts = TextBuffer.of(strings)
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        if self._cuts_words:
            is_boundary[1:] = _is_safe_boundary(
                np.frombuffer(texts.raw, np.uint8, len(texts.values) + 2)
            )
            for token in (
                token for token in self._added_tokens if token.encode() in texts.raw
            ):
                for row in np.flatnonzero(pc.match_substring(strings, token)):
                    is_boundary[texts.offsets[row] : texts.offsets[row + 1]] = False
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return Pretokens(texts, bounds, texts.hashes(bounds[:-1], bounds[1:]))

    def lengths(
        self, keys: np.ndarray, get_bytes: Callable[[np.ndarray], pa.Array]
    ) -> np.ndarray:
        """Return each pre-token's token count. ``get_bytes`` fetches uncached pre-tokens by their index in ``keys``."""
        return self._locate(keys, get_bytes)[1]

    def ids(self, strings: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        pretokens = self.split(strings)
        starts, lengths = self._locate(pretokens.keys.values, pretokens.spellings)
        ids = np.frombuffer(self._ids, np.uint32)[concat_ranges(starts, lengths)]
        return RaggedArray(ids, sizes_to_offsets(lengths)[pretokens.keys.offsets])

    def _locate(
        self, keys: np.ndarray, get_bytes: Callable[[np.ndarray], pa.Array]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache offset and length of each pre-token's ids, encoding any cache misses first."""
        if (
            self._places.size == CACHED_PRETOKENS
            or len(self._ids) > 8 * CACHED_PRETOKENS
        ):
            self._forget()
        entries = self._places.get(keys)
        missing = np.flatnonzero(entries < 0)
        if len(missing):
            new_keys, first, inverse = np.unique(
                keys[missing], return_index=True, return_inverse=True
            )
            encoded = self._encode(
                [
                    word.decode(errors="replace")
                    for word in get_bytes(missing[first]).to_pylist()
                ]
            )
            lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
            new_entries = (
                sizes_to_offsets(lengths)[:-1] + len(self._ids)
            ) << 32 | lengths
            self._ids.extend(chain.from_iterable(encoded))
            self._places.add(new_keys, new_entries)
            entries[missing] = new_entries[inverse]
        return entries >> 32, entries & 0xFFFFFFFF

    def _forget(self) -> None:
        self._places, self._ids = HashTable(CACHED_PRETOKENS), array("I")


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return the per-process encoder. Spark reuses Python workers, so its cache is shared across tasks."""
    return Encoder(vocabulary)


def _is_safe_boundary(data: np.ndarray) -> np.ndarray:
    """Flag each byte, except the last two, that ends a pre-token regardless of surrounding non-ASCII characters.

    Boundaries fall before a word's leading space, after a run of letters or digits, and between punctuation and
    whitespace.
    """
    letter = (data | 32) - 97 < 26
    digit = data - 48 < 10
    ascii_ = data < 128
    visible = data - 33 < 94
    # Non-ASCII Unicode whitespace starts with the byte C2, E1, E2 or E3.
    non_whitespace = visible | ((data > 0xC2) & (data - 0xE1 > 2))
    left, right = slice(0, -2), slice(1, -1)
    run_ends = ascii_[right] & (
        (letter[left] & ~letter[right]) | (digit[left] & ~digit[right])
    )
    return (
        run_ends
        | ((data[right] == 32) & non_whitespace[2:])
        | (visible[left] & (data[right] == 10))
    )


def _load_tokenizer(
    content: bytes,
) -> tuple[Callable[[list[str]], list[list[int]]], bool, list[str]]:
    # Disable tokenizer parallelism because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(content)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    splits_on_words = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
    )

    def encode(strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    return (
        encode,
        splits_on_words,
        [token["content"] for token in config.get("added_tokens", ())],
    )


def _load_sentencepiece(
    content: bytes,
) -> tuple[Callable[[list[str]], list[list[int]]], bool, list[str]]:
    return (
        sentencepiece.SentencePieceProcessor(model_proto=content, num_threads=1).encode,
        False,
        [],
    )
