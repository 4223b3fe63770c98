"""Encode full texts as token ids using a public tokenizer from the `tokenizers` library."""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gridform.llm.arrays import (
    counts_to_offsets,
    to_byte_buffer,
    from_byte_buffer,
    hash_strings,
)

ID_TYPE = np.dtype("<u4")

MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 32
WORDS_PER_CALL = 256

# Use smaller chunks than other stages, since each worker also holds the tokenizer and word cache in memory.
ENCODED_CHUNK_BYTES = 2**20

# The byte-level pre-tokenizer always splits at a space that precedes a visible character, and at
# punctuation that follows a letter. Leading bytes of other Unicode whitespace do not count as "visible".
_PUNCTUATION = ".,;:!?"
_VISIBLE_FIRST_BYTES = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
_IS_VISIBLE = np.isin(np.arange(256), _VISIBLE_FIRST_BYTES)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def resolve_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: the `TOKENIZER_DIR` environment variable)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / file_name


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer for use in Spark tasks, with its end-of-document token id."""

    definition: Broadcast
    end_id: int
    n_ids: int

    @classmethod
    def from_file(cls, spark: SparkSession, path: str | Path, end_id: int) -> Encoder:
        """Load a tokenizer from a JSON file, which only needs to exist on the Spark driver."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(spark.sparkContext.broadcast(definition), end_id, max_id + 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the per-text offsets."""
        ids, offsets = _get_worker_tokenizer(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


# A Python worker retains a broadcast while its tasks use it, so the word cache has the same lifetime.
_TOKENIZER_CACHE: WeakKeyDictionary[Broadcast, _CachingTokenizer] = WeakKeyDictionary()


def _get_worker_tokenizer(definition: Broadcast) -> _CachingTokenizer:
    if definition not in _TOKENIZER_CACHE:
        _TOKENIZER_CACHE[definition] = _CachingTokenizer(
            Tokenizer.from_str(definition.value)
        )
    return _TOKENIZER_CACHE[definition]


class _CachingTokenizer:
    """Tokenizer wrapper that caches token ids per word when safe. Output is identical to the library's."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self._tokenizer = tokenizer
        self._by_word = _splits_at_words(tokenizer)
        self._remembered = _WordCache()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            id_lists = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(
                chain.from_iterable(id_lists), ID_TYPE
            ), counts_to_offsets([len(ids) for ids in id_lists])
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = from_byte_buffer(data, word_offsets, pa.string()).dictionary_encode()
        id_bytes, id_offsets = to_byte_buffer(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cached_ids = self._remembered.ids_of(words)
        uncached_words = words.filter(cached_ids.is_null())
        new_ids = self._ask(uncached_words)
        self._remembered.add(uncached_words, new_ids)
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids).cast(
            pa.large_binary()
        )

    def _ask(self, words: pa.Array) -> pa.Array:
        id_list: list[int] = []
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = [
                words[start : start + WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            ]
            id_list += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(id_list, ID_TYPE)
        _, word_offsets = to_byte_buffer(words)
        return from_byte_buffer(
            ids,
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), word_offsets),
        )


class _WordCache:
    """Cache of token ids for short words, backed by arrays to avoid the memory overhead of Python objects.

    Words are looked up by hash and then compared for equality, so hash collisions never return the wrong ids.
    """

    def __init__(self) -> None:
        self._words = pa.array([""])
        self._ids = pa.array([b""])
        self._hashes = hash_strings(self._words)
        self._places = np.zeros(1, np.int32)

    def __len__(self) -> int:
        return len(self._words)

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each word, or null on a cache miss."""
        indices = self._places.take(
            np.searchsorted(self._hashes, hash_strings(words)), mode="clip"
        )
        return self._ids.take(
            pc.if_else(pc.equal(self._words.take(indices), words), indices, None)
        )

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache new words, skipping any longer than `MAX_CACHED_WORD_LENGTH`."""
        cacheable = np.flatnonzero(
            pc.utf8_length(words).to_numpy() <= MAX_CACHED_WORD_LENGTH
        )
        if not len(cacheable):
            return
        hashes, first_indices = np.unique(
            hash_strings(words)[cacheable], return_index=True
        )
        insert_at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_at, hashes)
        self._places = np.insert(
            self._places, insert_at, len(self) + np.arange(len(hashes))
        )
        self._words = pa.concat_arrays(
            [self._words, words.take(cacheable[first_indices])], pa.system_memory_pool()
        )
        self._ids = pa.concat_arrays(
            [self._ids, ids.take(cacheable[first_indices])], pa.system_memory_pool()
        )
        if len(self) > MAX_CACHED_WORDS:
            # Frequent words tend to appear early, so evict the newest entries.
            n_kept = MAX_CACHED_WORDS * 3 // 4 + 1
            self._words, self._ids, keep_mask = (
                self._words[:n_kept],
                self._ids[:n_kept],
                self._places < n_kept,
            )
            self._hashes, self._places = (
                self._hashes[keep_mask],
                self._places[keep_mask],
            )


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    """Return True if no token can span a boundary returned by `_find_word_boundaries`."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_compatible = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_affixes = any(
        getattr(tokenizer.model, attr, None)
        for attr in ("continuing_subword_prefix", "end_of_word_suffix")
    )
    may_span_words = any(
        token.lstrip
        or token.rstrip
        or not token.content.isascii()
        or set(token.content) & set(f" {_PUNCTUATION}")
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        is_compatible
        and tokenizer.normalizer is None
        and not has_affixes
        and not may_span_words
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = _IS_VISIBLE[data[spaces + 1]]
    before_punctuation = np.flatnonzero(
        np.logical_or.reduce([data[1:] == ord(char) for char in _PUNCTUATION])
    )
    is_boundary[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
