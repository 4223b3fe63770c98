"""Vectorized tokenization, hashing and ragged array utilities for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)
_MAX_BULK_HASH_BYTES = 48

# Translation table that keeps a-z and all non-ASCII bytes, and maps everything else to a space.
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).islower() else 0x20 for byte in range(256)
)


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded tokens. The tokens of text `i` are `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), dtype=bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than `np.unique` on large integer arrays."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must not contain nulls."""
    binary = strings.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    values: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.binary()
) -> pa.Array:
    """Build a binary or string array from the bytes of `values` between consecutive offsets."""
    offset_buffer = (
        pa.array(np.asarray(offsets, np.int64) * values.itemsize)
        .cast(pa.int32())
        .buffers()[1]
    )
    return pa.Array.from_buffers(
        dtype,
        len(offsets) - 1,
        [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(values))],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each string. The result is deterministic across machines."""
    data, offsets = to_byte_buffer(strings)
    starts, lengths = offsets[:-1], np.diff(offsets)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(
        mix64(lengths) ^ (windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for pos in range(8, _MAX_BULK_HASH_BYTES, 8):
        remaining = lengths[pending] - pos
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                windows[starts[pending] + pos]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh64_intdigest(
            data[offsets[index] : offsets[index + 1]]
        )
    return hashes


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning the flattened tokens and per-text offsets."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    offsets = counts_to_offsets(pc.list_value_length(token_lists).to_numpy())
    is_empty = pc.binary_length(tokens).to_numpy() == 0
    if not is_empty.any():
        return tokens, offsets
    return tokens.filter(~is_empty), offsets - np.searchsorted(
        np.flatnonzero(is_empty), offsets
    )


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Dictionary-encode the tokens from `split_on_whitespace`, so each distinct token can be processed just once."""
    tokens, offsets = split_on_whitespace(texts)
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
    )


def tokenize_letters(texts: pa.Array) -> TokenizedTexts:
    """Apply Unicode lowercasing, then tokenize on ASCII digits, punctuation and whitespace."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    letters = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    return tokenize_whitespace(from_byte_buffer(letters, offsets, pa.string()))
