"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from gridform.llm.arrays import (
    counts_to_offsets,
    hash_strings,
    mix64,
    is_run_start,
    offsets_to_parent_indices,
    concat_ranges,
    split_on_whitespace,
)

N_SUBPARTS = 3


def build_shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's `n_words`-word shingles, as a flat array and offsets.

    A text with fewer words produces a single shingle of all its words, and a text without words produces none.
    """
    words, word_offsets = split_on_whitespace(texts)
    lengths = np.diff(word_offsets)
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = word_offsets[:-1] + np.arange(len(lengths)) * n_words
    padded = np.zeros(word_offsets[-1] + (len(lengths) + 1) * n_words, np.uint64)
    padded[concat_ranges(starts, lengths)] = hash_strings(words)
    ngram_hashes = np.zeros(len(padded) - n_words, np.uint64)
    for step in range(n_words):
        ngram_hashes = (
            ngram_hashes * np.uint64(0x9E3779B97F4A7C15)
            + padded[step : step + len(ngram_hashes)]
        )
    counts = np.maximum(lengths - n_words + 1, np.minimum(lengths, 1))
    shingles = mix64(ngram_hashes[concat_ranges(starts, counts)])
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = is_run_start(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme in which two sets with Jaccard similarity of at least `percent` share several signatures.

    Set sizes are bucketed into bands that end at powers of two. A set emits signatures for its own band and for
    every band that could hold a larger match. A similar pair therefore collides in the band of its larger set,
    where it differs in at most k shingles.

    Each band partitions the shingle hash space into parts, and each part into three subparts. Every pair of
    subparts within a part gives one signature: the hash of the set's shingles in them. One difference in a part
    changes two of its signatures and more can change all three, so k differences change at most
    `min(2k, parts + k)`.

    Prefix filtering avoids emitting every signature. Using an order common to all sets, most shingles first, a
    set emits as many as can change, one more to guarantee a match, and `spare` extras to guarantee further matches.
    """

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    def spare(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of signatures, beyond the first, that a set of each size shares with any match."""
        band = _size_band(sizes)
        return self._differences(band, band) // 6 + 2

    def signatures(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures for the output of `build_shingle_sets`, and the set index of each signature."""
        band_results = [
            (np.zeros(0, np.uint64), np.zeros(0, np.int64)),
            *self._by_band(shingles, offsets),
        ]
        signatures, set_indices = map(np.concatenate, zip(*band_results, strict=True))
        return signatures, set_indices

    def _differences(self, sizes: np.ndarray, band: np.ndarray) -> np.ndarray:
        max_match_size = np.minimum(band, sizes * 100 // self.percent)
        return (sizes + max_match_size) * (100 - self.percent) // (100 + self.percent)

    def _by_band(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sizes = np.diff(offsets)
        set_indices = np.flatnonzero(sizes)
        band = _size_band(sizes[set_indices])
        while len(set_indices):
            signatures, counts = self._sign(
                shingles[concat_ranges(offsets[set_indices], sizes[set_indices])],
                sizes[set_indices],
                band,
            )
            yield signatures, np.repeat(set_indices, counts)
            needs_next_band = sizes[set_indices] * 100 // self.percent > band
            set_indices = set_indices[needs_next_band]
            band = band[needs_next_band] * 2

    def _sign(
        self, shingles: np.ndarray, sizes: np.ndarray, band: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's signatures for one band as a flat array, and the signature count per set."""
        band_differences = self._differences(band, band)
        spare = self.spare(band)
        # Ensure 2 * parts > k + spare, so that enough signatures match even for the largest sets in the band.
        n_parts = (band_differences + spare) // 2 + band_differences // 8 + 2
        differences = self._differences(sizes, band)
        prefix_lengths = np.minimum(2 * differences, n_parts + differences) + 1 + spare

        offsets = counts_to_offsets(N_SUBPARTS * n_parts)
        high_bits = (shingles >> np.uint64(32)).astype(np.int64)
        subpart = np.repeat(offsets[:-1], sizes) + (
            high_bits * np.repeat(N_SUBPARTS * n_parts, sizes) >> 32
        )
        sums = np.zeros(offsets[-1], np.uint64)
        np.add.at(sums, subpart, shingles)
        pair_hashes = _sum_other_subparts(sums)
        shingle_counts = _sum_other_subparts(
            np.bincount(subpart, minlength=offsets[-1])
        )

        sort_key = (
            offsets_to_parent_indices(offsets) * 32
            + 31
            - np.minimum(shingle_counts, 31)
        )
        order = np.argsort(
            sort_key.astype(np.min_scalar_type(32 * len(sizes))), kind="stable"
        )
        selected = order[concat_ranges(offsets[:-1], prefix_lengths)]
        position_keys = selected + np.repeat(
            (band << 32) - offsets[:-1], prefix_lengths
        )
        return mix64(pair_hashes[selected] + mix64(position_keys)), prefix_lengths


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the smallest power of two greater than or equal to each size."""
    return np.int64(1) << np.frexp(np.maximum(sizes, 1) - 1)[1]


def _sum_other_subparts(values: np.ndarray) -> np.ndarray:
    parts = values.reshape(-1, N_SUBPARTS)
    return np.repeat(parts[:, 0] + parts[:, 1] + parts[:, 2], N_SUBPARTS) - values
