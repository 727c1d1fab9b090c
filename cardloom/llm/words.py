"""Split a batch of texts into words and word shingles, represented as offsets and 64-bit hashes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardloom.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    from_binary,
    concat_ranges,
    mix64,
    sort_segments,
    segment_sums,
    to_binary,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between two ASCII characters, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that match ``WORD_PATTERN``."""
    return (data != ord(" ")) & ~in_range(data, "\t", "\r")


class Words:
    """Words (runs of word bytes) in a batch of texts; text ``i`` starts at word ``bounds[i]``."""

    def __init__(
        self,
        texts: pa.Array,
        is_word: Callable[[np.ndarray], np.ndarray] = is_word_byte,
    ):
        data, text_bounds = from_binary(pc.binary_join_element_wise(texts, "", " "))
        self._data, self._is_word = data, is_word(data)
        word_boundaries = np.flatnonzero(np.diff(self._is_word, prepend=False))
        self._starts = np.ascontiguousarray(word_boundaries[::2])
        self._lengths = word_boundaries[1::2] - self._starts
        self.bounds = np.searchsorted(self._starts, text_bounds)
        self.counts = np.diff(self.bounds)

    def characters(self) -> np.ndarray:
        """Count the code points in each word, assuming all non-ASCII bytes are word bytes."""
        continuation_positions = np.flatnonzero(self._data & 0xC0 == 0x80)
        word_idx = np.searchsorted(self._starts, continuation_positions) - 1
        return self._lengths - np.bincount(word_idx, minlength=len(self._lengths))

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        data = self._data.copy()
        ends = self._starts + self._lengths
        data[ends] = ord(" ")
        keep_mask = self._is_word.copy()
        keep_mask[ends] = True
        normalized = to_binary(
            data[keep_mask], counts_to_offsets(self._lengths + 1)[self.bounds]
        )
        return pc.ascii_rtrim(normalized.view(pa.string()), " ")

    def hashes(self) -> np.ndarray:
        """Hash each word in 8-byte chunks."""
        padded = np.concatenate([self._data, np.zeros(8, np.uint8)])
        # Use a void dtype because NumPy is slow at gathering unaligned integers.
        chunks = np.ndarray(len(self._data), "V8", padded, strides=1)
        heads = chunks[self._starts].view("<u8") & _BYTE_PREFIX_MASKS.take(
            self._lengths, mode="clip"
        )
        hashes = mix64(heads - self._lengths.view(np.uint64) * GOLDEN_RATIO_64)

        long_words = np.flatnonzero(self._lengths > 8)
        tail_counts = (self._lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        chunk_sizes = np.minimum(self._lengths[word_idx] - offsets, 8)
        tails = (
            chunks[self._starts[word_idx] + offsets].view("<u8")
            & _BYTE_PREFIX_MASKS[chunk_sizes]
        )
        tails = mix64(tails + offsets.view(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_words] += segment_sums(
            tails, counts_to_offsets(tail_counts), np.uint64
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and each text's offsets into them.

        A text with fewer than ``width`` words yields one shingle, or none if it has no words.
        """
        padded = np.insert(self.hashes(), np.repeat(self.bounds[1:], width - 1), 0)
        rolling_hashes = padded.copy()
        for shift in range(1, width):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes[:-shift] += padded[shift:]
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        starts = self.bounds[:-1] + (width - 1) * np.arange(len(counts))
        return mix64(rolling_hashes[concat_ranges(starts, counts)]), counts_to_offsets(
            counts
        )


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection by Jaccard similarity of shingle sets."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word at least, and the threshold must be in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact comparisons at the boundary."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each ASCII-lowercased text's sorted, distinct shingle hashes and their offsets."""
        shingles, bounds = Words(pc.ascii_lower(texts)).windows(self.shingle_words)
        sort_segments(shingles, bounds)
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[bounds] = True
        return shingles[is_first[:-1]], counts_to_offsets(
            segment_sums(is_first, bounds)
        )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap, and so the minimum size, of each set's near-duplicates."""
        numerator, denominator = self.ratio
        return -(-numerator * sizes // denominator)

    def suffices(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        numerator, denominator = self.ratio
        return (overlap > 0) & (
            denominator * overlap >= numerator * (size_sums - overlap)
        )

    def holds(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Check element-wise whether the texts in ``left`` and ``right`` are near-duplicates."""
        (left_sets, left_bounds), (right_sets, right_bounds) = self.sets(
            left
        ), self.sets(right)
        overlap = [
            len(
                np.intersect1d(
                    left_sets[slice(*left_span)],
                    right_sets[slice(*right_span)],
                    assume_unique=True,
                )
            )
            for left_span, right_span in zip(
                pairwise(left_bounds), pairwise(right_bounds)
            )
        ]
        return self.suffices(
            np.array(overlap), np.diff(left_bounds) + np.diff(right_bounds)
        )
