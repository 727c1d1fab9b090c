"""Blocking keys for near-duplicate lines, built from the passages that edits leave intact.

A passage starts at every word and contains enough words (at least two) to cover a given character
span. Replacing a fifth of a line's words, even at regular intervals, leaves many of its passages
intact. A line's keys are its k smallest passage hashes, so the probability that two such lines
share no key decreases exponentially with k. Unrelated lines rarely share any passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cardloom.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    argsort_uint64,
    parent_indices,
    concat_ranges,
    mix64,
    segment_sums,
)
from cardloom.llm.words import Words

MAX_KEYS_PER_LINE = 32
# In shorter lines one changed word can break every passage, so they also get skip-bigram keys.
_SHORT_LINE_LENGTH = 32
# Passage span by the longer line's length range. Edits leave shorter passages in shorter lines.
_SPANS_BY_LINE_LENGTH = {
    (0, _SHORT_LINE_LENGTH): 1,
    (_SHORT_LINE_LENGTH, 64): 11,
    (64, 160): 17,
    (160, np.inf): 21,
}


def compute_passage_keys(
    words: Words, hashes: np.ndarray, similarity: float
) -> tuple[np.ndarray, pa.Array]:
    """Return each line's single-spaced length and its keys for all spans a near-duplicate may use."""
    word_sizes = words.characters() + 1
    starts = words.bounds[:-1]
    ends = words.bounds[1:]
    lengths = segment_sums(word_sizes, words.bounds) - 1
    word_sizes = np.minimum(word_sizes, max(_SPANS_BY_LINE_LENGTH.values())).astype(
        np.int16
    )
    prefix_sums = np.zeros(len(hashes), np.uint64)
    np.cumsum(mix64(hashes[:-1] * GOLDEN_RATIO_64 + hashes[1:]), out=prefix_sums[1:])

    counts = (words.counts - 2).clip(0) * (lengths < _SHORT_LINE_LENGTH)
    first = concat_ranges(starts, counts)
    key_batches = [
        _select_bottom_k_keys(
            hashes[first] * GOLDEN_RATIO_64 + hashes[first + 2], counts
        )
    ]
    start_terms = hashes - prefix_sums
    for (min_length, max_length), span in _SPANS_BY_LINE_LENGTH.items():
        counts = words.counts * (
            (lengths >= min_length * similarity) & (lengths < max_length)
        )
        first = concat_ranges(starts, counts)
        last = first + _count_words_to_fill_span(word_sizes[first], span)
        in_bounds = last < np.repeat(ends, counts)
        keys = (
            start_terms[first] + prefix_sums.take(last, mode="clip") + np.uint64(span)
        )
        key_batches.append(
            _select_bottom_k_keys(
                keys[in_bounds], segment_sums(in_bounds, counts_to_offsets(counts))
            )
        )
    line_indices, keys = map(np.concatenate, zip(*key_batches))
    offsets = counts_to_offsets(np.bincount(line_indices, minlength=len(lengths)))
    keys = keys[np.argsort(line_indices, kind="stable")].view(np.int64)
    return lengths, pa.ListArray.from_arrays(offsets, keys)


def _count_words_to_fill_span(word_sizes: np.ndarray, span: int) -> np.ndarray:
    """Count the words needed after each word to cover ``span`` characters.

    Each word takes at least 2 characters including its space, which bounds the lookahead.
    """
    extra_words = np.ones_like(word_sizes)
    covered_chars = word_sizes.copy()
    for lookahead in range(1, span // 2):
        covered_chars[:-lookahead] += word_sizes[lookahead:]
        extra_words += covered_chars < span
    return extra_words


def _select_bottom_k_keys(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the ``MAX_KEYS_PER_LINE`` smallest distinct keys of each line.

    ``counts`` is the number of input keys per line. Returns the line indices and the selected keys.
    """
    line_indices = parent_indices(counts)
    keys = keys[argsort_uint64(line_indices.view(np.uint64) << 32 | keys >> 32)]
    is_new = np.ones(len(keys), bool)
    is_new[1:] = (keys[1:] != keys[:-1]) | (line_indices[1:] != line_indices[:-1])
    distinct = np.flatnonzero(is_new)
    offsets = np.searchsorted(distinct, counts_to_offsets(counts))
    selected = distinct[
        concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), MAX_KEYS_PER_LINE))
    ]
    return line_indices[selected], keys[selected]
