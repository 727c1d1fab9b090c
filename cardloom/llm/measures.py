"""Text metrics used by the quality rules."""

from __future__ import annotations

from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardloom.llm.arrays import from_binary, parent_indices, segment_sums
from cardloom.llm.words import Words, in_range, is_word_byte

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8


class TextMetrics:
    """Lazily computed metrics for a batch of texts, with one array per metric."""

    def __init__(self, texts: pa.Array):
        self._texts = texts

    def __len__(self) -> int:
        return len(self._texts)

    def of(self, mask: np.ndarray) -> TextMetrics:
        """Return the metrics for the texts selected by ``mask``, reusing cached values."""
        if mask.all():
            return self
        subset = TextMetrics(self._texts.filter(mask))
        for name, values in vars(self).items():
            if not name.startswith("_"):
                setattr(subset, name, values[mask])
        return subset

    @cached_property
    def n_words(self) -> np.ndarray:
        return self._words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points in words."""
        data, offsets = from_binary(self._texts)
        return segment_sums(is_word_byte(data) & (data & 0xC0 != 0x80), offsets)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        data, offsets = from_binary(self._texts)
        return segment_sums(
            reduce(np.logical_or, (data == symbol for symbol in SYMBOLS)), offsets
        )

    @cached_property
    def n_capitals(self) -> np.ndarray:
        """Number of uppercase ASCII letters."""
        data, offsets = from_binary(self._texts)
        return segment_sums(in_range(data, "A", "Z"), offsets)

    @cached_property
    def n_letters(self) -> np.ndarray:
        """Number of ASCII letters plus all non-ASCII code points, so no script is penalised."""
        data, offsets = from_binary(self._texts)
        return segment_sums(in_range(data | 0x20, "a", "z") | (data >= 0xC0), offsets)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line in the same text."""
        text_idx, _ = self._repeated_lines
        return np.bincount(text_idx, minlength=len(self))

    @cached_property
    def dup_line_share(self) -> np.ndarray:
        """Fraction of the text's bytes that are in duplicate lines."""
        duplicate_bytes = np.bincount(*self._repeated_lines, minlength=len(self))
        return duplicate_bytes / np.maximum(pc.binary_length(self._texts).to_numpy(), 1)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by n-grams repeated in the text, including first occurrences."""
        ngrams, offsets = self._words.windows(REPEAT_WINDOW_WORDS)
        text_idx = parent_indices(np.diff(offsets))
        ngrams += text_idx.view(np.uint64)
        order = np.argsort(ngrams)
        match_idx = np.flatnonzero(np.diff(ngrams[order]) == 0)
        repeated_idx = np.concatenate([order[match_idx], order[match_idx + 1]])
        first_word_idx = (
            repeated_idx + (self._words.bounds - offsets)[text_idx[repeated_idx]]
        )
        covered = np.zeros(self._words.bounds[-1], bool)
        for position in range(REPEAT_WINDOW_WORDS):
            covered[first_word_idx + position] = True
        return segment_sums(covered, self._words.bounds)

    @cached_property
    def n_stutters(self) -> np.ndarray:
        """Number of words that repeat the immediately preceding word."""
        word_keys = self._words.hashes() + parent_indices(self._words.counts).view(
            np.uint64
        )
        return segment_sums(
            np.append(False, word_keys[1:] == word_keys[:-1]), self._words.bounds
        )

    @cached_property
    def _words(self) -> Words:
        return Words(self._texts)

    @cached_property
    def _repeated_lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Text index and byte length of each duplicate line."""
        split_texts = pc.split_pattern(self._texts, "\n")
        lines = split_texts.flatten()
        text_idx = pc.list_parent_indices(split_texts).to_numpy()
        is_duplicate = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
        line_codes = lines.dictionary_encode().indices.to_numpy()
        is_duplicate[np.unique(text_idx << 32 | line_codes, return_index=True)[1]] = (
            False
        )
        return text_idx[is_duplicate], pc.binary_length(lines).to_numpy()[is_duplicate]
