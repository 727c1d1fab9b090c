"""Tokenization with a word-level cache in front of the ``tokenizers`` library.

Texts are split only where the tokenizer is guaranteed to start a new token regardless of context.
Concatenating the token ids of the parts therefore gives exactly the ids of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cardloom.llm.arrays import counts_to_offsets, from_binary, concat_ranges, to_binary
from cardloom.llm.words import in_range, is_word_byte

# Token ids are transferred and stored as binary values of packed little-endian uint32s.
ID_TYPE = np.dtype("<u4")

# Preprocessing settings of tokenizers with end-of-word markers, as written in their JSON files.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_SPLIT_PATTERN = "|".join(
    [*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"]
)
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL_CONFIG | {"use_regex": False},
]

_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def get_tokenizer_path(name: str) -> str:
    """Resolve a file name against the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file. Its content is sent to tasks, so executors need no access to it."""
    return Path(path).read_text(encoding="utf-8")


def splits_into_words(config: dict[str, Any]) -> bool:
    """Check that a tokenizer lowercases, drops whitespace and splits on ``_WORD_SPLIT_PATTERN``."""
    normalizers = (config["normalizer"] or {}).get("normalizers")
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers")
    return normalizers == _WORD_NORMALIZERS and pre_tokenizers == _WORD_PRE_TOKENIZERS


def has_plain_added_tokens(config: dict[str, Any]) -> bool:
    """Check that all added tokens match literally and contain no potential split point."""
    return not any(
        any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        or any(char.isspace() or "!" <= char <= "/" for char in token["content"])
        for token in config["added_tokens"]
    )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this Python worker's encoder, whose word cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """A tokenizer with a bounded word cache. Unrecognized tokenizer types receive unsplit texts."""

    def __init__(self, definition: str, memory_bytes: int = 40 << 20):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        is_byte_level = config["pre_tokenizer"] == _BYTE_LEVEL_CONFIG | {
            "use_regex": True
        }
        is_known_type = splits_into_words(config) or (
            is_byte_level and not config["normalizer"]
        )
        self._may_cut = is_known_type and has_plain_added_tokens(config)
        self._model = self._tokenizer.model
        self._symbols = [
            self._spell(chr(code_point)) for code_point in range(256) if self._may_cut
        ]
        self._memory_bytes = memory_bytes
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, ID_TYPE)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and per-text offsets."""
        data, text_offsets = from_binary(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_split_point[1:-1] = _find_safe_split_points(data, text_offsets)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        words = to_binary(data, split_points).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = self._bounds[cache_indices]
        counts = (self._bounds[cache_indices + 1] - starts)[word_indices]
        ids = self._ids[concat_ranges(starts[word_indices], counts)]
        offsets = counts_to_offsets(counts)[np.searchsorted(split_points, text_offsets)]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding any cache misses."""
        while self._words.nbytes + self._ids.nbytes > self._memory_bytes:
            self._forget_later_half()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        # Arrow's pool would otherwise retain the hash table memory, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        ids_per_word = list(map(self._ids_of, words.cast(pa.string()).to_pylist()))
        ends = self._bounds[-1] + counts_to_offsets(list(map(len, ids_per_word)))[1:]
        self._words = pa.concat_arrays([self._words, words])
        self._ids = np.append(
            self._ids, np.fromiter(chain.from_iterable(ids_per_word), ID_TYPE)
        )
        self._bounds = np.append(self._bounds, ends)

    def _ids_of(self, word: str) -> list[int]:
        """Encode a word. Plain words cannot split further, so call the model directly for speed."""
        if self._may_cut and _PLAIN_WORD.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._symbols))
            ]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _spell(self, char: str) -> str:
        """Normalize and pre-tokenize a character into the form the model receives."""
        normalizer = self._tokenizer.normalizer
        normalized = normalizer.normalize_str(char) if normalizer is not None else char
        return "".join(
            part
            for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, since frequent words tend to be cached first."""
        num_retained = len(self._words) // 2
        self._words, self._bounds = (
            self._words[:num_retained],
            self._bounds[: num_retained + 1],
        )
        self._ids = self._ids[: self._bounds[-1]]


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token starts, covering every byte except the first."""
    is_whitespace = ~is_word_byte(data)
    is_letter = in_range(data | 0x20, "a", "z")
    # In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    can_start_word = np.append(
        is_letter | ((data >= 0xC3) & (data <= 0xE0)) | (data >= 0xE4), False
    )
    can_start_word[text_offsets] = False
    space_after_word = is_whitespace[1:] & in_range(data[:-1], "!", "~")
    space_before_word = is_whitespace[1:] & can_start_word[2:]
    line_start = (data[:-1] == ord("\n")) & can_start_word[1:-1]
    punctuation = is_letter[:-1] & in_range(data[1:], "!", "/")
    return space_after_word | space_before_word | line_start | punctuation
