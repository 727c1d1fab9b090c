"""Compile a BPE tokenizer with end-of-word markers into a deterministic token-counting transducer.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of
that pair's text. This defines an NFA that chooses the next token among the valid successors of the
previous one, and subset construction makes it deterministic. Each transition outputs a token count
delta, which is negative when a character merges tokens that were already counted. The full
automaton is far too large to enumerate, so transitions are compiled lazily on first use.
"""

from __future__ import annotations

import json
import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from enum import IntEnum
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, normalizers

from cardloom.llm.arrays import GOLDEN_RATIO_64
from cardloom.llm.encoding import (
    CONTRACTIONS,
    has_plain_added_tokens,
    splits_into_words,
)

_WORD_END = "\0"
_INFINITE_RANK = 1 << 30
_NO_TOKEN = -1
_MAX_STATES = 200_000

# A partial token match: the prefix read so far, a bitmask of the remaining candidate tokens with
# that prefix, and the token count before the match, relative to the current count.
_Hypothesis = tuple[str, int, int]
# State within a word: the last token if the word were truncated here, and the active hypotheses.
_WordState = tuple[int, tuple[_Hypothesis, ...]]
_EMPTY_WORD_STATE: _WordState = (_NO_TOKEN, ())


class _CharClass(IntEnum):
    SPACE, LETTER, DIGIT, OTHER = range(4)


# The current word's character class, a buffered possible contraction prefix, and the word state.
_State = tuple[_CharClass, str, _WordState]
_BETWEEN_WORDS: _State = (_CharClass.SPACE, "", _EMPTY_WORD_STATE)


def check_compilable(definition: str) -> None:
    config = json.loads(definition)
    model = config["model"]
    unsupported_options = ("dropout", "ignore_merges", "continuing_subword_prefix")
    is_plain_bpe = model.get("end_of_word_suffix") and not any(
        map(model.get, unsupported_options)
    )
    if not (
        is_plain_bpe and splits_into_words(config) and has_plain_added_tokens(config)
    ):
        raise ValueError(
            "only a lower-casing byte-level BPE with word ends can be compiled"
        )


@lru_cache(maxsize=1)
def transducer_for(definition: str) -> Transducer:
    """Return this Python worker's cached transducer, so transitions are reused across tasks."""
    return Transducer(definition)


class _MergeTransducer:
    """Transducer that applies BPE merges to the vocabulary symbols of a single word."""

    def __init__(self, model: dict):
        def to_symbols(token: str) -> str:
            stripped = token.removesuffix(model["end_of_word_suffix"])
            return token if stripped == token else stripped + _WORD_END

        vocab = sorted(model["vocab"], key=to_symbols)
        index = {token_text: i for i, token_text in enumerate(vocab)}
        self._tokens = [to_symbols(token_text) for token_text in vocab]
        self._made: dict[int, tuple[int, int, int]] = {}
        self._ranks: dict[int, dict[int, int]] = {}
        self._occurs = np.ones(len(vocab), bool)
        for rank, merge in enumerate(model["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left = index[pair[0]]
            right = index[pair[1]]
            merged = index["".join(pair)]
            if merged in self._made:
                raise ValueError("a token that two merges make cannot be compiled")
            both_reachable = self._occurs[left] and self._occurs[right]
            self._occurs[merged] = both_reachable and not self._merge_earlier(
                left, right
            )
            self._made[merged] = left, right, rank
            self._ranks.setdefault(left, {})[right] = rank
        left_edges = (
            (token, *entry)
            for token in range(len(vocab))
            for entry in self._edge(token, 0)
        )
        self._owner, self._left_part, self._absorbed = np.fromiter(
            left_edges, (int, 3)
        ).T.copy()
        self._followers = lru_cache(maxsize=4096)(self._find_followers)

    def read(self, state: _WordState, symbols: str) -> tuple[_WordState, int]:
        """Consume ``symbols`` and return the new state and the token count delta."""
        total_delta = 0
        for symbol in symbols:
            last_token, hypotheses = state
            active = []
            for prefix, candidates, base_count in (
                *hypotheses,
                ("", self._followers(last_token), 0),
            ):
                start = bisect_left(self._tokens, prefix + symbol)
                end = bisect_left(self._tokens, prefix + chr(ord(symbol) + 1), start)
                candidates >>= start - bisect_left(self._tokens, prefix, hi=start)
                candidates &= (1 << end - start) - 1
                # Exactly one hypothesis completes per symbol, as every text has a unique encoding.
                if candidates & 1 and self._tokens[start] == prefix + symbol:
                    last_token, delta, candidates = (
                        start,
                        base_count + 1,
                        candidates - 1,
                    )
                if candidates:
                    active.append((prefix + symbol, candidates, base_count))
            state = last_token, tuple(
                (*hyp, base_count - delta) for *hyp, base_count in active
            )
            total_delta += delta
        return state, total_delta

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, int]]:
        """Walk the left (0) or right (1) edge of a token's merge tree.

        Yields each token on the edge with the rank of the merge that consumes it.
        """
        parent_rank = _INFINITE_RANK
        while True:
            yield token, parent_rank
            if token not in self._made:
                return
            token, parent_rank = self._made[token][side], self._made[token][2]

    def _merge_earlier(self, left: int, right: int) -> bool:
        """Check if a merge loaded so far crosses the tokens' boundary before both are formed."""
        return any(
            (rank := self._ranks.get(suffix, {}).get(prefix, _INFINITE_RANK))
            < left_rank
            and rank <= right_rank
            for suffix, left_rank in self._edge(left, 1)
            for prefix, right_rank in self._edge(right, 0)
        )

    def _find_followers(self, token: int) -> int:
        """Return a bitmask of valid next tokens, using a vectorized form of ``_merge_earlier``."""
        min_ranks = np.full(len(self._tokens), _INFINITE_RANK + 1, np.int32)
        for suffix, parent_rank in self._edge(token, 1):
            merges = self._ranks.get(suffix, {})
            right_tokens = np.fromiter(merges, int)
            ranks = np.fromiter(merges.values(), np.int32)
            np.minimum.at(
                min_ranks, right_tokens[ranks < parent_rank], ranks[ranks < parent_rank]
            )
        allowed = self._occurs.copy()
        allowed[self._owner[min_ranks[self._left_part] <= self._absorbed]] = False
        return int.from_bytes(np.packbits(allowed, bitorder="little"), "little")


class Transducer:
    """Transducer over code points that composes lowercasing, pre-tokenization and BPE merging.

    States are integer ids. Each text begins in ``START``, and a space always returns to it.
    """

    START = 0

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._merges = _MergeTransducer(config["model"])
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(config | empty_model))
        self._splitter = preprocessor.pre_tokenizer
        self._lower = lru_cache(maxsize=1 << 16)(preprocessor.normalizer.normalize_str)
        self._spell = lru_cache(maxsize=1 << 16)(self._find_spelling)
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._forget_all()

    def prepare(self, text: str) -> tuple[str, int]:
        """Return the NFC-normalized text with added tokens replaced by spaces, and their count."""
        text, n_added = self._added.subn(" ", text)
        if not unicodedata.is_normalized("NFC", text):
            text = normalizers.NFC().normalize_str(text)
        return text, n_added

    def make_room(self) -> None:
        """Clear the cache if it has grown too large, invalidating all states except ``START``."""
        if len(self._states) > _MAX_STATES or self._transitions > 10 * _MAX_STATES:
            self._forget_all()

    def step(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one code point; return the next states and token count deltas."""
        while 2 * (self._transitions + len(states)) > len(self._keys):
            self._forget_transitions(2 * len(self._keys))
        keys = states.astype(np.int64) << 21 | code_points
        slots = (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> 65 - len(self._keys).bit_length()
        ).view(np.int64)
        misses = np.flatnonzero(self._keys[slots] != keys)
        while len(misses):
            inserts = misses[self._keys[slots[misses]] < 0]
            for slot, key in dict(
                zip(slots[inserts].tolist(), keys[inserts].tolist())
            ).items():
                self._compile(slot, key)
            misses = misses[self._keys[slots[misses]] != keys[misses]]
            slots[misses] = (slots[misses] + 1) % len(self._keys)
        return self._targets[slots], self._counts[slots]

    def _forget_all(self) -> None:
        self._states = [_BETWEEN_WORDS]
        self._numbers = {_BETWEEN_WORDS: self.START}
        self._forget_transitions(1 << 21)

    def _forget_transitions(self, slots: int) -> None:
        """Reset the transition cache to an empty open-addressing hash table of size ``slots``."""
        self._keys = np.full(slots, -1, np.int64)
        self._targets, self._counts = np.zeros(slots, np.int32), np.zeros(
            slots, np.int16
        )
        self._transitions = 0

    def _compile(self, slot: int, key: int) -> None:
        state_id, code_point = divmod(key, 1 << 21)
        state, delta = self._read(self._states[state_id], self._lower(chr(code_point)))
        target_id = self._numbers.setdefault(state, len(self._states))
        if target_id == len(self._states):
            self._states.append(state)
        self._keys[slot], self._targets[slot], self._counts[slot] = (
            key,
            target_id,
            delta,
        )
        self._transitions += 1

    def _read(self, state: _State, chars: str) -> tuple[_State, int]:
        total_delta = 0
        for char in chars:
            state, delta = self._read_one(state, char)
            total_delta += delta
        return state, total_delta

    def _read_one(self, state: _State, char: str) -> tuple[_State, int]:
        char_class, buffer, word_state = state
        if buffer:
            return self._read_contraction(buffer + char)
        next_class, symbols = self._spell(char)
        end_delta = 0
        if char_class not in (next_class, _CharClass.SPACE):
            word_state, end_delta = (
                _EMPTY_WORD_STATE,
                self._merges.read(word_state, _WORD_END)[1],
            )
        if char == "'" and word_state == _EMPTY_WORD_STATE:
            return (_CharClass.OTHER, char, word_state), end_delta
        if next_class == _CharClass.DIGIT:
            return (
                _BETWEEN_WORDS,
                end_delta + self._merges.read(word_state, symbols + _WORD_END)[1],
            )
        word_state, delta = self._merges.read(word_state, symbols)
        return (next_class, "", word_state), end_delta + delta

    def _read_contraction(self, buffer: str) -> tuple[_State, int]:
        if buffer in CONTRACTIONS:
            return (
                _BETWEEN_WORDS,
                self._merges.read(_EMPTY_WORD_STATE, buffer + _WORD_END)[1],
            )
        if any(contraction.startswith(buffer) for contraction in CONTRACTIONS):
            return (_CharClass.OTHER, buffer, _EMPTY_WORD_STATE), 0
        word_state, delta = self._merges.read(_EMPTY_WORD_STATE, buffer[0])
        state, suffix_delta = self._read((_CharClass.OTHER, "", word_state), buffer[1:])
        return state, delta + suffix_delta

    def _find_spelling(self, char: str) -> tuple[_CharClass, str]:
        """Return a character's class and symbols, using the tokenizer's own Unicode version."""
        split = self._splitter.pre_tokenize_str
        if not (pieces := split(char)):
            return _CharClass.SPACE, ""
        if len(split("a" + char)) == 1:
            return _CharClass.LETTER, pieces[0][0]
        return (
            _CharClass.OTHER if len(split(2 * char)) == 1 else _CharClass.DIGIT
        ), pieces[0][0]
