"""Wavelet matrix for a single shard of token ids.

Each token is encoded as its frequency rank within the shard. Bit plane ``k`` stores the ``k``-th
most significant bit of these codes, after stable sorting by the bit of each preceding plane.
The number of planes is just the bit width of the shard's own alphabet, and the upper planes are
sparse and compress well. Access, rank and select take one step per plane.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cardloom.llm.encoding import ID_TYPE

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_LOW_BITS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


@dataclass(frozen=True)
class _BitPlane:
    """A blocked bit vector with a rank directory (the number of set bits before each block)."""

    blocks: np.ndarray
    ones_before: np.ndarray
    length: int

    @classmethod
    def of(cls, bits: np.ndarray) -> _BitPlane:
        blocks = np.zeros((len(bits) // _BLOCK_BITS + 1, _BLOCK_WORDS), "<u8")
        packed = np.packbits(bits, bitorder="little")
        blocks.reshape(-1).view(np.uint8)[: len(packed)] = packed
        popcounts = np.bitwise_count(blocks).sum(axis=1)
        return cls(blocks, (np.cumsum(popcounts) - popcounts).astype("<u4"), len(bits))

    @property
    def zeros(self) -> int:
        return int(self.rank(False, np.array([self.length]))[0])

    def bits(self) -> np.ndarray:
        packed = self.blocks.reshape(-1).view(np.uint8)
        return np.unpackbits(packed, count=self.length, bitorder="little").view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.blocks.reshape(-1)[positions // 64]
            >> (positions % 64).astype(np.uint64)
            & 1
            == 1
        )

    def rank(self, bit: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BITS[
            np.clip(bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ]
        n_ones = np.bitwise_count(self.blocks[block] & masks).sum(
            axis=1, dtype=np.int64
        )
        n_ones += self.ones_before[block]
        return np.where(bit, n_ones, positions - n_ones)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th ``bit`` for each zero-based n in ``ranks``."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        positions = _BLOCK_BITS * (np.searchsorted(block_ranks, ranks, "right") - 1)
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def below(self, bit: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit value to their positions in the next plane."""
        return self.rank(bit, positions) + bit * self.zeros


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of fewer than 2**32 token ids that can be searched without being decoded."""

    alphabet: np.ndarray
    planes: tuple[_BitPlane, ...]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        frequency = np.bincount(ids)
        alphabet = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
        id_to_code = np.zeros(len(frequency), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        for shift in reversed(range(_plane_count(len(alphabet)))):
            bits = codes & (1 << shift) != 0
            planes.append(_BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet.astype(ID_TYPE), tuple(planes))

    def to_bytes(self) -> bytes:
        """Serialize as little-endian: length, alphabet size, planes, rank directories, alphabet."""
        header = np.array([len(self), len(self.alphabet)], "<u4")
        blocks = (plane.blocks for plane in self.planes)
        directories = (plane.ones_before for plane in self.planes)
        return b"".join(
            part.tobytes() for part in (header, *blocks, *directories, self.alphabet)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        length, alphabet_size = np.frombuffer(data, "<u4", 2).tolist()
        shape = _plane_count(alphabet_size), length // _BLOCK_BITS + 1
        blocks = np.ndarray((*shape, _BLOCK_WORDS), "<u8", data, 8)
        directories = np.ndarray(shape, "<u4", data, 8 + blocks.nbytes)
        alphabet = np.ndarray(
            alphabet_size, ID_TYPE, data, 8 + blocks.nbytes + directories.nbytes
        )
        return cls(
            alphabet,
            tuple(_BitPlane(*parts, length) for parts in zip(blocks, directories)),
        )

    def __len__(self) -> int:
        return self.planes[0].length

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = 2 * codes + bits
            positions = plane.below(bits, positions)
        return self.alphabet[codes]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position."""
        if token not in self.alphabet:
            return np.zeros(len(positions), np.int64)
        leaf_positions = self._descend(token, np.append(0, positions))
        return leaf_positions[1:] - leaf_positions[0]

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of ``token`` in ascending order."""
        if token not in self.alphabet:
            return np.zeros(0, np.int64)
        positions = np.arange(*self._descend(token, np.array([0, len(self)])))
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode all token ids by inverting each plane's sort, from the last plane to the first."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            n_zeros = plane.zeros
            sorted_codes = codes
            codes = np.empty_like(sorted_codes)
            codes[np.flatnonzero(~bits)] = sorted_codes[:n_zeros]
            codes[np.flatnonzero(bits)] = sorted_codes[n_zeros:] | (1 << shift)
        return self.alphabet[codes]

    def _path(self, token: int) -> list[tuple[_BitPlane, bool]]:
        code = int(np.flatnonzero(self.alphabet == token)[0])
        return list(
            zip(self.planes, (digit == "1" for digit in f"{code:0{len(self.planes)}b}"))
        )

    def _descend(self, token: int, positions: np.ndarray) -> np.ndarray:
        for plane, bit in self._path(token):
            positions = plane.below(bit, positions)
        return positions


def _plane_count(alphabet_size: int) -> int:
    return max(alphabet_size - 1, 1).bit_length()
