"""Ragged arrays in a flat NumPy array: segment ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    indices = np.repeat(starts - offsets[:-1], counts)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    totals[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=dtype
    )
    return totals


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def argsort_uint64(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of uint64 values, optimized for mostly distinct high bits.

    ``sort`` is much faster than ``argsort``, so each value's low bits are replaced by its index.
    """
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    leading_zeros = 64 - int(values.max(initial=1)).bit_length()
    order = values << leading_zeros
    order &= ~index_mask
    order |= np.arange(len(values), dtype=np.uint64)
    order.sort()
    ties = np.flatnonzero(order[1:] ^ order[:-1] <= index_mask)
    order &= index_mask
    order = order.view(np.int64)
    if (values[order[ties]] > values[order[ties + 1]]).any():
        return order[np.argsort(values[order], kind="stable")]
    return order


def chunk_by_weight(
    items: np.ndarray, weights: np.ndarray, limit: int
) -> Iterator[np.ndarray]:
    """Split ``items`` into consecutive chunks whose weight exceeds ``limit`` by at most one item."""
    chunk_ids = counts_to_offsets(weights)[:-1] // limit
    return filter(len, np.split(items, np.flatnonzero(np.diff(chunk_ids)) + 1))


def rebatch_arrays(
    batches: Iterable[tuple[np.ndarray, ...]], min_rows: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate column batches until each has at least ``min_rows``; the last may have fewer."""
    pending, row_count = [], 0
    for columns in batches:
        pending.append(columns)
        if (row_count := row_count + len(columns[0])) >= min_rows:
            yield tuple(map(np.concatenate, zip(*pending)))
            pending, row_count = [], 0
    if row_count:
        yield tuple(map(np.concatenate, zip(*pending)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= _HASH_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each segment as one Arrow binary value."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_binary(lists: pa.Array) -> pa.Array:
    counts = pc.list_value_length(lists).to_numpy()
    return to_binary(lists.flatten().to_numpy(), counts_to_offsets(counts))


def from_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of an Arrow binary or string array."""
    _, offsets_buffer, data = values.cast(pa.binary()).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
