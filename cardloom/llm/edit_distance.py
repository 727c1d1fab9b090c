"""Thresholded Levenshtein distance checks for lines of any length."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cardloom.llm.arrays import counts_to_offsets, chunk_by_weight, concat_ranges

_ANCHOR_CHARS = 12
_ANCHOR_TRIES = 8
_STRIPE_COLUMNS = 1024
_WORD_BITS = 64
_TILE_COLUMNS = 32
_MAX_TILES = 1 << 14
_TABLE_WORDS = 1 << 21
_MIN_LANES = 16


def is_within_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the edit distance is at most ``max_edits``.

    The result is exact. A fast heuristic alignment accepts most near-duplicates, and the
    remaining pairs fall back to dynamic programming (DP).
    """
    if abs(len(left) - len(right)) > max_edits:
        return False
    return (
        _aligns_within(left, right, max_edits)
        or edit_distance(left, right, max_edits) <= max_edits
    )


def are_within_distance(
    lines: Sequence[str], left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Evaluate ``is_within_distance`` for pairs of indices into ``lines``.

    All but the longest pairs are processed in vectorized batches.
    """
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    starts = counts_to_offsets(lengths + _WORD_BITS) + _WORD_BITS
    padded = ("\n" * _WORD_BITS).join(["", *lines, "", ""])
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    is_present = np.zeros(int(code_points.max()) + 1, bool)
    is_present[code_points] = True
    alphabet_size = int(is_present.sum())
    codes = (np.cumsum(is_present) - 1).astype(np.min_scalar_type(alphabet_size))[
        code_points
    ]
    windows = sliding_window_view(codes, _WORD_BITS)

    longer, shorter = np.where(
        lengths[left] >= lengths[right], (left, right), (right, left)
    )
    length_diff = lengths[longer] - lengths[shorter]
    results = length_diff <= max_edits
    # Strip the common suffix and prefix, which do not affect the distance.
    long_starts, short_starts, remaining = (
        starts[longer],
        starts[shorter],
        lengths[shorter],
    )
    remaining -= _common_prefix_lengths(
        codes[::-1],
        *(len(codes) - remaining - [long_starts + length_diff, short_starts]),
        remaining,
    )
    prefix_len = _common_prefix_lengths(codes, long_starts, short_starts, remaining)
    long_starts, short_starts, num_rows = (
        long_starts + prefix_len,
        short_starts + prefix_len,
        remaining - prefix_len + length_diff,
    )

    pairs = np.flatnonzero(results & (num_rows > max_edits))
    unbatched = [pairs[max_edits[pairs] > _STRIPE_COLUMNS]]
    pairs = pairs[max_edits[pairs] <= _STRIPE_COLUMNS]
    pairs = pairs[np.argsort(num_rows[pairs])]
    num_tiles = max_edits[pairs] // _TILE_COLUMNS + 3
    table_sizes = (num_rows[pairs] // _WORD_BITS + 1) * alphabet_size
    weights = np.maximum(num_tiles * (_TABLE_WORDS // _MAX_TILES), table_sizes)
    for chunk in chunk_by_weight(pairs, weights, _TABLE_WORDS):
        # A batch runs as long as its longest pair, so it only pays off with enough active lanes.
        batch_size = np.argmax(
            counts_to_offsets(num_rows[chunk])
            - _MIN_LANES * np.append(0, num_rows[chunk])
        )
        unbatched.append(chunk[batch_size:])
        if len(batch := chunk[:batch_size]):
            batch_args = (
                values[batch]
                for values in (
                    long_starts,
                    short_starts,
                    num_rows,
                    length_diff,
                    max_edits,
                )
            )
            results[batch] = _run_banded_myers(windows, alphabet_size, *batch_args)
    for pair in np.concatenate(unbatched):
        start = prefix_len[pair]
        end = prefix_len[pair] + num_rows[pair]
        trimmed = (
            lines[longer[pair]][start:end],
            lines[shorter[pair]][start : end - length_diff[pair]],
        )
        results[pair] = is_within_distance(*trimmed, int(max_edits[pair]))
    return results


def edit_distance(
    left: str, right: str, limit: int | None = None, stripe: int = _STRIPE_COLUMNS
) -> int:
    """Return the Levenshtein distance if it is at most ``limit``, else some value above ``limit``.

    Uses Myers' algorithm, which stores a DP column's positive and negative vertical deltas in two
    bit vectors (``vp`` and ``vn``). Each ``stripe`` of columns keeps only the rows reachable by a
    path within the limit. Distances never decrease along the diagonal ending in the last cell, so
    the loop exits as soon as one exceeds the limit.
    """
    shorter, longer = sorted((left, right), key=len)
    limit = len(longer) if limit is None else limit
    length_diff = len(longer) - len(shorter)
    slack = max(limit - length_diff, 0) // 2
    code_points = np.frombuffer(longer.encode("utf-32-le"), "<u4")
    top = bottom = top_distance = vp = vn = 0
    distance = length_diff
    for start in range(0, len(shorter), stripe):
        if distance > limit:
            break
        chars = shorter[start : start + stripe]
        diagonal = start + len(chars) + length_diff
        rows_dropped = max(start - slack, 0) - top
        rows_added = min(diagonal + slack, len(longer)) - bottom
        vp |= _low_bit_mask(rows_added) << bottom - top
        top_distance += _distance_delta(vp, vn, rows_dropped) + len(chars)
        top = top + rows_dropped
        bottom = bottom + rows_added
        vp, vn = _advance_column(
            vp >> rows_dropped, vn >> rows_dropped, code_points[top:bottom], chars
        )
        distance = top_distance + _distance_delta(vp, vn, diagonal - top)
    return distance


def _common_prefix_lengths(
    codes: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length for each pair of offsets, capped at ``max_lengths``."""
    windows = sliding_window_view(codes, _WORD_BITS)
    lengths = np.zeros_like(max_lengths)
    pairs = np.flatnonzero(max_lengths)
    while len(pairs):
        mismatches = (
            windows[left_starts[pairs] + lengths[pairs]]
            != windows[right_starts[pairs] + lengths[pairs]]
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[pairs] += np.where(has_mismatch, mismatches.argmax(axis=1), _WORD_BITS)
        pairs = pairs[~has_mismatch & (lengths[pairs] < max_lengths[pairs])]
    return np.minimum(lengths, max_lengths)


def _run_banded_myers(
    windows: np.ndarray,
    alphabet_size: int,
    long_starts: np.ndarray,
    short_starts: np.ndarray,
    num_rows: np.ndarray,
    length_diff: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Check a batch of pairs against ``max_edits`` with the banded Myers algorithm.

    Each band is split into 64-row blocks, and each block into tiles. A vector lane processes one
    block tile by tile, and the next block's lane starts once the tile above it is done, so bands
    of all widths advance together. Past ``num_rows`` both lines continue with identical
    characters, which does not affect the distance. A pair finishes when all its rows are
    processed or the diagonal ending in the last cell exceeds the limit.
    """
    column_offsets = np.arange(_TILE_COLUMNS, dtype=np.int16)
    tile_shift = _WORD_BITS // _TILE_COLUMNS
    row_bits = np.uint64(1) << np.arange(_WORD_BITS, dtype=np.uint64)
    slack = (max_edits - length_diff) // 2
    band_offset = length_diff + slack
    num_blocks = -(-num_rows // _WORD_BITS)
    num_tiles = (band_offset + slack - 1).clip(0) // _TILE_COLUMNS + 1 + tile_shift
    block_offsets = counts_to_offsets(num_blocks)
    tile_offsets = counts_to_offsets(num_tiles + tile_shift * num_blocks)

    # Horizontal deltas along the last computed row, and the distance at the start of the band.
    h_deltas = np.ones((tile_offsets[-1], _TILE_COLUMNS), np.int8)
    corner_distances = band_offset.copy()
    h_deltas.ravel()[concat_ranges(tile_offsets[:-1] * _TILE_COLUMNS, band_offset)] = -1
    # Per-block state: character match masks, the last computed column and the diagonal distance.
    match_masks = np.zeros(block_offsets[-1] * alphabet_size, np.uint64)
    vn = np.zeros(block_offsets[-1], np.uint64)
    distances = np.zeros(block_offsets[-1], np.int64)
    vp = ~vn

    results = np.zeros(len(num_rows), bool)
    is_active = np.ones(len(num_rows), bool)
    pair = np.arange(len(num_rows))
    block_row = np.zeros_like(pair)
    tile = np.zeros_like(pair)
    while len(pair):
        block = block_offsets[pair] + block_row
        column = tile_shift * block_row + tile
        is_new = tile == 0
        mask_indices = (
            windows[long_starts[pair[is_new]] + _WORD_BITS * block_row[is_new]]
            + alphabet_size * block[is_new, None]
        )
        np.add.at(
            match_masks, mask_indices.ravel(), np.tile(row_bits, len(mask_indices))
        )
        distances[block[is_new]] = corner_distances[pair[is_new]] + _WORD_BITS * (
            block_row[is_new] + 1
        )

        start = (short_starts[pair] - band_offset[pair] + _TILE_COLUMNS * column).clip(
            0, len(windows) - 1
        )
        matches = match_masks[
            windows[start, :_TILE_COLUMNS].T.copy() + alphabet_size * block
        ]
        h_in = h_deltas.take(tile_offsets[pair] + column, axis=0).T.copy()
        h_out, vp[block], vn[block] = _compute_tile(h_in, matches, vp[block], vn[block])
        h_deltas[tile_offsets[pair] + column] = h_out.T

        columns_to_diagonal = (_WORD_BITS + slack[pair] - _TILE_COLUMNS * tile).astype(
            np.int16
        )
        delta = (h_out * (column_offsets[:, None] < columns_to_diagonal)).sum(
            axis=0, dtype=np.int8
        )
        distances[block] += delta
        corner_distances[pair[tile < tile_shift]] += delta[tile < tile_shift]
        on_diagonal = (columns_to_diagonal > 0) & (columns_to_diagonal <= _TILE_COLUMNS)
        pairs_to_check = pair[on_diagonal]
        results[pairs_to_check] = (
            distances[block[on_diagonal]] <= max_edits[pairs_to_check]
        )
        is_active[pairs_to_check] = results[pairs_to_check] & (
            block_row[on_diagonal] + 1 < num_blocks[pairs_to_check]
        )

        has_next_tile = is_active[pair] & (tile + 1 < num_tiles[pair])
        starts_next_block = (
            is_active[pair] & (tile == tile_shift) & (block_row + 1 < num_blocks[pair])
        )
        block_row = np.append(
            block_row[has_next_tile], block_row[starts_next_block] + 1
        )
        tile = np.append(
            tile[has_next_tile] + 1, np.zeros_like(tile[starts_next_block])
        )
        pair = np.append(pair[has_next_tile], pair[starts_next_block])
    return results


def _compute_tile(
    h_in: np.ndarray, matches: np.ndarray, vp: np.ndarray, vn: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the horizontal deltas of a tile's last row and the vertical deltas of its last column.

    The 2D arrays have one row per DP column.
    """
    hp_carries = (h_in > 0).astype(np.uint64)
    hn_carries = (h_in < 0).astype(np.uint64)
    matches |= hn_carries
    for eq, hp_carry, hn_carry in zip(matches, hp_carries, hn_carries):
        eq |= vn
        d0 = (((eq & vp) + vp) ^ vp) | eq
        hp, hn = vn | ~(d0 | vp), d0 & vp
        hp_shifted = hp + hp + hp_carry
        vp = hn + hn + hn_carry | ~(d0 | hp_shifted)
        vn = d0 & hp_shifted
        hp_carry[:], hn_carry[:] = hp, hn
    return (
        (hp_carries.view(np.int64) < 0).view(np.int8) - (hn_carries.view(np.int64) < 0),
        vp,
        vn,
    )


def _advance_column(
    vp: int, vn: int, code_points: np.ndarray, chars: str
) -> tuple[int, int]:
    """Advance a DP column over ``chars``. ``code_points`` has one entry per bit of the column."""
    match_masks = {
        char: int.from_bytes(
            np.packbits(code_points == ord(char), bitorder="little"), "little"
        )
        for char in set(chars)
    }
    column_mask = _low_bit_mask(len(code_points))
    for char in chars:
        eq = match_masks[char] | vn
        d0 = (((eq & vp) + vp) ^ vp) | eq
        hp = (vn | (d0 | vp) ^ column_mask) << 1 | 1
        hn = (d0 & vp) << 1
        vp = (hn | (d0 | hp) ^ column_mask) & column_mask
        vn = d0 & hp & column_mask
    return vp, vn


def _distance_delta(vp: int, vn: int, num_rows: int) -> int:
    """Return the net change in distance over the first ``num_rows`` rows of a column."""
    return (vp & _low_bit_mask(num_rows)).bit_count() - (
        vn & _low_bit_mask(num_rows)
    ).bit_count()


def _low_bit_mask(num_bits: int) -> int:
    return (1 << num_bits) - 1


def _aligns_within(left: str, right: str, max_edits: int) -> bool:
    """Return whether a greedy alignment costs at most ``max_edits``.

    Splits both lines at common substrings until the cost of replacing the rest is within the limit.
    """
    cost = max(len(left), len(right))
    unaligned = [(left, right)]
    while unaligned and cost > max_edits:
        left_part, right_part = unaligned.pop()
        if anchor := _find_common_substring(left_part, right_part):
            left_start, right_start, size = anchor
            gaps = [
                (left_part[:left_start], right_part[:right_start]),
                (left_part[left_start + size :], right_part[right_start + size :]),
            ]
            cost += sum(max(map(len, gap)) for gap in gaps) - max(
                len(left_part), len(right_part)
            )
            unaligned += gaps
    return cost <= max_edits


def _find_common_substring(left: str, right: str) -> tuple[int, int, int] | None:
    """Return ``(left_start, right_start, size)`` of a long common substring, if one is found."""
    size = len(left) // 2
    while size >= _ANCHOR_CHARS:
        for left_start in range(
            0, len(left) - size + 1, max(size, len(left) // _ANCHOR_TRIES)
        ):
            search_start = left_start - size - max(len(left) - len(right), 0)
            if (
                right_start := right.find(
                    left[left_start : left_start + size], max(search_start, 0)
                )
            ) >= 0:
                return left_start, right_start, size
        size //= 2
    return None
