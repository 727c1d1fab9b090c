"""MinHash document fingerprints and near-duplicate detection using LSH banding.

A fingerprint holds the minimum value over the document's shingles for each of many hash functions.
The probability that two fingerprints match at a given position equals the Jaccard similarity. The
functions are from the multiply-add-shift family, which is strongly universal (Dietzfelbinger, 1996).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    chunk_by_weight,
    rows_to_binary,
    mix64,
)
from cardloom.llm.linking import CellBatch, Pairs
from cardloom.llm.near_copies import NearDuplicateSearch
from cardloom.llm.tasks import ColumnBatch, map_texts
from cardloom.llm.words import SimilarityConfig

_VALUE_TYPE = np.dtype("<u4")
# Sized so a batch of shingles stays in the CPU cache while all hash functions are applied.
_SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class MinHash:
    """MinHash signature generator with ``bands * rows`` hash functions.

    Documents with similarity s share a band with probability ``1 - (1 - s**rows)**bands``. With
    the defaults, this is 0.998 at s = 0.8 and 0.015 at s = 0.3.
    """

    likeness: SimilarityConfig = SimilarityConfig()
    bands: int = 21
    rows: int = 6
    seed: int = 0

    @property
    def size(self) -> int:
        return self.bands * self.rows

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one signature row per shingle set. An empty set's signature has all bits set."""
        seeds = np.arange(
            1, 2 * self.size + 1, dtype=np.uint64
        ) * GOLDEN_RATIO_64 + np.uint64(self.seed)
        coefficients = mix64(seeds).reshape(self.size, 2)
        min_hashes = np.full(
            (self.size, len(bounds) - 1), np.iinfo(np.uint64).max, np.uint64
        )
        non_empty = np.flatnonzero(np.diff(bounds))
        for batch in chunk_by_weight(
            non_empty, np.diff(bounds)[non_empty], _SHINGLES_PER_BATCH
        ):
            keys = shingles[bounds[batch[0]] : bounds[batch[-1] + 1]] >> 32
            hashes = np.empty_like(keys)
            starts = bounds[batch] - bounds[batch[0]]
            for minima, (multiplier, addend) in zip(min_hashes, coefficients):
                np.multiply(keys, multiplier, out=hashes)
                hashes += addend
                minima[batch] = np.minimum.reduceat(hashes, starts)
        return (min_hashes.T >> 32).astype(_VALUE_TYPE, order="C")


def add_fingerprints(
    df: DataFrame, column_map: Mapping[str, str], minhash: MinHash = MinHash()
) -> DataFrame:
    """Replace text columns with fingerprints; ``column_map`` maps output names to input columns.

    A fingerprint is binary and depends only on the full text. Null texts and texts without words
    all share one fingerprint. All rows are kept, including duplicates, and empty input returns no
    rows. Other columns are preserved unless they collide with an output name. Requires no shuffle.
    """

    def compute_fingerprints(*columns: pa.Array) -> ColumnBatch:
        sets_by_column = map(minhash.likeness.sets, columns)
        return {
            name: rows_to_binary(minhash.signatures(*sets))
            for name, sets in zip(column_map, sets_by_column)
        }

    input_cols = list(column_map.values())
    input_df = df.drop(*(name for name in column_map if name not in input_cols))
    return map_texts(
        input_df,
        compute_fingerprints,
        ", ".join(f"`{name}` binary" for name in column_map),
        input_cols,
    )


def estimate_similarity(left: str, right: str) -> Column:
    """Estimate Jaccard similarity as the fraction of equal positions in two fingerprint columns."""
    width = _VALUE_TYPE.itemsize

    def matches_at(position: Column) -> Column:
        return F.substring(left, position, width) == F.substring(right, position, width)

    positions = F.sequence(F.lit(1), F.length(left), F.lit(width))
    return F.size(F.filter(positions, matches_at)) * width / F.length(left)


def minhash_components(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id).

    Two documents are linked if they share a band and their exact similarity meets the threshold.
    Edge cases are handled as in ``jaccard_components``.
    """
    sketch_fn = partial(_compute_sketches, minhash)
    search_fn = partial(_find_candidate_pairs, minhash)
    return NearDuplicateSearch(
        minhash.likeness, sketch_fn, "binary", search_fn
    ).components(docs)


def _compute_sketches(
    minhash: MinHash, shingles: np.ndarray, bounds: np.ndarray
) -> ColumnBatch:
    signatures = minhash.signatures(shingles, bounds)
    band_keys = np.tile(
        np.arange(minhash.bands, dtype=np.uint64) * GOLDEN_RATIO_64, len(signatures)
    )
    for values in signatures.reshape(-1, minhash.rows).T:
        band_keys = mix64(band_keys + values)
    buckets = pa.FixedSizeListArray.from_arrays(band_keys.view(np.int64), minhash.bands)
    return {"sketch": rows_to_binary(signatures), "buckets": buckets}


def _find_candidate_pairs(minhash: MinHash, cells: CellBatch) -> Iterator[Pairs]:
    """Yield candidate pairs that share a band.

    Skips pairs whose estimated similarity is over five standard deviations below the threshold.
    """
    signatures = (
        from_binary(cells.sketches)[0].view(_VALUE_TYPE).reshape(-1, minhash.size)
    )
    threshold = minhash.likeness.threshold
    min_estimate = threshold - 5 * np.sqrt(threshold * (1 - threshold) / minhash.size)
    for left, right in cells.encounters():
        matches = signatures[left] == signatures[right]
        estimate = matches.mean(axis=1)
        band_matches = matches.reshape(-1, minhash.bands, minhash.rows)
        is_candidate = (estimate >= min_estimate) & band_matches.all(axis=2).any(axis=1)
        yield left[is_candidate], right[is_candidate], estimate[is_candidate]
