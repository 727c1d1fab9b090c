"""Find the buckets that contain more than one item.

Nearly all buckets are singletons, so a group-by would shuffle a row for each with almost no
map-side reduction. Instead, partial aggregates are shuffled in packs: rows of binary-encoded
arrays. Each task merges a bounded batch of aggregates, which reduces a hot bucket to one, and packs
them by a prefix of the bucket's hash. Packs are repartitioned by longer prefixes until all
aggregates with the same prefix can be merged in one batch.

When the buckets are larger than their items, a second scan to find the members is too expensive.
In that case the (bucket, tag) entries are packed and shuffled, and members are found in one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    from_binary,
    rebatch_arrays,
    argsort_uint64,
    chunk_by_weight,
    concat_ranges,
    mix64,
    to_binary,
)
from cardloom.llm.tasks import ColumnBatch, map_batches, rebatch_by_key
from cardloom.operators.joins import lookup_join

_TALLY_PACK_SCHEMA = "part long, bucket binary, anchor binary, others binary"
_ENTRY_PACK_SCHEMA = "part long, hashes binary, tags binary, surplus binary"
_ENTRIES_PER_BATCH = 1 << 19
_BITS_PER_SHUFFLE = 12
_MIN_PARTITION_BITS = 9
_BATCHES_PER_TASK = 4
_SORT_CHUNK_BYTES = 1 << 18
_HOT_BUCKET_SIZE = 16

# Yields bounded chunks of parallel (buckets, item tags) arrays for a batch of items.
EntryExtractor = Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]]


class _BucketAggregates(NamedTuple):
    bucket: np.ndarray
    anchor: np.ndarray
    others: np.ndarray

    @classmethod
    def unpacked(cls, batch: pa.RecordBatch) -> _BucketAggregates:
        return cls(
            *(from_binary(batch[name])[0].view(np.int64) for name in cls._fields)
        )

    def merged(self) -> _BucketAggregates:
        """Merge to one aggregate per bucket, sorted by hash, ignoring duplicates of the anchor."""
        order = np.argsort(self._hashes())
        bucket, anchor, others = (column[order] for column in self)
        run_starts = _find_run_starts(bucket)
        min_tags = np.minimum.reduceat(anchor, run_starts)
        others += anchor * (
            anchor != np.repeat(min_tags, np.diff(run_starts, append=len(bucket)))
        )
        return _BucketAggregates(
            bucket[run_starts], min_tags, np.add.reduceat(others, run_starts)
        )

    def packed(self, bits: int) -> ColumnBatch:
        merged = self.merged()
        prefixes = (merged._hashes() >> 64 - bits).view(np.int64)
        offsets = np.append(_find_run_starts(prefixes), len(prefixes))
        packed_columns = {
            name: to_binary(column, offsets)
            for name, column in merged._asdict().items()
        }
        return {"part": prefixes[offsets[:-1]], **packed_columns}

    def _hashes(self) -> np.ndarray:
        return mix64(self.bucket.view(np.uint64))


def find_shared_buckets(
    items_df: DataFrame,
    at_once: int = _ENTRIES_PER_BATCH,
    deal_bits: int = _BITS_PER_SHUFFLE,
) -> DataFrame:
    """Return one row per ``bucket`` that contains more than one distinct item.

    ``items_df`` must be materialized, with ``tag``, a 64-bit hash, and ``buckets``, a non-empty
    array of integers. In the result, ``anchor`` is the minimum tag and ``others`` is the wrapping
    sum of the remaining tags, so buckets with the same items have the same anchor and sum.
    """
    num_entries = items_df.selectExpr("sum(size(buckets))").first()[0] or 0
    bits, *later_bits = _plan_shuffle_bits(num_entries, at_once, deal_bits)
    packed_df = map_batches(
        items_df.select("tag", "buckets"),
        partial(_pack_aggregates, at_once, bits),
        _TALLY_PACK_SCHEMA,
    )
    for bits in later_bits:
        packed_df = map_batches(
            _shuffle_packs(packed_df),
            partial(_repack_aggregates, bits),
            _TALLY_PACK_SCHEMA,
        )
    return map_batches(
        _shuffle_packs(packed_df),
        _filter_shared_buckets,
        "bucket long, anchor long, others long",
    )


def shared_entries(
    items_df: DataFrame,
    entries_of: EntryExtractor,
    num_entries: int,
    at_once: int = _ENTRIES_PER_BATCH,
    deal_bits: int = _BITS_PER_SHUFFLE,
) -> DataFrame:
    """Return the entries of shared buckets, as input for ``assign_tags_to_anchors``.

    ``items_df`` must be materialized; ``num_entries`` estimates its number of bucket entries.
    Most output rows pair a ``tag`` with a smaller ``anchor``, the minimum tag in one of its
    buckets. To avoid skew, no task receives an entire hot bucket: its tags and its anchor are
    emitted as separate rows that share the join key ``crowd``.
    """
    bits, *later_bits = _plan_shuffle_bits(num_entries, at_once, deal_bits)
    # Starting a Python task costs as much as processing a batch, so give each task several.
    parallelism = items_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_entries // (_BATCHES_PER_TASK * _ENTRIES_PER_BATCH), parallelism
    )
    pack_func = partial(_pack_entries, entries_of, at_once, bits)
    packed_df = map_batches(
        items_df.coalesce(num_partitions), pack_func, _ENTRY_PACK_SCHEMA
    )
    for bits in later_bits:
        packed_df = map_batches(
            _shuffle_packs(packed_df, num_partitions),
            partial(_repack_entries, bits),
            _ENTRY_PACK_SCHEMA,
        )
    return map_batches(
        _shuffle_packs(packed_df, num_partitions),
        _assign_anchors_in_batches,
        "tag long, anchor long, crowd long",
    )


def assign_tags_to_anchors(shared_df: DataFrame) -> DataFrame:
    """Return distinct (``bucket``, ``tag``) pairs, using each of a tag's anchors as a new bucket.

    ``shared_df`` is the materialized output of ``shared_entries``. Duplicate items are allowed:
    a bucket that contains only duplicates of one item does not count as shared.
    """
    anchors_df = shared_df.filter("tag is null").select("crowd", "anchor")
    hot_pairs_df = lookup_join(
        shared_df.filter("anchor is null").drop("anchor"), anchors_df, "crowd", "inner"
    )
    pairs_df = shared_df.filter("crowd is null").unionByName(hot_pairs_df)
    return pairs_df.selectExpr(
        "anchor as bucket", "explode(array(anchor, tag)) as tag"
    ).distinct()


def _plan_shuffle_bits(num_entries: int, at_once: int, deal_bits: int) -> list[int]:
    """Return the hash prefix length, in bits, to partition by in each shuffle round."""
    bits = [
        min(
            max((4 * num_entries // at_once).bit_length(), _MIN_PARTITION_BITS),
            deal_bits,
        )
    ]
    while num_entries >> bits[-1] > at_once:
        bits.append(bits[-1] + deal_bits)
    return bits


def _shuffle_packs(
    packed_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    shuffled_df = (
        packed_df.repartition(num_partitions, "part")
        if num_partitions
        else packed_df.repartition("part")
    )
    return shuffled_df.sortWithinPartitions("part")


def _explode_buckets(
    at_once: int, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    counts = batch["buckets"].value_lengths().to_numpy()
    for rows in chunk_by_weight(np.arange(len(batch)), counts, at_once):
        chunk = batch.slice(rows[0], len(rows))
        yield chunk["buckets"].flatten().to_numpy(), np.repeat(
            chunk["tag"].to_numpy(), counts[rows]
        )


def _pack_aggregates(
    at_once: int, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in batches:
        for buckets, tags in _explode_buckets(at_once, batch):
            if len(buckets):
                yield _BucketAggregates(buckets, tags, np.zeros_like(tags)).packed(bits)


def _repack_aggregates(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in batches:
        yield _BucketAggregates.unpacked(batch).packed(bits)


def _filter_shared_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in rebatch_by_key(batches, "part"):
        aggregates = _BucketAggregates.unpacked(batch).merged()
        shared_indices = np.flatnonzero(aggregates.others)
        yield {
            name: column[shared_indices]
            for name, column in aggregates._asdict().items()
        }


def _pack_entries(
    entries_of: EntryExtractor,
    at_once: int,
    bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    for buckets, tags in rebatch_arrays(
        chain.from_iterable(map(entries_of, batches)), at_once
    ):
        yield _build_entry_packs(
            bits,
            buckets.view(np.uint64) * GOLDEN_RATIO_64,
            tags,
            np.empty((0, 2), np.int64),
        )


def _repack_entries(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in batches:
        yield _build_entry_packs(bits, *_unpack_entries(batch))


def _build_entry_packs(
    bits: int, hashes: np.ndarray, tags: np.ndarray, surplus: np.ndarray
) -> ColumnBatch:
    """Pack entries by hash prefix, capping hot buckets to avoid skew.

    A hot bucket is reduced to ``_HOT_BUCKET_SIZE`` copies of its minimum tag. Its other tags move
    to ``surplus``, which is spread evenly across the packs regardless of hash.
    """
    order = argsort_uint64(hashes)
    hashes, tags = hashes[order], tags[order]
    hot_indices, counts, min_tags = _find_long_runs(hashes, tags.take, _HOT_BUCKET_SIZE)
    if len(hot_indices):
        surplus_indices = hot_indices[tags[hot_indices] != min_tags.repeat(counts)]
        surplus = np.vstack(
            [
                surplus,
                np.stack(
                    [hashes[surplus_indices].view(np.int64), tags[surplus_indices]], 1
                ),
            ]
        )
        tags[hot_indices] = min_tags.repeat(counts)
        keep_mask = np.ones(len(tags), bool)
        keep_mask[hot_indices] = concat_ranges(0, counts) < _HOT_BUCKET_SIZE
        hashes, tags = hashes[keep_mask], tags[keep_mask]
    prefixes = (hashes >> 64 - bits).view(np.int64)
    offsets = np.append(_find_run_starts(prefixes), len(prefixes))
    surplus_offsets = np.arange(len(offsets)) * len(surplus) // (len(offsets) - 1)
    return {
        "part": prefixes[offsets[:-1]],
        "hashes": to_binary(hashes, offsets),
        "tags": to_binary(tags, offsets),
        "surplus": to_binary(surplus, 2 * surplus_offsets),
    }


def _unpack_entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, tags, surplus = (
        from_binary(batch[name])[0] for name in ("hashes", "tags", "surplus")
    )
    return (
        hashes.view(np.uint64),
        tags.view(np.int64),
        surplus.view(np.int64).reshape(-1, 2),
    )


def _assign_anchors_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    for batch in rebatch_by_key(batches, "part"):
        hashes, tags, surplus = _unpack_entries(batch)
        row_offsets = np.append(_find_run_starts(batch["part"].to_numpy()), len(batch))
        byte_offsets = from_binary(batch["tags"])[1][row_offsets]
        chunks = chunk_by_weight(
            np.arange(len(byte_offsets) - 1), np.diff(byte_offsets), _SORT_CHUNK_BYTES
        )
        spans = (
            slice(byte_offsets[chunk[0]] // 8, byte_offsets[chunk[-1] + 1] // 8)
            for chunk in chunks
        )
        assignments = [_assign_anchors(hashes[span], tags[span]) for span in spans]
        tag, anchor, hot_hashes, hot_anchors = map(np.concatenate, zip(*assignments))
        order = argsort_uint64(
            anchor.view(np.uint64) * GOLDEN_RATIO_64 + tag.view(np.uint64)
        )
        is_first = np.ones(len(order), bool)
        is_first[1:] = np.diff(tag[order]) | np.diff(anchor[order]) != 0
        unique_indices = order[is_first]
        yield {
            "tag": tag[unique_indices],
            "anchor": anchor[unique_indices],
            "crowd": pa.nulls(len(unique_indices)),
        }
        yield {
            "tag": pa.nulls(len(hot_hashes)),
            "anchor": hot_anchors,
            "crowd": hot_hashes,
        }
        yield {
            "tag": surplus[:, 1],
            "anchor": pa.nulls(len(surplus)),
            "crowd": surplus[:, 0],
        }


def _assign_anchors(hashes: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the non-anchor tags and their anchors, then the hot bucket hashes and their anchors."""
    order = argsort_uint64(hashes - hashes.min())
    hashes = hashes[order]
    shared_indices, counts, min_tags = _find_long_runs(
        hashes, lambda indices: tags[order[indices]], 2
    )
    members = tags[order[shared_indices]]
    anchors = min_tags.repeat(counts)
    is_non_anchor = members != anchors
    is_hot = counts >= _HOT_BUCKET_SIZE
    hot_hashes = hashes[shared_indices[counts_to_offsets(counts)[:-1][is_hot]]].view(
        np.int64
    )
    return members[is_non_anchor], anchors[is_non_anchor], hot_hashes, min_tags[is_hot]


def _find_long_runs(
    hashes: np.ndarray, get_tags: Callable[[np.ndarray], np.ndarray], min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of at least ``min_length`` equal values in sorted ``hashes``.

    Return the indices of all entries in those runs, plus each run's length and minimum tag.
    """
    window_starts = np.flatnonzero(hashes[min_length - 1 :] == hashes[: 1 - min_length])
    first_windows = np.flatnonzero(np.diff(window_starts, prepend=-2) > 1)
    counts = np.diff(first_windows, append=len(window_starts)) + min_length - 1
    indices = concat_ranges(window_starts[first_windows], counts)
    return (
        indices,
        counts,
        np.minimum.reduceat(get_tags(indices), counts_to_offsets(counts)[:-1]),
    )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))
