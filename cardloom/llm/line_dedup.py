"""Corpus-wide exact and fuzzy line deduplication.

Lines are normalised to lowercase words without punctuation. Lines that are equal after
normalisation are exact duplicates. Each distinct line gets a SimHash of its word set, split into
32-bit blocks. By the pigeonhole principle, two SimHashes whose Hamming distance is less than the
number of blocks share a block. Most near-duplicates are further apart than that, so lines are also
bucketed by shared passages (see ``passages``). Candidate pairs are linked if their Hamming distance
is low and their edit similarity is high. The first line of each connected component, ordered by
``doc_id`` and line number, is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    from_binary,
    parent_indices,
    chunk_by_weight,
    concat_ranges,
    mix64,
    segment_sums,
    to_binary,
)
from cardloom.llm.buckets import assign_tags_to_anchors, shared_entries
from cardloom.llm.edit_distance import are_within_distance
from cardloom.llm.linking import CellBatch, Linker, Pairs, get_bucket_members
from cardloom.llm.passages import compute_passage_keys
from cardloom.llm.tasks import ColumnBatch, map_texts
from cardloom.llm.words import Words, in_range
from cardloom.operators.joins import lookup_join, probably_among, union_by_name
from cardloom.sources.scratch import Store, materialize, temporary_tables, workspace

# Latin-1 punctuation, general punctuation, and the ideographic space, comma and full stop.
# Maps each UTF-8 prefix to the final bytes that match.
_WIDE_PUNCTUATION = {
    b"\xc2": [0xA0, 0xA1, 0xAB, 0xB7, 0xBB, 0xBF],
    b"\xe2\x80": range(0x80, 0xC0),
    b"\xe2\x81": range(0x80, 0xB0),
    b"\xe3\x80": range(0x80, 0x83),
}
_BLOCK_BITS = 32
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_INTO_HIGHEST_BYTE = np.uint64(0x8040201008040201)
_VOTES_PER_BATCH = 1 << 13
_LINES_PER_ROW = 16
_CHUNKS_PER_BATCH = 512
_PAIRS_PER_BATCH = 1 << 16
_SKETCH_BATCH_BYTES = 1 << 19
_VERIFY_BATCH_BYTES = 4 << 20
# Hashes do not benefit from dictionary encoding.
_PLAIN_ENCODING_OPTIONS = {"parquet.enable.dictionary": "false"}
_LINE_CHUNK_SCHEMA = """
    first_line int, tags array<long>, sketches binary, n_passages long,
    passages struct<even_counts binary, even binary, odd_counts binary, odd binary>
"""


@dataclass(frozen=True)
class FuzzyLineMatcher:
    """Near-duplicate matcher for normalised lines.

    The edit similarity, ``1 - edit distance / longer length``, must be at least ``similarity``.
    Two lines are compared only if they share a passage or one of ``blocks`` SimHash blocks, and
    the fraction of differing bits is at most ``max_bit_share``. Replacing a fifth of the words
    flips 0.205 of the bits on average, and more in short lines, so set the limit well above that.
    Both filters work on whole words: lines with small differences in many of their words, such as
    "page 1" and "page 2", are not compared.
    """

    similarity: float = 0.8
    blocks: int = 16
    max_bit_share: float = 0.3

    def fingerprints(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each normalised line's digest (0 if it has no words) and SimHash blocks."""
        words = _words(lines)
        return self._fingerprints(words, words.hashes())

    def describe(self, lines: pa.Array) -> ColumnBatch:
        """Compute each line's ``digest``, ``passages`` and ``sketch`` (SimHash plus length)."""
        words = _words(lines)
        hashes = words.hashes()
        digest, simhash = self._fingerprints(words, hashes)
        lengths, passages = compute_passage_keys(words, hashes, self.similarity)
        sketch_values = np.column_stack([simhash, lengths.astype(np.int32)]).ravel()
        sketch = pa.FixedSizeListArray.from_arrays(sketch_values, self.blocks + 1)
        return {"digest": digest, "sketch": sketch, "passages": passages}

    def _fingerprints(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positional_hashes = mix64(
            hashes + concat_ranges(1, words.counts).view(np.uint64) * GOLDEN_RATIO_64
        )
        keys = parent_indices(words.counts).view(np.uint64) << 32 | hashes >> 32
        keys.sort()
        is_first = np.ones(len(keys), bool)
        is_first[1:] = keys[1:] != keys[:-1]
        distinct_idx = np.flatnonzero(is_first)
        counts = np.diff(np.searchsorted(distinct_idx, words.bounds))
        simhash = _simhash(keys[distinct_idx] & 0xFFFFFFFF, counts, self.blocks)
        return (
            segment_sums(positional_hashes, words.bounds, np.uint64).view(np.int64),
            simhash,
        )

    def search(self, cells: CellBatch) -> Iterator[Pairs]:
        """Yield pairs whose binary sketches pass the length and Hamming distance filters."""
        sketches = (
            from_binary(cells.sketches)[0].view(np.uint32).reshape(-1, self.blocks + 1)
        )
        lengths = sketches[:, -1].astype(np.int64)
        hashes = (
            np.pad(sketches[:, :-1], ((0, 0), (0, self.blocks % 2)))
            .view(np.uint64)
            .T.copy()
        )
        min_lengths = self.similarity * lengths - 1e-6
        bit_fractions = (
            np.arange(self.blocks * _BLOCK_BITS + 1) / self.blocks / _BLOCK_BITS
        )
        cutoff = int(np.searchsorted(bit_fractions, self.max_bit_share, "right"))

        # Sorting by cell and length puts each line's candidates in a contiguous range.
        cell_keys = np.searchsorted(cells.cell, cells.cell) << 32
        sort_keys = cell_keys + lengths
        min_keys = cell_keys + np.ceil(min_lengths).clip(0).astype(np.int64)
        queries = cells.asking[np.argsort(sort_keys[cells.asking])]
        targets = cells.answering[np.argsort(sort_keys[cells.answering])]
        starts = np.searchsorted(sort_keys[targets], min_keys[queries])
        ends = np.searchsorted(min_keys[targets], sort_keys[queries], "right").clip(
            starts
        )
        target_hashes = hashes.take(targets, axis=1)
        for batch in chunk_by_weight(
            np.arange(len(queries)), ends - starts, _PAIRS_PER_BATCH
        ):
            query_hashes = hashes.take(queries[batch], axis=1)
            left, right, distances = _find_hamming_pairs(
                query_hashes, target_hashes, starts[batch], ends[batch], cutoff
            )
            yield queries[batch[left]], targets[right], 1 - bit_fractions[distances]

    def confirm(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        encoded = pa.concat_arrays([left, right]).dictionary_encode()
        lines, (left_idx, right_idx) = normalise_lines(encoded.dictionary), np.split(
            encoded.indices.to_numpy(), 2
        )
        lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        max_edits = (1 - self.similarity) * np.maximum(
            lengths[left_idx], lengths[right_idx]
        )
        return are_within_distance(
            lines, left_idx, right_idx, (max_edits + 1e-6).astype(np.int64)
        )


def normalise_lines(lines: pa.Array) -> list[str]:
    return _words(lines).joined().to_pylist()


def dedup_lines(
    docs: DataFrame, fuzzy: FuzzyLineMatcher = FuzzyLineMatcher()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``n_removed``.

    Texts are split on line feeds, and retained lines are unchanged. Lines without letters or
    digits are always kept. A null text stays null and has no lines. Rows with a null id pass
    through unchanged and never cause other lines to be removed. Rows with the same id and text
    count as one document and get the same result; different texts with the same id are ordered by
    hash. Other columns are ignored, and empty input returns no rows.
    """
    cleaned = _rebuild_texts(docs.select("doc_id", "text"), fuzzy)
    return cleaned.select("doc.doc_id", "text", "n_lines", "n_removed")


def remove_duplicate_lines(
    docs: DataFrame, fuzzy: FuzzyLineMatcher = FuzzyLineMatcher()
) -> DataFrame:
    """Deduplicate like ``dedup_lines``, keeping all columns and dropping rows that become blank."""
    remaining = _rebuild_texts(docs, fuzzy).filter(r"n_removed = 0 or text rlike r'\S'")
    updated_doc = F.col("doc").withField("text", F.col("text")).alias("doc")
    return remaining.select(updated_doc).select("doc.*")


def _rebuild_texts(docs: DataFrame, fuzzy: FuzzyLineMatcher) -> DataFrame:
    keyed_docs = docs.selectExpr("struct(*) as doc", "doc_id", "hash(text) as version")
    split_docs = lookup_join(
        keyed_docs, _find_lines_to_keep(docs, fuzzy), ["doc_id", "version"]
    ).selectExpr(
        "doc",
        # The generator blocks predicate pushdown, which would re-split the text for every line.
        r"explode(array(split(doc.text, '\n'))) as lines",
        "if(doc_id is null, null, coalesce(kept, array())) as kept",
    )
    rebuilt_text_expr = r"array_join(transform(kept, line -> lines[line]), '\n')"
    return split_docs.selectExpr(
        "doc",
        f"if(array_size(kept) < array_size(lines), {rebuilt_text_expr}, doc.text) as text",
        "coalesce(array_size(lines), 0L) as n_lines",
        "coalesce(array_size(lines) - array_size(kept), 0L) as n_removed",
    )


def _find_lines_to_keep(docs: DataFrame, fuzzy: FuzzyLineMatcher) -> DataFrame:
    """Return the ``kept`` line numbers for each ``doc_id`` and ``version`` (a hash of the text)."""
    valid_docs = docs.filter("doc_id is not null and text is not null")
    versions = valid_docs.selectExpr("doc_id", "hash(text) as version", "text")

    def fetch_texts(nodes: DataFrame) -> DataFrame:
        candidate_docs = probably_among(versions, nodes.select("node.*"), "doc_id")
        exploded = candidate_docs.selectExpr(
            "*", r"posexplode(split(text, '\n')) as (line, content)"
        )
        lines = exploded.selectExpr(
            "struct(doc_id, version, line) as node", "content as text"
        )
        return probably_among(lines, nodes, "node")

    with workspace(docs.sparkSession, **_PLAIN_ENCODING_OPTIONS) as store:
        # The keys are larger than the texts, so store them unshuffled and drop them before linking.
        with temporary_tables(
            docs.sparkSession, compression="none", **_PLAIN_ENCODING_OPTIONS
        ) as temp_store:
            sketch_fn = partial(_sketch_line_chunks, fuzzy)
            chunks = temp_store(
                map_texts(
                    versions,
                    sketch_fn,
                    _LINE_CHUNK_SCHEMA,
                    slice_bytes=_SKETCH_BATCH_BYTES,
                )
            )
            merged_buckets = store(_merge_candidate_buckets(chunks, fuzzy, temp_store))
            first_occurrences = store(_find_first_occurrences(chunks, fuzzy))
        linker = Linker(
            fuzzy.search, fuzzy.confirm, fetch_texts, store, _VERIFY_BATCH_BYTES
        )
        roots = linker.connect(
            get_bucket_members(merged_buckets, first_occurrences, "tag", store)
        )
        return materialize(
            _get_remaining_line_numbers(first_occurrences, roots), "kept-lines"
        )


def _sketch_line_chunks(fuzzy: FuzzyLineMatcher, texts: pa.Array) -> ColumnBatch:
    """Pack ``describe`` output into one row per chunk of lines to amortise per-row overhead."""
    split_texts = pc.split_pattern(texts, "\n")
    chunk_counts, starts = _runs(split_texts.value_lengths().to_numpy(), _LINES_PER_ROW)
    features = fuzzy.describe(split_texts.flatten())
    tags = features["digest"]
    sketches = features["sketch"]
    passages = features["passages"]
    offsets = np.append(starts, len(tags))
    keys = passages.flatten().to_numpy()
    key_offsets = passages.offsets.to_numpy()
    shard_columns = {}
    for parity, name in enumerate(("even", "odd")):
        key_idx = np.flatnonzero(keys & 1 == parity)
        shard_offsets = np.searchsorted(key_idx, key_offsets)
        shard_columns[f"{name}_counts"] = to_binary(
            np.diff(shard_offsets).astype(np.uint16), offsets
        )
        shard_columns[name] = to_binary(keys[key_idx], shard_offsets[offsets])
    return {
        "row": parent_indices(chunk_counts),
        "first_line": _LINES_PER_ROW * concat_ranges(0, chunk_counts),
        "tags": pa.ListArray.from_arrays(offsets, tags),
        "sketches": to_binary(
            sketches.flatten().to_numpy(), offsets * (fuzzy.blocks + 1)
        ),
        "n_passages": np.diff(key_offsets[offsets]),
        "passages": pa.StructArray.from_arrays(
            shard_columns.values(), list(shard_columns)
        ),
    }


def _find_first_occurrences(runs: DataFrame, fuzzy: FuzzyLineMatcher) -> DataFrame:
    """Return the ``node``, ``tag`` and ``sketch`` of each distinct line's first occurrence."""
    sketch_bytes = 4 * (fuzzy.blocks + 1)
    lines = runs.selectExpr("*", "posexplode(tags) as (place, tag)").selectExpr(
        "struct(doc_id, version, first_line + place as line) as node",
        "tag",
        f"substring(sketches, 1 + place * {sketch_bytes}, {sketch_bytes}) as sketch",
    )
    # Each line without words gets its own group, so it is never deduplicated.
    groups = lines.groupBy("tag", "sketch", F.expr("if(tag = 0, node, null)"))
    return groups.agg(F.expr("min(node) as first")).selectExpr(
        "first as node", "tag", "sketch"
    )


def _get_remaining_line_numbers(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return each text's line numbers from ``lines``, excluding the subset in ``duplicates``.

    Uses an XOR bitmask: each line sets its bit, and its entry in ``duplicates`` clears it again.
    """
    combined = lines.select("node.*").union(duplicates.select("node.*"))
    line_groups = combined.groupBy(
        "doc_id", "version", F.expr("line - line % 64 as start")
    )
    masks = line_groups.agg(F.expr("bit_xor(shiftleft(1L, line % 64)) as mask"))
    is_set = "line -> getbit(mask, line - start) = 1"
    line_numbers_expr = (
        f"filter(sequence(start, start + length(bin(mask)) - 1), {is_set})"
    )
    kept_col = F.expr(f"sort_array(flatten(collect_list({line_numbers_expr}))) as kept")
    return masks.groupBy("doc_id", "version").agg(kept_col)


def _merge_candidate_buckets(
    runs: DataFrame, fuzzy: FuzzyLineMatcher, store: Store
) -> DataFrame:
    """Assign anchors to lines sharing a block or passage. ``runs`` must be materialised."""
    n_lines, n_passages = (
        runs.selectExpr("sum(size(tags))", "sum(n_passages)").fillna(0).first()
    )
    # Process the key shards sequentially so their shuffle files are never on disk at the same time.
    # Each shard has its own columns, so no key is read twice.
    blocks = runs.select("tags", "sketches")
    shared_dfs = [store(shared_entries(blocks, _block_entries, n_lines * fuzzy.blocks))]
    for shard in ("even", "odd"):
        keys = runs.selectExpr(
            "tags", f"passages.{shard}_counts counts", f"passages.{shard} keys"
        )
        shared_dfs.append(
            store(shared_entries(keys, _passage_entries, n_passages // 2))
        )
    return assign_tags_to_anchors(union_by_name(shared_dfs))


def _block_entries(runs: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in pa.table(runs).to_batches(_CHUNKS_PER_BATCH):
        tags = batch["tags"].flatten().to_numpy()
        blocks = (
            from_binary(batch["sketches"])[0]
            .view(np.int32)
            .reshape(len(tags), -1)[:, :-1]
        )
        block_keys = blocks[tags != 0] + (np.arange(blocks.shape[1]) << _BLOCK_BITS)
        yield block_keys.ravel(), tags[tags != 0].repeat(blocks.shape[1])


def _passage_entries(runs: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in pa.table(runs).to_batches(_CHUNKS_PER_BATCH):
        keys = from_binary(batch["keys"])[0]
        counts = from_binary(batch["counts"])[0]
        yield keys.view(np.int64), batch["tags"].flatten().to_numpy().repeat(
            counts.view(np.uint16)
        )


def _find_hamming_pairs(
    queries: np.ndarray,
    targets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    cutoff: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the column pairs with a Hamming distance below ``cutoff``, and their distances.

    Each query column has its own range of target columns. Heavily overlapping ranges are compared
    as one dense matrix, which avoids gathering the columns for every pair.
    """
    counts = ends - starts
    start = starts.min()
    end = ends.max()
    if len(counts) * (end - start) > 3 * counts.sum():
        left = parent_indices(counts)
        right = concat_ranges(starts, counts)
        distances = np.bitwise_count(
            queries.take(left, axis=1) ^ targets.take(right, axis=1)
        ).sum(0)
        is_match = distances < cutoff
    else:
        distance_matrix = np.zeros(
            (len(counts), end - start), np.min_scalar_type(64 * len(queries))
        )
        for query_bits, target_bits in zip(queries, targets[:, start:end]):
            distance_matrix += np.bitwise_count(query_bits[:, None] ^ target_bits)
        left, right = np.divmod(np.flatnonzero(distance_matrix < cutoff), end - start)
        distances = distance_matrix[left, right]
        right = right + start
        is_match = (starts[left] <= right) & (right < ends[left])
    return left[is_match], right[is_match], distances[is_match]


def _words(lines: pa.Array) -> Words:
    return Words(_normalise_case_and_punctuation(lines), _is_letter_or_digit)


def _normalise_case_and_punctuation(lines: pa.Array) -> pa.Array:
    """Lowercase the lines and replace each byte of a ``_WIDE_PUNCTUATION`` match with a space."""
    data, offsets = from_binary(pc.utf8_lower(lines))
    data = data.copy()
    for prefix, final_bytes in _WIDE_PUNCTUATION.items():
        matches = np.flatnonzero(data == prefix[0])
        matches = matches[data[matches + len(prefix) - 1] == prefix[-1]]
        matches = matches[np.isin(data[matches + len(prefix)], final_bytes)]
        data[matches[:, None] + np.arange(len(prefix) + 1)] = ord(" ")
    return to_binary(data, offsets).view(pa.string())


def _is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    return in_range(data, "a", "z") | in_range(data, "0", "9") | (data >= 0x80)


def _simhash(features: np.ndarray, counts: np.ndarray, blocks: int) -> np.ndarray:
    """Compute each line's SimHash as a bitwise majority vote over its feature hashes.

    Lines with similar feature counts are batched together and zero-padded to the same length.
    """
    salts = (
        np.arange(1, (blocks + 1) // 2 + 1, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
    )
    bits = np.zeros((len(counts), len(salts)), np.uint64)
    starts = counts_to_offsets(counts)
    non_empty = np.flatnonzero(counts)
    non_empty = non_empty[np.argsort(counts[non_empty])]
    for size_group in np.split(
        non_empty, np.flatnonzero(np.diff(np.frexp(counts[non_empty])[1])) + 1
    ):
        for lines in chunk_by_weight(size_group, counts[size_group], _VOTES_PER_BATCH):
            positions = np.arange(counts[lines[-1]])[:, None]
            votes = mix64(
                features.take(starts[lines] + positions, mode="clip")[:, None] + salts
            )
            min_count = counts[lines[0]]
            votes[min_count:] &= -(positions[min_count:, None] < counts[lines]).astype(
                np.uint64
            )
            bits[lines] = _bit_counts_exceed(votes, counts[lines] // 2).T
    packed = np.empty((*bits.shape, 8), np.uint8)
    for bit in range(8):
        packed[..., bit] = (
            bits >> bit & _LOW_BIT_OF_EACH_BYTE
        ) * _INTO_HIGHEST_BYTE >> 56
    return packed.reshape(len(counts), 8 * len(salts)).view("<i4")[:, :blocks]


def _bit_counts_exceed(votes: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return a mask of the bits set in more rows of ``votes`` than their column's threshold.

    Adds the rows to the threshold's complement using bit-sliced addition; an overflow means the
    threshold is exceeded. Only the carries from each binary digit are needed for the next.
    """
    for digit in range(len(votes).bit_length()):
        carries = np.empty(((len(votes) + 1) // 2, *votes.shape[1:]), np.uint64)
        offset = 0
        while n_triples := len(votes) // 3:
            _carry_save_add(
                *votes[: 3 * n_triples].reshape(3, n_triples, *votes.shape[1:]),
                carries[offset:][:n_triples],
            )
            votes = votes[2 * n_triples :]
            offset = offset + n_triples
        complement = ((thresholds >> digit & 1) - 1).view(np.uint64)
        if len(votes) == 2:
            _carry_save_add(complement, *votes, carries[offset])
        else:
            np.bitwise_and(complement, votes[0], out=carries[offset])
        votes = carries
    return votes[0]


def _carry_save_add(
    left: np.ndarray, right: np.ndarray, total: np.ndarray, carry: np.ndarray
) -> None:
    """Add ``left`` and ``right`` to ``total`` bitwise, filling ``carry``. Overwrites ``right``."""
    np.bitwise_and(left, right, out=carry)
    right ^= left
    carry |= right & total
    total ^= right


def _runs(counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Split lists into chunks of at most ``length``; return chunks per list and start offsets."""
    chunk_counts = -(-counts // length)
    return chunk_counts, np.repeat(
        counts_to_offsets(counts)[:-1], chunk_counts
    ) + length * concat_ranges(0, chunk_counts)
