"""Store a corpus as a single stream of token ids, with one wavelet matrix per shard::

    <path>/shards/part-*.zstd.parquet   one file per shard: wavelet matrix and document metadata
    <path>/sections/                    start position of each write task's shards; written last

Files are written with Spark's own writer, so ``path`` can be on any file system Spark supports,
and task retries leave no partial output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardloom.llm.arrays import counts_to_offsets, to_binary
from cardloom.llm.encoding import Encoder, encoder_for, read_tokenizer_definition
from cardloom.llm.tasks import ColumnBatch, map_batches, rebatch_by_bytes
from cardloom.llm.wavelet import WaveletMatrix
from cardloom.sources.filesystem import literal_path

# ``offset`` is relative to the start of the section; ``bounds`` is relative to the shard.
_SHARD_SCHEMA = (
    "section int, offset long, n_tokens long, doc_ids array<long>, bounds array<long>, "
    "matrix binary"
)
_SECTION_SCHEMA = "section int, section_start long"
_ENCODE_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix


@dataclass(frozen=True)
class TokenStore:
    """Token ids stored at ``path``. Positions are zero-based offsets into the whole stream."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        eos_id: int = 0,
        shard_text_bytes: int = 16 << 20,
    ) -> TokenStore:
        """Tokenize each text, append ``eos_id``, and write the token ids in ``doc_id`` order.

        ``path`` must not already contain a store. A shard ends with the document that brings it to
        ``shard_text_bytes``, so documents are never split. Null text is treated as empty. Null
        ``doc_id`` values sort first, and rows with duplicate ids are all stored, ordered by text
        hash. Other columns are ignored, and an empty input produces an empty store.
        """
        definition = read_tokenizer_definition(tokenizer_path)

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            offset = 0
            for shard in rebatch_by_bytes(batches, ["text"], shard_text_bytes):
                ids, bounds = _encode_shard(encoder_for(definition), shard, eos_id)
                yield {
                    "section": shard["section"][:1],
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": [shard["doc_id"].to_pylist()],
                    "bounds": [bounds],
                    "matrix": [WaveletMatrix.of(ids).to_bytes()],
                }
                offset += len(ids)

        sort_keys = F.col("doc_id"), F.xxhash64("text")
        texts = docs.selectExpr(
            "bigint(doc_id) as doc_id", "coalesce(text, '') as text"
        )
        sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        shards = map_batches(
            sorted_df.withColumn("section", F.spark_partition_id()),
            build_shards,
            _SHARD_SCHEMA,
        )
        shards.write.option("maxRecordsPerFile", 1).parquet(
            f"{path}/shards", compression="zstd"
        )

        store = cls(docs.sparkSession, path)
        sizes = (
            store._read("shards", _SHARD_SCHEMA)
            .groupBy("section")
            .agg(F.expr("sum(n_tokens) size"))
        )
        start = F.sum("size").over(Window.orderBy("section")) - F.col("size")
        sizes.select("section", start.alias("section_start")).write.parquet(
            f"{path}/sections"
        )
        return store

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        ``ids`` is packed as little-endian 32-bit integers.
        """

        def decode_documents(shard: _Shard) -> ColumnBatch:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": to_binary(shard.matrix.decode(), shard.bounds),
            }

        return self._ask(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in the range ``[start, end)``."""

        def read_tokens(shard: _Shard) -> ColumnBatch:
            lo = max(start - shard.start, 0)
            hi = min(end - shard.start, len(shard.matrix))
            positions = np.arange(lo, hi)
            return {
                "position": shard.start + positions,
                "token": shard.matrix.access(positions),
            }

        overlaps_range = f"start < {end} and start + n_tokens > {start}"
        return self._ask(read_tokens, "position long, token long", overlaps_range)

    def counts(self, token: int) -> DataFrame:
        """Return the ``doc_id`` and occurrence ``count`` for each document containing ``token``."""

        def count_occurrences(shard: _Shard) -> ColumnBatch:
            counts = np.diff(shard.matrix.rank(token, shard.bounds))
            return {
                "doc_id": shard.doc_ids.filter(counts > 0),
                "count": counts[counts > 0],
            }

        return self._ask(count_occurrences, "doc_id long, count long")

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``position`` and ``doc_id`` of every occurrence of ``token``."""

        def find_occurrences(shard: _Shard) -> ColumnBatch:
            positions = shard.matrix.occurrences(token)
            doc_indices = np.searchsorted(shard.bounds, positions, "right") - 1
            return {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
            }

        return self._ask(find_occurrences, "position long, doc_id long")

    def _ask(
        self,
        query_fn: Callable[[_Shard], ColumnBatch],
        schema: str,
        where: str = "true",
    ) -> DataFrame:
        def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            for batch in batches:
                for start, doc_ids, bounds, matrix_bytes in zip(*batch.columns):
                    matrix = WaveletMatrix.from_bytes(matrix_bytes.as_py())
                    doc_offsets = bounds.values.to_numpy()
                    yield query_fn(
                        _Shard(start.as_py(), doc_ids.values, doc_offsets, matrix)
                    )

        # Small enough to broadcast: at most one section per shuffle partition of the write.
        sections = F.broadcast(self._read("sections", _SECTION_SCHEMA))
        shards = self._read("shards", _SHARD_SCHEMA).join(sections, "section")
        filtered = shards.withColumn("start", F.expr("section_start + offset")).filter(
            where
        )
        return map_batches(
            filtered.select("start", "doc_ids", "bounds", "matrix"),
            query_partition,
            schema,
        )

    def _read(self, subdir: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            literal_path(f"{self.path}/{subdir}")
        )


def _encode_shard(
    encoder: Encoder, shard: pa.RecordBatch, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a shard in small batches so the encoder's memory use does not limit shard size."""
    batches = rebatch_by_bytes([shard], ["text"], _ENCODE_BATCH_BYTES)
    ids, bounds = zip(*(encoder.encode(batch["text"], eos_id) for batch in batches))
    return np.concatenate(ids), counts_to_offsets(
        np.concatenate(list(map(np.diff, bounds)))
    )
