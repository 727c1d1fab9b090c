"""Pack documents into as few training sequences as possible, splitting only oversized documents.

Packing is planned for the whole corpus from a histogram of piece lengths, which has at most
``capacity`` rows. Each piece is then assigned a position by its rank among pieces of equal length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import parent_indices, concat_ranges, to_binary
from cardloom.llm.encoding import encoder_for, read_tokenizer_definition
from cardloom.llm.packing_plan import Placement, plan_packing
from cardloom.llm.tasks import ColumnBatch, map_texts
from cardloom.operators.sequence import with_running_totals
from cardloom.sources.scratch import materialize

_ENCODE_BATCH_BYTES = 2 << 20
# Number of independent buckets used to rank pieces of the same length.
_RANK_BUCKETS = 1 << 16


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (offset in the document), ``length`` and
    ``ids`` (little-endian 32-bit integers). A null or empty text produces one piece containing only
    ``end_id``. Rows with null or duplicate ids are tokenized too; other columns are ignored.
    """
    definition = read_tokenizer_definition(tokenizer_path)

    def tokenize_batch(texts: pa.Array) -> ColumnBatch:
        ids, doc_offsets = encoder_for(definition).encode(texts, end_id)
        piece_counts = -(-np.diff(doc_offsets) // capacity)
        row = parent_indices(piece_counts)
        piece = concat_ranges(0, piece_counts)
        piece_offsets = np.append(doc_offsets[row] + piece * capacity, len(ids))
        positions = {"row": row, "piece": piece, "start": piece * capacity}
        return {
            **positions,
            "length": np.diff(piece_offsets),
            "ids": to_binary(ids, piece_offsets),
        }

    schema = "piece int, start long, length long, ids binary"
    return map_texts(
        docs.select("doc_id", "text"),
        tokenize_batch,
        schema,
        slice_bytes=_ENCODE_BATCH_BYTES,
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    Sequence ids start at 0 and sequences are filled from offset 0, both without gaps. Duplicate
    rows get distinct positions, existing ``sequence_id`` and ``offset`` columns are overwritten,
    and empty input returns no rows. Raises ``ValueError`` if a length is null or outside the range
    1 to ``capacity``.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = [
        placement._asdict() for placement in plan_packing(histogram, capacity)
    ]
    plan_schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    plan = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(placements, plan_schema)
    )

    hashed = materialized.select(
        F.struct("*").alias("row"), "length", F.xxhash64("*").alias("draw")
    )
    rank_bucket = F.pmod("draw", F.lit(_RANK_BUCKETS))
    ranked = with_running_totals(
        hashed, ["length"], ["draw"], rank_bucket, number=F.lit(1)
    )
    placed = (
        ranked.join(F.broadcast(plan), "length")
        .withColumn("place", F.expr("number - 1 - first_rank"))
        .filter("place >= 0 and place < pieces")
    )
    return placed.selectExpr(
        "row.*",
        "first_sequence + place div per_sequence as sequence_id",
        "first_offset + place % per_sequence * length as offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) as ids",
        "pieces.doc_id as doc_ids",
        "pieces.offset as offsets",
    )
