"""Helpers for running this package's Python code on executors over size-bounded text batches."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardloom.sources.filesystem import Folder
from cardloom.sources.scratch import new_scratch_path

ColumnBatch = Mapping[str, pa.Array | np.ndarray | list]

# Intermediate arrays use roughly 20 times the memory of their input text.
SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 64

_shipped_app_ids: set[str] = set()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[ColumnBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to values."""
    _ship_package(df.sparkSession)
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def arrow_wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                pa.array(columns[field.name], field.type) for field in arrow_schema
            ]
            yield from pa.table(arrays, schema=arrow_schema).to_batches()

    return df.mapInArrow(arrow_wrapper, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must keep groups small."""
    _ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(func, df.schema)


def map_texts(
    df: DataFrame,
    func: Callable[..., ColumnBatch],
    schema: str,
    texts: Sequence[str] = ("text",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of the ``texts`` columns, replacing them with its output columns.

    Null texts are passed as empty strings. Unless it returns exactly one result per text, ``func``
    must include a ``row`` column with the input row index of each result.
    """
    passthrough_schema = df.drop(*texts).schema

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in rebatch_by_bytes(batches, texts, slice_bytes):
            results = func(*(batch[name] for name in texts))
            passthrough = {name: batch[name] for name in passthrough_schema.names}
            if "row" in results:
                passthrough = {
                    name: values.take(results["row"])
                    for name, values in passthrough.items()
                }
            yield {**passthrough, **results}

    filled = df.withColumns({name: F.coalesce(name, F.lit("")) for name in texts})
    return map_batches(
        filled,
        process_partition,
        StructType([*passthrough_schema, *StructType.fromDDL(schema)]),
    )


def build_text_predicate(
    spark: SparkSession, predicate: Callable[[pa.Array], np.ndarray]
) -> Column:
    """Apply ``predicate`` to batches of the ``text`` column; other columns stay in the JVM."""
    _ship_package(spark)

    def evaluate_predicate(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes(
            [pa.record_batch({"text": texts})], ["text"], SLICE_BYTES
        )
        return pa.chunked_array(
            [predicate(batch["text"]) for batch in batches], pa.bool_()
        ).combine_chunks()

    return F.arrow_udf(evaluate_predicate, "boolean")(F.coalesce("text", F.lit("")))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], texts: Sequence[str], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, emitting each batch once it reaches ``slice_bytes``. Texts are never split."""
    pending, flush_offset = [], slice_bytes
    for batch in batches:
        sizes = (
            sum(pc.binary_length(batch[name]).to_numpy() for name in texts)
            + _BYTES_PER_ROW
        )
        end_offsets, start = np.cumsum(sizes), 0
        while (last := np.searchsorted(end_offsets, flush_offset)) < len(batch):
            yield pa.concat_batches([*pending, batch[start : last + 1]])
            pending = []
            flush_offset = end_offsets[last] + slice_bytes
            start = last + 1
        if start < len(batch):
            pending.append(pa.concat_batches([batch[start:]]))
        flush_offset -= sizes.sum()
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by the numeric column ``key`` so that no group spans batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        if last_group_start := np.searchsorted(keys, keys[-1]):
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to executors once per application, so they don't need it installed."""
    context = spark.sparkContext
    if context.applicationId in _shipped_app_ids:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, module in _iter_module_files(resources.files("cardloom"), "cardloom"):
            archive.writestr(path, module.read_bytes())
    folder = Folder(spark, new_scratch_path(spark, "code"))
    name = f"{uuid.uuid4().hex}.zip"
    folder.publish_bytes(name, buffer.getvalue())
    context.addPyFile(f"{folder.uri}/{name}")
    _shipped_app_ids.add(context.applicationId)


def _iter_module_files(
    package: Traversable, path: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
