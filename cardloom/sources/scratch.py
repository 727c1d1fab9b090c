"""Scratch storage for intermediate data that all executors share and that survives their loss."""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cardloom.sources.filesystem import Folder, is_hidden, literal_path

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# This application's scratch folders, keyed by their parent shared folder.
_app_folders: dict[str, str] = {}
# Completed copies of hidden files, keyed by (application folder, source path, file stamp).
_scratch_copies: dict[tuple[str, str, int], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return folder or f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder that is deleted when the application exits."""
    return f"{_get_app_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def ensure_readable_paths(
    spark: SparkSession, folder: Folder, names: Iterable[str]
) -> list[str]:
    """Return a path Spark can read for each file, copying hidden files to scratch storage.

    Each version of a file is copied once. Folders of part files need no copy, because only the
    part file names determine whether Spark skips them.
    """
    paths, new_copies, targets = [], {}, {}
    for name in names:
        path = f"{folder.path}/{name}"
        if is_hidden(name) and not (file := folder.entry(name)).is_folder:
            cache_key = _get_app_folder(spark), path, file.stamp
            if not (
                path := _scratch_copies.get(cache_key) or new_copies.get(cache_key)
            ):
                path = f"{new_scratch_path(spark, 'unhidden')}/copy{name}"
                new_copies[cache_key] = targets[name] = path
        paths.append(path)
    if targets:
        _copy_files(spark, folder, targets)
        _scratch_copies.update(new_copies)
    return paths


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``, the
    result supports column pruning and gives the optimizer accurate size statistics.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, prefix))


@contextmanager
def temporary_tables(spark: SparkSession, **options: str) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits.

    ``options`` are passed to Spark's Parquet writer.
    """
    with Folder(spark, _get_app_folder(spark)).temporary("work") as folder:
        yield lambda rows: _write_and_read_back(
            rows, f"{folder}/{uuid.uuid4().hex}", **options
        )


@contextmanager
def workspace(spark: SparkSession, **options: str) -> Iterator[Store]:
    """Wrap ``temporary_tables`` with shuffle file cleanup, for jobs with many large steps."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with temporary_tables(spark, **options) as store:
            yield store
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _get_app_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _app_folders:
        _app_folders[shared_folder] = Folder(spark, shared_folder).create_temporary(
            "cardloom"
        )
    return _app_folders[shared_folder]


def _copy_files(spark: SparkSession, folder: Folder, targets: dict[str, str]) -> None:
    """Copy files with one task each if all paths are ``file:`` paths, otherwise on the driver.

    Python tasks cannot access Hadoop's other file systems.
    """

    def copy_file(pair: tuple[str, str]) -> None:
        source, target = (uri.removeprefix("file:") for uri in pair)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        # Two attempts of a task may run concurrently, so each writes its own temporary file.
        os.replace(
            shutil.copyfile(source, f"{os.path.dirname(target)}/.{uuid.uuid4()}"),
            target,
        )

    path_pairs = [(f"{folder.path}/{name}", target) for name, target in targets.items()]
    if all(uri.startswith("file:") for pair in path_pairs for uri in pair):
        spark.sparkContext.parallelize(path_pairs, len(path_pairs)).foreach(copy_file)
    else:
        for name, target in targets.items():
            folder.copy(name, target)


def _write_and_read_back(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))
