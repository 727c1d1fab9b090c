"""File system operations that Spark's readers and writers do not provide.

These use Hadoop's ``FileSystem`` API, so they support any path that Spark can read.
Existing files are never overwritten.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def row_number_offset_sql() -> str:
    """Return SQL for the input file's row offset, so row numbers increase across part files."""
    index = "try_cast(substring_index(split_part(_metadata.file_name, '-', 2), '.', 1) as bigint)"
    is_part = "startswith(_metadata.file_name, 'part-')"
    return f"shiftleft(coalesce(if({is_part}, {index}, null), 0), 36)"


def is_hidden(name: str) -> bool:
    """Return whether Spark may skip a file with this name, even when given its explicit path."""
    return name.startswith(("_", "."))


class FileEntry(NamedTuple):
    """A metadata snapshot of a file or folder; ``modified`` is in UTC."""

    name: str
    size: int
    modified: datetime
    is_folder: bool

    @property
    def stamp(self) -> int:
        """A hash of the name, size and modification time, used to detect a replaced file."""
        metadata = f"{self.name}/{self.size}/{self.modified}"
        return int.from_bytes(hashlib.sha256(metadata.encode()).digest()[:8]) >> 1


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    @property
    def uri(self) -> str:
        """The percent-encoded path, as Spark reports it in ``_metadata.file_path``."""
        return self._path_class(self.path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path_class(self.path))

    def create(self) -> None:
        self._fs.mkdirs(self._path_class(self.path))

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_path = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)
        return temp_path.toString()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        temp_path = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_path)
        try:
            yield temp_path.toString()
        finally:
            self._fs.delete(temp_path, True)

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of this folder's immediate children."""
        return sorted(status.getPath().getName() for status in self._statuses(""))

    def entries(self, subfolder: str = "") -> list[FileEntry]:
        """List the immediate children of this folder, or of a subfolder given as "name/"."""
        return sorted(
            _to_file_entry(status, subfolder) for status in self._statuses(subfolder)
        )

    def files(self, subfolder: str = "") -> Iterator[FileEntry]:
        """Recursively yield files, including hidden and empty ones, named by relative path."""
        for entry in self.entries(subfolder):
            yield from self.files(f"{entry.name}/") if entry.is_folder else [entry]

    def entry(self, name: str) -> FileEntry:
        return _to_file_entry(self._fs.getFileStatus(self._child(name)), "")

    def copy(self, name: str, target_path: str) -> None:
        """Copy a file or folder sequentially on the driver, without running Spark tasks."""
        target = self._path_class(target_path)
        conf = self._fs.getConf()
        copy_args = self._fs, self._child(name), target.getFileSystem(conf), target
        getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            *copy_args, False, False, conf
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically, so readers never see a partial write."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(f"{self.path}/{temp_name}", name)

    def publish(self, temp_path: str, name: str) -> None:
        """Move a fully written file or folder here as ``name``, which must not already exist."""
        if self.holds(name):
            raise FileExistsError(f"{self.path}/{name}")
        if not self._fs.rename(self._path_class(temp_path), self._child(name)):
            raise OSError(f"could not rename {temp_path} to {self.path}/{name}")

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def _statuses(self, subfolder: str):
        folder = self._child(subfolder)
        return self._fs.listStatus(folder) if self._fs.exists(folder) else []


def _to_file_entry(status, subfolder: str) -> FileEntry:
    modified = datetime(1970, 1, 1) + timedelta(
        milliseconds=status.getModificationTime()
    )
    name = subfolder + status.getPath().getName()
    return FileEntry(name, status.getLen(), modified, status.isDirectory())
