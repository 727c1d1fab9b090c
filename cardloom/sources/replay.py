"""Replay archived rows as files so that file-based jobs can reprocess them."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.schema import EXTRACT_LINES, FACTS, RECEIVED
from cardloom.sources.extracts import format_extract_name
from cardloom.sources.filesystem import Folder
from cardloom.sources.scratch import new_scratch_path
from cardloom.sources.tables import Tables


class FileReplay:
    """Stages files in the shared folder and delivers them to ``inbox`` one at a time.

    Executors write each file in parallel as a folder of part files; delivery is a single rename.
    """

    def __init__(self, rows: DataFrame, partition_col: str, name_pattern: str):
        spark = self.spark = rows.sparkSession
        root = new_scratch_path(spark, "replay")
        self._outbox = Folder(spark, f"{root}/outbox")
        self._inbox = Folder(spark, f"{root}/inbox")
        self._inbox.create()
        self.inbox = self._inbox.path
        self._name_pattern = name_pattern
        rows.write.partitionBy(partition_col).parquet(self._outbox.path)
        self._waiting = [
            name
            for name in self._outbox.names()
            if name.startswith(f"{partition_col}=")
        ]

    @classmethod
    def of_extracts(cls, tables: Tables) -> FileReplay:
        """Create a replay with one file per archived extract, in date order."""
        return cls(tables.read(RECEIVED), "extract_date", format_extract_name("{}"))

    @classmethod
    def of_facts(cls, tables: Tables, num_files: int) -> FileReplay:
        """Create a replay of all facts, bucketed by hour so each day is split across files."""
        bucket = F.expr(f"coalesce(hour(trans_date), 0) * {num_files} div 24")
        return cls(
            tables.read(FACTS).withColumn("file", bucket), "file", "facts_{}.parquet"
        )

    def __len__(self) -> int:
        return len(self._waiting)

    def __iter__(self) -> Iterator[str]:
        """Move each pending file to the inbox and yield its path."""
        while self._waiting:
            partition_dir = self._waiting.pop(0)
            name = self._name_pattern.format(partition_dir.partition("=")[2])
            self._inbox.publish(f"{self._outbox.path}/{partition_dir}", name)
            yield f"{self.inbox}/{name}"


def write_office_files(tables: Tables) -> str:
    """Write the archived office files to a new folder as part files, and return its path.

    Range partitioning spreads a large file over many tasks and numbers its parts in line order.
    """
    folder = new_scratch_path(tables.spark, "office-files")
    lines_df = tables.read(EXTRACT_LINES).orderBy("file_name", "line_id")
    lines_df.select("file_name", "line_text").write.partitionBy("file_name").text(
        folder
    )
    return folder
