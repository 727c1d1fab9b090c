"""Warehouse storage: Parquet folders with atomic multi-table commits.

A load changes a dozen tables, and plain Parquet supports neither row updates nor atomic writes
across folders. Every write therefore goes to a new folder, and a small versioned commit file,
written last, lists the folders that make up each table::

    <location>/tables/<table>/<unique name>/part-*.parquet
    <location>/commits/0000000007.json

Readers use the latest commit. A failed load leaves only unreferenced folders, and every earlier
snapshot stays readable. Only one job may write to a warehouse at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cardloom.schema import Table
from cardloom.session import CONCURRENT_JOBS
from cardloom.sources.filesystem import Folder, literal_path
from cardloom.sources.scratch import new_scratch_path, temporary_tables
from cardloom.sources.tables import IdRange, Part, Snapshot, TableFolder, Tables
from cardloom.sources.transaction import Transaction

log = logging.getLogger(__name__)


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Return the latest snapshot at ``location``, or a ``TableFolder`` if it has no commits."""
    warehouse = Warehouse(spark, location)
    snapshot = warehouse.snapshot()
    return snapshot if snapshot.version else TableFolder(spark, warehouse.location)


class Warehouse:
    """A warehouse at a storage location, created on its first commit."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._commits = Folder(spark, f"{location}/commits")
        self.location = self._commits.path.removesuffix("/commits")
        self._newest = Snapshot(spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @classmethod
    def scratch_copy(cls, source: Tables, tables: Sequence[Table]) -> Warehouse:
        """Shallow-clone ``tables`` into a scratch warehouse. Source files are never modified."""
        warehouse = cls.scratch(source.spark)
        with warehouse.transaction("copy") as txn:
            for table in tables:
                txn.link(table, source.paths(table), counted=False)
        return warehouse

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest one by default."""
        if version is not None:
            return self._read_commit(version)
        cached_version = self._newest.version
        if not cached_version or self._commits.holds(
            _commit_file_name(cached_version + 1)
        ):
            commit_files = [
                name for name in self._commits.names() if name.endswith(".json")
            ]
            if commit_files:
                self._newest = self._read_commit(
                    int(commit_files[-1].removesuffix(".json"))
                )
        return self._newest

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def has_run(self, run: str, step: int = 0) -> bool:
        return self.snapshot().has_run(run, step)

    def history(self) -> DataFrame:
        """Return row counts (``rows``) per commit (``version``, ``run``) and ``table_name``."""
        versions = range(1, self.snapshot().version + 1)
        paths = [
            literal_path(f"{self._commits.path}/{_commit_file_name(n)}")
            for n in versions
        ]
        schema = (
            "version bigint, run string, parts map<string, array<struct<rows: bigint>>>"
        )
        return (
            self.spark.read.json(paths, schema=schema, multiLine=True)
            .selectExpr("version", "run", "explode(parts) as (table_name, parts)")
            .selectExpr(
                "* except (parts)", "aggregate(parts.rows, 0L, (a, b) -> a + b) as rows"
            )
        )

    @contextmanager
    def transaction(self, run: str, step: int = 0) -> Iterator[Transaction]:
        """Commit the block's changes atomically; commit nothing if it or any write fails."""
        with temporary_tables(self.spark) as materialize, ThreadPoolExecutor(
            CONCURRENT_JOBS
        ) as pool:
            txn = Transaction(self.snapshot(), self.location, run, pool, materialize)
            try:
                yield txn
            finally:
                txn.settle()
        self._write_commit(txn.outcome(step), run)
        log.info(
            "committed %s to %s as version %d", run, self.location, self._newest.version
        )

    def _write_commit(self, snapshot: Snapshot, run: str) -> None:
        def serialize_part(part: Part) -> dict[str, Any]:
            return asdict(part) | {"path": part.path.removeprefix(f"{self.location}/")}

        commit = {
            "version": snapshot.version,
            "run": run,
            "committed_at": snapshot.committed_at.isoformat(),
            "epoch": snapshot.epoch,
            "runs": snapshot.runs,
            "tables": [asdict(table) for table in snapshot.tables.values()],
            "parts": {
                name: list(map(serialize_part, parts))
                for name, parts in snapshot.parts.items()
            },
        }
        commit_json = json.dumps(commit, indent=1)
        self._commits.publish_bytes(
            _commit_file_name(snapshot.version), commit_json.encode()
        )
        self._newest = snapshot

    def _read_commit(self, version: int) -> Snapshot:
        def deserialize_part(part: dict[str, Any]) -> Part:
            is_managed = part["path"].startswith("tables/")
            path = f"{self.location}/{part['path']}" if is_managed else part["path"]
            id_range = part.get("ids") and IdRange(*part["ids"])
            excluded = tuple(part.get("without", ()))
            return Part(**part | {"path": path, "ids": id_range, "without": excluded})

        commit = json.loads(self._commits.read_text(_commit_file_name(version)))
        tables = {
            table["name"]: Table(**table | {"required": tuple(table["required"])})
            for table in commit["tables"]
        }
        parts = {
            name: list(map(deserialize_part, parts))
            for name, parts in commit["parts"].items()
        }
        committed_at = datetime.fromisoformat(commit["committed_at"])
        return Snapshot(
            self.spark,
            version,
            commit["epoch"],
            commit["runs"],
            tables,
            parts,
            committed_at,
        )


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
