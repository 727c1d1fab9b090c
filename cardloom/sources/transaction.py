"""Transactional writes for one run. Each goes to a new folder, and all commit atomically."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Executor, Future
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from cardloom.functions.text import decode_path
from cardloom.schema import Table
from cardloom.sources.filesystem import literal_path
from cardloom.sources.scratch import Store
from cardloom.sources.tables import IdRange, Part, Snapshot, read_parquet

# Frequently appended tables are compacted once they reach this many parts.
MAX_PARTS = 16


@dataclass(frozen=True)
class WriteResult:
    """A completed write: the rows read back from storage and the observed metrics."""

    rows: DataFrame
    figures: dict[str, Any]


class Transaction:
    """Pending changes to a warehouse; see ``Warehouse.transaction``.

    Reads see ``base``, the starting snapshot. Writes start immediately and run concurrently; a step
    that depends on another's output waits for it with ``.result()``. ``keep`` materializes an
    intermediate result shared by several steps until the transaction ends.
    """

    def __init__(
        self,
        base: Snapshot,
        location: str,
        run: str,
        pool: Executor,
        materialize: Store,
    ):
        self.base = base
        self.spark = base.spark
        self.keep = materialize
        self._location = location
        self._run = run
        self._pool = pool
        self._epoch = base.epoch
        self._runs = dict(base.runs)
        self._tables = dict(base.tables)
        self._parts = {name: list(parts) for name, parts in base.parts.items()}
        self._started: list[Future] = []

    def read(self, table: Table) -> DataFrame:
        return self.base.read(table)

    def create(self, table: Table) -> None:
        """Create an empty table, replacing any existing one."""
        self.drop(table)
        self._open(table)

    def drop(self, table: Table) -> None:
        """Remove a table from the metadata if it exists."""
        self._tables.pop(table.name, None)
        self._parts.pop(table.name, None)

    def drop_parts(self, table: Table, predicate: Callable[[Part], bool]) -> None:
        """Remove the base snapshot's parts that match ``predicate`` from the table's metadata."""
        parts = self._open(table)
        for part in filter(predicate, self.base.parts.get(table.name, [])):
            parts.remove(part)

    def take_out(self, table: Table, matched_df: DataFrame) -> DataFrame:
        """Logically delete the files that ``matched_df`` rows came from and return all their rows.

        The caller appends the rows to retain. Only file names and row counts are collected.
        """
        if matched_df.isEmpty():
            return read_parquet(self.spark, table, [])
        files = [row[0] for row in _count_rows_per_file(matched_df)]
        rows = read_parquet(self.spark, table, files)
        parts = self._open(table)
        row_counts = dict(_count_rows_per_file(rows))
        for part in self.base.parts[table.name]:
            if part_files := [
                file for file in files if f"{file}/".startswith(f"{part.path}/")
            ]:
                parts.remove(part)
                remaining_count = part.rows and part.rows - sum(
                    map(row_counts.get, part_files)
                )
                excluded = (
                    *part.without,
                    *(file.removeprefix(part.path) for file in part_files),
                )
                if remaining_count != 0 and part_files != [part.path]:
                    parts.append(replace(part, rows=remaining_count, without=excluded))
        return rows

    def compact(
        self, table: Table, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Merge a table's small parts once it has too many; ``transform`` may drop stale rows.

        Beyond the two smallest, a part is merged only if the smaller ones total at least half its
        size, so each row is rewritten O(log n) times. Linked folders and daily partitions are
        skipped.
        """
        active_parts = self._parts.get(table.name, [])
        managed_parts = [
            part
            for part in self.base.parts.get(table.name, [])
            if not (part.day or part.without)
            and part.path.startswith(f"{self._location}/")
        ]
        candidates = sorted(
            (part for part in managed_parts if part in active_parts),
            key=lambda part: part.rows,
        )
        if len(candidates) < MAX_PARTS:
            return
        parts_to_merge = candidates[:2]
        for part in candidates[2:]:
            if part.rows <= 2 * sum(smaller.rows for smaller in parts_to_merge):
                parts_to_merge.append(part)
        paths = (literal_path(part.path) for part in parts_to_merge)
        merged_df = self.spark.read.parquet(*paths, mergeSchema=True)
        self.drop_parts(table, parts_to_merge.__contains__)
        self.append(
            table, transform(merged_df) if transform else merged_df.hint("rebalance")
        )

    def drop_everything(self) -> None:
        """Start a new epoch with no tables, loaded files or stream progress."""
        for registry in (self._tables, self._parts, self._runs):
            registry.clear()
        self._epoch = self.base.version + 1

    def link(self, table: Table, paths: Sequence[str], counted: bool = True) -> None:
        """Replace a table's contents with existing Parquet files or folders, without copying."""
        self.drop(table)
        parts = self._open(table)

        def register_part(path: str) -> None:
            row_count = (
                read_parquet(self.spark, table, [path]).count() if counted else None
            )
            self._list(parts, path, row_count)

        for path in paths:
            self.start(register_part, path)

    def append(
        self, table: Table, rows: DataFrame, **figures: Column
    ) -> Future[WriteResult]:
        """Append rows by column name. ``figures`` are aggregate metrics to observe while writing.

        Columns outside the declared schema are also stored, but only appear in the returned rows.
        """
        _check_columns(table, rows)
        parts = self._open(table)
        path = self._new_folder(table.name)

        def write() -> WriteResult:
            metrics = _write(rows, path, _build_part_metrics(table) | figures)
            self._list(parts, path, metrics["rows"], ids=metrics.get("ids"))
            return WriteResult(_read_back(rows, [path]), metrics)

        return self.start(write)

    def replace(
        self, table: Table, rows: DataFrame, **figures: Column
    ) -> Future[WriteResult]:
        """Overwrite the table with ``rows``; otherwise the same as ``append``."""
        self.drop(table)
        return self.append(table, rows, **figures)

    def distribute(
        self, rows: DataFrame, conditions: Mapping[Table, str], **figures: Column
    ) -> Future[WriteResult]:
        """Append each row to every table whose condition it meets, computing ``rows`` only once.

        The result contains the rows written to the first table.
        """
        for table in conditions:
            _check_columns(table, rows)
        parts = {table.name: self._open(table) for table in conditions}
        first_table = next(iter(parts))
        path = self._new_folder(first_table)
        targets_sql = ", ".join(
            f"if({condition}, '{table.name}', null)"
            for table, condition in conditions.items()
        )
        routed_df = rows.selectExpr(
            "*", f"explode(array({targets_sql})) as target"
        ).dropna(subset="target")
        count_exprs = {name: F.expr(f"count_if(target = '{name}')") for name in parts}

        def write() -> WriteResult:
            metrics = _write(
                routed_df, path, count_exprs | figures, partition_by="target"
            )
            for name in parts:
                self._list(parts[name], f"{path}/target={name}", metrics[name])
            folders = [f"{path}/target={first_table}"] if metrics[first_table] else []
            return WriteResult(_read_back(rows, folders), metrics)

        return self.start(write)

    def append_by_day(
        self, table: Table, rows: DataFrame, time: str, replacing: Collection[date] = ()
    ) -> Future[WriteResult]:
        """Append rows partitioned by the day of ``time``, overwriting the days in ``replacing``."""
        _check_columns(table, rows)
        replaced_days = {day.isoformat() for day in replacing}
        self.drop_parts(table, lambda part: part.day in replaced_days)
        parts = self._open(table)
        path = self._new_folder(table.name)
        dated_df = rows.selectExpr(
            "*", f"coalesce(string(to_date({time})), 'none') as day"
        )

        def write() -> WriteResult:
            # Rebalance by day to avoid small files and split skewed partitions.
            dated_df.hint("rebalance", "day").write.partitionBy("day").parquet(path)
            written_df = _read_back(dated_df, [path])
            metric_exprs = (
                metric.alias(name)
                for name, metric in _build_part_metrics(table).items()
            )
            daily_stats = written_df.groupBy("day").agg(*metric_exprs).collect()
            for stats in daily_stats:
                self._list(parts, f"{path}/day={stats.day}", **stats.asDict())
            return WriteResult(
                written_df.drop("day"),
                {"rows": sum(stats.rows for stats in daily_stats)},
            )

        return self.start(write)

    def start(self, func: Callable[..., Any], *args: Any) -> Future:
        """Submit ``func`` to the thread pool. It may start writes, but must not block on them."""
        future = self._pool.submit(inheritable_thread_target(self.spark)(func), *args)
        self._started.append(future)
        return future

    def settle(self) -> None:
        """Wait for all submitted steps to finish, including any they submit in turn."""
        for future in self._started:
            future.exception()

    def outcome(self, step: int) -> Snapshot:
        """Return the snapshot to commit, or raise the error of the first failed step."""
        for future in self._started:
            future.result()
        now = datetime.now().replace(microsecond=0)
        previous_runs = {
            run: last_step for run, last_step in self._runs.items() if run != self._run
        }
        return Snapshot(
            self.spark,
            version=self.base.version + 1,
            epoch=self._epoch,
            runs={**previous_runs, self._run: step},
            tables=self._tables,
            parts=self._parts,
            committed_at=max(now, self.base.committed_at + timedelta(seconds=1)),
        )

    def _open(self, table: Table) -> list[Part]:
        self._tables[table.name] = table
        return self._parts.setdefault(table.name, [])

    def _list(
        self,
        parts: list[Part],
        path: str,
        rows: int | None,
        day: str | None = None,
        ids: tuple[int, int] | None = None,
    ) -> None:
        if rows != 0:
            parts.append(Part(path, rows, self._run, day, ids and IdRange(*ids)))

    def _new_folder(self, name: str) -> str:
        return (
            f"{self._location}/tables/{name}/{self.base.version + 1}-{uuid.uuid4().hex}"
        )


def _check_columns(table: Table, rows: DataFrame) -> None:
    actual_types = dict(rows.dtypes)
    mismatched = [
        f"{name} {data_type}"
        for name, data_type in table.columns.items()
        if actual_types.get(name) != data_type
    ]
    if mismatched:
        raise ValueError(
            f"rows for {table.name} lack the columns: {', '.join(mismatched)}"
        )


def _build_part_metrics(table: Table) -> dict[str, Column]:
    id_metrics = {"ids": IdRange.aggregate()} if "trans_id" in table.columns else {}
    return {"rows": F.expr("count(1)"), **id_metrics}


def _count_rows_per_file(rows: DataFrame) -> list[Row]:
    counts_df = rows.select("_metadata.file_path").groupBy("file_path").count()
    return counts_df.select(decode_path(F.col("file_path")), "count").collect()


def _write(
    rows: DataFrame,
    path: str,
    figures: dict[str, Column],
    partition_by: str | None = None,
) -> dict[str, Any]:
    """Write ``rows`` as Parquet and return the observed metrics.

    Metrics are observed in the write stage itself, so retried tasks are not double-counted.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in figures.items())
    )
    observed_df.write.parquet(path, partitionBy=partition_by)
    return observation.get


def _read_back(rows: DataFrame, paths: Sequence[str]) -> DataFrame:
    return read_parquet(rows.sparkSession, Table("written", dict(rows.dtypes)), paths)
