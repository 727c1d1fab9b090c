"""Read declared tables from a plain folder or from a warehouse snapshot."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.schema import Table
from cardloom.sources.filesystem import Folder, literal_path


def read_parquet(spark: SparkSession, table: Table, paths: Sequence[str]) -> DataFrame:
    """Read Parquet paths with the table's schema; return an empty DataFrame if none are given."""
    if paths:
        return spark.read.schema(table.ddl).parquet(*map(literal_path, paths))
    null_columns = ", ".join(
        f"cast(null as {data_type}) as {name}"
        for name, data_type in table.columns.items()
    )
    return spark.sql(f"select {null_columns} where false")


class IdRange(NamedTuple):
    """An inclusive range of numeric transaction IDs. An empty range has ``least > greatest``."""

    least: int
    greatest: int

    @staticmethod
    def aggregate() -> Column:
        numeric_id = "try_cast(trans_id as bigint)"
        return F.expr(
            f"struct(coalesce(min({numeric_id}), 0), coalesce(max({numeric_id}), -1))"
        )

    @classmethod
    def of(cls, df: DataFrame) -> IdRange:
        return cls(*df.agg(cls.aggregate()).first()[0])

    def overlaps(self, other: IdRange) -> bool:
        return max(self.least, other.least) <= min(self.greatest, other.greatest)

    def condition(self) -> str:
        """Build a SQL predicate on the string ``trans_id`` that covers this range.

        The range is split by digit count, since only equal-length strings sort in numeric order.
        """
        predicates = ["startswith(trans_id, '-')"] if self.least < 0 else []
        lower = max(self.least, 0)
        while lower <= self.greatest:
            upper = min(10 ** len(str(lower)) - 1, self.greatest)
            predicates.append(f"(trans_id >= '{lower}' and trans_id <= '{upper}')")
            lower = upper + 1
        return " or ".join(predicates) or "false"


@dataclass(frozen=True)
class TableFolder:
    """Read-only tables stored as ``<path>/<table name>.parquet``."""

    spark: SparkSession
    path: str

    def has_table(self, table: Table) -> bool:
        return Folder(self.spark, self.path).holds(f"{table.name}.parquet")

    def paths(self, table: Table) -> list[str]:
        return [f"{self.path}/{table.name}.parquet"]

    def read(self, table: Table) -> DataFrame:
        return read_parquet(self.spark, table, self.paths(table))

    def read_near(self, table: Table, id_range: IdRange) -> DataFrame:
        return self.read(table).filter(id_range.condition())


@dataclass(frozen=True)
class Part:
    """Metadata for one Parquet folder of a table.

    ``run`` is the run that added it, and ``day`` is set for daily partitions. ``rows`` and ``ids``
    are None if those statistics were not collected. ``without`` lists the files to exclude because
    they have since been rewritten.
    """

    path: str
    rows: int | None
    run: str
    day: str | None = None
    ids: IdRange | None = None
    without: tuple[str, ...] = ()


@dataclass(frozen=True)
class Snapshot:
    """The warehouse state as of one commit. Managed tables read as empty until first written.

    ``runs`` maps each committed run to its last step, in commit order. ``epoch`` is the version of
    the last reset. ``committed_at`` has second precision and is unique per commit, so it can be
    used in export names.
    """

    spark: SparkSession
    version: int = 0
    epoch: int = 0
    runs: dict[str, int] = field(default_factory=dict)
    tables: dict[str, Table] = field(default_factory=dict)
    parts: dict[str, list[Part]] = field(default_factory=dict)
    committed_at: datetime = datetime.min

    def has_run(self, run: str, step: int = 0) -> bool:
        return self.runs.get(run, -1) >= step

    def has_table(self, table: Table) -> bool:
        return table.name in self.tables

    def row_count(self, table: Table) -> int:
        counts = [part.rows for part in self.parts.get(table.name, [])]
        return self.read(table).count() if None in counts else sum(counts)

    def paths(
        self, table: Table, part_filter: Callable[[Part], bool] | None = None
    ) -> list[str]:
        if table.is_external and not self.has_table(table):
            raise LookupError(
                f"the table {table.name} was never brought into this warehouse"
            )
        parts = filter(part_filter, self.parts.get(table.name, []))
        return [path for part in parts for path in self._remaining(table, part)]

    def read(
        self, table: Table, part_filter: Callable[[Part], bool] | None = None
    ) -> DataFrame:
        return read_parquet(self.spark, table, self.paths(table, part_filter))

    def read_run(self, table: Table, run: str) -> DataFrame:
        """Read only the rows added by the given run."""
        return self.read(table, lambda part: part.run == run)

    def read_days(self, table: Table, days: Collection[date]) -> DataFrame:
        """Read only the given days from a table partitioned by day."""
        partition_values = {day.isoformat() for day in days}
        return self.read(table, lambda part: part.day in partition_values)

    def read_near(self, table: Table, id_range: IdRange) -> DataFrame:
        """Read a superset of the rows whose IDs are in ``id_range``.

        IDs are sequential, so older parts are pruned without being opened and the cost of a daily
        load does not grow with the stored history.
        """
        pruned_df = self.read(
            table, lambda part: part.ids is None or part.ids.overlaps(id_range)
        )
        return pruned_df.filter(id_range.condition())

    def _remaining(self, table: Table, part: Part) -> list[str]:
        if not part.without:
            return [part.path]
        uris = read_parquet(self.spark, table, [part.path]).inputFiles()
        files = (unquote(uri).replace(":///", ":/", 1) for uri in uris)
        return sorted(file for file in files if not file.endswith(part.without))


Tables = TableFolder | Snapshot
