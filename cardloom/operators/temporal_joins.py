"""Temporal joins: point-in-time version lookups and interval overlap joins.

Both are equi-joins with a range condition. Joining on the key alone compares each row with every
period of its key, which is fine for a few dozen periods. For keys with more, the time axis is
split into cells, cells over capacity are split recursively, and the cell is added to the join key.

Periods are ``[start_date, end_date)``, where a null end means open-ended. Internally, time is
measured in microseconds, and a period covers its ``_cell`` from ``_from`` until ``_until``; a bound
on or outside the cell's boundary is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.times import to_micros
from cardloom.operators.joins import lookup_join, union_by_name
from cardloom.sources.scratch import materialize

# A cell in which more than this many periods start or end is split into this many child cells.
CELL_CAPACITY = 64

_WORKING_COLUMNS = ("_tick", "_cell", "_from", "_until")
_SPANS_CELL = "_from is null and _until is null"
_CLOSED_BOUNDS = (
    f"coalesce(_from, {-(2**62)}) as _from",
    f"coalesce(_until, {2**62}) as _until",
)
_COVERS_INSTANT = "_from <= _tick and _tick < _until"

# Splits a cell at every version boundary and selects the top-ranked version for each interval.
_RESOLVE_OVERLAPS_SQL = """inline(transform(cuts, (cut, i) -> struct(
    cut as _from,
    get(cuts, i + 1) as _until,
    get(filter(ranked, v -> v._from <= cut and cut < v._until), 0).version as winner
)))"""


class VersionIndex:
    """An index for point-in-time lookups of the ``wanted`` attributes of a versioned dimension.

    ``versions`` holds the key, attributes, ``start_date`` and ``end_date``. When versions overlap,
    the latest start takes precedence, with ties broken by the greatest attributes from left to
    right. Overlaps are resolved before joining, so lookups never fan out or need deduplication.
    """

    def __init__(
        self,
        versions: DataFrame,
        key: str,
        wanted: Sequence[str],
        capacity: int = CELL_CAPACITY,
    ):
        attributes = versions.drop(key, "start_date", "end_date").columns
        version = F.struct("start_date", *attributes).alias("version")
        entries = _assign_single_cell(versions).select(
            key, "_cell", "_from", "_until", version
        )
        self._key = key
        self._cuts: list[_CellSplit] = []
        while split := _CellSplit.of_crowded_cells(entries, key, capacity):
            self._cuts.append(split)
            # Among versions with the same bounds in a cell, only the top-ranked can be selected.
            by_interval = split.divide(entries).groupBy(key, "_cell", "_from", "_until")
            entries = materialize(
                by_interval.agg(F.expr("max(version) as version")), "versions"
            )
        # Each cell now has at most ``capacity`` + 1 versions, which bounds the collected list.
        intervals = (
            entries.selectExpr(key, "_cell", "version", *_CLOSED_BOUNDS)
            .groupBy(key, "_cell")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(version, _from, _until)), false) ranked"
                )
            )
            .selectExpr(
                "*", "sort_array(array_union(ranked._from, ranked._until)) as cuts"
            )
            .selectExpr(key, "_cell", _RESOLVE_OVERLAPS_SQL)
            .filter("winner is not null")
            .selectExpr("* except (winner)", *(f"winner.{name}" for name in wanted))
        )
        self._pieces = materialize(intervals, "pieces")

    def add_to(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add the key's indexed attributes as of ``time_col``, or nulls if no version is valid."""
        points = _with_lookup_time(df, time_col)
        for split in self._cuts:
            points = _break_codegen_stage(split.locate(points))
        joined = lookup_join(
            points, self._pieces, [self._key, "_cell"], where=_COVERS_INSTANT
        )
        return joined.drop(*_WORKING_COLUMNS)


def intersect_periods(
    left: DataFrame, right: DataFrame, key: str, capacity: int = CELL_CAPACITY
) -> DataFrame:
    """Return the intersection of each pair of overlapping periods with the same key.

    When two periods overlap, one starts within the other, so each side's starts are looked up in
    the other side's periods. The cost scales with the number of overlaps, not of possible pairs.
    """

    def join_on_start(
        later: DataFrame, earlier: DataFrame, condition: str
    ) -> DataFrame:
        starts = later.withColumnsRenamed({"start_date": "_start", "end_date": "_end"})
        return (
            _join_covering_periods(
                _with_lookup_time(starts, "_start"),
                _assign_single_cell(earlier),
                key,
                capacity,
            )
            .filter(condition)
            .withColumns(
                {"start_date": F.col("_start"), "end_date": F.least("end_date", "_end")}
            )
            .drop("_start", "_end")
        )

    return join_on_start(left, right, "true").unionByName(
        join_on_start(right, left, "_start > start_date")
    )


def _join_covering_periods(
    points: DataFrame, entries: DataFrame, key: str, capacity: int
) -> DataFrame:
    """Join each row to all periods of its key that contain its timestamp.

    A cell is split only if it exceeds ``capacity`` on both sides. A period that spans a whole cell
    is joined at that level and excluded from further splits of the cell.
    """

    def join_within_cells(df: DataFrame, periods: DataFrame) -> DataFrame:
        bounded = periods.selectExpr("* except (_from, _until)", *_CLOSED_BOUNDS)
        return lookup_join(df, bounded, [key, "_cell"], "inner", where=_COVERS_INSTANT)

    def find_next_split(df: DataFrame, periods: DataFrame) -> _CellSplit | None:
        hot_cells = df.groupBy(key, "_cell").count().filter(f"count > {capacity}")
        return _CellSplit.of_crowded_cells(
            lookup_join(periods, hot_cells, [key, "_cell"], "semi"), key, capacity
        )

    matches = []
    while split := find_next_split(points, entries):
        points = materialize(split.locate(points), "instants")
        entries = materialize(split.divide(entries), "periods")
        matches.append(join_within_cells(points, entries.filter(_SPANS_CELL)))
        entries = entries.filter(f"not ({_SPANS_CELL})")
    return union_by_name([*matches, join_within_cells(points, entries)]).drop(
        *_WORKING_COLUMNS
    )


def _break_codegen_stage(df: DataFrame) -> DataFrame:
    """Force a whole-stage codegen boundary without changing rows or partitions.

    A dozen broadcast joins in one generated method make it too large for the JVM to JIT-compile.
    """
    return df.coalesce(2**31 - 1)


def _assign_single_cell(periods: DataFrame) -> DataFrame:
    bounds = {"_from": to_micros("start_date"), "_until": to_micros("end_date")}
    return periods.withColumns({"_cell": F.expr("0L"), **bounds})


def _with_lookup_time(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumns({"_cell": F.expr("0L"), "_tick": to_micros(time_col)})


class _CellSplit:
    """One level of splitting for cells that exceed their capacity.

    The range from a cell's first bound to its last is divided evenly, with one extra cell on each
    side. Each split narrows the range by a factor of ``parts``, so a few levels always suffice.
    """

    def __init__(self, oversized_cells: DataFrame, key: str, parts: int):
        self._crowded = oversized_cells
        self._key = key
        self._parts = parts

    @classmethod
    def of_crowded_cells(
        cls, entries: DataFrame, key: str, capacity: int
    ) -> _CellSplit | None:
        oversized_cells = (
            entries.groupBy(key, "_cell")
            .agg(
                F.expr("count(coalesce(_from, _until)) as bounded"),
                F.expr("min(least(_from, _until)) as _low"),
                F.expr("max(greatest(_from, _until)) as _high"),
            )
            .filter(f"bounded > {capacity}")
            .selectExpr(
                "* except (bounded)", f"(_high - _low) div {capacity} + 1 as _width"
            )
        )
        return (
            None
            if oversized_cells.isEmpty()
            else cls(materialize(oversized_cells, "crowded"), key, capacity)
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Assign each row to the child cell that contains its timestamp."""
        cell = F.expr(self._cell(self._place("_tick")))
        return self._with_crowds(df).withColumn("_cell", cell).select(df.columns)

    def divide(self, entries: DataFrame) -> DataFrame:
        """Explode each period into the child cells it overlaps, clipped to each cell's bounds."""
        first = f"coalesce({self._place('_from')}, 0)"
        last = f"coalesce({self._place('_until - 1')}, {self._parts + 1})"
        child_indexes = f"explode_outer(if(_low is null, null, sequence({first}, {last}))) as _place"
        clipped = {
            "_cell": F.expr(self._cell("_place")),
            "_from": F.expr(f"if({self._place('_from - 1')} != _place, null, _from)"),
            "_until": F.expr(f"if({self._place('_until')} != _place, null, _until)"),
        }
        exploded = self._with_crowds(entries).selectExpr("*", child_indexes)
        return exploded.withColumns(clipped).select(entries.columns)

    def _with_crowds(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self._crowded, [self._key, "_cell"])

    def _place(self, micros: str) -> str:
        """Build SQL for a timestamp's child cell index, which is null if the cell is not split."""
        return f"""case when {micros} < _low then 0 when {micros} >= _high then {self._parts + 1}
            else 1 + ({micros} - _low) div _width end"""

    def _cell(self, child_index: str) -> str:
        return f"coalesce(_cell * {self._parts + 2} + {child_index} + 1, _cell)"
