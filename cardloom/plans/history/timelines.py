"""Build, audit and compact dimension timelines, and derive their change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators.dimensions import build_timeline
from cardloom.operators.joins import lookup_join, union_by_name
from cardloom.operators.periods import get_period_boundaries, merge_periods
from cardloom.operators.sequence import with_row_numbers
from cardloom.schema import CLIENTS, DIMENSIONS, Dimension, Table
from cardloom.sources.scratch import materialize
from cardloom.sources.tables import Tables
from cardloom.sources.warehouse import Warehouse, open_tables


def read_timeline(tables: Tables, dimension: Dimension) -> DataFrame:
    """Read all historical and current versions of a dimension."""
    return build_timeline(
        tables.read(dimension.current), tables.read(dimension.history)
    )


def build_numbered_timeline(tables: Tables, dimension: Dimension) -> DataFrame:
    """Number each key's distinct versions chronologically from 1, with the current row last."""
    order_by = ["is_current", "start_date", "end_date", *dimension.attributes]
    versions_df = read_timeline(tables, dimension).distinct()
    numbered_df = with_row_numbers(versions_df, [dimension.key], order_by, "version_no")
    return numbered_df.selectExpr(*versions_df.columns, "int(version_no) as version_no")


def build_change_log(tables: Tables, dimension: Dimension) -> DataFrame:
    """Return one row per key, change time and attribute that differs between adjacent versions.

    Both sides are deduplicated before the join, so every joined pair except the unchanged one
    produces an output row.
    """
    join_keys = [dimension.key, "changed_at", "column_name"]
    stack_args = ", ".join(f"'{name}', string({name})" for name in dimension.attributes)

    def unpivot_attributes(
        versions_df: DataFrame, time_column: str, value_column: str
    ) -> DataFrame:
        stack_expr = f"stack({len(dimension.attributes)}, {stack_args}) as (column_name, {value_column})"
        return versions_df.selectExpr(
            dimension.key, f"{time_column} as changed_at", stack_expr
        ).distinct()

    closed_versions_df = tables.read(dimension.history).filter("start_date < end_date")
    old_df = unpivot_attributes(closed_versions_df, "end_date", "old_value")
    new_df = unpivot_attributes(
        read_timeline(tables, dimension), "start_date", "new_value"
    )
    return lookup_join(
        old_df, new_df, join_keys, "inner", where="not (old_value <=> new_value)"
    )


def compact_history(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Merge adjacent or overlapping versions with the same key and attributes.

    Rows with invalid periods are moved to a quarantine table. Returns the compacted history with
    a ``merged_rows`` column.
    """
    history = dimension.history
    with warehouse.transaction(f"compact:{history.name}") as txn:
        history_df = txn.read(history)
        invalid_df = history_df.filter("(start_date < end_date) is not true")
        txn.append(Table(f"quarantined_{history.name}", history.columns), invalid_df)
        merged_df = merge_periods(
            history_df.filter("start_date < end_date"),
            [dimension.key, *dimension.attributes],
        )
        return txn.replace(history, merged_df).result().rows


def client_timeline(spark: SparkSession, location: str) -> DataFrame:
    """Return each client's historical and current versions as a numbered timeline.

    Duplicate history rows are removed. Invalid dates are returned as stored, not repaired.
    """
    return build_numbered_timeline(open_tables(spark, location), CLIENTS)


def client_change_log(spark: SparkSession, location: str) -> DataFrame:
    """Return each client attribute change with its timestamp, old value and new value.

    A change is recorded when a version ends exactly when another version of the same client
    starts with a different value.
    """
    return build_change_log(open_tables(spark, location), CLIENTS)


def client_history_compaction(spark: SparkSession, location: str) -> DataFrame:
    """Return a compacted copy of the client history, merging versions split by no-op updates.

    Point-in-time values are unchanged, and both a change and its later reversal are preserved.
    """
    warehouse = Warehouse.scratch_copy(open_tables(spark, location), [CLIENTS.history])
    return compact_history(warehouse, CLIENTS)


def history_interval_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count duplicates, missing dates, empty periods, overlaps and gaps per dimension and key.

    In start date order, a period overlaps if an earlier one is still active, and follows a gap
    if all earlier ones ended before it starts. Issues with no occurrences are omitted.
    """
    tables = open_tables(spark, location)
    keys = ["dimension", "dim_key"]

    def audit_versions(dimension: Dimension) -> DataFrame:
        timeline_df = read_timeline(tables, dimension)
        counts_df = timeline_df.groupBy(*timeline_df.columns).count()
        return counts_df.selectExpr(
            f"'{dimension.name}' as dimension",
            f"{dimension.key} as dim_key",
            "start_date",
            "end_date",
            "count - 1 as repeated",
            "bigint(start_date is null or (end_date is null and not is_current)) as missing_date",
            "bigint((end_date <= start_date) is true) as empty_period",
        )

    versions_df = materialize(
        union_by_name(map(audit_versions, DIMENSIONS)), "versions"
    )
    # Among periods with the same start, all but the first are overlaps. The first overlaps if an
    # earlier one is still active, and follows a gap if earlier ones exist and all ended before it.
    starts_df = get_period_boundaries(
        versions_df.filter("missing_date + empty_period = 0"), keys
    ).filter("starts > 0")
    overlaps_and_gaps_df = starts_df.selectExpr(
        *keys,
        "starts - bigint(passing = 0) as overlap",
        "bigint(passing = 0 and ends = 0 and started > starts) as gap",
    )
    issues_df = versions_df.unpivot(
        keys, ["repeated", "missing_date", "empty_period"], "issue", "found"
    ).unionByName(
        overlaps_and_gaps_df.unpivot(keys, ["overlap", "gap"], "issue", "found")
    )
    grouped_issues = issues_df.filter("found > 0").groupBy(*keys, "issue")
    return grouped_issues.agg(F.expr("sum(found) as occurrences"))
