"""Initialize a warehouse, either empty or from existing tables. Neither runs automatically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators.joins import union_by_name
from cardloom.plans.loading.staging import advance_watermark
from cardloom.schema import (
    EXTERNAL_TABLES,
    FACTS,
    LANDING,
    STAR_TABLES,
    WAREHOUSE_TABLES,
    Table,
)
from cardloom.sources.tables import Tables
from cardloom.sources.warehouse import Warehouse, open_tables


def reset_warehouse(warehouse: Warehouse) -> None:
    """Drop all tables and recreate the 13 declared ones empty, recording their constraints.

    The watermark, file load history and streaming progress are cleared. No files are deleted, so
    earlier versions stay readable after an accidental reset.
    """
    if list(warehouse.snapshot().runs) == ["reset"]:
        return
    with warehouse.transaction("reset") as txn:
        txn.drop_everything()
        for table in WAREHOUSE_TABLES:
            txn.create(table)


def require_empty(warehouse: Warehouse) -> None:
    """Raise ``ValueError`` if any fact, dimension or history table has rows that would be lost."""
    if any(warehouse.snapshot().row_count(table) for table in STAR_TABLES):
        raise ValueError(
            f"the warehouse at {warehouse.location} is in use; reset it first"
        )


def shallow_clone_tables(warehouse: Warehouse, source: Tables) -> None:
    """Shallow clone existing fact, dimension and history tables into an empty warehouse.

    Disputes and archived files are included if the source has them. Source files are never copied
    or modified. The watermark is initialized to the latest transaction timestamp.
    """
    require_empty(warehouse)
    with warehouse.transaction("adopt") as txn:
        for table in (*STAR_TABLES, *filter(source.has_table, EXTERNAL_TABLES)):
            txn.link(table, source.paths(table))
        advance_watermark(txn, source.read(FACTS))


def warehouse_reset(spark: SparkSession, location: str) -> DataFrame:
    """Reset a full copy of the tables and return each table's row count before and after.

    ``rows_before`` is null for tables that did not exist before the reset.
    """
    source = open_tables(spark, location)
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction("fill") as txn:
        for table in (LANDING, *STAR_TABLES):
            txn.append(table, source.read(table))
    snapshot_before = warehouse.snapshot()
    reset_warehouse(warehouse)
    snapshot_after = Warehouse(spark, warehouse.location).snapshot()

    def summarize_table(table: Table) -> DataFrame:
        table_df = snapshot_after.read(table)
        rows_before = (
            snapshot_before.row_count(table)
            if snapshot_before.has_table(table)
            else None
        )
        return table_df.select(
            F.lit(table.name).alias("table_name"),
            F.lit(rows_before).cast("bigint").alias("rows_before"),
            F.expr("count(1) as rows_after"),
            F.lit(",".join(table_df.columns)).alias("column_names"),
        )

    return union_by_name(map(summarize_table, snapshot_after.tables.values()))
