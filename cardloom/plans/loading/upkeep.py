"""Warehouse maintenance: repair foreign keys, find unloaded transactions and unreferenced data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.money import round_to_cents
from cardloom.functions.times import instant
from cardloom.operators.constraints import RowChecks
from cardloom.operators.joins import union_by_name
from cardloom.operators.marks import IS_AFTER_WATERMARK, with_watermarks
from cardloom.operators.picking import last_per_key
from cardloom.schema import (
    DELIVERY_ORDER,
    DIMENSIONS,
    FACTS,
    LANDING,
    STAR_TABLES,
    Dimension,
    Table,
)
from cardloom.sources.extracts import read_archive
from cardloom.sources.filesystem import Folder
from cardloom.sources.tables import Tables
from cardloom.sources.warehouse import Warehouse, open_tables


def add_missing_members(warehouse: Warehouse) -> DataFrame:
    """Insert an inferred dimension member with null attributes for each orphaned foreign key.

    This restores referential integrity, and the next extract containing the key populates the
    attributes. Return the inserted keys with the number of rows that reference each.
    """
    with warehouse.transaction("add-missing-members") as txn:
        writes = [
            txn.append(dimension.current, _infer_missing_members(txn.base, dimension))
            for dimension in DIMENSIONS
        ]
    return union_by_name(
        write.result().rows.selectExpr(
            f"'{dimension.name}' as dimension",
            f"{dimension.key} as dim_key",
            "create_dt",
            "referring_rows",
        )
        for dimension, write in zip(DIMENSIONS, writes, strict=True)
    )


def _infer_missing_members(tables: Tables, dimension: Dimension) -> DataFrame:
    """Infer missing members, dated from the end of their history or else their first reference."""

    def read_references(table: Table, column: str) -> DataFrame:
        since = {FACTS: "trans_date", dimension.history: "null"}.get(table, "create_dt")
        until = "end_date" if table == dimension.history else "null"
        child_rows = tables.read(table).dropna(subset=column)
        return child_rows.selectExpr(
            f"{column} {dimension.key}", f"{since} since", f"{until} until"
        )

    references = union_by_name(
        read_references(table, column)
        for table in STAR_TABLES
        for column, parent in table.references.items()
        if parent == dimension.current.name
    )
    null_attrs = {
        name: F.lit(None).cast(dtype) for name, dtype in dimension.attributes.items()
    }
    return (
        references.groupBy(dimension.key)
        .agg(
            F.expr("count(1) as referring_rows"),
            F.expr("coalesce(max(until), min(since)) as create_dt"),
        )
        .join(tables.read(dimension.current), dimension.key, "anti")
        .withColumns({**null_attrs, "update_dt": instant(None)})
    )


def find_unreferenced_folders(
    warehouse: Warehouse, versions_kept: int = 7
) -> list[str]:
    """List data folders that no retained commit references, without deleting them.

    Folders that an in-progress load may be writing are excluded. References from other warehouses
    that have adopted these tables are not tracked, so the returned folders may still be in use.
    """
    latest_version = warehouse.snapshot().version
    retained = range(
        max(latest_version - max(versions_kept, 1), 0) + 1, latest_version + 1
    )
    referenced_paths = {
        part.path
        for v in retained
        for parts in warehouse.snapshot(v).parts.values()
        for part in parts
    }
    referenced_parents = {path.rpartition("/")[0] for path in referenced_paths}

    def list_dir(folder: str) -> dict[str, str]:
        return {
            f"{folder}/{name}": name for name in Folder(warehouse.spark, folder).names()
        }

    candidates = []
    for table_dir in list_dir(f"{warehouse.location}/tables"):
        for write_dir, name in list_dir(table_dir).items():
            if write_dir in referenced_parents:
                candidates += [
                    path
                    for path, partition in list_dir(write_dir).items()
                    if "=" in partition
                ]
            elif int(name.partition("-")[0]) <= latest_version:
                candidates.append(write_dir)
    return [path for path in candidates if path not in referenced_paths]


def dim_missing_members(spark: SparkSession, location: str) -> DataFrame:
    """Return the inferred members that restore referential integrity in a warehouse copy."""
    warehouse = Warehouse.scratch_copy(open_tables(spark, location), STAR_TABLES)
    return add_missing_members(warehouse)


def unloaded_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Return delivered transactions that every daily load skips, so they can be requested again.

    The ``reason`` is ``invalid`` if every delivery was quarantined, and ``behind_mark`` if a valid
    delivery arrived too late. The other columns come from the latest delivery.
    """
    is_valid = RowChecks.declared(LANDING).passed()
    deliveries = read_archive(open_tables(spark, location)).select(
        *DELIVERY_ORDER,
        "trans_id",
        F.when(is_valid, F.col("trans_date")).alias("trans_date"),
        F.col("trans_date").alias("delivered_date"),
        "card",
        round_to_cents("amount").alias("amt"),
    )
    latest_deliveries = last_per_key(
        with_watermarks(deliveries).filter("trans_id is not null"),
        ["trans_id"],
        DELIVERY_ORDER,
        deliveries=F.count("*"),
        sound=F.count("trans_date"),
        is_loaded=F.expr(f"any({IS_AFTER_WATERMARK})"),
    )
    return latest_deliveries.filter("not is_loaded").selectExpr(
        "trans_id",
        "if(sound > 0, 'behind_mark', 'invalid') as reason",
        "deliveries",
        "extract_date",
        "delivered_date as trans_date",
        "card",
        "amt",
    )
