"""The delivery ledger, which records the processing status of every file received.

A delivery is one arrival of a file, so a file name can have many. Its ``status`` is ``loaded``,
``repeat`` (same name and content already loaded), ``refused`` (with a ``reason``), ``ignored``
(name does not match the extract pattern) or ``rolled_back``. Each row is written in the same commit
as the load it describes, so the ledger is the only state needed for a restart.
"""

from __future__ import annotations

from datetime import date
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardloom.schema import Table
from cardloom.sources.tables import Snapshot
from cardloom.sources.transaction import Transaction
from cardloom.sources.warehouse import Warehouse

COUNT_COLUMNS = ("data_rows", "invalid_rows", "new_facts")
DELIVERIES = Table(
    "deliveries",
    {
        "delivery_id": "bigint",
        "file_name": "string",
        "status": "string",
        "reason": "string",
        "extract_date": "date",
        **dict.fromkeys(COUNT_COLUMNS, "bigint"),
        "latest": "timestamp_ntz",
        "fingerprint": "string",
    },
)


class DeliveryState(NamedTuple):
    """Whether a delivery is recorded, a duplicate, or late (its day or a later one is loaded)."""

    is_recorded: bool = False
    is_repeat: bool = False
    is_late: bool = False


def read_active_deliveries(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(DELIVERIES).where("status != 'rolled_back'")


def get_delivery_state(
    snapshot: Snapshot,
    delivery_id: int,
    fingerprint: str | None = None,
    extract_date: date | None = None,
) -> DeliveryState:
    if not snapshot.has_table(DELIVERIES):
        return DeliveryState()
    is_loaded = F.col("status") == "loaded"
    conditions = (
        F.col("delivery_id") == delivery_id,
        is_loaded & (F.col("fingerprint") == fingerprint),
        is_loaded & (F.col("extract_date") >= extract_date),
    )
    return DeliveryState(
        *map(
            bool,
            read_active_deliveries(snapshot).agg(*map(F.count_if, conditions)).first(),
        )
    )


def build_ledger_rows(
    spark: SparkSession, records: list[dict[str, Any]], **extra_columns: str
) -> DataFrame:
    """Build a ledger DataFrame from partial records, defaulting counts to 0."""
    schema = StructType.fromDDL(Table("", DELIVERIES.columns | extra_columns).ddl)
    records_with_defaults = [
        dict.fromkeys(COUNT_COLUMNS, 0) | record for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records_with_defaults, to_arrow_schema(schema)), schema
    )


def record_deliveries(txn: Transaction, rows: DataFrame) -> None:
    txn.append(DELIVERIES, rows.select(*DELIVERIES.columns))
    txn.compact(DELIVERIES)


def record_unloaded_delivery(
    warehouse: Warehouse, delivery_id: int, **values: Any
) -> None:
    """Record a delivery that changes no other table, unless it is already in the ledger."""
    if not get_delivery_state(warehouse.snapshot(), delivery_id).is_recorded:
        with warehouse.transaction("record-delivery") as txn:
            record_deliveries(
                txn,
                build_ledger_rows(txn.spark, [{"delivery_id": delivery_id, **values}]),
            )
