"""Rebuild the warehouse from the full extract archive in a single run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.text import concat_attributes
from cardloom.operators.constraints import RowChecks
from cardloom.operators.dimensions import build_timeline
from cardloom.operators.joins import union_by_name
from cardloom.operators.marks import filter_after_watermark
from cardloom.operators.picking import first_per_key
from cardloom.plans.loading.dimensions import upsert_dimensions
from cardloom.plans.loading.facts import to_facts
from cardloom.plans.loading.reset import require_empty
from cardloom.plans.loading.staging import advance_watermark
from cardloom.schema import (
    DELIVERY_ORDER,
    DIMENSIONS,
    FACTS,
    LANDING,
    QUARANTINE,
    Dimension,
)
from cardloom.sources.extracts import read_archive
from cardloom.sources.warehouse import Warehouse, open_tables


def backfill(warehouse: Warehouse, archive_df: DataFrame) -> None:
    """Backfill an empty warehouse to the same state as loading the extracts sequentially.

    The number of Spark jobs does not depend on the number of extracts. Daily loads can resume
    from the result.
    """
    require_empty(warehouse)
    with warehouse.transaction("backfill") as txn:
        valid_df, invalid_df = RowChecks.declared(LANDING).split(archive_df)
        txn.append(QUARANTINE, invalid_df)
        staged_df = filter_after_watermark(valid_df)
        deduplicated_df = first_per_key(
            staged_df, ["trans_id"], DELIVERY_ORDER, latest=F.max("trans_date")
        )
        loaded_df = txn.keep(deduplicated_df)
        advance_watermark(txn, loaded_df.selectExpr("latest as trans_date"))
        upsert_dimensions(txn, loaded_df)
        txn.append_by_day(FACTS, to_facts(loaded_df), "trans_date")


def warehouse_backfill(spark: SparkSession, location: str) -> DataFrame:
    """Backfill a scratch warehouse from the archive and return all dimension versions.

    ``image`` holds the attributes joined by ``|``. Each version starts on the date of its source
    extract, and the current version has a null ``end_date``.
    """
    warehouse = Warehouse.scratch(spark)
    backfill(warehouse, read_archive(open_tables(spark, location)))
    snapshot = warehouse.snapshot()

    def read_versions(dimension: Dimension) -> DataFrame:
        return build_timeline(
            snapshot.read(dimension.current), snapshot.read(dimension.history)
        ).select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.key).alias("dim_key"),
            concat_attributes(dimension.attributes).alias("image"),
            "start_date",
            "end_date",
        )

    return union_by_name(map(read_versions, DIMENSIONS))
