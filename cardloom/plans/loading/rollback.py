"""Roll back faulty loads without a reset, so corrected extracts can be loaded in their place."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.text import concat_attributes
from cardloom.functions.times import instant
from cardloom.operators.joins import union_by_name
from cardloom.operators.picking import first_per_key
from cardloom.plans.fraud.feed_report import invalidate_recent_activity
from cardloom.plans.loading.dimensions import mark_of
from cardloom.plans.loading.ledger import DELIVERIES
from cardloom.plans.offices.load import OFFICE_FILES
from cardloom.schema import DIMENSIONS, FACTS, WATERMARK, REPORT, STAR_TABLES, Dimension
from cardloom.session import run_concurrently
from cardloom.sources.transaction import Transaction
from cardloom.sources.warehouse import Warehouse, open_tables

DEFAULT_CUTOFF = datetime(2024, 2, 26)


def roll_back(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Roll back all changes at or after ``cutoff`` in one commit, keeping rows with null timestamps.

    Later fact, report and history rows are deleted, dimensions are restored from that history, and
    the watermark is reset to the latest remaining fact. The source files of deleted rows are marked
    as rolled back. Returns every dimension row, with its number of reverted updates in ``undone``.
    """
    cutoff_ts = instant(cutoff)
    with warehouse.transaction("roll-back") as txn:
        for table, timestamp_column in ((FACTS, "trans_date"), (REPORT, "fraud_dt")):
            rewrite_df = txn.take_out(
                table, txn.read(table).filter(F.col(timestamp_column) >= cutoff_ts)
            )
            txn.append_by_day(
                table,
                rewrite_df.filter(_is_retained(timestamp_column, cutoff_ts)),
                timestamp_column,
            )
        invalidate_recent_activity(txn)

        retained_facts_df = txn.read(FACTS).filter(F.col("trans_date") < cutoff_ts)
        watermark_result = txn.replace(
            WATERMARK, retained_facts_df.selectExpr("max(trans_date) as max_date")
        ).result()
        for watermark_table in filter(txn.base.has_table, map(mark_of, DIMENSIONS)):
            txn.replace(watermark_table, watermark_result.rows)

        at_or_after_cutoff = (F.col("latest") >= cutoff_ts) | (
            F.col("extract_date") >= cutoff.date()
        )
        rollback_conditions = {
            DELIVERIES: (F.expr("status = 'loaded'") & at_or_after_cutoff)
            | F.expr("status = 'repeat'"),
            OFFICE_FILES: F.expr("status = 'new'"),
        }
        for ledger_table in filter(txn.base.has_table, rollback_conditions):
            status = F.when(rollback_conditions[ledger_table], "rolled_back").otherwise(
                F.col("status")
            )
            txn.replace(
                ledger_table, txn.read(ledger_table).withColumn("status", status)
            )

        restored_dfs = run_concurrently(
            txn.spark,
            lambda dimension: _restore_dimension(txn, dimension, cutoff_ts),
            DIMENSIONS,
        )
    return union_by_name(restored_dfs)


def warehouse_rollback(
    spark: SparkSession, location: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Roll back a copy of the warehouse to ``cutoff`` and return its dimension rows.

    ``image`` holds a row's attributes joined by ``|``. No dimension rows are added or deleted.
    """
    return roll_back(
        Warehouse.scratch_copy(open_tables(spark, location), STAR_TABLES), cutoff
    )


def _restore_dimension(
    txn: Transaction, dimension: Dimension, cutoff_ts: Column
) -> DataFrame:
    """Restore each key to its earliest version that ended at or after the cutoff."""
    later_history_df = txn.read(dimension.history).filter(
        F.col("end_date") >= cutoff_ts
    )
    rewrite_df = txn.take_out(dimension.history, later_history_df)
    txn.append(
        dimension.history, rewrite_df.filter(_is_retained("end_date", cutoff_ts))
    )

    cutoff_versions_df = first_per_key(
        later_history_df,
        [dimension.key],
        ["end_date", "start_date"],
        undone=F.count("*"),
    )
    previous_exprs = {name: f"former.{name}" for name in dimension.attributes}
    previous_exprs["update_dt"] = "nullif(former.start_date, create_dt)"
    restored_columns = {
        name: F.expr(f"if(former is null, {name}, {expr})")
        for name, expr in previous_exprs.items()
    }
    restored_df = (
        txn.read(dimension.current)
        .join(
            cutoff_versions_df.selectExpr(dimension.key, "struct(*) as former"),
            dimension.key,
            "left",
        )
        .withColumns(restored_columns)
        .selectExpr(*dimension.current.columns, "coalesce(former.undone, 0) as undone")
    )
    written_df = txn.replace(dimension.current, restored_df).result().rows
    return written_df.select(
        F.lit(dimension.name).alias("dimension"),
        F.col(dimension.key).alias("dim_key"),
        concat_attributes(dimension.attributes).alias("image"),
        "create_dt",
        "update_dt",
        "undone",
    )


def _is_retained(timestamp_column: str, cutoff_ts: Column) -> Column:
    return F.col(timestamp_column).isNull() | (F.col(timestamp_column) < cutoff_ts)
