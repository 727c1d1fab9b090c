"""Atomic incremental load of a single extract into the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardloom.operators.constraints import RowChecks
from cardloom.plans.fraud.feed_report import report_on_late_load, report_on_load
from cardloom.plans.fraud.rules import RuleConfig
from cardloom.plans.loading.dimensions import upsert_dimensions, upsert_from_extract
from cardloom.plans.loading.facts import append_facts, materialize_new_transactions
from cardloom.plans.loading.ledger import (
    COUNT_COLUMNS,
    build_ledger_rows,
    record_deliveries,
    record_unloaded_delivery,
    get_delivery_state,
)
from cardloom.plans.loading.reset import shallow_clone_tables
from cardloom.plans.loading.staging import land, stage
from cardloom.schema import LANDING, QUARANTINE, STAR_TABLES
from cardloom.sources.extracts import Extract, list_archived_extracts, read_archive
from cardloom.sources.warehouse import Warehouse, open_tables

log = logging.getLogger(__name__)

_RUN_PREFIX = "load:"


def load_extract(
    warehouse: Warehouse,
    extract: Extract,
    rules: RuleConfig | None = None,
    on_step: Callable[[str], None] = log.debug,
) -> None:
    """Land, validate and stage an extract, then update dimensions, history, facts and the watermark.

    With ``rules``, new transactions that match a rule are also appended to the fraud report.
    The load is a single commit: if a step fails, its error is raised and no table changes.
    ``on_step`` is called with the name of each step as it starts.

    An extract whose name and content were already loaded is only recorded in the ledger. One dated
    on or before the latest loaded day is a late or corrected extract and bypasses the watermark.
    """
    fingerprint = extract.fingerprint()
    delivery_state = get_delivery_state(
        warehouse.snapshot(), extract.delivery_id, fingerprint, extract.day
    )
    delivery = {
        "delivery_id": extract.delivery_id,
        "file_name": extract.name,
        "extract_date": extract.day,
        "fingerprint": fingerprint,
    }
    if delivery_state.is_repeat:
        log.info("%s is already loaded", extract.name)
        record_unloaded_delivery(warehouse, status="repeat", **delivery)
        return
    with warehouse.transaction(f"{_RUN_PREFIX}{extract.day}") as txn:
        on_step("landing")
        landing_result = land(txn, extract)
        valid_df, invalid_df = RowChecks.declared(LANDING).split(landing_result.rows)
        quarantine_future = txn.append(QUARANTINE, invalid_df)

        on_step("staging")
        staged = stage(txn, valid_df, delivery_state.is_late)
        new_transactions_df = materialize_new_transactions(
            txn, staged.rows, staged.ids, staged.count
        )

        on_step("dimensions")
        if delivery_state.is_late:
            upsert_dimensions(txn, new_transactions_df, however_late=True)
        else:
            upsert_from_extract(txn, new_transactions_df)

        on_step("facts")
        facts_future = append_facts(txn, new_transactions_df)

        if rules is not None:
            on_step("report")
            if delivery_state.is_late:
                report_on_late_load(txn, new_transactions_df, rules)
            else:
                report_on_load(txn, new_transactions_df, staged.mark, rules)

        write_results = (
            landing_result,
            quarantine_future.result(),
            facts_future.result(),
        )
        counts = {
            name: result.figures["rows"]
            for name, result in zip(COUNT_COLUMNS, write_results)
        }
        outcome = {"status": "loaded", "latest": staged.mark, **counts}
        record_deliveries(txn, build_ledger_rows(txn.spark, [delivery | outcome]))
    log.info("%s: %s", extract.name, counts)


def is_load_run(run: str) -> bool:
    return run.startswith(_RUN_PREFIX)


def build_load_ledger(warehouse: Warehouse) -> DataFrame:
    """Return the inserted, updated and resulting row counts per loaded extract and table.

    A load deletes nothing and each update adds one history row, so all counts can be derived from
    the recorded table sizes.
    """
    row_count_delta = F.col("rows") - F.lag("rows", default=0).over(
        Window.partitionBy("table_name").orderBy("version")
    )
    table_and_history_window = Window.partitionBy(
        "version", F.expr("replace(table_name, '_history')")
    )
    combined_inserts = F.sum("inserted").over(table_and_history_window)
    return (
        warehouse.history()
        .filter(F.col("table_name").isin([table.name for table in STAR_TABLES]))
        .withColumn("inserted", row_count_delta)
        .filter(F.col("run").startswith(_RUN_PREFIX))
        .withColumn("both_grew", combined_inserts)
        .selectExpr(
            f"try_cast(substr(run, {len(_RUN_PREFIX) + 1}) as date) as extract_date",
            "table_name",
            "inserted",
            "if(endswith(table_name, '_history'), 0, both_grew - inserted) as updated",
            "rows as rows_after",
        )
    )


def warehouse_increment_load(spark: SparkSession, location: str) -> DataFrame:
    """Load the extracts into a copy of the warehouse and return row counts per extract and table.

    Only rows newer than all existing facts are staged, and ids that already exist are skipped.
    """
    tables = open_tables(spark, location)
    warehouse = Warehouse.scratch(spark)
    shallow_clone_tables(warehouse, tables)
    for extract in list_archived_extracts(read_archive(tables)):
        load_extract(warehouse, extract)
    return build_load_ledger(warehouse)
