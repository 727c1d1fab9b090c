"""Batch-load deliveries regardless of file name or lateness, and record each in the ledger.

Offices send their extracts on their own schedules, so the central feed's watermark is neither
applied nor advanced here. The result does not depend on the batch size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardloom.functions.times import instant
from cardloom.operators.constraints import RowChecks
from cardloom.operators.joins import lookup_join, union_by_name
from cardloom.operators.sequence import compute_ordered_fingerprints
from cardloom.plans.fraud.feed_report import report_on_late_load
from cardloom.plans.fraud.rules import RuleConfig
from cardloom.plans.loading.dimensions import upsert_dimensions
from cardloom.plans.loading.facts import append_facts, find_new_transactions
from cardloom.plans.loading.ledger import (
    COUNT_COLUMNS,
    DELIVERIES,
    build_ledger_rows,
    record_deliveries,
    read_active_deliveries,
)
from cardloom.schema import (
    EXTRACT_COLUMNS,
    LANDING,
    QUARANTINE,
    WORKBOOK_FILES,
    WORKBOOK_ROWS,
    Table,
)
from cardloom.session import run_concurrently
from cardloom.sources.extracts import (
    InvalidExtractError,
    stat_file,
    is_extract_name,
    parse_file_date_column,
    read_extract,
)
from cardloom.sources.scratch import materialize
from cardloom.sources.sheets import describe_sheets, parse_sheets
from cardloom.sources.tables import IdRange, Snapshot, Tables, read_parquet
from cardloom.sources.warehouse import Warehouse, open_tables

_DELIVERED_ROWS = Table(
    "delivered", {"delivery_id": "bigint", "row_id": "bigint", **EXTRACT_COLUMNS}
)
_ARRIVAL_ORDER = ("received_at", "delivery_id")


def load_extract_files(
    paths: Sequence[str],
    warehouse: Warehouse,
    business_date: date | None = None,
    rules: RuleConfig | None = None,
) -> None:
    """Load Parquet and Excel extracts in order of modification time.

    See ``read_extract`` for how business dates are resolved and ``load_deliveries`` for the load.
    """
    spark = warehouse.spark
    empty_df = read_parquet(warehouse.spark, _DELIVERED_ROWS, [])

    def read_delivery(path: str) -> tuple[dict[str, Any], DataFrame]:
        _, file_info = stat_file(spark, path)
        metadata = {
            "delivery_id": file_info.stamp,
            "file_name": file_info.name,
            "received_at": file_info.modified,
        }
        if not is_extract_name(file_info.name):
            return metadata | {"status": "ignored"}, empty_df
        try:
            extract = read_extract(spark, path, business_date)
            metadata |= {
                "extract_date": extract.day,
                "fingerprint": extract.fingerprint(),
            }
        except InvalidExtractError as exc:
            return metadata | {"status": "refused", "reason": str(exc)}, empty_df
        extract_df = extract.rows.withColumn("delivery_id", F.lit(file_info.stamp))
        return metadata, extract_df.select(*_DELIVERED_ROWS.columns)

    results = run_concurrently(spark, read_delivery, dict.fromkeys(paths))
    deliveries_df = build_ledger_rows(
        spark, [metadata for metadata, _ in results], received_at="timestamp_ntz"
    )
    records_df = union_by_name([empty_df, *(df for _, df in results)])
    load_deliveries(
        warehouse, deliveries_df.drop(*COUNT_COLUMNS, "latest"), records_df, rules
    )


def load_deliveries(
    warehouse: Warehouse,
    deliveries_df: DataFrame,
    records_df: DataFrame,
    rules: RuleConfig | None = None,
) -> None:
    """Load and record the deliveries not yet in the ledger, in a single commit.

    ``deliveries_df`` has ``received_at`` and the ledger columns except the metrics. Its ``status``
    is set only where the file name or header already determines it. ``records_df`` holds the
    deliveries' typed rows. Invalid rows are quarantined, and the first valid row per transaction
    ID is loaded as a fact unless the ID already exists. If ``rules`` is given, hits are appended
    to the fraud report.
    """
    with warehouse.transaction("load-deliveries") as txn:
        classified_df = txn.keep(_classify_new_deliveries(txn.base, deliveries_df))
        accepted_df = classified_df.filter("status = 'loaded'").select(
            *_ARRIVAL_ORDER, "extract_date"
        )
        landing_result = txn.replace(
            LANDING, lookup_join(records_df, accepted_df, "delivery_id", "inner")
        ).result()
        checks = RowChecks.declared(LANDING)
        valid_df, invalid_df = checks.split(landing_result.rows)
        txn.append(QUARANTINE, invalid_df)

        id_range = IdRange(*landing_result.figures["ids"])
        order_by = (*_ARRIVAL_ORDER, "row_id")
        loaded_df = txn.keep(
            find_new_transactions(valid_df, txn.base, id_range, order_by)
        )
        append_facts(txn, loaded_df, "delivery_id")
        upsert_dimensions(txn, loaded_df, however_late=True)
        if rules is not None:
            report_on_late_load(txn, loaded_df, rules)

        landing_stats_df = landing_result.rows.groupBy("delivery_id").agg(
            F.count("*").alias("data_rows"),
            F.count_if(~checks.passed()).alias("invalid_rows"),
            F.max("trans_date").alias("latest"),
        )
        fact_counts_df = loaded_df.groupBy("delivery_id").agg(
            F.count("*").alias("new_facts")
        )
        ledger_entries_df = classified_df.join(
            landing_stats_df, "delivery_id", "left"
        ).join(fact_counts_df, "delivery_id", "left")
        record_deliveries(txn, ledger_entries_df.fillna(0, list(COUNT_COLUMNS)))


def read_archived_deliveries(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return delivery metadata and typed rows for the first sheet of each archived workbook.

    If the file name contains no date, the extract date defaults to the day before it was received.
    """
    files_df = tables.read(WORKBOOK_FILES).withColumnRenamed("delivery_id", "sheet")
    first_sheets_df = tables.read(WORKBOOK_ROWS).filter("sheet_no = 1")
    cells_df = first_sheets_df.selectExpr("delivery_id as sheet", "row_id", "cells")
    sheets_df = materialize(describe_sheets(cells_df), "headers")
    fingerprints_df = compute_ordered_fingerprints(
        cells_df, "sheet", "row_id", "to_json(cells)"
    )
    is_workbook = "endswith(lower(file_name), '.xlsx') and not contains(file_name, '/')"
    reason_expr = "if(header_id is null, 'no header', fault)"
    status_expr = f"case when not ({is_workbook}) then 'ignored' when {reason_expr} != '' then 'refused' end"
    extract_date = F.coalesce(
        parse_file_date_column(F.col("file_name")), F.expr("to_date(received_at) - 1")
    )
    deliveries_df = lookup_join(
        lookup_join(files_df, sheets_df, "sheet"), fingerprints_df, "sheet"
    ).select(
        F.col("sheet").alias("delivery_id"),
        "file_name",
        "received_at",
        extract_date.alias("extract_date"),
        F.expr(f"{status_expr} as status"),
        F.expr(f"if({is_workbook}, {reason_expr}, null) as reason"),
        F.expr(
            "concat_ws('/', file_name, string(date1904), fingerprint) as fingerprint"
        ),
    )
    records_df = parse_sheets(
        lookup_join(cells_df, files_df.select("sheet", "date1904"), "sheet"), sheets_df
    )
    return materialize(deliveries_df, "arrivals"), records_df.withColumnRenamed(
        "sheet", "delivery_id"
    )


def delivery_ledger_load(spark: SparkSession, location: str) -> DataFrame:
    """Load the archived workbooks into an empty warehouse and return their statuses and counts.

    Simulates a restart: loads up to the midpoint of the arrival time range, then reruns with all
    deliveries.
    """
    deliveries_df, records_df = read_archived_deliveries(open_tables(spark, location))
    midpoint_df = deliveries_df.selectExpr(
        "min(received_at) + (max(received_at) - min(received_at)) / 2"
    )
    first_batch_df = deliveries_df.filter(
        F.col("received_at") <= instant(midpoint_df.first()[0])
    )
    warehouse = Warehouse.scratch(spark)
    load_deliveries(warehouse, first_batch_df, records_df)
    reopened_warehouse = Warehouse(spark, warehouse.location)
    load_deliveries(reopened_warehouse, deliveries_df, records_df)
    return reopened_warehouse.read(DELIVERIES).select(
        "delivery_id", "file_name", "status", *COUNT_COLUMNS
    )


def _classify_new_deliveries(snapshot: Snapshot, deliveries_df: DataFrame) -> DataFrame:
    """Return the deliveries not yet in the ledger, with their final status."""
    ledger_df = read_active_deliveries(snapshot)
    loaded_fingerprints_df = ledger_df.filter("status = 'loaded'").selectExpr(
        "fingerprint", "true as is_known"
    )
    arrival_rank = F.row_number().over(
        Window.partitionBy("fingerprint").orderBy(*_ARRIVAL_ORDER)
    )
    dedup_status = F.when(F.col("is_known") | (arrival_rank > 1), "repeat").otherwise(
        "loaded"
    )
    pending_df = deliveries_df.join(ledger_df, "delivery_id", "anti")
    return lookup_join(pending_df, loaded_fingerprints_df, "fingerprint").withColumn(
        "status", F.coalesce("status", dedup_status)
    )
