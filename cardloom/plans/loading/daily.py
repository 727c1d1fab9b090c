"""Daily job that loads one extract file into the warehouse and exports the fraud report."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cardloom.plans.fraud.rules import DEFAULT_RULES, RuleConfig
from cardloom.plans.loading.increment import load_extract
from cardloom.plans.loading.ledger import record_unloaded_delivery
from cardloom.plans.loading.reset import reset_warehouse
from cardloom.schema import REPORT
from cardloom.sources.extracts import InvalidExtractError, stat_file, read_extract
from cardloom.sources.replay import FileReplay
from cardloom.sources.report_files import export_report
from cardloom.sources.scratch import new_scratch_path
from cardloom.sources.warehouse import Warehouse, open_tables


def run_daily(
    extract_path: str,
    warehouse: Warehouse,
    report_dir: str,
    rules: RuleConfig = DEFAULT_RULES,
    run_time: datetime | None = None,
    export_as: str = "csv",
    business_date: date | None = None,
) -> str:
    """Load one extract file, record its fraud hits, export the full report and return its path.

    The export is named after ``run_time``, which defaults to the commit time. Rerunning a file is
    therefore idempotent, and completes a previous run that stopped just before its export.
    An invalid file is recorded with its rejection reason and raises ``InvalidExtractError``.
    """
    _, file_info = stat_file(warehouse.spark, extract_path)
    try:
        load_extract(
            warehouse, read_extract(warehouse.spark, extract_path, business_date), rules
        )
    except InvalidExtractError as exc:
        outcome = {"status": "refused", "reason": str(exc)}
        record_unloaded_delivery(
            warehouse, file_info.stamp, file_name=file_info.name, **outcome
        )
        raise
    run_time = run_time or warehouse.snapshot().committed_at
    return export_report(warehouse.read(REPORT), report_dir, run_time, export_as)


def daily_load_report(spark: SparkSession, location: str) -> DataFrame:
    """Replay all archived extracts into a reset scratch warehouse and return the fraud report.

    Each extract is passed to ``run_daily`` as a file. A transaction is loaded if it is valid,
    newer than the watermark and the first with its ID. Only loaded transactions are reported.
    """
    warehouse = Warehouse.scratch(spark)
    reset_warehouse(warehouse)
    report_dir = new_scratch_path(spark, "reports")
    for path in FileReplay.of_extracts(open_tables(spark, location)):
        run_daily(path, warehouse, report_dir)
    return warehouse.read(REPORT)
