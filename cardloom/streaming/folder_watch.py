"""Watch a folder and run the daily job on each extract that arrives.

Spark's file source processes each path only once and skips hidden files, so it would miss a
corrected file. Instead, the folder is listed and checked against the delivery ledger for new files.
"""

from __future__ import annotations

import logging
import time
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.plans.fraud.rules import DEFAULT_RULES, RuleConfig
from cardloom.plans.loading.daily import run_daily
from cardloom.plans.loading.increment import is_load_run
from cardloom.plans.loading.ledger import read_active_deliveries
from cardloom.schema import REPORT
from cardloom.sources.extracts import (
    InvalidExtractError,
    is_extract_name,
    parse_file_date,
    read_extract,
)
from cardloom.sources.filesystem import FileEntry, Folder
from cardloom.sources.replay import FileReplay
from cardloom.sources.report_files import export_report
from cardloom.sources.scratch import new_scratch_path
from cardloom.sources.warehouse import Warehouse, open_tables

log = logging.getLogger(__name__)


def watch_folder(
    folder: str,
    warehouse: Warehouse,
    report_folder: str,
    rules: RuleConfig = DEFAULT_RULES,
    poll_interval: timedelta | None = None,
    export_as: str = "csv",
) -> None:
    """Run the load, fraud report and export once for each new extract file, oldest first.

    Polls every ``poll_interval``; if it is None, processes the available files and returns. Each
    file is committed separately, so a restart resumes from the first unfinished one. Rejected files
    are recorded and do not block the others. Subfolders and other file types are ignored.
    """
    snapshot = warehouse.snapshot()
    if is_load_run(next(reversed(snapshot.runs), "")):
        export_report(
            snapshot.read(REPORT), report_folder, snapshot.committed_at, export_as
        )
    while True:
        for path in _find_new_extracts(Folder(warehouse.spark, folder), warehouse):
            try:
                run_daily(path, warehouse, report_folder, rules, export_as=export_as)
            except InvalidExtractError as error:
                log.warning("%s is refused: %s", path, error)
        if poll_interval is None:
            return
        time.sleep(poll_interval.total_seconds())


def folder_watch_report(spark: SparkSession, location: str) -> DataFrame:
    """Replay archived extracts into a watched folder with restarts and return the fraud report."""
    files = FileReplay.of_extracts(open_tables(spark, location))
    warehouse = Warehouse.scratch(spark)
    report_folder = new_scratch_path(spark, "reports")
    for _ in files:
        watch_folder(files.inbox, Warehouse(spark, warehouse.location), report_folder)
    return warehouse.read(REPORT)


def _find_new_extracts(folder: Folder, warehouse: Warehouse) -> list[str]:
    """Return the paths of extracts not in the ledger, sorted by business date and arrival time."""

    def sort_key(file: FileEntry) -> tuple:
        try:
            path = f"{folder.path}/{file.name}"
            business_date = (
                parse_file_date(file.name) or read_extract(warehouse.spark, path).day
            )
        except InvalidExtractError:
            business_date = date.min
        return business_date, file.modified, file.name

    pending_files = {
        file.stamp: file for file in folder.entries() if is_extract_name(file.name)
    }
    deliveries_df = read_active_deliveries(warehouse.snapshot()).select("delivery_id")
    for row in deliveries_df.filter(
        F.col("delivery_id").isin(list(pending_files))
    ).collect():
        pending_files.pop(row.delivery_id, None)
    return [
        f"{folder.path}/{file.name}"
        for file in sorted(pending_files.values(), key=sort_key)
    ]
