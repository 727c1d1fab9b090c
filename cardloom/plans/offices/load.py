"""Load a folder of the offices' raw text files into the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators.constraints import RowChecks
from cardloom.plans.fraud.feed_report import report_on_late_load
from cardloom.plans.fraud.rules import DEFAULT_RULES, RuleConfig
from cardloom.plans.loading.dimensions import upsert_dimensions
from cardloom.plans.loading.facts import append_facts, find_new_transactions
from cardloom.plans.offices.intake import REJECTED_LINES, TYPED_LINES
from cardloom.schema import FACTS, LANDING, REPORT, STAR_TABLES, Table
from cardloom.sources.extracts import parse_file_date_column
from cardloom.sources.office_files import (
    IS_EXTRACT_NAME,
    describe_files,
    list_files,
    parse_lines,
    read_lines,
)
from cardloom.sources.replay import write_office_files
from cardloom.sources.report_files import export_report, read_export
from cardloom.sources.scratch import new_scratch_path
from cardloom.sources.tables import IdRange
from cardloom.sources.transaction import Transaction, WriteResult
from cardloom.sources.warehouse import Warehouse, open_tables

# One row per file delivery; any status other than ``new`` means the file was rejected.
OFFICE_FILES = Table(
    "office_files",
    {
        "file_name": "string",
        "status": "string",
        "data_lines": "bigint",
        "stamp": "bigint",
    },
)
# The fact table with each row's source office file name, null for rows from other sources.
FACTS_WITH_FILE = Table(FACTS.name, {**FACTS.columns, "file_name": "string"})


def load_office_files(
    folder: str,
    warehouse: Warehouse,
    rules: RuleConfig | None = None,
    line_break: str | None = None,
) -> None:
    """Load all unprocessed files in ``folder`` in a single commit.

    Offices deliver on their own schedules, so the central feed's watermark is neither applied nor
    advanced: a transaction is loaded unless its ID already exists. If ``rules`` is given, new
    transactions are evaluated with the surrounding stored ones and hits are appended to the fraud
    report.
    """
    with warehouse.transaction("load-office-files") as txn:
        processed_files = txn.read(OFFICE_FILES).filter("status != 'rolled_back'")
        pending_files = list_files(txn.spark, folder).join(
            processed_files, ["file_name", "stamp"], "anti"
        )
        lines = read_lines(folder, pending_files, line_break)
        landed = _land_valid_lines(
            txn, parse_lines(lines, _register_files(txn, pending_files, lines))
        )
        new_transactions = find_new_transactions(
            landed.rows.select(*TYPED_LINES.columns),
            txn.base,
            IdRange(*landed.figures["ids"]),
            order=("file_name", "line_id"),
        )
        extract_date = F.coalesce(
            parse_file_date_column(F.col("file_name")), F.to_date("trans_date")
        )
        batch = new_transactions.withColumns(
            {"row_id": F.col("line_id"), "extract_date": extract_date}
        )
        loaded = txn.keep(batch)

        append_facts(txn, loaded, "file_name")
        upsert_dimensions(txn, loaded, however_late=True)
        if rules is not None:
            report_on_late_load(txn, loaded, rules)


def run_office_daily(
    folder: str,
    warehouse: Warehouse,
    report_folder: str,
    rules: RuleConfig = DEFAULT_RULES,
    run_time: datetime | None = None,
    export_format: str = "csv",
    line_break: str | None = None,
) -> str:
    """Run the daily office file load, export the fraud report and return the export path."""
    load_office_files(folder, warehouse, rules, line_break)
    run_time = run_time or warehouse.snapshot().committed_at
    return export_report(warehouse.read(REPORT), report_folder, run_time, export_format)


def _register_files(
    txn: Transaction, pending_files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Register and return the pending files. An extract with no lines counts as ``bad_header``."""
    default_status = f"if({IS_EXTRACT_NAME}, 'bad_header', 'ignored')"
    files = (
        pending_files.drop("path")
        .distinct()
        .join(describe_files(lines), "file_name", "left")
    )
    classified = files.withColumn(
        "status", F.expr(f"coalesce(status, {default_status})")
    )
    txn.compact(OFFICE_FILES)
    return txn.append(OFFICE_FILES, classified).result().rows


def _land_valid_lines(txn: Transaction, parsed: DataFrame) -> WriteResult:
    """Land the lines that pass parsing and constraint checks, and quarantine the rest."""
    violations = F.when(
        F.expr("reason is null"), RowChecks.declared(LANDING).violations()
    )
    checked = parsed.withColumn("violations", violations).selectExpr(
        *TYPED_LINES.columns,
        "cell_count",
        "if(reason is null and violations is null, null, line_text) as line_text",
        "coalesce(reason, violations[0].violation) as reason",
        "coalesce(bad_columns, array_join(violations.column_name, ',')) as bad_columns",
    )
    txn.drop(TYPED_LINES)
    conditions = {TYPED_LINES: "reason is null", REJECTED_LINES: "reason is not null"}
    return txn.distribute(checked, conditions, ids=IdRange.aggregate()).result()


def extract_files_to_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Load archived office files into an empty warehouse and return the facts with file names.

    Only the first valid line per ID (ordered by file name and line) is loaded, so a redelivered
    file adds no rows.
    """
    warehouse = Warehouse.scratch(spark)
    folder = write_office_files(open_tables(spark, location))
    load_office_files(folder, warehouse, line_break="\n")
    return warehouse.read(FACTS_WITH_FILE)


def extract_files_to_report(spark: SparkSession, location: str) -> DataFrame:
    """Load the office files into a copy of the warehouse and return the exported fraud report.

    Existing facts provide the history for evaluating new office transactions. They are reported
    themselves only when a new transaction causes them to match a fraud rule.
    """
    tables = open_tables(spark, location)
    warehouse = Warehouse.scratch_copy(tables, STAR_TABLES)
    folder = write_office_files(tables)
    export_path = run_office_daily(
        folder, warehouse, new_scratch_path(spark, "reports"), line_break="\n"
    )
    return read_export(spark, export_path)
