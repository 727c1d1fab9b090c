"""Read and write CSV and Excel exports of the fraud report, named by run timestamp."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.schema import REPORT
from cardloom.sources.filesystem import Folder, literal_path
from cardloom.sources.workbooks import read_workbooks, write_workbooks

EXPORT_TYPES = ("csv", "xlsx")

# Preserve whitespace, quotes and line breaks in names and phone numbers on a round trip.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_name(run_time: datetime) -> str:
    """Return a name such as ``report_2024-03-02_6-5-9``; time fields are not zero-padded."""
    return f"report_{run_time:%Y-%m-%d}_{run_time.hour}-{run_time.minute}-{run_time.second}"


def export_report(
    report: DataFrame, report_folder: str, run_time: datetime, file_type: str = "csv"
) -> str:
    """Export the full report and return its path. An existing export is left unchanged.

    The export is a folder of part files, each with a header, so tasks can write it in parallel.
    It is written to a temporary path and renamed once complete.
    """
    if file_type not in EXPORT_TYPES:
        raise ValueError(
            f"a report is exported as one of {EXPORT_TYPES}, not as {file_type!r}"
        )
    folder = Folder(report.sparkSession, report_folder)
    name = f"{export_name(run_time)}.{file_type}"
    if not folder.holds(name):
        temp_path = f"{folder.path}/_draft-{uuid.uuid4().hex}"
        df = report.select(*REPORT.columns)
        if file_type == "xlsx":
            write_workbooks(df, temp_path)
        else:
            df.write.options(**_CSV_OPTIONS).csv(temp_path)
        folder.publish(temp_path, name)
    return f"{folder.path}/{name}"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a single CSV or Excel export."""
    if path.endswith(".xlsx"):
        return read_workbooks(spark, path, REPORT.columns).select(*REPORT.columns)
    return read_csv_exports(spark, [path]).select(*REPORT.columns)


def read_csv_exports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read CSV exports, adding an ``export_name`` column that identifies each row's source."""
    reader = spark.read.schema(REPORT.ddl).options(**_CSV_OPTIONS)
    name = F.expr(
        "substring_index(substring_index(_metadata.file_path, '/', -2), '.csv/', 1)"
    )
    return reader.csv([literal_path(path) for path in paths]).withColumn(
        "export_name", name
    )
