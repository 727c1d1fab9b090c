"""Append to the cumulative fraud report daily and export the full report after each run."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.text import build_full_name
from cardloom.functions.times import instant
from cardloom.operators.joins import lookup_join
from cardloom.operators.picking import first_per_key
from cardloom.plans.fraud.rules import is_expired
from cardloom.schema import DELIVERY_ORDER, REPORT
from cardloom.sources.extracts import list_archived_extracts, read_archive
from cardloom.sources.report_files import export_name, export_report, read_csv_exports
from cardloom.sources.scratch import materialize, new_scratch_path
from cardloom.sources.warehouse import Warehouse, open_tables

MORNING_RUN_TIME = time(6, 5, 9)


def append_and_export(
    warehouse: Warehouse, new_hits: DataFrame, report_folder: str, run_time: datetime
) -> str:
    """Append hits to the report (idempotent per ``run_time``) and export the full report."""
    run_id = f"report:{run_time.isoformat()}"
    if not warehouse.has_run(run_id):
        report_rows = new_hits.withColumn("report_dt", instant(run_time))
        with warehouse.transaction(run_id) as txn:
            txn.append(REPORT, report_rows.select(*REPORT.columns))
    return export_report(warehouse.read(REPORT), report_folder, run_time)


def _find_expired_passport_hits(archive: DataFrame) -> DataFrame:
    reportable = archive.dropna(
        subset=[
            "trans_id",
            "trans_date",
            "passport",
            "last_name",
            "first_name",
            "phone",
        ]
    ).select(
        *DELIVERY_ORDER,
        "trans_id",
        is_expired("passport_valid_to").alias("is_hit"),
        F.expr("trans_date as fraud_dt"),
        "passport",
        build_full_name().alias("fio"),
        "phone",
    )
    deduplicated = first_per_key(reportable, ["trans_id"], DELIVERY_ORDER)
    return deduplicated.filter("is_hit").selectExpr(
        "*", "'expired_passport' as fraud_type"
    )


def report_append_export(
    spark: SparkSession,
    location: str,
    report_folder: str | None = None,
    at: time = MORNING_RUN_TIME,
) -> DataFrame:
    """Report each extract's expired-passport hits the next morning and summarize each export.

    The summary is computed from the exported files. Each file contains the full report, so
    ``total_rows`` never decreases, while ``new_rows`` counts only the rows added by that run.
    """
    archive = read_archive(open_tables(spark, location))
    passport_hits = materialize(_find_expired_passport_hits(archive), "hits")
    warehouse = Warehouse.scratch(spark)
    report_folder = report_folder or new_scratch_path(spark, "reports")
    run_structs, paths = [], []
    for extract in list_archived_extracts(archive):
        run_time = datetime.combine(extract.day + timedelta(days=1), at)
        new_hits = passport_hits.filter(F.col("extract_date") == extract.day)
        paths.append(append_and_export(warehouse, new_hits, report_folder, run_time))
        run_structs.append(F.struct(F.lit(export_name(run_time)), instant(run_time)))

    run_array = F.array(*run_structs).cast(
        "array<struct<export_name: string, run_time: timestamp_ntz>>"
    )
    exports = spark.range(1).select(F.inline(run_array))
    export_stats = (
        lookup_join(read_csv_exports(spark, paths), exports, "export_name")
        .groupBy("export_name")
        .agg(
            F.expr("count(1) as total_rows"),
            F.expr("count_if(report_dt = run_time) as new_rows"),
            F.expr("count(distinct passport) as passports"),
            F.expr("max(fraud_dt) as last_fraud_dt"),
        )
    )
    return (
        exports.select("export_name")
        .join(export_stats, "export_name", "left")
        .fillna(0)
    )
