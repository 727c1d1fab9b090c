"""Use fault injection to show that a load that fails partway recovers when rerun."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators.joins import union_by_name
from cardloom.plans.loading.increment import load_extract
from cardloom.schema import DIMENSIONS, FACTS, WATERMARK
from cardloom.sources.extracts import list_archived_extracts, read_archive
from cardloom.sources.tables import Snapshot, read_parquet
from cardloom.sources.warehouse import Warehouse, open_tables

log = logging.getLogger(__name__)

# Maps each snapshot summary metric to the tables whose rows it counts.
_ROW_COUNT_TABLES = {
    "facts": [FACTS],
    **{dimension.name: [dimension.current] for dimension in DIMENSIONS},
    "history_rows": [dimension.history for dimension in DIMENSIONS],
}


class InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a failed load."""


def fail_before_facts(step: str) -> None:
    """Fail a load between the dimension and fact steps when used as its ``on_step`` callback."""
    if step == "facts":
        raise InjectedFailure("stopped between the dimensions and the facts")


def summarize_snapshots(
    spark: SparkSession, snapshots: dict[date, Snapshot]
) -> DataFrame:
    """Return each snapshot's watermark and row counts, read from data files, not commit metadata."""

    def read_labeled_rows(
        extract_date: date | None, metric: str, paths: list[str]
    ) -> DataFrame:
        """Read files with the watermark schema, so other tables yield nulls and cost only a count."""
        labels = {
            "extract_date": F.lit(extract_date).cast("date"),
            "figure": F.lit(metric),
        }
        return read_parquet(spark, WATERMARK, paths).withColumns(labels)

    labeled_dfs = [read_labeled_rows(None, "mark", [])]
    for extract_date, snapshot in snapshots.items():
        for metric, tables in {"mark": [WATERMARK], **_ROW_COUNT_TABLES}.items():
            paths = [path for table in tables for path in snapshot.paths(table)]
            labeled_dfs.append(read_labeled_rows(extract_date, metric, paths))
    counts = (
        F.expr(f"count_if(figure = '{metric}') as {metric}")
        for metric in _ROW_COUNT_TABLES
    )
    return (
        union_by_name(labeled_dfs)
        .groupBy("extract_date")
        .agg(F.expr("max(max_date) as max_date"), *counts)
    )


def load_restart_recovery(spark: SparkSession, location: str) -> DataFrame:
    """Fail the last load partway, restart the job, and summarize the snapshot after each extract.

    Only the warehouse location carries over to the restarted job. The result matches that of an
    uninterrupted run.
    """
    extracts = list_archived_extracts(read_archive(open_tables(spark, location)))
    warehouse = Warehouse.scratch(spark)
    try:
        for extract in extracts:
            on_step = fail_before_facts if extract is extracts[-1] else log.debug
            load_extract(warehouse, extract, on_step=on_step)
    except InjectedFailure as exc:
        log.warning("the load of %s failed: %s", extracts[-1].name, exc)

    restarted_warehouse = Warehouse(spark, warehouse.location)
    for extract in extracts:
        load_extract(restarted_warehouse, extract)
    versions = enumerate(extracts, start=1)
    return summarize_snapshots(
        spark,
        {
            extract.day: restarted_warehouse.snapshot(version)
            for version, extract in versions
        },
    )
