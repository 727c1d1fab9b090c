"""Landing, watermark-based incremental staging and recovery of late-arriving rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardloom.functions.times import instant, seconds_between
from cardloom.operators.constraints import single_violation
from cardloom.operators.joins import lookup_join, union_by_name
from cardloom.operators.marks import IS_AFTER_WATERMARK, with_watermarks
from cardloom.operators.picking import first_per_key
from cardloom.plans.loading.facts import quarantine_new_rows
from cardloom.schema import DELIVERY_ORDER, LANDING, WATERMARK, STAGING, Table
from cardloom.sources.extracts import (
    Extract,
    list_archived_extracts,
    read_archive,
    read_extract,
)
from cardloom.sources.replay import FileReplay
from cardloom.sources.scratch import materialize
from cardloom.sources.tables import IdRange, Snapshot
from cardloom.sources.transaction import Transaction, WriteResult
from cardloom.sources.warehouse import Warehouse, open_tables

LOOKBACK = timedelta(hours=48)


@dataclass(frozen=True)
class StagedBatch:
    """One extract's staged rows, with their row count, ID range and the updated watermark."""

    rows: DataFrame
    count: int
    ids: IdRange
    mark: datetime | None


def read_watermark(snapshot: Snapshot, table: Table = WATERMARK) -> datetime | None:
    """Return the stored watermark, or None before the first load."""
    return snapshot.read(table).first().max_date if snapshot.row_count(table) else None


def advance_watermark(
    txn: Transaction, df: DataFrame, table: Table = WATERMARK
) -> None:
    """Advance the watermark to the latest ``trans_date`` in ``df``; it never moves backwards."""
    timestamps = df.selectExpr("trans_date as max_date").unionByName(txn.read(table))
    txn.replace(table, timestamps.selectExpr("max(max_date) as max_date"))


def land(txn: Transaction, extract: Extract) -> WriteResult:
    """Overwrite the landing table with an extract, without validation."""
    return txn.replace(LANDING, extract.rows).result()


def stage(
    txn: Transaction, df: DataFrame, ignore_watermark: bool = False
) -> StagedBatch:
    """Overwrite staging with an extract's rows newer than the watermark, then advance it."""
    watermark = None if ignore_watermark else read_watermark(txn.base)
    new_rows = df.withColumn("mark", instant(watermark)).filter(IS_AFTER_WATERMARK)
    result = txn.replace(STAGING, new_rows, latest=F.max("trans_date")).result()
    advance_watermark(txn, result.rows)
    stats = result.figures
    return StagedBatch(
        result.rows, stats["rows"], IdRange(*stats["ids"]), stats["latest"] or watermark
    )


def recover_late_rows(
    warehouse: Warehouse, archive: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Stage late-arriving first deliveries that are at most ``lookback`` behind the watermark.

    Older rows are quarantined. Return all late rows with ``mark``, ``seconds_behind``
    and ``recovered``.
    """
    # Deduplicate on just three columns so that only the few late rows are shuffled in full.
    non_null = archive.dropna(subset=["trans_id", "trans_date"])
    earliest = first_per_key(
        non_null.select("trans_id", *DELIVERY_ORDER), ["trans_id"], DELIVERY_ORDER
    )
    late_rows = (
        lookup_join(
            with_watermarks(archive).filter("trans_date <= mark"),
            earliest,
            earliest.columns,
            "semi",
        )
        .withColumn("seconds_behind", seconds_between("trans_date", "mark"))
        .selectExpr("*", f"seconds_behind <= {lookback.total_seconds()} as recovered")
    )
    late_rows = materialize(late_rows, "late-rows")
    with warehouse.transaction("recover-late") as txn:
        txn.replace(STAGING, late_rows.filter("recovered"))
        violation = single_violation("trans_date", "too_late")
        quarantine_new_rows(
            txn, late_rows.filter("not recovered").withColumn("violations", violation)
        )
    return late_rows


def landing_replace(spark: SparkSession, location: str) -> DataFrame:
    """Replay the archived extracts and return the landing table, which holds only the latest.

    Landing enforces no constraints, so invalid rows can be inspected as received.
    """
    warehouse = Warehouse.scratch(spark)
    for path in FileReplay.of_extracts(open_tables(spark, location)):
        extract = read_extract(spark, path)
        with warehouse.transaction(f"land:{extract.name}") as txn:
            land(txn, extract)
    return warehouse.read(LANDING)


def increment_staging(spark: SparkSession, location: str) -> DataFrame:
    """Stage each extract in order and return the staged rows with the watermark applied to them.

    A row is staged if it is strictly newer than all rows in earlier extracts. This drops the
    evening overlap between extracts, but also late-arriving rows; see ``increment_mark_ledger``.
    """
    archive = read_archive(open_tables(spark, location))
    warehouse = Warehouse.scratch(spark)
    staged = [archive.withColumn("mark", instant(None)).filter("false")]
    for extract in list_archived_extracts(archive):
        with warehouse.transaction(f"stage:{extract.name}") as txn:
            staged.append(stage(txn, extract.rows).rows)
    return union_by_name(staged).select(
        "row_id", "extract_date", "trans_id", "trans_date", "mark"
    )


def increment_mark_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Return the watermark before and after each extract, with row counts by outcome.

    A row filtered out by the watermark is ``resent`` (a harmless duplicate) if an earlier extract
    had its ID. Otherwise it is ``late``, and strict watermark filtering loses it.
    """
    counts_by_id = (
        with_watermarks(read_archive(open_tables(spark, location)))
        .groupBy("trans_id", "extract_date", "mark")
        .agg(
            F.expr("max(trans_date) as latest"),
            F.expr("count(1) as landed"),
            F.expr("count_if(trans_date is null) as undated"),
            F.expr(f"count_if({IS_AFTER_WATERMARK}) as staged"),
            F.expr("count_if(trans_date <= mark) as held"),
        )
        .withColumn(
            "first_seen", F.min("extract_date").over(Window.partitionBy("trans_id"))
        )
    )
    is_resent = "trans_id is not null and first_seen < extract_date"
    return counts_by_id.groupBy("extract_date", F.col("mark").alias("mark_before")).agg(
        F.expr("max(greatest(mark, latest)) as mark_after"),
        F.expr("sum(landed) as landed"),
        F.expr("sum(undated) as undated"),
        F.expr("sum(staged) as staged"),
        F.expr(f"sum(if({is_resent}, held, 0)) as resent"),
        F.expr(f"sum(if({is_resent}, 0, held)) as late"),
    )


def increment_late_recovery(
    spark: SparkSession, location: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return late-arriving transactions and whether each was recovered.

    Only each ID's first delivery is considered. It is recovered if it is at most ``lookback``
    behind the watermark.
    """
    archive = read_archive(open_tables(spark, location))
    return recover_late_rows(Warehouse.scratch(spark), archive, lookback).select(
        "trans_id",
        "row_id",
        "extract_date",
        "trans_date",
        "mark",
        "seconds_behind",
        "recovered",
    )
