"""Upsert dimensions from extracts and move superseded rows to their history tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardloom.functions.text import concat_attributes
from cardloom.operators.dimensions import (
    apply_extract,
    apply_images,
    apply_late_images,
    get_latest_images,
    build_timeline,
)
from cardloom.operators.joins import union_by_name
from cardloom.operators.marks import filter_after_watermark
from cardloom.plans.loading.staging import advance_watermark, read_watermark
from cardloom.schema import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    DIMENSIONS,
    WATERMARK,
    TERMINALS,
    Dimension,
    Table,
)
from cardloom.sources.extracts import read_archive
from cardloom.sources.tables import Snapshot
from cardloom.sources.transaction import Transaction
from cardloom.sources.warehouse import Warehouse, open_tables

_MERGE_RUN = "merge-dimensions"


def mark_of(dimension: Dimension) -> Table:
    """Return the watermark table used when a dimension is merged independently."""
    return Table(f"meta_{dimension.current.name}", WATERMARK.columns)


def upsert_dimensions(
    txn: Transaction, rows: DataFrame, however_late: bool = False
) -> None:
    """Insert new keys and update changed ones in all four dimensions concurrently.

    With ``however_late``, late-arriving rows never overwrite values from newer rows.
    """
    apply_changes = apply_late_images if however_late else apply_images

    def upsert(dimension: Dimension) -> None:
        existing_df = txn.read(dimension.tracked)
        images_df = get_latest_images(rows, dimension)
        _write_versions(
            txn, dimension, apply_changes(existing_df, images_df, dimension)
        )

    for dimension in DIMENSIONS:
        txn.start(upsert, dimension)


def upsert_from_extract(txn: Transaction, rows: DataFrame) -> None:
    """Upsert all dimensions, like ``upsert_dimensions``, from a single on-time extract."""

    def upsert(dimension: Dimension) -> None:
        _write_versions(
            txn, dimension, apply_extract(txn.read(dimension.tracked), rows, dimension)
        )

    for dimension in DIMENSIONS:
        txn.start(upsert, dimension)


def merge_extracts(
    warehouse: Warehouse,
    archive_df: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    capture_unchanged: bool = False,
) -> None:
    """Merge any number of extracts into the dimensions without modifying the fact table.

    Each dimension has its own watermark, so the merge is idempotent. A key has rows after the
    watermark if and only if its latest row is after it, so only the latest rows are checked.
    """
    with warehouse.transaction(_MERGE_RUN) as txn:
        for dimension in dimensions:
            watermark = read_watermark(txn.base, mark_of(dimension))
            incremental_df = filter_after_watermark(
                get_latest_images(archive_df, dimension),
                watermark,
                delivered=archive_df,
            )
            existing_df = txn.read(dimension.tracked)
            versions_df = apply_images(
                existing_df, incremental_df, dimension, capture_unchanged
            )
            _write_versions(txn, dimension, versions_df)
            advance_watermark(txn, archive_df, mark_of(dimension))


def _write_versions(
    txn: Transaction, dimension: Dimension, versions_df: DataFrame
) -> None:
    """Overwrite the current rows and append superseded rows to the history table in one pass."""
    txn.drop(dimension.current)
    txn.distribute(
        versions_df,
        {
            dimension.current: "end_date is null",
            dimension.history: "end_date is not null",
        },
    )


def _merge_into_scratch_warehouse(
    spark: SparkSession,
    location: str,
    dimensions: Sequence[Dimension],
    with_history: bool,
    capture_unchanged: bool = False,
) -> Snapshot:
    tables = open_tables(spark, location)
    tables_to_copy = [dimension.current for dimension in dimensions]
    if with_history:
        tables_to_copy += [dimension.history for dimension in dimensions]
    warehouse = Warehouse.scratch_copy(tables, tables_to_copy)
    merge_extracts(warehouse, read_archive(tables), dimensions, capture_unchanged)
    return warehouse.snapshot()


def _run_dimension_upsert(
    spark: SparkSession, location: str, dimension: Dimension
) -> DataFrame:
    return _merge_into_scratch_warehouse(
        spark, location, [dimension], with_history=False
    ).read(dimension.current)


def _run_history_capture(
    spark: SparkSession, location: str, dimension: Dimension
) -> DataFrame:
    snapshot = _merge_into_scratch_warehouse(
        spark, location, [dimension], with_history=True
    )
    return snapshot.read_run(dimension.history, _MERGE_RUN)


def dim_clients_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Return a copy of the client dimension with new clients, names, passports and phones upserted.

    Each extract's latest row after the watermark is applied, including nulls. ``create_dt`` and
    ``update_dt`` are the start of the extract's day. The other three dimensions use the same logic.
    """
    return _run_dimension_upsert(spark, location, CLIENTS)


def dim_accounts_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Return a copy of the account dimension with new accounts, renewals and holder changes."""
    return _run_dimension_upsert(spark, location, ACCOUNTS)


def dim_cards_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Return a copy of the card dimension with new cards and account reassignments."""
    return _run_dimension_upsert(spark, location, CARDS)


def dim_terminals_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Return a copy of the terminal dimension with new terminals, types, cities and addresses."""
    return _run_dimension_upsert(spark, location, TERMINALS)


def client_history_capture(spark: SparkSession, location: str) -> DataFrame:
    """Return the client rows superseded by the extracts, with their validity periods.

    A row is valid from its last update (or creation, if never updated) until it is replaced. Inserts
    create no history; reverting to an earlier value does. The other three histories work the same way.
    """
    return _run_history_capture(spark, location, CLIENTS)


def account_history_capture(spark: SparkSession, location: str) -> DataFrame:
    """Return the account rows superseded by the extracts, with their validity periods."""
    return _run_history_capture(spark, location, ACCOUNTS)


def card_history_capture(spark: SparkSession, location: str) -> DataFrame:
    """Return the card rows superseded by the extracts, with their validity periods."""
    return _run_history_capture(spark, location, CARDS)


def terminal_history_capture(spark: SparkSession, location: str) -> DataFrame:
    """Return the terminal rows superseded by the extracts, with their validity periods."""
    return _run_history_capture(spark, location, TERMINALS)


def update_capture_images(spark: SparkSession, location: str) -> DataFrame:
    """Return the before and after images of every update, including no-ops, like a row trigger.

    Each extract overwrites every key it contains with that key's latest row after the watermark.
    ``changed`` distinguishes real updates from no-ops that change detection would skip.
    """
    snapshot = _merge_into_scratch_warehouse(
        spark, location, DIMENSIONS, with_history=True, capture_unchanged=True
    )

    def build_update_images(dimension: Dimension) -> DataFrame:
        history_df = snapshot.read_run(dimension.history, _MERGE_RUN)
        # A run captures at most one row per key and extract, so window partitions stay small.
        version_window = Window.partitionBy(dimension.key).orderBy(
            "is_current", "end_date"
        )
        image_text = concat_attributes(dimension.attributes)
        attributes_struct = F.struct(*dimension.attributes)
        return (
            build_timeline(snapshot.read(dimension.current), history_df)
            .select(
                F.lit(dimension.name).alias("dimension"),
                F.col(dimension.key).alias("dim_key"),
                image_text.alias("old_image"),
                F.lead(image_text).over(version_window).alias("new_image"),
                (
                    attributes_struct != F.lead(attributes_struct).over(version_window)
                ).alias("changed"),
                "start_date",
                "end_date",
            )
            .filter("end_date is not null")
        )

    return union_by_name(map(build_update_images, DIMENSIONS))
