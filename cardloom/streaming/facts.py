"""Append streamed transactions to the fact table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardloom.operators.constraints import RowChecks
from cardloom.plans.loading.facts import (
    append_facts,
    drop_dimension_columns,
    find_new_transactions,
)
from cardloom.schema import FACTS, LANDING, QUARANTINE, Table
from cardloom.sources.extracts import stream_extracts
from cardloom.sources.replay import FileReplay
from cardloom.sources.transaction import Transaction
from cardloom.sources.warehouse import open_tables
from cardloom.streaming.runner import StreamJob

# The fact table schema plus the date of each streamed row's source extract.
FACTS_WITH_EXTRACT = Table(FACTS.name, {**FACTS.columns, "extract_date": "date"})


def _append_facts(txn: Transaction, rows: DataFrame) -> None:
    valid_df, invalid_df = RowChecks(LANDING, ("trans_id", "trans_date", "card")).split(
        rows
    )
    txn.append(QUARANTINE, invalid_df)
    append_facts(
        txn,
        find_new_transactions(drop_dimension_columns(valid_df), txn.base),
        "extract_date",
    )
    txn.compact(QUARANTINE)
    txn.compact(FACTS)


def fact_ingest() -> StreamJob:
    """Build the job that stores each transaction's first valid record, however late it arrives.

    Subsequent duplicates are dropped.
    """
    return StreamJob("fact-ingest", stream_extracts, _append_facts)


def stream_fact_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Stream the archived extracts, restarting once, and return the resulting fact table.

    Rows missing an ID, timestamp or card are quarantined. No rows are dropped for arriving late.
    """
    files = FileReplay.of_extracts(open_tables(spark, location))
    return fact_ingest().replay(files).read(FACTS_WITH_EXTRACT)
