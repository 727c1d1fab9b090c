"""Streaming aggregates that accept late data: hourly terminal totals and client expiry alerts.

Each job appends its processed rows to a state table, so redelivered rows are not counted twice.
The aggregates are stored by day, and a batch overwrites only the days for which it has new rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.money import round_to_cents, total, traffic_aggregates
from cardloom.functions.times import hour_start, is_on_days
from cardloom.operators.joins import lookup_join
from cardloom.plans.fraud.rules import EXPIRY_RULES, hits, with_expiry_flags
from cardloom.plans.loading.facts import find_new_transactions
from cardloom.plans.star import card_holders
from cardloom.schema import FACTS, Table
from cardloom.sources.extracts import stream_extracts, stream_facts
from cardloom.sources.replay import FileReplay
from cardloom.sources.tables import Tables
from cardloom.sources.transaction import Transaction
from cardloom.sources.warehouse import open_tables
from cardloom.streaming.runner import StreamJob

TERMINAL_HOURS = Table(
    "terminal_hours",
    {
        "terminal": "string",
        "hour_start": "timestamp_ntz",
        "transactions": "bigint",
        "rejected": "bigint",
        "success_amt": "decimal(38,2)",
    },
)
EXPIRY_ALERTS = Table(
    "expiry_alerts",
    {
        "client_id": "string",
        "fraud_type": "string",
        "fraud_day": "date",
        "hits": "bigint",
        "first_date": "timestamp_ntz",
        "last_date": "timestamp_ntz",
    },
)
_TERMINAL_HOURS_STATE = Table("terminal_hours_state", {"trans_id": "string"})
_EXPIRY_ALERTS_STATE = Table("expiry_alerts_state", FACTS.columns)

_DISTINCT_DATES_EXPR = "collect_set(to_date(trans_date))"


def terminal_hours() -> StreamJob:
    """Build the job that incrementally updates ``TERMINAL_HOURS`` from a stream of extracts."""
    columns = ["trans_id", "trans_date", "terminal", "amount", "oper_result"]
    return StreamJob(
        "terminal-hours",
        partial(stream_extracts, columns=columns),
        _update_terminal_hours,
    )


def _update_terminal_hours(txn: Transaction, rows: DataFrame) -> None:
    valid_df = rows.dropna(subset=["trans_id", "trans_date", "terminal"])
    new_df = find_new_transactions(
        valid_df, txn.base, stored=_TERMINAL_HOURS_STATE
    ).select(
        F.expr("string(trans_id) as trans_id"),
        "trans_date",
        "terminal",
        round_to_cents("amount").alias("amt"),
        "oper_result",
    )
    append_result = txn.append(
        _TERMINAL_HOURS_STATE, new_df, days=F.expr(_DISTINCT_DATES_EXPR)
    ).result()
    affected_days = append_result.figures["days"]
    totals_df = (
        append_result.rows.groupBy(
            "terminal", hour_start("trans_date").alias("hour_start")
        )
        .agg(*traffic_aggregates())
        .unionByName(txn.base.read_days(TERMINAL_HOURS, affected_days))
        .groupBy("terminal", "hour_start")
        .agg(
            F.expr("sum(transactions) as transactions"),
            F.expr("sum(rejected) as rejected"),
            total("success_amt").alias("success_amt"),
        )
    )
    txn.append_by_day(TERMINAL_HOURS, totals_df, "hour_start", replacing=affected_days)
    txn.compact(_TERMINAL_HOURS_STATE)


def expiry_alerts(dimensions: Tables) -> StreamJob:
    """Build the job that updates ``EXPIRY_ALERTS`` from a stream of facts joined to ``dimensions``."""
    process_batch = partial(
        _update_expiry_alerts, card_holders(dimensions, *EXPIRY_RULES.values())
    )
    return StreamJob("expiry-alerts", stream_facts, process_batch)


def _update_expiry_alerts(
    holders: DataFrame, txn: Transaction, facts: DataFrame
) -> None:
    expired_df = (
        with_expiry_flags(lookup_join(facts, holders, "card_num", "inner"))
        .filter(" or ".join(EXPIRY_RULES))
        .select(*FACTS.columns, "client_id", *EXPIRY_RULES)
        .distinct()
    )
    batch_days = facts.selectExpr(_DISTINCT_DATES_EXPR).first()[0]
    state_df = txn.read(_EXPIRY_ALERTS_STATE).filter(
        is_on_days("trans_date", batch_days)
    )
    row_struct = f"struct({', '.join(FACTS.columns)})"
    new_df = expired_df.join(
        state_df.selectExpr(f"{row_struct} as known"),
        F.expr(f"{row_struct} = known"),
        "anti",
    )
    append_result = txn.append(
        _EXPIRY_ALERTS_STATE, new_df, days=F.expr(_DISTINCT_DATES_EXPR)
    ).result()
    affected_days = append_result.figures["days"]
    alerts_df = (
        hits(append_result.rows, list(EXPIRY_RULES))
        .selectExpr(
            "client_id",
            "fraud_type",
            "to_date(trans_date) as fraud_day",
            "1L as hits",
            "trans_date as first_date",
            "trans_date as last_date",
        )
        .unionByName(txn.base.read_days(EXPIRY_ALERTS, affected_days))
        .groupBy("client_id", "fraud_type", "fraud_day")
        .agg(
            F.expr("sum(hits) as hits"),
            F.expr("min(first_date) as first_date"),
            F.expr("max(last_date) as last_date"),
        )
    )
    txn.append_by_day(EXPIRY_ALERTS, alerts_df, "fraud_day", replacing=affected_days)
    txn.compact(_EXPIRY_ALERTS_STATE)


def stream_terminal_hours(spark: SparkSession, location: str) -> DataFrame:
    """Replay the extracts and return transactions, declines and turnover per terminal and hour.

    Only the first delivery of each id is counted, in its event-time hour, however late it arrives.
    """
    replay = FileReplay.of_extracts(open_tables(spark, location))
    return terminal_hours().replay(replay).read(TERMINAL_HOURS)


def stream_expiry_alerts(
    spark: SparkSession, location: str, files: int = 3
) -> DataFrame:
    """Replay the stored facts in ``files`` files and return one alert per client, expiry rule and day.

    Each alert has the hit count and the first and last hit timestamps. The result is independent
    of arrival order.
    """
    tables = open_tables(spark, location)
    return (
        expiry_alerts(tables)
        .replay(FileReplay.of_facts(tables, files))
        .read(EXPIRY_ALERTS)
    )
