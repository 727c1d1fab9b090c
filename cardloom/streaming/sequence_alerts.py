"""Streaming alerts for city hops and decline runs, including those that span two extracts.

The state holds each client's last one or two transactions. Rows at or before the client's
watermark from earlier extracts are dropped as late, so an alert never has to be retracted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.money import finite_or_null
from cardloom.operators.constraints import RowChecks
from cardloom.operators.marks import filter_after_key_watermarks
from cardloom.operators.picking import first_per_key
from cardloom.operators.sequence import with_previous
from cardloom.plans.fraud.rules import DEFAULT_RULES, RuleConfig
from cardloom.schema import RECEIVED, Table
from cardloom.sources.extracts import stream_extracts
from cardloom.sources.replay import FileReplay
from cardloom.sources.transaction import Transaction
from cardloom.sources.warehouse import open_tables
from cardloom.streaming.client_state import ClientState, materialize_batch_clients
from cardloom.streaming.runner import StreamJob

_ORDER_COLUMNS = ["trans_date", "trans_id"]
_TRANSACTION_SCHEMA = {
    "row_id": "bigint",
    "trans_id": "bigint",
    "client": "string",
    "trans_date": "timestamp_ntz",
}
CITY_HOP_ALERTS = Table(
    "city_hop_alerts",
    {
        **_TRANSACTION_SCHEMA,
        "city": "string",
        "prev_trans_id": "bigint",
        "prev_date": "timestamp_ntz",
        "prev_city": "string",
    },
)
DECLINE_RUN_ALERTS = Table(
    "decline_run_alerts",
    {
        **_TRANSACTION_SCHEMA,
        "amount": "double",
        "first_trans_id": "bigint",
        "first_date": "timestamp_ntz",
        "first_amount": "double",
    },
)


@dataclass(frozen=True)
class _SequenceAlertRule:
    """An alert rule over a client's last ``depth`` transactions, with its output table.

    ``inputs`` lists the required extract columns. ``compared`` and ``evidence`` map column names
    to SQL expressions: the values the rule compares, and those an alert reports from earlier rows.
    """

    alerts: Table
    rule: Callable[[], Column]
    depth: int
    inputs: list[str]
    compared: dict[str, str]
    evidence: dict[str, str]

    def job(self, name: str) -> StreamJob:
        columns = [*_TRANSACTION_SCHEMA, *self.inputs]
        return StreamJob(name, partial(stream_extracts, columns=columns), self._apply)

    def _apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        required_columns = {
            name: RECEIVED.columns[name]
            for name in (*_TRANSACTION_SCHEMA, *self.inputs)
        }
        state = ClientState(
            Table(f"{self.alerts.name}_state", required_columns),
            _ORDER_COLUMNS,
            self.depth,
        )
        # Avoid dropna: a row with a NaN amount must stay in the sequence so that it breaks a run.
        valid_df = batch_df.filter(RowChecks(RECEIVED, list(required_columns)).passed())
        state_df = state.of(txn, materialize_batch_clients(txn, valid_df))
        on_time_df = filter_after_key_watermarks(valid_df, "client", state_df)
        deduplicated_df = first_per_key(
            on_time_df, ["client", *_ORDER_COLUMNS], ["row_id"]
        )
        combined_df = txn.keep(
            deduplicated_df.unionByName(state_df, allowMissingColumns=True)
        )
        is_new = F.expr("extract_date is not null")
        txn.append(
            state.table,
            state.current(combined_df.filter(is_new).select(*required_columns)),
        )

        rule_input_df = combined_df.withColumns(
            {name: F.expr(sql) for name, sql in self.compared.items()}
        )
        lag_columns = [*_ORDER_COLUMNS, *self.compared]
        lagged_df = with_previous(
            rule_input_df, ["client"], _ORDER_COLUMNS, lag_columns, self.depth
        )
        evidence = (F.expr(sql).alias(name) for name, sql in self.evidence.items())
        txn.append(
            self.alerts,
            lagged_df.filter(self.rule() & is_new).select(*required_columns, *evidence),
        )
        txn.compact(self.alerts)


def city_hop_alerts(rules: RuleConfig = DEFAULT_RULES) -> StreamJob:
    """Build the ``CITY_HOP_ALERTS`` job, which flags transactions too soon after one in another city."""
    return _SequenceAlertRule(
        CITY_HOP_ALERTS,
        rules.city_hop,
        depth=1,
        inputs=["city"],
        compared={"city": "city"},
        evidence={
            "prev_trans_id": "prev1.trans_id",
            "prev_date": "prev1.trans_date",
            "prev_city": "prev1.city",
        },
    ).job("city-hop")


def decline_run_alerts(rules: RuleConfig = DEFAULT_RULES) -> StreamJob:
    """Build the ``DECLINE_RUN_ALERTS`` job, which flags successes after declines of decreasing amounts."""
    run_start = f"prev{rules.depth}"
    return _SequenceAlertRule(
        DECLINE_RUN_ALERTS,
        rules.decline_run,
        rules.depth,
        inputs=["amount", "oper_result"],
        compared={"amt": finite_or_null("amount"), "oper_result": "oper_result"},
        evidence={
            "first_trans_id": f"{run_start}.trans_id",
            "first_date": f"{run_start}.trans_date",
            "first_amount": f"{run_start}.amt",
        },
    ).job("decline-run")


def stream_city_hop(
    spark: SparkSession, location: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Replay the archived extracts with a mid-stream restart and return the city-hop alerts."""
    replay = FileReplay.of_extracts(open_tables(spark, location))
    return city_hop_alerts(rules).replay(replay).read(CITY_HOP_ALERTS)


def stream_decline_run(
    spark: SparkSession, location: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Replay the archived extracts with a mid-stream restart and return the decline-run alerts."""
    replay = FileReplay.of_extracts(open_tables(spark, location))
    return decline_run_alerts(rules).replay(replay).read(DECLINE_RUN_ALERTS)
