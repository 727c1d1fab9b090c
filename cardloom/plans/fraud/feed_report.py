"""Report the fraud hits in an incremental load.

New transactions are evaluated using the values in their extract. The sequence rules also need
each client's transactions from just before the load. The daily job persists these in a small
state table; if that table is missing, they are read from the fact table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.text import build_full_name
from cardloom.functions.times import interval_literal, instant, is_on_days
from cardloom.operators.joins import lookup_join, probably_among
from cardloom.operators.picking import last_per_key
from cardloom.operators.sequence import last_n_per_key
from cardloom.plans.fraud.rules import RuleConfig, hits, with_fraud_flags
from cardloom.plans.star import get_client_transactions
from cardloom.schema import FACTS, REPORT, Table
from cardloom.sources.tables import read_parquet
from cardloom.sources.transaction import Transaction

_RECENT_ACTIVITY = Table(
    "recent_activity",
    {
        "client_id": "string",
        "trans_date": "timestamp_ntz",
        "trans_id": "bigint",
        "city": "string",
        "oper_result": "string",
        "amt": "double",
    },
)
_ACTIVITY_ORDER = ("trans_date", "trans_id", "city", "oper_result", "amt")


def report_on_load(
    txn: Transaction, batch: DataFrame, watermark: datetime | None, rules: RuleConfig
) -> None:
    """Append a daily load's hits and save the activity in the next load's lookback window."""
    # Include the lookback in the table name so runs with different limits do not reuse this state.
    suffix = f"{rules.depth}_within_{rules.horizon.total_seconds():.0f}s"
    state_table = Table(f"{_RECENT_ACTIVITY.name}_{suffix}", _RECENT_ACTIVITY.columns)
    if txn.base.has_table(state_table):
        prior_activity = txn.read(state_table)
    else:
        prior_activity = _read_stored_activity(txn, batch, rules)
    txn.start(
        lambda: _append_hits(txn, _detect_hits(batch, prior_activity, rules), batch)
    )
    if watermark is not None:
        horizon = F.expr(interval_literal(rules.horizon))
        activity = (
            _to_activity(batch).select(*state_table.columns).unionByName(prior_activity)
        )
        recent_activity = activity.filter(
            instant(watermark) - F.col("trans_date") <= horizon
        )
        txn.replace(
            state_table,
            last_n_per_key(
                recent_activity, ["client_id"], _ACTIVITY_ORDER, rules.depth
            ),
        )


def report_on_late_load(txn: Transaction, batch: DataFrame, rules: RuleConfig) -> None:
    """Append hits for late-arriving transactions, which may fall between stored ones.

    A stored transaction that becomes a hit because of a late-arriving predecessor is also
    reported, using its client's latest extract date in the batch.
    """
    stored = _read_stored_activity(txn, batch, rules)
    all_hits = txn.keep(_detect_hits(batch, stored, rules))
    hit_cols = ["client_id", "fraud_type", *_ACTIVITY_ORDER]
    prior_hits = hits(
        with_fraud_flags(_align_stored_activity(stored, batch), _ACTIVITY_ORDER, rules)
    ).select(hit_cols)
    retroactive_hits = (
        all_hits.filter("extract_date is null").select(hit_cols).exceptAll(prior_hits)
    )
    latest_dates = batch.groupBy(F.expr("client as client_id")).agg(
        F.expr("max(extract_date)")
    )
    dated_hits = lookup_join(
        retroactive_hits, latest_dates.toDF("client_id", "extract_date"), "client_id"
    )
    _append_hits(txn, all_hits.select(dated_hits.columns).union(dated_hits), batch)


def invalidate_recent_activity(txn: Transaction) -> None:
    """Drop the recent-activity state tables, which become stale whenever the facts change."""
    for table in txn.base.tables.values():
        if table.name.startswith(_RECENT_ACTIVITY.name):
            txn.drop(table)


def _read_stored_activity(
    txn: Transaction, batch: DataFrame, rules: RuleConfig
) -> DataFrame:
    """Read the batch clients' stored transactions on days within +/- the horizon of the batch."""
    if not txn.base.paths(FACTS):
        return read_parquet(txn.spark, _RECENT_ACTIVITY, [])
    earliest = f"greatest(to_date(trans_date - {interval_literal(rules.horizon)}), date'0001-01-01')"
    latest = f"least(to_date(trans_date + {interval_literal(rules.horizon)}), date'9999-12-31')"
    date_ranges = batch.selectExpr(
        f"{earliest} as first_day", f"{latest} as last_day"
    ).distinct()
    days = {
        row[0]
        for row in date_ranges.selectExpr(
            "explode(sequence(first_day, last_day))"
        ).collect()
    }
    casts = {
        "trans_id": F.expr("try_cast(trans_id as bigint)"),
        "amt": F.expr("double(amt)"),
    }
    in_range = (
        get_client_transactions(txn.base)
        .filter(is_on_days("trans_date", days))
        .withColumns(casts)
    )
    clients = batch.selectExpr("client as client_id").distinct()
    client_activity = lookup_join(
        in_range.select(*_RECENT_ACTIVITY.columns), clients, "client_id", "semi"
    )
    return txn.keep(client_activity)


def _align_stored_activity(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Align stored activity to the batch's activity schema, with null extract and expiry dates."""
    return (
        _to_activity(batch)
        .filter("false")
        .unionByName(stored, allowMissingColumns=True)
    )


def _detect_hits(batch: DataFrame, stored: DataFrame, rules: RuleConfig) -> DataFrame:
    activity = _to_activity(batch).union(_align_stored_activity(stored, batch))
    return hits(with_fraud_flags(activity, _ACTIVITY_ORDER, rules))


def _append_hits(txn: Transaction, detected_hits: DataFrame, batch: DataFrame) -> None:
    """Append report rows for the hits that have an ``extract_date``.

    Contact details come from the client's latest transaction in the same extract, and the report
    time is midnight at the end of the extract date. Few clients have hits, so the batch is
    pre-filtered to avoid sorting and shuffling the other clients' details.
    """
    join_keys = ["client_id", "extract_date"]
    report_rows = txn.keep(
        detected_hits.filter("extract_date is not null").selectExpr(
            *join_keys,
            "trans_date as fraud_dt",
            "fraud_type",
            "cast(extract_date + 1 as timestamp_ntz) as report_dt",
        )
    )
    client_rows = batch.withColumnRenamed("client", "client_id")
    candidate_contacts = probably_among(
        client_rows, report_rows, ", ".join(join_keys)
    ).select(
        *join_keys,
        "trans_date",
        "trans_id",
        "passport",
        build_full_name().alias("fio"),
        "phone",
    )
    contacts = last_per_key(candidate_contacts, join_keys, ["trans_date", "trans_id"])
    txn.append(
        REPORT, lookup_join(report_rows, contacts, join_keys).select(*REPORT.columns)
    )


def _to_activity(df: DataFrame) -> DataFrame:
    """Project extract rows to the activity schema used by the rules."""
    return df.selectExpr(
        "extract_date",
        "client as client_id",
        "trans_date",
        "trans_id",
        "city",
        "oper_result",
        "nanvl(amount, null) as amt",
        "passport_valid_to",
        "account_valid_to as valid_to",
    )
