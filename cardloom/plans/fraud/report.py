"""Build the fraud report and investigator views from the fact table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardloom.functions.money import total
from cardloom.functions.text import matches_fully
from cardloom.functions.times import interval_literal, instant, time_bucket
from cardloom.operators.constraints import RowChecks
from cardloom.operators.joins import lookup_join, union_by_name
from cardloom.plans.fraud.rules import (
    DEFAULT_RULES,
    EXPIRY_RULES,
    FRAUD_TYPES,
    RuleConfig,
    hits,
    with_fraud_flags,
)
from cardloom.plans.history.as_of import join_dimensions_as_of
from cardloom.plans.star import (
    FACT_ORDER,
    get_client_transactions,
    clients,
    transactions,
)
from cardloom.schema import FACTS, REPORT, VIOLATIONS, Table
from cardloom.sources.scratch import materialize
from cardloom.sources.tables import Tables
from cardloom.sources.warehouse import Warehouse, open_tables

DEFAULT_RUN_TIME = datetime(2024, 3, 1)
CASE_GAP = timedelta(hours=24)

QUARANTINED_HITS = Table(
    "quarantined_hits",
    {**REPORT.columns, "client_id": "string", "trans_id": "string", **VIOLATIONS},
)
_HIT_TABLES = (REPORT, QUARANTINED_HITS)


def flag_transactions(tables: Tables, rules: RuleConfig) -> DataFrame:
    """Return transactions that join to a client, with a flag per rule using current dimensions."""
    activity = materialize(
        get_client_transactions(tables, *EXPIRY_RULES.values()), "activity"
    )
    return with_fraud_flags(activity, FACT_ORDER, rules).select(
        "client_id", "trans_id", "trans_date", "amt", *FRAUD_TYPES
    )


def _get_hits_with_contact(tables: Tables, rules: RuleConfig) -> DataFrame:
    """Join contact details to the hits only, to avoid shuffling them with every fact row."""
    return lookup_join(
        hits(flag_transactions(tables, rules)), clients(tables), "client_id"
    )


def build_report(
    tables: Tables,
    warehouse: Warehouse,
    run_time: datetime | None,
    rules: RuleConfig = DEFAULT_RULES,
) -> None:
    """Append all hits in ``tables`` to the warehouse's report (idempotent per ``run_time``).

    If ``run_time`` is None, only hits not already recorded are appended, using the current time.
    Hits whose client lacks a valid passport number, name or phone are quarantined instead.
    """
    run_id = f"report:{run_time.isoformat() if run_time else 'new-hits'}"
    if run_time and warehouse.has_run(run_id):
        return
    is_numeric = matches_fully("passport_num", "[0-9]{1,18}")
    report_rows = _get_hits_with_contact(tables, rules).select(
        F.expr("trans_date as fraud_dt"),
        F.expr(f"bigint(if({is_numeric}, passport_num, null)) as passport"),
        "fio",
        "phone",
        "fraud_type",
        instant(run_time or datetime.now()).alias("report_dt"),
        "client_id",
        "trans_id",
    )
    validated = report_rows.withColumn(
        "violations", RowChecks(REPORT, REPORT.required).violations()
    )
    with warehouse.transaction(run_id) as txn:
        if run_time is None:
            hit_key = "struct(fraud_dt, fraud_type, passport)"
            existing_keys = (
                txn.read(table).selectExpr(f"{hit_key} as known")
                for table in _HIT_TABLES
            )
            validated = validated.join(
                union_by_name(existing_keys), F.expr(f"{hit_key} = known"), "anti"
            )
        txn.distribute(
            validated,
            {REPORT: "violations is null", QUARANTINED_HITS: "violations is not null"},
        )


def fraud_report(
    spark: SparkSession,
    location: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: RuleConfig = DEFAULT_RULES,
) -> DataFrame:
    """Return the hits for all four rules in the fact table, with client contact details.

    Exact duplicate facts count once, and a transaction appears once for each rule it triggers.
    """
    warehouse = Warehouse.scratch(spark)
    build_report(open_tables(spark, location), warehouse, run_time, rules)
    return warehouse.read(REPORT)


def fraud_report_as_of(
    spark: SparkSession, location: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Return hits using the cardholder, expiry dates and city as of each transaction.

    Unlike the report on current dimensions, this detects expired passports that were later renewed
    and does not attribute a previous cardholder's transactions to the current one.
    """
    tables = open_tables(spark, location)
    expiry_cols = EXPIRY_RULES.values()
    activity = (
        join_dimensions_as_of(transactions(tables), tables)
        .filter("has_client")
        .withColumnRenamed("terminal_city", "city")
        .select(
            *FACTS.columns, "client_id", "passport_num", "phone", "city", *expiry_cols
        )
    )
    return hits(
        with_fraud_flags(materialize(activity, "activity"), FACT_ORDER, rules)
    ).selectExpr(
        "trans_id",
        "trans_date as fraud_dt",
        "card_num",
        "fraud_type",
        "client_id",
        "passport_num",
        "phone",
    )


def report_summary(
    spark: SparkSession, location: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Aggregate hits, passports and amounts by rule and day, with per-rule subtotals (null day)."""
    return (
        _get_hits_with_contact(open_tables(spark, location), rules)
        .selectExpr(
            "fraud_type", "to_date(trans_date) as fraud_day", "passport_num", "amt"
        )
        .groupingSets(
            [["fraud_type", "fraud_day"], ["fraud_type"]], "fraud_type", "fraud_day"
        )
        .agg(
            F.expr("count(1) as hits"),
            F.expr("count(distinct passport_num) as passports"),
            total("amt").alias("total_amt"),
        )
    )


def fraud_cases(
    spark: SparkSession,
    location: str,
    rules: RuleConfig = DEFAULT_RULES,
    gap: timedelta = CASE_GAP,
) -> DataFrame:
    """Sessionize each client's hits into cases, splitting where hits are more than ``gap`` apart.

    Hits in the same time bucket of width ``gap`` always belong to one case. They are
    pre-aggregated, so each client's window has one row per bucket regardless of the hit count.
    """
    bucket_totals = (
        flag_transactions(open_tables(spark, location), rules)
        .filter(" or ".join(FRAUD_TYPES))
        .groupBy("client_id", time_bucket("trans_date", gap))
        .agg(
            F.expr("min(trans_date) as opened_at"),
            F.expr("max(trans_date) as closed_at"),
            total("amt").alias("amt"),
            *(
                F.expr(f"count_if({fraud_type}) as {fraud_type}")
                for fraud_type in FRAUD_TYPES
            ),
        )
    )
    client_window = Window.partitionBy("client_id").orderBy("opened_at")
    exceeds_gap = F.expr(f"opened_at - last_hit > {interval_literal(gap)}")
    labels = ", ".join(
        f"if(sum({name}) > 0, '{name}', null)" for name in sorted(FRAUD_TYPES)
    )
    return (
        bucket_totals.withColumn("last_hit", F.lag("closed_at").over(client_window))
        .withColumn("case_no", F.count_if(exceeds_gap).over(client_window))
        .groupBy("client_id", "case_no")
        .agg(
            F.expr("min(opened_at) as opened_at"),
            F.expr("max(closed_at) as closed_at"),
            F.expr(f"sum({' + '.join(FRAUD_TYPES)}) as hits"),
            F.expr(f"concat_ws(',', {labels}) as fraud_types"),
            total("amt").alias("total_amt"),
        )
        .drop("case_no")
    )
