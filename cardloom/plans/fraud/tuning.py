"""Evaluate the fraud rules against confirmed fraud to tune their thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.times import interval_literal
from cardloom.plans.fraud.labels import with_fraud_label
from cardloom.plans.fraud.report import flag_transactions
from cardloom.plans.fraud.rules import DEFAULT_RULES, FRAUD_TYPES, RuleConfig
from cardloom.plans.fraud.single_rules import city_hops
from cardloom.sources.warehouse import open_tables

HOP_LIMITS_MINUTES = (5, 15, 30, 60, 120, 240)


def rule_backtest(
    spark: SparkSession, location: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Compute the precision and recall of each fraud rule.

    A transaction is labeled as fraud if it has any chargeback with the reason ``FRAUD``.
    """
    tables = open_tables(spark, location)
    rule_counts_sql = ", ".join(
        f"('{name}', count_if({name}), count_if({name} and is_fraud))"
        for name in FRAUD_TYPES
    )
    return (
        with_fraud_label(flag_transactions(tables, rules), tables)
        .selectExpr(
            "count_if(is_fraud) as confirmed", f"array({rule_counts_sql}) as per_rule"
        )
        .selectExpr(
            "confirmed", "inline(per_rule) as (fraud_type, hits, confirmed_hits)"
        )
        .selectExpr(
            "* except (confirmed)",
            "try_divide(confirmed_hits, hits) as hit_precision",
            "try_divide(confirmed_hits, confirmed) as hit_recall",
        )
    )


def city_hop_limit_sweep(
    spark: SparkSession,
    location: str,
    limits_minutes: Sequence[int] = HOP_LIMITS_MINUTES,
) -> DataFrame:
    """Count city hops, distinct clients and confirmed fraud hits for each time limit.

    Hops are detected once using the largest limit, then counted conditionally for each limit.
    """
    tables = open_tables(spark, location)
    hops_df = city_hops(
        tables, RuleConfig(hop_limit=timedelta(minutes=max(limits_minutes)))
    )
    count_exprs, total_exprs = [], []
    for limit in limits_minutes:
        is_hit = f"trans_date - prev1.trans_date <= {interval_literal(timedelta(minutes=limit))}"
        count_exprs += [
            F.expr(f"count_if({is_hit}) as hits_{limit}"),
            F.expr(f"count_if({is_hit} and is_fraud) as confirmed_{limit}"),
        ]
        total_exprs.append(
            f"({limit}, sum(hits_{limit}), count_if(hits_{limit} > 0), sum(confirmed_{limit}))"
        )
    return (
        with_fraud_label(hops_df, tables)
        .groupBy("client_id")
        .agg(*count_exprs)
        .selectExpr(f"array({', '.join(total_exprs)}) as per_limit")
        .selectExpr(
            "inline(per_limit) as (limit_minutes, hits, clients, confirmed_hits)"
        )
        .fillna(0)
    )
