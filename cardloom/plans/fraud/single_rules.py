"""Run individual fraud rules on the fact table, with supporting evidence for investigators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.times import seconds_between
from cardloom.operators.sequence import with_previous
from cardloom.plans.fraud.rules import DEFAULT_RULES, RuleConfig, is_expired
from cardloom.plans.star import (
    FACT_ORDER,
    get_client_transactions,
    transactions,
    with_cardholder,
)
from cardloom.schema import FACTS
from cardloom.sources.scratch import materialize
from cardloom.sources.tables import Tables
from cardloom.sources.warehouse import open_tables


def _find_transactions_after_expiry(
    tables: Tables, id_col: str, expiry_col: str
) -> DataFrame:
    """Find post-expiry transactions, deduplicating after the filter to shuffle only the hits."""
    evidence_cols = ("client_id", id_col, expiry_col)
    return (
        with_cardholder(tables.read(FACTS), tables, id_col, expiry_col)
        .filter(is_expired(expiry_col))
        .select(*FACTS.columns, *evidence_cols)
        .distinct()
        .selectExpr(
            "trans_id",
            "trans_date",
            "card_num",
            "amt",
            *evidence_cols,
            f"date_diff(to_date(trans_date), {expiry_col}) as days_expired",
        )
    )


def _with_previous_transactions(
    activity: DataFrame, depth: int, *lag_cols: str
) -> DataFrame:
    materialized = materialize(activity, "activity")
    return with_previous(
        materialized, ["client_id"], FACT_ORDER, ["trans_date", *lag_cols], depth
    )


def city_hops(tables: Tables, rules: RuleConfig) -> DataFrame:
    """Return city-hop transactions, each with the previous transaction in ``prev1``."""
    sequenced = _with_previous_transactions(
        get_client_transactions(tables), 1, "trans_id", "city"
    )
    return sequenced.filter(rules.city_hop())


def rule_expired_passport(spark: SparkSession, location: str) -> DataFrame:
    """Return transactions made after the cardholder's current passport expired."""
    return _find_transactions_after_expiry(
        open_tables(spark, location), "passport_num", "passport_valid_to"
    )


def rule_expired_account(spark: SparkSession, location: str) -> DataFrame:
    """Return transactions made after the card's current account expired."""
    return _find_transactions_after_expiry(
        open_tables(spark, location), "account_num", "valid_to"
    )


def rule_city_hop(
    spark: SparkSession, location: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Return transactions in a different city within ``hop_limit`` of the client's previous one.

    The previous transaction may be on any of the client's cards. A transaction at an unknown
    terminal stays in the sequence but cannot be the origin or destination of a hop.
    """
    return city_hops(open_tables(spark, location), rules).select(
        "client_id",
        "trans_id",
        "trans_date",
        "card_num",
        "city",
        F.col("prev1.trans_id").alias("prev_trans_id"),
        F.col("prev1.trans_date").alias("prev_date"),
        F.col("prev1.city").alias("prev_city"),
        seconds_between("prev1.trans_date", "trans_date").alias("gap_seconds"),
    )


def rule_decline_run(
    spark: SparkSession, location: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Detect amount probing: consecutive declines followed by a success, with decreasing amounts.

    The run may span several of the client's cards; any intervening transaction breaks it.
    """
    tables = open_tables(spark, location)
    activity = with_cardholder(transactions(tables), tables)
    sequenced = _with_previous_transactions(activity, rules.depth, "oper_result", "amt")
    return sequenced.filter(rules.decline_run()).selectExpr(
        "client_id",
        "trans_id",
        "trans_date",
        "card_num",
        "amt",
        f"prev{rules.depth}.trans_date as first_date",
        f"prev{rules.depth}.amt as first_amt",
        (
            f"prev{rules.depth - 1}.amt as second_amt"
            if rules.depth > 1
            else "amt as second_amt"
        ),
    )
