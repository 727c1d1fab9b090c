"""Client activity profiles and a watchlist of expiring passports and accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.money import total, traffic_aggregates
from cardloom.operators.joins import lookup_join
from cardloom.plans.star import get_card_accounts, transactions, with_terminal
from cardloom.schema import ACCOUNTS, CLIENTS, FACTS
from cardloom.sources.scratch import materialize
from cardloom.sources.tables import Tables
from cardloom.sources.warehouse import open_tables

DEFAULT_RUN_DAY = date(2024, 3, 1)


def client_activity_profile(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each client's products, activity, rejected transactions, turnover and usual city.

    Inactive clients are included. Turnover is the sum of successful transaction amounts. The usual
    city is the one with the most transactions.
    """
    tables = open_tables(spark, location)
    accounts_by_client = tables.read(ACCOUNTS.current).groupBy(
        F.expr("client as client_id")
    )
    card_owners = materialize(
        get_card_accounts(tables).select("card_num", "client_id"), "card-owners"
    )
    cards_by_client = card_owners.groupBy("client_id")
    return (
        tables.read(CLIENTS.current)
        .select("client_id")
        .join(
            accounts_by_client.agg(F.expr("count(1) as accounts")), "client_id", "left"
        )
        .join(cards_by_client.agg(F.expr("count(1) as cards")), "client_id", "left")
        .join(_aggregate_client_activity(card_owners, tables), "client_id", "left")
        .fillna(0)
    )


def _aggregate_client_activity(card_owners: DataFrame, tables: Tables) -> DataFrame:
    """Pre-aggregate by day and by city in one pass, then roll up the subtotals per client."""
    client_transactions = lookup_join(
        transactions(tables), card_owners, "card_num", "inner"
    )
    by_day_or_city = (
        with_terminal(client_transactions, tables)
        .withColumn("day", F.to_date("trans_date"))
        .groupingSets(
            [["client_id", "day"], ["client_id", "city"]], "client_id", "day", "city"
        )
        .agg(*traffic_aggregates(), F.expr("max(trans_date) as last_date"))
    )
    return by_day_or_city.groupBy("client_id").agg(
        F.expr("sum(if(day is null, transactions, 0)) as transactions"),
        F.expr("sum(if(day is null, rejected, 0)) as rejected"),
        total("if(day is null, success_amt, null)").alias("success_amt"),
        F.expr("count(day) as active_days"),
        F.expr("max(last_date) as last_date"),
        F.expr(
            "min(if(city is null, null, struct(-transactions, city))).city as usual_city"
        ),
    )


def expiry_watchlist(
    spark: SparkSession,
    location: str,
    run_day: date = DEFAULT_RUN_DAY,
    days_ahead: int = 30,
) -> DataFrame:
    """List expired or expiring passports and accounts, with the client's phone and card usage.

    ``days_left`` is relative to ``run_day`` and is negative for those that have already expired.
    """
    tables = open_tables(spark, location)
    clients = tables.read(CLIENTS.current)
    passports = clients.selectExpr(
        "'passport' as kind",
        "client_id as subject_id",
        "passport_valid_to as day",
        "client_id",
    )
    accounts = tables.read(ACCOUNTS.current).selectExpr(
        "'account' as kind",
        "account_num as subject_id",
        "valid_to as day",
        "client as client_id",
    )
    watchlist = (
        passports.unionByName(accounts)
        .withColumn("days_left", F.date_diff("day", F.lit(run_day)))
        .filter(F.col("days_left") <= days_ahead)
    )
    return (
        lookup_join(watchlist, clients.select("client_id", "phone"), "client_id")
        .join(_aggregate_card_usage(watchlist, tables), ["kind", "subject_id"], "left")
        .selectExpr(
            "kind",
            "subject_id",
            "day as last_valid_day",
            "days_left",
            "client_id",
            "phone",
            "coalesce(transactions, 0) as transactions",
            "last_used",
        )
    )


def _aggregate_card_usage(watchlist: DataFrame, tables: Tables) -> DataFrame:
    """Return the transaction count and last use for each watchlist entry.

    Facts are filtered to the watchlist's cards first, so only those are shuffled for deduplication.
    """
    subject_keys = ["kind", "subject_id"]
    card_subjects = get_card_accounts(tables).selectExpr(
        "card_num",
        "stack(2, 'passport', client_id, 'account', account_num) as (kind, subject_id)",
    )
    cards = materialize(
        lookup_join(card_subjects, watchlist, subject_keys, "semi"), "watched-cards"
    )
    return (
        lookup_join(tables.read(FACTS), cards, "card_num", "inner")
        .distinct()
        .groupBy(subject_keys)
        .agg(F.expr("count(1) as transactions"), F.expr("max(trans_date) as last_used"))
    )
