"""Star schema joins between the fact table and current dimensions, used by most reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardloom.functions.text import build_full_name
from cardloom.operators.joins import lookup_join
from cardloom.schema import ACCOUNTS, CARDS, CLIENTS, FACTS, TERMINALS
from cardloom.sources.scratch import materialize
from cardloom.sources.tables import Tables
from cardloom.sources.warehouse import open_tables

# The fact table has no primary key, so all remaining columns serve as tiebreakers.
FACT_ORDER = ("trans_date", *(name for name in FACTS.columns if name != "trans_date"))


def transactions(tables: Tables, rows_per_task: int | None = None) -> DataFrame:
    """Return facts with a non-null ``trans_date``, dropping exact duplicates.

    Deduplication holds all of a task's rows in memory: about ``rows_per_task`` if set, otherwise
    its entire input partition.
    """
    facts_df = tables.read(FACTS)
    if rows_per_task:
        parallelism = facts_df.sparkSession.sparkContext.defaultParallelism
        facts_df = facts_df.repartition(
            max(facts_df.count() // rows_per_task + 1, parallelism), *facts_df.columns
        )
    return facts_df.filter("trans_date is not null").distinct()


def get_card_accounts(tables: Tables) -> DataFrame:
    """Return cards that have a matching account, with its ``valid_to`` and ``client_id``."""
    cards_df = tables.read(CARDS.current).select("card_num", "account_num")
    accounts_df = tables.read(ACCOUNTS.current).selectExpr(
        "account_num", "valid_to", "client as client_id"
    )
    return lookup_join(cards_df, accounts_df, "account_num", "inner")


def clients(tables: Tables) -> DataFrame:
    """Return each client's passport details, phone and full name (``fio``)."""
    return tables.read(CLIENTS.current).select(
        "client_id",
        "passport_num",
        "passport_valid_to",
        "phone",
        build_full_name().alias("fio"),
    )


def card_holders(tables: Tables, *extra_cols: str) -> DataFrame:
    """Return cards that match a client, with ``client_id`` and account or client ``extra_cols``.

    Spark overestimates the size of join output. Materializing it gives accurate size statistics,
    so a later join shuffles the facts only if the result really is too large to broadcast.
    """
    holders_df = lookup_join(
        get_card_accounts(tables), clients(tables), "client_id", "inner"
    )
    return materialize(
        holders_df.select("card_num", "client_id", *extra_cols), "card-holders"
    )


def with_cardholder(facts_df: DataFrame, tables: Tables, *extra_cols: str) -> DataFrame:
    """Inner join facts to cardholders, joining dimensions first to shuffle facts at most once."""
    return lookup_join(facts_df, card_holders(tables, *extra_cols), "card_num", "inner")


def with_terminal(facts_df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``terminal_type`` and ``city``, both null for an unknown terminal."""
    terminals_df = tables.read(TERMINALS.current).selectExpr(
        "terminal_id as terminal", "terminal_type", "terminal_city as city"
    )
    return lookup_join(facts_df, terminals_df, "terminal")


def get_client_transactions(tables: Tables, *extra_cols: str) -> DataFrame:
    """Return transactions that match a client, with terminal details and holder ``extra_cols``."""
    return with_terminal(
        with_cardholder(transactions(tables), tables, *extra_cols), tables
    )


def fact_star_join(spark: SparkSession, location: str) -> DataFrame:
    """Join each stored fact to its current account, client and terminal.

    Facts with no matching card, account or client are dropped; an unmatched terminal yields nulls.
    """
    tables = open_tables(spark, location)
    account_cols = ["account_num", "valid_to"]
    client_cols = ["passport_num", "passport_valid_to", "phone", "fio"]
    enriched_df = with_terminal(
        with_cardholder(tables.read(FACTS), tables, *account_cols, *client_cols), tables
    )
    return enriched_df.selectExpr(
        *FACTS.columns,
        *account_cols,
        "client_id",
        *client_cols,
        "terminal_type",
        "city as terminal_city",
    )
