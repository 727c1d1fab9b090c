"""Point-in-time queries over the dimensions.

A history row is valid for ``[start_date, end_date)``; a current row is valid from its last update
onward. If versions overlap, the latest start takes precedence, with ties broken by the greatest
attribute values.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.times import instant
from cardloom.operators.dimensions import filter_valid_periods
from cardloom.operators.joins import lookup_join
from cardloom.operators.periods import merge_periods
from cardloom.operators.picking import last_per_key
from cardloom.operators.temporal_joins import VersionIndex, intersect_periods
from cardloom.plans.history.timelines import read_timeline
from cardloom.schema import ACCOUNTS, CARDS, CLIENTS, FACTS, TERMINALS, Dimension
from cardloom.session import run_concurrently
from cardloom.sources.scratch import materialize
from cardloom.sources.tables import Tables
from cardloom.sources.warehouse import open_tables

DEFAULT_AS_OF_TIME = datetime(2024, 2, 15)

_ACCOUNT_COLUMNS = ("account_num", "valid_to", "client_id")
_CLIENT_COLUMNS = ("passport_num", "passport_valid_to", "phone")


def _read_valid_versions(tables: Tables, dimension: Dimension) -> DataFrame:
    return filter_valid_periods(read_timeline(tables, dimension)).withColumnRenamed(
        "client", "client_id"
    )


def join_dimensions_as_of(facts_df: DataFrame, tables: Tables) -> DataFrame:
    """Add the account, client and terminal attributes valid at each fact's transaction time.

    ``has_client`` is true if a client version matched, and null otherwise.
    """
    columns_by_dimension = {
        TERMINALS.name: ["terminal_city"],
        CARDS.name: ["account_num"],
        ACCOUNTS.name: ["valid_to", "client_id"],
        CLIENTS.name: [*_CLIENT_COLUMNS, "is_known"],
    }

    def build_index(dimension: Dimension) -> VersionIndex:
        versions_df = _read_valid_versions(tables, dimension).selectExpr(
            "*", "true as is_known"
        )
        return VersionIndex(
            versions_df, dimension.key, columns_by_dimension[dimension.name]
        )

    enriched_df = facts_df.selectExpr("*", "terminal as terminal_id")
    for version_index in run_concurrently(
        tables.spark, build_index, (TERMINALS, CARDS, ACCOUNTS, CLIENTS)
    ):
        enriched_df = version_index.add_to(enriched_df, "trans_date")
    return enriched_df.drop("terminal_id").withColumnRenamed("is_known", "has_client")


def fact_as_of_join(spark: SparkSession, location: str) -> DataFrame:
    """Return all facts with their point-in-time account, client and terminal attributes.

    The join never drops or duplicates a fact. Attributes are null if no version was valid at the
    transaction time.
    """
    tables = open_tables(spark, location)
    return join_dimensions_as_of(tables.read(FACTS), tables).select(
        "trans_id",
        "trans_date",
        "card_num",
        "terminal",
        "amt",
        *_ACCOUNT_COLUMNS,
        *_CLIENT_COLUMNS,
        "terminal_city",
    )


def warehouse_snapshot_as_of(
    spark: SparkSession, location: str, at: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Return a snapshot of cards, accounts and cardholders as of ``at``.

    Includes every card with a valid version at that time, even if it has no current row.
    """
    tables = open_tables(spark, location)
    as_of_time = instant(at)
    is_effective = (F.col("start_date") <= as_of_time) & ~(
        F.col("end_date") <= as_of_time
    ).eqNullSafe(True)

    def read_snapshot(dimension: Dimension) -> DataFrame:
        effective_df = (
            _read_valid_versions(tables, dimension)
            .filter(is_effective)
            .drop("end_date")
        )
        return last_per_key(effective_df, [dimension.key], ["start_date"]).drop(
            "start_date"
        )

    card_accounts_df = lookup_join(
        read_snapshot(CARDS), read_snapshot(ACCOUNTS), "account_num"
    )
    return lookup_join(card_accounts_df, read_snapshot(CLIENTS), "client_id").select(
        "card_num", *_ACCOUNT_COLUMNS, "last_name", *_CLIENT_COLUMNS
    )


def card_ownership_periods(spark: SparkSession, location: str) -> DataFrame:
    """Return the contiguous periods in which each card belonged to the same account and client.

    Periods are merged within each history before the join. The intersection of two maximal
    contiguous periods is also maximal and contiguous, so the result needs no further merging.
    """
    tables = open_tables(spark, location)

    def build_ownership_periods(relationship: tuple[Dimension, str]) -> DataFrame:
        dimension, owner_column = relationship
        versions_df = _read_valid_versions(tables, dimension).dropna(
            subset=[owner_column]
        )
        merged_df = merge_periods(versions_df, [dimension.key, owner_column])
        return materialize(merged_df.drop("merged_rows"), "spells")

    cards_df, accounts_df = run_concurrently(
        spark,
        build_ownership_periods,
        [(CARDS, "account_num"), (ACCOUNTS, "client_id")],
    )
    return intersect_periods(cards_df, accounts_df, "account_num").select(
        "card_num", "account_num", "client_id", "start_date", "end_date"
    )
