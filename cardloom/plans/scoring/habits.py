"""Prepare transactions for scoring and build per-card behavioral profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardloom.operators.joins import lookup_join
from cardloom.operators.picking import first_per_key
from cardloom.plans.star import with_terminal
from cardloom.schema import FACTS
from cardloom.sources.scratch import materialize
from cardloom.sources.tables import Tables


def get_enriched_transactions(tables: Tables) -> DataFrame:
    """Return the earliest dated row per transaction ID with terminal details and ``log_amount``."""
    valid_df = tables.read(FACTS).dropna(subset=["trans_id", "trans_date"])
    enriched_df = with_terminal(
        first_per_key(valid_df, ["trans_id"], ["trans_date"]), tables
    )
    return materialize(enriched_df, "transactions").selectExpr(
        "*", "log1p(abs(amt)) as log_amount"
    )


def build_card_profiles(transactions_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate transactions to one row per card and city, treating a null city as its own group.

    ``uses_in_city`` and ``first_in_city`` are city-level. ``uses``, ``first_use`` and
    ``aggregates`` (sums or counts) are card-level, computed over a window of only one row per city.
    """
    card_window = Window.partitionBy("card_num")
    return (
        transactions_df.groupBy("card_num", F.struct("city").alias("place"))
        .agg(
            F.expr("count(1) as uses_in_city"),
            F.expr("min(trans_date) as first_in_city"),
            *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
        )
        .withColumns(
            {
                "uses": F.sum("uses_in_city").over(card_window),
                "first_use": F.min("first_in_city").over(card_window),
                **{name: F.sum(name).over(card_window) for name in aggregates},
            }
        )
    )


def with_card_profile(transactions_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Join each transaction to ``profiles_df`` on card and city."""
    keyed_df = transactions_df.withColumn("place", F.struct("city"))
    return lookup_join(
        keyed_df, materialize(profiles_df, "habits"), ["card_num", "place"]
    ).drop("place")
