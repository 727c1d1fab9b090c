"""Estimate active cards per city over any date range from stored daily HyperLogLog sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.sketches import distinct_sketch
from cardloom.plans.star import with_terminal
from cardloom.schema import FACTS, Table
from cardloom.sources.tables import Tables
from cardloom.sources.warehouse import Warehouse, open_tables

CARD_SKETCHES = Table(
    "active_card_sketches", {"city": "string", "trans_day": "date", "sketch": "binary"}
)


def store_card_sketches(tables: Tables, warehouse: Warehouse) -> None:
    """Write one HLL sketch of distinct cards per city and day from the facts in ``tables``."""
    sketches_df = (
        with_terminal(tables.read(FACTS), tables)
        .dropna(subset=["trans_date", "city"])
        .groupBy("city", F.to_date("trans_date").alias("trans_day"))
        .agg(F.expr(f"{distinct_sketch('card_num')} as sketch"))
    )
    with warehouse.transaction("sketch-active-cards") as txn:
        txn.replace(CARD_SKETCHES, sketches_df)


def estimate_active_cards(
    sketches_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct ``cards`` per city from ``start_date`` to ``end_date``, inclusive."""
    return (
        sketches_df.filter(F.col("trans_day").between(start_date, end_date))
        .groupBy("city")
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(sketch)) as cards"))
    )


def estimate_daily_and_weekly_cards(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct cards for each city and day with traffic."""
    return (
        sketches_df.selectExpr("*", "explode(sequence(0, 6)) as days_on")
        .groupBy("city", F.expr("trans_day + days_on as trans_day"))
        .agg(
            F.expr(
                "max(if(days_on = 0, hll_sketch_estimate(sketch), null)) as day_cards"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) as week_cards"),
        )
        .filter("day_cards is not null")
    )


def approx_active_cards(spark: SparkSession, location: str) -> DataFrame:
    """Estimate daily and trailing seven-day active cards per city from stored sketches."""
    warehouse = Warehouse.scratch(spark)
    store_card_sketches(open_tables(spark, location), warehouse)
    return estimate_daily_and_weekly_cards(warehouse.read(CARD_SKETCHES))
