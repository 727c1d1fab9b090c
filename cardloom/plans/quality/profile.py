"""Profile extracts in a single scan, using sketches to shuffle only kilobytes at any volume."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.sketches import distinct_sketch
from cardloom.schema import EXTRACT_COLUMNS
from cardloom.sources.extracts import read_archive
from cardloom.sources.warehouse import open_tables

KEY_COLUMNS = ("card", "client", "terminal")


def approx_feed_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return the non-null count and approximate distinct count per extract and column.

    A column that suddenly becomes empty or constant indicates a bad extract before it is loaded.
    """
    stat_exprs = ", ".join(
        f"('{name}', count({name}), hll_sketch_estimate({distinct_sketch(name)}))"
        for name in EXTRACT_COLUMNS
    )
    return (
        read_archive(open_tables(spark, location))
        .groupBy("extract_date")
        .agg(F.expr(f"array({stat_exprs}) as figures"))
        .selectExpr(
            "*", "inline(figures) as (column_name, filled_rows, distinct_values)"
        )
        .drop("figures")
    )


def approx_busiest_keys(
    spark: SparkSession, location: str, share: float = 0.01
) -> DataFrame:
    """Return the cards, clients and terminals that account for at least ``share`` of extract rows.

    The frequent-items sketch never underestimates, so there are no false negatives. With 50
    counters for each key that could qualify, it overestimates by at most 7% of the threshold.
    """
    max_keys = math.ceil(1 / share)
    stat_exprs = ", ".join(
        f"('{name}', count({name}), approx_top_k({name}, {2 * max_keys}, {50 * max_keys}))"
        for name in KEY_COLUMNS
    )
    return (
        read_archive(open_tables(spark, location))
        .selectExpr(f"array({stat_exprs}) as figures")
        .selectExpr("inline(figures) as (column_name, filled_rows, busiest)")
        .selectExpr(
            "column_name",
            "inline(busiest) as (key_value, estimated_rows)",
            "filled_rows",
        )
        .filter(f"key_value is not null and estimated_rows >= {share} * filled_rows")
    )
