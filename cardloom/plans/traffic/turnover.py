"""Turnover rollups and transaction amount quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardloom.functions.money import traffic_aggregates
from cardloom.plans.star import transactions, with_terminal
from cardloom.schema import FACTS
from cardloom.sources.warehouse import open_tables

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}

# A KLL sketch of this size has a rank error below 0.01% with 99% confidence.
_SKETCH_SIZE = 32768

_ROWS_PER_TASK = 250_000


def turnover_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up transactions, declines, distinct cards and turnover by day, city and operation type.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal from a null city.

    A distinct count in the rollup would hold every transaction in memory once per level. Instead,
    each card is counted only in its first group within each subtotal, making the counts additive.
    """
    tables = open_tables(spark, location)
    rollup_cols = ["trans_day", "city", "oper_type"]
    card_window = Window.partitionBy("card_num").orderBy("trans_day", "city")
    # Minimum rollup depth at which a card's group differs from its previous group.
    change_depth_expr = """case when before is null then 0 when before.trans_day != trans_day then 1
        when not (before.city <=> city) then 2 else 3 end"""
    depths = range(len(rollup_cols) + 1)
    card_count_exprs = (
        f"count(if(new_from <= {depth}, card_num, null)) as cards{depth}"
        for depth in depths
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("transactions", "rejected", "success_amt")
    ]
    return (
        with_terminal(transactions(tables, _ROWS_PER_TASK), tables)
        .withColumn("trans_day", F.to_date("trans_date"))
        .groupBy("card_num", *rollup_cols)
        .agg(*traffic_aggregates())
        .withColumn("before", F.lag(F.struct("trans_day", "city")).over(card_window))
        .withColumn("new_from", F.expr(change_depth_expr))
        .groupBy(rollup_cols)
        .agg(*sum_exprs, *map(F.expr, card_count_exprs))
        .rollup(rollup_cols)
        .agg(
            F.expr(f"{len(rollup_cols)} - bit_count(grouping_id()) as depth"),
            F.array(*(F.sum(f"cards{depth}") for depth in depths)).alias("cards"),
            *sum_exprs,
        )
        .withColumn("cards", F.expr("cards[depth]"))
        .select(
            "depth", *rollup_cols, "transactions", "rejected", "cards", "success_amt"
        )
    )


def approx_amount_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate quantiles of successful amounts by terminal and operation type for alert thresholds.

    The sketch stores integer cents, so every quantile is an observed amount.
    """
    tables = open_tables(spark, location)
    successful_df = tables.read(FACTS).filter(
        "oper_result = 'SUCCESS' and amt is not null"
    )
    quantile_exprs = (
        f"cast(kll_sketch_get_quantile_bigint(cents, {rank}d) * 0.01 as decimal(18,2)) as {name}"
        for name, rank in QUANTILES.items()
    )
    return (
        with_terminal(successful_df, tables)
        .groupBy("terminal_type", "oper_type")
        .agg(
            F.expr("count(1) as transactions"),
            F.expr(
                f"kll_sketch_agg_bigint(bigint(amt * 100), {_SKETCH_SIZE}) as cents"
            ),
        )
        .selectExpr("* except (cents)", *quantile_exprs)
    )
