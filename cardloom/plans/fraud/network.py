"""Trace confirmed fraud through the bipartite graph of cards and terminals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardloom.functions.times import interval_literal
from cardloom.operators.joins import lookup_join
from cardloom.plans.fraud.labels import defrauded_cards
from cardloom.schema import FACTS
from cardloom.sources.scratch import materialize
from cardloom.sources.warehouse import open_tables

# Spark reuses the edge shuffle within a job; lineage is truncated between jobs.
_ITERATIONS_PER_JOB = 3


def compromised_terminals(
    spark: SparkSession, location: str, within: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Rank terminals by victim count: cards used there shortly before their first fraud.

    Skimming precedes the fraud, so only transactions strictly before the first fraud, by at most
    ``within``, are counted. Terminals with the same victim count share a rank.
    """
    tables = open_tables(spark, location)
    facts = tables.read(FACTS).filter("trans_date is not null and terminal is not null")
    is_victim = f"trans_date < first_fraud and first_fraud - trans_date <= {interval_literal(within)}"
    terminals = materialize(
        lookup_join(facts, defrauded_cards(tables), "card_num")
        .groupBy("terminal", "card_num")
        .agg(F.expr(f"any({is_victim}) as is_victim"))
        .groupBy("terminal")
        .agg(F.expr("count(1) as cards"), F.expr("count_if(is_victim) as victims")),
        "terminals",
    )
    # Rank using the histogram of victim counts to avoid sorting all terminals in one task.
    # The histogram has at most sqrt(2 n) rows for n card-terminal pairs.
    higher_counts_window = Window.orderBy(F.desc("victims")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = 1 + F.coalesce(F.sum("count").over(higher_counts_window), F.lit(0))
    ranks = (
        terminals.groupBy("victims")
        .count()
        .select("victims", rank.alias("victim_rank"))
    )
    return lookup_join(terminals, ranks, "victims").selectExpr(
        "terminal", "cards", "victims", "victims / cards as victim_share", "victim_rank"
    )


def fraud_risk_propagation(
    spark: SparkSession, location: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score every card and terminal by propagating risk from the defrauded cards.

    In each iteration, a terminal's risk is the mean risk of its cards. A card's risk is then the
    mean risk of its terminals weighted by ``damping``, plus its own fraud flag weighted by
    ``1 - damping``. Partial aggregation spreads a terminal with millions of cards over many tasks.
    """
    if iterations < 1:
        raise ValueError("risk must be spread at least once")
    tables = open_tables(spark, location)
    pairs = tables.read(FACTS).select("card_num", "terminal").dropna().distinct()
    flags = defrauded_cards(tables).selectExpr("card_num", "1d as flag")
    edges = materialize(
        lookup_join(pairs, flags, "card_num").fillna({"flag": 0.0}), "edges"
    )

    def score_cards(terminal_risks: DataFrame) -> DataFrame:
        risk = F.expr(f"{1 - damping}d * max(flag) + {damping}d * avg(risk) as risk")
        return (
            lookup_join(edges, terminal_risks, "terminal", "inner")
            .groupBy("card_num")
            .agg(risk)
        )

    def score_terminals(scored_edges: DataFrame) -> DataFrame:
        return scored_edges.groupBy("terminal").agg(F.expr("avg(risk) as risk"))

    terminal_risks = score_terminals(edges.withColumnRenamed("flag", "risk"))
    for remaining in reversed(range(iterations - 1)):
        terminal_risks = score_terminals(
            lookup_join(edges, score_cards(terminal_risks), "card_num", "inner")
        )
        if remaining % _ITERATIONS_PER_JOB == 0:
            terminal_risks = materialize(terminal_risks, "terminal-risks")
    return (
        score_cards(terminal_risks)
        .selectExpr("'card' as kind", "card_num as node_id", "risk")
        .unionByName(
            terminal_risks.selectExpr(
                "'terminal' as kind", "terminal as node_id", "risk"
            )
        )
    )
