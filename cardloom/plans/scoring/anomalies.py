"""Unsupervised anomaly scoring of each transaction against its card's behavioral profile.

The score is the sum of three negative log-likelihoods: amount, time of day and city. Each
transaction is excluded from its own baseline (leave-one-out), and profiles of cards with few
transactions are smoothed toward a global prior computed over all cards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.plans.fraud.labels import with_fraud_label
from cardloom.plans.scoring.habits import (
    build_card_profiles,
    get_enriched_transactions,
    with_card_profile,
)
from cardloom.sources.warehouse import open_tables

# Weight of the global prior, as a pseudo-count of the card's own transactions.
PRIOR_WEIGHT = 4

_DAY_PARTS = range(4)
_DAY_PART = "hour(trans_date) div 6"


def with_anomaly_score(transactions_df: DataFrame) -> DataFrame:
    """Add ``score`` and its non-negative terms ``odd_amount``, ``odd_time`` and ``odd_place``."""
    mean, variance, *day_part_priors = transactions_df.selectExpr(
        "coalesce(avg(log_amount), 0)",
        "greatest(var_pop(log_amount), 0.01d)",
        *(
            f"(count_if({_DAY_PART} = {part}) + 1) / (count(1) + 4)"
            for part in _DAY_PARTS
        ),
    ).first()
    profiles_df = build_card_profiles(
        transactions_df,
        amounts=F.count("log_amount"),
        amount_sum=F.sum("log_amount"),
        square_sum=F.expr("sum(log_amount * log_amount)"),
        **{
            f"uses_in_part_{part}": F.count_if(F.expr(_DAY_PART) == part)
            for part in _DAY_PARTS
        },
    )

    def smooth_mean(sum_expr: str, count_expr: str, prior: str | float) -> str:
        return f"(({sum_expr} + {PRIOR_WEIGHT} * double({prior})) / ({count_expr} + {PRIOR_WEIGHT}))"

    card_mean = smooth_mean("amount_sum - log_amount", "amounts - 1", mean)
    card_mean_square = smooth_mean(
        "square_sum - pow(log_amount, 2)", "amounts - 1", variance + mean**2
    )
    z_squared = f"pow(log_amount - {card_mean}, 2) / greatest({card_mean_square} - pow({card_mean}, 2), 0.01)"
    day_part_probs = ", ".join(
        smooth_mean(f"uses_in_part_{part} - 1", "uses - 1", day_part_priors[part])
        for part in _DAY_PARTS
    )
    components_df = with_card_profile(transactions_df, profiles_df).selectExpr(
        *transactions_df.columns,
        # Use Student's t with four degrees of freedom so an outlier amount does not dominate.
        f"coalesce(2.5 * log1p({z_squared} / 4), 0) as odd_amount",
        f"-ln(array({day_part_probs})[int({_DAY_PART})]) as odd_time",
        "ln(uses / uses_in_city) as odd_place",
    )
    return components_df.selectExpr("*", "odd_amount + odd_time + odd_place as score")


def transaction_anomaly_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each transaction's anomaly score, with ``is_fraud`` added for evaluation only."""
    tables = open_tables(spark, location)
    scored_df = with_anomaly_score(get_enriched_transactions(tables))
    return with_fraud_label(scored_df, tables).select(
        "trans_id", "card_num", "is_fraud", "score"
    )
