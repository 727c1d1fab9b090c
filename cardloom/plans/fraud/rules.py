"""Definitions of the four fraud rules, shared by stored facts, daily extracts and streams.

The rules operate on *activity*: rows with ``client_id``, ``trans_date``, ``city``, ``oper_result``,
``amt``, ``passport_valid_to`` and the account's ``valid_to``. Null comparisons never produce a hit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.times import interval_literal
from cardloom.operators.sequence import with_previous

# Maps each expiry rule to the column containing the last valid date.
EXPIRY_RULES = {"expired_passport": "passport_valid_to", "expired_account": "valid_to"}
FRAUD_TYPES = (*EXPIRY_RULES, "city_hop", "decline_run")


@dataclass(frozen=True)
class RuleConfig:
    """Thresholds and result labels for the rules that compare a transaction with earlier ones."""

    hop_limit: timedelta = timedelta(hours=1)
    run_length: int = 3
    run_limit: timedelta = timedelta(hours=24)
    success_label: str = "SUCCESS"
    reject_label: str = "REJECT"

    def __post_init__(self) -> None:
        if self.run_length < 2:
            raise ValueError(
                "a decline run needs at least one refusal before its success"
            )

    @property
    def depth(self) -> int:
        """Number of previous transactions per client that the rules need."""
        return self.run_length - 1

    @property
    def horizon(self) -> timedelta:
        """Maximum lookback duration across the rules."""
        return max(self.hop_limit, self.run_limit)

    def city_hop(self) -> Column:
        """Match a change of city within ``hop_limit`` of the previous transaction."""
        return F.expr(
            f"city != prev1.city and trans_date - prev1.trans_date <= {interval_literal(self.hop_limit)}"
        )

    def decline_run(self) -> Column:
        """Match declines followed by a success, with decreasing amounts, within ``run_limit``."""
        decline_cols = [f"prev{offset}" for offset in range(self.depth, 0, -1)]
        amounts = [*(f"{decline_col}.amt" for decline_col in decline_cols), "amt"]
        is_decreasing = " and ".join(
            f"{earlier} > {later}" for earlier, later in pairwise(amounts)
        )
        within_limit = f"trans_date - {decline_cols[0]}.trans_date <= {interval_literal(self.run_limit)}"
        is_hit = F.expr(f"{is_decreasing} and {within_limit}") & (
            F.col("oper_result") == self.success_label
        )
        for decline_col in decline_cols:
            is_hit &= F.col(f"{decline_col}.oper_result") == self.reject_label
        return is_hit


DEFAULT_RULES = RuleConfig()


def is_expired(expiry_col: str) -> Column:
    return F.expr(f"(to_date(trans_date) > {expiry_col}) is true")


def with_expiry_flags(activity: DataFrame) -> DataFrame:
    """Add one boolean column per expiry rule."""
    return activity.withColumns(
        {rule: is_expired(column) for rule, column in EXPIRY_RULES.items()}
    )


def with_fraud_flags(
    activity: DataFrame, order_by: Sequence[str], rules: RuleConfig
) -> DataFrame:
    """Add one boolean column per fraud type to stored activity; the sequence rules share a sort."""
    lag_cols = ["trans_date", "city", "oper_result", "amt"]
    sequenced = with_previous(
        with_expiry_flags(activity), ["client_id"], order_by, lag_cols, rules.depth
    )
    return sequenced.withColumns(
        {
            "city_hop": rules.city_hop().eqNullSafe(True),
            "decline_run": rules.decline_run().eqNullSafe(True),
        }
    )


def hits(flagged: DataFrame, fraud_types: Sequence[str] = FRAUD_TYPES) -> DataFrame:
    """Unpivot the fraud flags into one row per transaction and triggered ``fraud_type``."""
    labels = ", ".join(
        f"if({fraud_type}, '{fraud_type}', null)" for fraud_type in fraud_types
    )
    return (
        flagged.filter(" or ".join(fraud_types))
        .selectExpr("*", f"explode(array({labels})) as fraud_type")
        .filter("fraud_type is not null")
    )
