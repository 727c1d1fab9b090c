"""Monetary expressions. Amounts arrive as doubles and are stored and summed as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_cents(column: str) -> Column:
    """Round to cents, half away from zero; return null for non-finite values or on overflow."""
    return F.expr(f"try_cast({column} as decimal(18,2))")


def total(amount_expr: str) -> Column:
    """Sum the non-null values of a SQL expression, returning 0 if there are none."""
    return F.expr(f"coalesce(sum(cast({amount_expr} as decimal(38,2))), 0)")


def finite_or_null(column: str) -> str:
    """Return SQL that replaces infinite or NaN amounts with null, so they match no comparison."""
    return f"if(abs({column}) < double('infinity'), {column}, null)"


def traffic_aggregates() -> list[Column]:
    """Return the traffic report aggregates: transaction count, reject count, successful amount."""
    return [
        F.expr("count(1) as transactions"),
        F.expr("count_if(oper_result = 'REJECT') as rejected"),
        total("if(oper_result = 'SUCCESS', amt, null)").alias("success_amt"),
    ]
