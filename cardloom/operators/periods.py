"""Operators on half-open periods ``[start_date, end_date)``, where a null end means open-ended.

Every input period must have a non-null start, and an end that is either null or after the start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.times import time_bucket
from cardloom.operators.sequence import with_running_totals, with_next


def get_period_boundaries(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and timestamp (``moment``) at which periods start or end.

    ``starts`` and ``ends`` count those periods, ``passing`` counts the periods that span the
    boundary, and ``started`` is the running total of starts up to and including it.
    """
    events = periods.selectExpr(
        *keys, "stack(2, start_date, 1, 0, end_date, 0, 1) as (moment, starts, ends)"
    )
    boundaries = (
        events.filter("moment is not null")
        .groupBy(*keys, "moment")
        .agg(F.expr("sum(starts) as starts"), F.expr("sum(ends) as ends"))
    )
    measures = {"started": F.col("starts"), "ended": F.col("ends")}
    totals_df = with_running_totals(
        boundaries, keys, ["moment"], time_bucket("moment"), **measures
    )
    return totals_df.selectExpr(
        "* except (ended)", "started - starts - ended as passing"
    )


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Transitively merge each key's overlapping or adjacent periods.

    ``merged_rows`` counts the input periods in each merged period; it is null for open-ended ones.
    """
    outer_bounds = get_period_boundaries(periods, keys).filter(
        "passing = 0 and (starts = 0 or ends = 0)"
    )
    # Starts and ends alternate, so each start is followed by its matching end.
    paired = with_next(outer_bounds, keys, "moment", carry=["moment", "started"])
    return paired.filter("starts > 0").selectExpr(
        *keys,
        "moment as start_date",
        "next.moment as end_date",
        "next.started - started + starts as merged_rows",
    )
