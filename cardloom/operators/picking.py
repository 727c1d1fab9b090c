"""Deduplication to one row per key.

These operators use aggregates instead of windows. Partial aggregation runs before the shuffle, so
even a key with a third of all rows shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the first row per key, sorted ascending by ``order`` with nulls first.

    The remaining columns break ties from left to right, so the result is deterministic across task
    retries. ``extra_aggs`` are additional aggregates computed over all rows of the key.
    """
    return _select_one_per_key("min", df, keys, order, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the last row per key; otherwise the same as ``first_per_key``."""
    return _select_one_per_key("max", df, keys, order, extra_aggs)


def _select_one_per_key(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    columns = df.columns
    sort_cols = [*order, *(name for name in columns if name not in (*keys, *order))]
    aggregated = df.groupBy(*keys).agg(
        F.expr(f"{agg_func}(struct({', '.join(sort_cols)})) as picked"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    return aggregated.selectExpr(
        *(name if name in keys else f"picked.{name}" for name in columns), *extra_aggs
    )
