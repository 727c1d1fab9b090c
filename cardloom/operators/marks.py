"""High-water marks for a batch of extracts.

A daily incremental load only accepts rows newer than everything delivered before. These operators
compute the watermark each extract would have had, without loading the extracts sequentially.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardloom.functions.times import instant
from cardloom.operators.joins import lookup_join

IS_AFTER_WATERMARK = "trans_date is not null and (mark is null or trans_date > mark)"


def with_watermarks(
    df: DataFrame,
    stored_watermark: datetime | None = None,
    delivered: DataFrame | None = None,
) -> DataFrame:
    """Add ``mark``: the maximum of ``stored_watermark`` and all timestamps in earlier extracts.

    If ``df`` is only a subset of the extracts, pass ``delivered`` to supply those timestamps.

    The watermark table has one row per business day regardless of data volume, so it is safe to
    sort in a single task and broadcast.
    """
    prior_extracts = Window.orderBy("extract_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = F.greatest(
        F.max("latest").over(prior_extracts), instant(stored_watermark)
    )
    watermarks = (
        (df if delivered is None else delivered)
        .groupBy("extract_date")
        .agg(F.expr("max(trans_date) as latest"))
        .select("extract_date", watermark.alias("mark"))
    )
    return df.join(F.broadcast(watermarks), "extract_date")


def filter_after_watermark(
    df: DataFrame,
    stored_watermark: datetime | None = None,
    delivered: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that are strictly newer than their extract's watermark."""
    return (
        with_watermarks(df, stored_watermark, delivered)
        .filter(IS_AFTER_WATERMARK)
        .drop("mark")
    )


def filter_after_key_watermarks(
    df: DataFrame, key: str, existing_df: DataFrame
) -> DataFrame:
    """Return the rows newer than their key's latest row in ``existing_df`` or earlier extracts.

    Rows are first aggregated to one per key and extract, so a hot key does not skew the window.
    """
    prior_extracts = (
        Window.partitionBy(key)
        .orderBy("extract_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = (
        df.select(key, "extract_date", "trans_date")
        .unionByName(existing_df.select(key, "trans_date"), allowMissingColumns=True)
        .groupBy(key, "extract_date")
        .agg(F.expr("max(trans_date) as latest"))
        .select(key, "extract_date", F.max("latest").over(prior_extracts).alias("mark"))
    )
    return (
        lookup_join(df, watermarks, [key, "extract_date"])
        .filter(IS_AFTER_WATERMARK)
        .drop("mark")
    )
