"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

Several built-ins (``date_trunc``, ``unix_timestamp``, ``lit`` of a datetime) convert through the
session time zone and shift values around DST transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the time buckets that spread a hot key's rows across tasks. A key with 300 billion
# rows a month has 35 million per bucket, and a year has only 105,000 buckets.
TIME_BUCKET_WIDTH = timedelta(minutes=5)

# Timestamp resolution.
ONE_MICROSECOND = timedelta(microseconds=1)


def instant(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast(
        "timestamp_ntz"
    )


def interval_literal(duration: timedelta) -> str:
    """Format a duration as a SQL interval literal."""
    return f"interval '{duration.total_seconds():.6f}' second"


def time_bucket(column: str, width: timedelta = TIME_BUCKET_WIDTH) -> Column:
    """Return a timestamp's bucket index, which is non-decreasing over time."""
    return F.expr(
        f"({column} - timestamp_ntz'0001-01-01') div {interval_literal(width)}"
    )


def to_micros(column: str) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01, for lossless arithmetic."""
    return time_bucket(column, ONE_MICROSECOND)


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds from ``start`` to the later timestamp ``end``, rounded down."""
    return F.expr(f"({end} - {start}) div interval '1' second")


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = f"cast(to_date({column}) as timestamp_ntz)"
    return F.expr(f"{midnight} + make_dt_interval(0, hour({column}))")


def is_on_days(column: str, days: Collection[date]) -> Column:
    """Check whether a timestamp falls on one of ``days``, with bounds for Parquet pushdown."""
    if not days:
        return F.lit(False)
    start = f"timestamp_ntz'{min(days)}'"
    end = f"timestamp_ntz'{max(days)} 23:59:59.999999'"
    date_literals = ", ".join(f"date'{day}'" for day in sorted(days))
    return F.expr(
        f"{column} between {start} and {end} and to_date({column}) in ({date_literals})"
    )
