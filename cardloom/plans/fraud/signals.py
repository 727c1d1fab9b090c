"""Additional fraud signals: card velocity, double charges and spending after a phone change."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardloom.functions.money import total
from cardloom.functions.times import (
    ONE_MICROSECOND,
    interval_literal,
    seconds_between,
    to_micros,
    time_bucket,
)
from cardloom.operators.joins import lookup_join
from cardloom.operators.sequence import with_previous
from cardloom.plans.history.timelines import read_timeline
from cardloom.plans.star import card_holders, transactions
from cardloom.schema import CHARGEBACKS, CLIENTS, FACTS
from cardloom.sources.scratch import materialize
from cardloom.sources.tables import Tables
from cardloom.sources.warehouse import open_tables


def card_velocity_alerts(
    spark: SparkSession,
    location: str,
    uses: int = 5,
    within: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Summarize, per card and day, transactions whose rolling count over ``within`` is >= ``uses``.

    Transactions are pre-aggregated by card and timestamp, then split into time buckets that overlap
    by ``within``. This limits skew, as each window partition covers one bucket of one card. The
    rolling count is the difference of two cumulative counts, so its cost is independent of ``within``.
    """
    bucket_width = 12 * within + ONE_MICROSECOND
    timestamp_counts = (
        transactions(open_tables(spark, location))
        .groupBy("card_num", "trans_date")
        .count()
        .withColumn("span", _explode_time_buckets("trans_date", within, bucket_width))
        .withColumn("tick", to_micros("trans_date"))
    )
    running_window = Window.partitionBy("card_num", "span").orderBy("tick")
    expired_window = running_window.rangeBetween(
        Window.unboundedPreceding, -(within // ONE_MICROSECOND) - 1
    )
    rolling_count = F.sum("count").over(running_window) - F.coalesce(
        F.sum("count").over(expired_window), F.lit(0)
    )
    return (
        timestamp_counts.withColumn("burst", rolling_count)
        .filter(
            (F.col("burst") >= uses)
            & (F.col("span") == time_bucket("trans_date", bucket_width))
        )
        .groupBy("card_num", F.to_date("trans_date").alias("alert_day"))
        .agg(
            F.expr("sum(count) as flagged"),
            F.expr("max(burst) as max_burst"),
            F.expr("min(trans_date) as first_date"),
        )
    )


def double_charges(
    spark: SparkSession, location: str, within: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find successful charges repeating a recent charge's card, terminal and amount under a new ID.

    ``is_disputed`` indicates whether the cardholder has filed a ``CHARGED_TWICE`` chargeback.
    """
    tables = open_tables(spark, location)
    charge_keys = ["card_num", "terminal", "amt"]
    order_by = ["trans_date", "trans_id"]
    charges = (
        tables.read(FACTS)
        .filter(
            "oper_result = 'SUCCESS' and oper_type in ('PAYMENT', 'WITHDRAWAL') and amt > 0"
        )
        .select(*order_by, *charge_keys)
        .dropna()
    )
    distinct_charges = materialize(charges.distinct(), "charges")
    repeat_charges = with_previous(
        distinct_charges, charge_keys, order_by, order_by
    ).filter(
        f"trans_id != prev1.trans_id and trans_date - prev1.trans_date <= {interval_literal(within)}"
    )
    disputes = tables.read(CHARGEBACKS).filter("reason = 'CHARGED_TWICE'")
    return lookup_join(
        repeat_charges, disputes.groupBy("trans_id").count(), "trans_id"
    ).select(
        "trans_id",
        "trans_date",
        *charge_keys,
        F.col("prev1.trans_id").alias("prev_trans_id"),
        seconds_between("prev1.trans_date", "trans_date").alias("gap_seconds"),
        F.expr("count is not null as is_disputed"),
    )


def phone_changes(tables: Tables) -> DataFrame:
    """Return ``client_id`` and ``changed_at`` for each change between non-null phone numbers."""
    boundaries_expr = (
        "stack(2, end_date, true, start_date, false) as (changed_at, is_old)"
    )
    return (
        read_timeline(tables, CLIENTS)
        .selectExpr("client_id", "phone", boundaries_expr)
        .filter("phone is not null and changed_at is not null")
        .groupBy("client_id", "changed_at")
        .agg(
            F.expr(
                "any(is_old) and any(not is_old) and min(phone) < max(phone) as is_change"
            )
        )
        .filter("is_change")
        .drop("is_change")
    )


def spend_after_phone_change(
    spark: SparkSession, location: str, within: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find possible account takeovers: successful spending up to ``within`` after a phone change.

    Joining changes to transactions would produce every pair for a high-volume client. Instead, each
    change is unioned with the transactions as a marker row in every time bucket its period overlaps.
    Running totals give the spending after the marker, or before it in the final bucket.
    """
    tables = open_tables(spark, location)
    bucket_width = within / 6
    period_end = f"changed_at + {interval_literal(within)}"
    markers = (
        materialize(phone_changes(tables), "phone-changes")
        .withColumn("span", _explode_time_buckets("changed_at", within, bucket_width))
        .withColumn(
            "looks_ahead", F.col("span") < time_bucket(period_end, bucket_width)
        )
        .selectExpr("*", f"if(looks_ahead, changed_at, {period_end}) as moment")
    )
    # Markers have a null trans_date, so they sort before transactions with the same timestamp.
    bucket_window = Window.partitionBy("client_id", "span")
    asc_window = bucket_window.orderBy("moment", "trans_date")
    desc_window = bucket_window.orderBy(F.desc("moment"), F.desc("trans_date"))
    aggs = {
        "uses": F.sum("uses"),
        "amt": F.sum("amt"),
        "first_date": F.min("trans_date"),
    }
    running_aggs = {
        name: F.when(F.col("looks_ahead"), agg.over(desc_window)).otherwise(
            agg.over(asc_window)
        )
        for name, agg in aggs.items()
    }
    return (
        _aggregate_spending_in_buckets(markers, tables, bucket_width)
        .unionByName(markers, allowMissingColumns=True)
        .withColumns(running_aggs)
        .filter("changed_at is not null and uses > 0")
        .groupBy("client_id", "changed_at")
        .agg(
            F.expr("sum(uses) as transactions"),
            total("amt").alias("total_amt"),
            F.expr("min(first_date) as first_date"),
        )
    )


def _aggregate_spending_in_buckets(
    markers: DataFrame, tables: Tables, bucket_width: timedelta
) -> DataFrame:
    """Aggregate successful transactions by client and timestamp in buckets that have a marker."""
    changed_clients = markers.select("client_id").distinct()
    cards = lookup_join(card_holders(tables), changed_clients, "client_id", "semi")
    successful_facts = tables.read(FACTS).filter("oper_result = 'SUCCESS'")
    client_facts = lookup_join(successful_facts, cards, "card_num", "inner")
    bucketed = client_facts.withColumn("span", time_bucket("trans_date", bucket_width))
    marker_buckets = markers.select("client_id", "span").distinct()
    return (
        lookup_join(bucketed, marker_buckets, marker_buckets.columns, "semi")
        .distinct()
        .groupBy("client_id", "span", "trans_date")
        .agg(F.expr("count(1) as uses"), total("amt").alias("amt"))
        .selectExpr("*", "trans_date as moment")
    )


def _explode_time_buckets(
    time_col: str, within: timedelta, bucket_width: timedelta
) -> Column:
    """Generate one row per time bucket overlapping ``[time_col, time_col + within]``."""
    last_bucket = time_bucket(f"{time_col} + {interval_literal(within)}", bucket_width)
    return F.explode(F.sequence(time_bucket(time_col, bucket_width), last_bucket))
