"""Revise reported city hops when late-arriving transactions fall between existing ones."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardloom.functions.times import time_bucket
from cardloom.operators.joins import lookup_join
from cardloom.operators.picking import first_per_key
from cardloom.operators.sequence import with_previous
from cardloom.plans.fraud.rules import DEFAULT_RULES, RuleConfig
from cardloom.schema import DELIVERY_ORDER
from cardloom.sources.extracts import read_archive
from cardloom.sources.scratch import materialize
from cardloom.sources.warehouse import open_tables


def compute_hop_revisions(archive: DataFrame, rules: RuleConfig) -> DataFrame:
    """Return the city hops added or withdrawn by each extract.

    Re-evaluating all earlier rows after every extract would be quadratic in the archive size.
    A hop depends only on the client's rows within the preceding ``hop_limit``, so rows are grouped
    into time buckets of that width, each including the previous bucket as context. A client's
    bucket is re-evaluated only for the extracts that add rows to it.
    """
    required_cols = ["trans_id", "trans_date", "client", "city"]
    valid_rows = archive.dropna(subset=required_cols).select(
        *DELIVERY_ORDER, *required_cols
    )
    bucket = time_bucket("trans_date", max(rules.hop_limit, timedelta(seconds=1)))
    bucketed = (
        first_per_key(valid_rows, ["trans_id"], DELIVERY_ORDER)
        .select(
            *required_cols,
            F.col("extract_date").alias("arrived"),
            bucket.alias("own_span"),
        )
        .selectExpr("*", "explode(array(own_span, own_span + 1)) as span")
    )
    # Each set has at most one date per extract. Only buckets with multiple cities can contain a hop.
    bucket_extracts = (
        bucketed.groupBy("client", "span")
        .agg(
            F.expr("collect_set(arrived) as dates"),
            F.expr("min(city) < max(city) as can_hop"),
        )
        .filter("can_hop")
        .selectExpr("client", "span", "explode(dates) as extract_date")
    )
    snapshots = lookup_join(
        bucketed,
        bucket_extracts,
        ["client", "span"],
        "inner",
        where="arrived <= extract_date",
    )
    sequenced = with_previous(
        materialize(snapshots, "spans"),
        ["client", "span", "extract_date"],
        ["trans_date", "trans_id"],
        carry=["trans_date", "city"],
    )
    revision_window = Window.partitionBy("trans_id").orderBy("extract_date")
    return (
        sequenced.filter("span = own_span")
        .withColumn("is_hop", rules.city_hop().eqNullSafe(True))
        .withColumn("was_hop", F.lag("is_hop", default=False).over(revision_window))
        .filter("is_hop != was_hop")
        .selectExpr(
            "extract_date",
            "trans_id",
            "if(is_hop, 'added', 'withdrawn') as revision",
            "client",
            "trans_date",
        )
    )


def city_hop_late_revisions(
    spark: SparkSession, location: str, rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Return the city hops added or withdrawn after each archived extract.

    A late-arriving transaction can fall between the two transactions of a reported hop, or turn a
    later transaction into a hop. Unlike the streaming alerts, this never drops late data.
    """
    return compute_hop_revisions(read_archive(open_tables(spark, location)), rules)
