"""Client identity resolution by fuzzy name matching or a shared passport or phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.text import build_full_name, normalize_digits
from cardloom.operators.components import find_component_roots
from cardloom.operators.joins import lookup_join
from cardloom.operators.similarity import fuzzy_self_join
from cardloom.plans.history.timelines import read_timeline
from cardloom.schema import CLIENTS
from cardloom.sources.warehouse import open_tables


def client_fuzzy_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Find likely duplicate clients: same birth date, and full names at most two edits apart.

    Case and extra spaces are ignored. ``same_passport`` flags the definite matches.
    """
    normalized_name = F.trim(F.regexp_replace(F.lower(build_full_name()), " +", " "))
    clients = (
        open_tables(spark, location)
        .read(CLIENTS.current)
        .select(
            "client_id", "passport_num", "date_of_birth", normalized_name.alias("name")
        )
        .filter("name != '' and date_of_birth is not null")
    )
    return fuzzy_self_join(
        clients, "client_id", block="date_of_birth", text="name"
    ).selectExpr(
        "least(a.client_id, b.client_id) as client_a",
        "greatest(a.client_id, b.client_id) as client_b",
        "distance",
        "(a.passport_num = b.passport_num) is true as same_passport",
    )


def client_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group clients into connected components by any passport or phone number they ever shared.

    Each client is linked only to the lowest client ID with the same identifier, so the edge count
    stays linear rather than quadratic when millions share a placeholder phone number.
    """
    versions = read_timeline(open_tables(spark, location), CLIENTS)
    normalized_cols = (
        normalize_digits(name).alias(name) for name in ("passport_num", "phone")
    )
    identifiers = (
        versions.select("client_id", *normalized_cols)
        .unpivot("client_id", None, "kind", "number")
        .filter("number != ''")
    )
    shared_identifiers = (
        identifiers.groupBy("kind", "number")
        .agg(
            F.expr("min(client_id) as first_holder"),
            F.expr("max(client_id) as last_holder"),
        )
        .filter("first_holder < last_holder")
    )
    edges = lookup_join(
        identifiers, shared_identifiers, ["kind", "number"], "inner"
    ).select("client_id", "first_holder")
    roots = find_component_roots(edges).toDF("client_id", "group_id")
    members = lookup_join(
        versions.select("client_id").distinct(), roots, "client_id"
    ).withColumn("group_id", F.coalesce("group_id", "client_id"))
    return lookup_join(
        members, roots.groupBy("group_id").count(), "group_id"
    ).selectExpr("client_id", "group_id", "1 + coalesce(count, 0) as group_size")
