"""Check extracts for constraint violations and conflicting dimension attributes before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators.constraints import RowChecks, single_violation
from cardloom.operators.dimensions import project_dimension
from cardloom.operators.joins import lookup_join, union_by_name
from cardloom.schema import DIMENSIONS, LANDING, QUARANTINE, RECEIVED, Dimension, Table
from cardloom.sources.extracts import read_archive
from cardloom.sources.scratch import materialize
from cardloom.sources.warehouse import Warehouse, open_tables

ACCEPTED = Table("screened_accepted", RECEIVED.columns)
QUARANTINED = Table("screened_quarantined", QUARANTINE.columns)


def with_violations(df: DataFrame) -> DataFrame:
    """Add a ``violations`` column for the landing table's constraints, including key uniqueness.

    If otherwise valid rows share an ID within an extract, only the first passes.
    """
    checks = RowChecks.declared(LANDING)
    key_cols = ["extract_date", LANDING.key]
    duplicate_keys_df = (
        df.filter(checks.passed())
        .groupBy(key_cols)
        .agg(F.expr("min(row_id) as first_row"), F.expr("count(1) as deliveries"))
        .filter("deliveries > 1")
    )
    # Materialize the keys so Spark sees how small they are and can avoid shuffling the wide rows.
    joined_df = lookup_join(
        df, materialize(duplicate_keys_df, "repeated-ids"), key_cols
    )
    is_duplicate = F.expr("(row_id > first_row) is true") & checks.passed()
    duplicate_violation = single_violation(LANDING.key, "duplicate_key")
    violations = F.when(is_duplicate, duplicate_violation).otherwise(
        checks.violations()
    )
    return joined_df.select(*df.columns, violations.alias("violations"))


def screen_extracts(warehouse: Warehouse, df: DataFrame) -> None:
    """Write each full row to either the accepted table or, with its violations, to quarantine.

    Overwrites the results of the previous run.
    """
    with warehouse.transaction("screen-extracts") as txn:
        txn.drop(ACCEPTED)
        txn.drop(QUARANTINED)
        txn.distribute(
            with_violations(df),
            {ACCEPTED: "violations is null", QUARANTINED: "violations is not null"},
        )


def feed_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Return the missing-value, length and duplicate-key violations of quarantined extract rows.

    Blank strings do not count as missing, and an ID may reappear in a different extract.
    """
    warehouse = Warehouse.scratch(spark)
    screen_extracts(warehouse, open_tables(spark, location).read(RECEIVED))
    return warehouse.read(QUARANTINED).selectExpr(
        "row_id", "extract_date", "inline(violations)"
    )


def feed_attribute_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Return dimension keys that have conflicting attributes within a single extract.

    ``variants`` counts the distinct attribute combinations, and ``differing`` lists the
    conflicting attributes. A daily load keeps only the last variant.
    """
    archive_df = read_archive(open_tables(spark, location))

    def find_conflicts(dimension: Dimension) -> DataFrame:
        dimension_df = project_dimension(archive_df, dimension, "extract_date")
        # Wrap each attribute in a struct to make the comparison null-safe.
        conflict_exprs = ", ".join(
            f"if(min(struct({name})) < max(struct({name})), '{name}', null)"
            for name in dimension.attributes
        )
        return (
            dimension_df.groupBy(dimension_df.columns)
            .count()
            .groupBy("extract_date", dimension.key)
            .agg(
                F.expr("sum(count) as feed_rows"),
                F.expr("count(1) as variants"),
                F.expr(f"concat_ws(',', {conflict_exprs}) as differing"),
            )
            .filter("variants > 1")
            .selectExpr(
                "extract_date",
                f"'{dimension.name}' as dimension",
                f"{dimension.key} as dim_key",
                "feed_rows",
                "variants",
                "differing",
            )
        )

    return union_by_name(map(find_conflicts, DIMENSIONS))
