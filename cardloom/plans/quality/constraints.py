"""Validate stored tables against not-null, uniqueness, foreign key and length constraints.

Unlike a database, Parquet does not enforce these constraints on write, so the checks run as jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.text import any_longer_than
from cardloom.operators.constraints import is_missing
from cardloom.operators.joins import lookup_join, union_by_name
from cardloom.schema import (
    DIMENSIONS,
    FACTS,
    LANDING,
    MAX_TEXT_LENGTH,
    RECEIVED,
    STAR_TABLES,
    Table,
)
from cardloom.sources.scratch import materialize
from cardloom.sources.warehouse import open_tables


def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Count nulls and empty strings per extract and required column; either fails the check."""
    count_exprs = ", ".join(
        f"""('{name}', count_if({name} is null),
            {f"count_if({name} = '')" if name in LANDING.text_columns else "0L"})"""
        for name in LANDING.required
    )
    return (
        open_tables(spark, location)
        .read(RECEIVED)
        .groupBy("extract_date")
        .agg(
            F.expr("count(1) as total_rows"), F.expr(f"array({count_exprs}) as counts")
        )
        .selectExpr("*", "inline(counts) as (column_name, null_rows, empty_rows)")
        .selectExpr(
            "extract_date",
            "column_name",
            "total_rows",
            "null_rows",
            "empty_rows",
            "null_rows + empty_rows = 0 as passed",
        )
    )


def check_stored_nulls(spark: SparkSession, location: str) -> DataFrame:
    """Count missing values per fact, dimension and history column; only required ones can fail."""
    tables = open_tables(spark, location)

    def count_missing_values(table: Table) -> DataFrame:
        count_exprs = ", ".join(
            f"('{name}', {name in table.required}, count_if({is_missing(table, name)}))"
            for name in table.columns
        )
        return (
            tables.read(table)
            .selectExpr("count(1) as total_rows", f"array({count_exprs}) as counts")
            .selectExpr(
                f"'{table.name}' as table_name",
                "inline(counts) as (column_name, is_required, missing_rows)",
                "total_rows",
            )
        )

    passed = F.expr("not is_required or missing_rows = 0")
    return union_by_name(map(count_missing_values, STAR_TABLES)).withColumn(
        "passed", passed
    )


def check_unique_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return each duplicate key with its total and distinct row counts.

    One variant means exact duplicates; more than one means conflicting rows. Extract IDs only
    need to be unique within their extract. Keys are counted first so that full rows are shuffled
    only for duplicate keys.
    """
    tables = open_tables(spark, location)
    keys = {RECEIVED: "trans_id", FACTS: "trans_id"}
    keys |= {dimension.current: dimension.key for dimension in DIMENSIONS}
    group_cols = ["table_name", "extract_date", "key_value"]

    def read_keyed_rows(table: Table) -> DataFrame:
        content_cols = ", ".join(name for name in table.columns if name != "row_id")
        return tables.read(table).selectExpr(
            f"'{table.name}' as table_name",
            (
                "extract_date"
                if table is RECEIVED
                else "cast(null as date) as extract_date"
            ),
            f"string({keys[table]}) as key_value",
            f"struct({content_cols}) as content",
        )

    keyed_dfs = {
        table: read_keyed_rows(table).filter("key_value is not null") for table in keys
    }
    counts_df = (
        union_by_name(df.select(group_cols) for df in keyed_dfs.values())
        .groupBy(group_cols)
        .count()
    )
    duplicate_keys_df = materialize(
        counts_df.filter("count > 1").select("table_name", "key_value"), "keys"
    )

    def count_variants(table: Table) -> DataFrame:
        table_keys_df = duplicate_keys_df.filter(f"table_name = '{table.name}'")
        return (
            lookup_join(keyed_dfs[table], table_keys_df, "key_value", "semi")
            .groupBy(*group_cols, "content")
            .count()
        )

    return (
        union_by_name(count_variants(table).drop("content") for table in keys)
        .groupBy(group_cols)
        .agg(F.expr("sum(count) as occurrences"), F.expr("count(1) as variants"))
        .filter("occurrences > 1")
    )


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Count orphan rows and orphan keys for each declared foreign key. Null values pass.

    Child rows are pre-aggregated by key so that high-volume cards do not skew the join.
    """
    tables = open_tables(spark, location)
    child_tables = [table for table in STAR_TABLES if table.references]
    constraint_cols = ["child_table", "child_column", "parent_table"]

    def unpivot_keys(table: Table, df: DataFrame) -> DataFrame:
        key_structs = ", ".join(
            f"('{table.name}', '{column}', '{parent}', {column} as value)"
            for column, parent in table.references.items()
        )
        return df.selectExpr(
            f"inline(array({key_structs})) as ({', '.join(constraint_cols)}, value)"
        )

    def with_null_row(table: Table) -> DataFrame:
        """Append an uncounted null row so an empty table's foreign keys are still reported."""
        null_row_df = spark.range(1).selectExpr(
            *(f"string(null) as {name}" for name in table.references)
        )
        return tables.read(table).select(*table.references).unionByName(null_row_df)

    parent_keys_df = union_by_name(
        tables.read(dimension.current).selectExpr(
            f"'{dimension.current.name}' as parent_table",
            f"{dimension.key} as value",
            "1 as found",
        )
        for dimension in DIMENSIONS
    )
    child_keys_df = union_by_name(
        unpivot_keys(table, with_null_row(table)) for table in child_tables
    )
    return (
        child_keys_df.groupBy(*constraint_cols, "value")
        .agg(F.expr("count(value) as rows"))
        .join(parent_keys_df.distinct(), ["parent_table", "value"], "left")
        .selectExpr("*", "if(found is null, value, null) as orphan")
        .groupBy(constraint_cols)
        .agg(
            F.expr("sum(rows) as checked_rows"),
            F.expr("sum(if(orphan is null, 0, rows)) as orphan_rows"),
            F.expr("count(orphan) as orphan_keys"),
            F.expr("min(orphan) as first_orphan"),
        )
    )


def check_text_length(spark: SparkSession, location: str) -> DataFrame:
    """Report each text column's maximum length and rows over the limit in characters and bytes.

    A Cyrillic character takes two bytes, so a value within the character limit may still overflow
    a byte-limited column.
    """
    tables = open_tables(spark, location)

    def compute_length_stats(table: Table) -> DataFrame:
        stat_exprs = ", ".join(
            f"""('{name}', max(length({name})), count_if({any_longer_than(MAX_TEXT_LENGTH, name)}),
                count_if(octet_length({name}) > {MAX_TEXT_LENGTH}))"""
            for name in table.text_columns
        )
        stats_df = tables.read(table).selectExpr(f"array({stat_exprs}) as figures")
        return stats_df.selectExpr(
            f"'{table.name}' as table_name",
            "inline(figures) as (column_name, max_chars, over_chars, over_bytes)",
        )

    return union_by_name(map(compute_length_stats, (RECEIVED, *STAR_TABLES)))
