"""Load and deduplicate facts. The table has no primary key, so these jobs enforce uniqueness."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions.money import round_to_cents, total
from cardloom.operators.constraints import RowChecks
from cardloom.operators.joins import lookup_join
from cardloom.operators.picking import first_per_key, last_per_key
from cardloom.plans.fraud.feed_report import invalidate_recent_activity
from cardloom.schema import DELIVERY_ORDER, FACTS, LANDING, QUARANTINE, Table
from cardloom.sources.extracts import read_archive
from cardloom.sources.tables import IdRange, Tables
from cardloom.sources.transaction import Transaction, WriteResult
from cardloom.sources.warehouse import Warehouse, open_tables

REMOVED_FACTS = Table(
    "removed_facts", {**FACTS.columns, "copies": "bigint", "reason": "string"}
)

# Below this row count, shuffling all rows is faster than running extra jobs to find duplicate ids.
FEW_ROWS = 50_000
MOST_BROADCAST_IDS = 500_000

_FACT_STRUCT = f"struct({', '.join(FACTS.columns)})"


def to_facts(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Project extract rows to the seven fact columns, followed by ``extra_columns``."""
    return rows.select(
        F.expr("string(trans_id) as trans_id"),
        "trans_date",
        F.expr("card as card_num"),
        "oper_type",
        round_to_cents("amount").alias("amt"),
        "oper_result",
        "terminal",
        *extra_columns,
    )


def find_new_transactions(
    rows: DataFrame,
    tables: Tables,
    ids: IdRange | None = None,
    order: Sequence[str] = DELIVERY_ORDER,
    stored: Table = FACTS,
) -> DataFrame:
    """Return the first delivery of each transaction whose id, as a string, is not in ``stored``."""
    candidate_facts_df = tables.read_near(stored, ids or IdRange.of(rows))
    existing_ids_df = candidate_facts_df.selectExpr("trans_id as known_id").distinct()
    deduplicated_df = first_per_key(rows, ["trans_id"], order)
    return deduplicated_df.join(
        existing_ids_df, F.expr("string(trans_id) = known_id"), "anti"
    )


def materialize_new_transactions(
    txn: Transaction, rows: DataFrame, ids: IdRange, count: int
) -> DataFrame:
    """Return the result of ``find_new_transactions`` in a form that is cheap to reread.

    Expects ``count`` already materialized rows with non-null ids. Most ids are unique and new, so
    their full rows avoid the shuffle and only the ids are shuffled.
    """
    if count >= FEW_ROWS:
        existing_ids_df = txn.base.read_near(FACTS, ids).selectExpr(
            "try_cast(trans_id as bigint)"
        )
        id_counts_df = (
            rows.select("trans_id").union(existing_ids_df).groupBy("trans_id").count()
        )
        duplicate_ids_df = txn.keep(
            id_counts_df.filter("count > 1").selectExpr("trans_id as repeated_id")
        )
        if duplicate_ids_df.count() <= MOST_BROADCAST_IDS:
            unique_df, duplicates_df = (
                rows.join(
                    F.broadcast(duplicate_ids_df),
                    F.expr("trans_id = repeated_id"),
                    join_type,
                )
                for join_type in ("anti", "semi")
            )
            return unique_df.unionByName(
                txn.keep(find_new_transactions(duplicates_df, txn.base, ids))
            )
    return txn.keep(find_new_transactions(rows, txn.base, ids))


def append_facts(
    txn: Transaction, rows: DataFrame, *extra_columns: str
) -> Future[WriteResult]:
    """Append extract rows to the fact table, including any ``extra_columns``."""
    invalidate_recent_activity(txn)
    return txn.append(FACTS, to_facts(rows, *extra_columns))


def append_new_facts(warehouse: Warehouse, rows: DataFrame) -> None:
    """Append transactions that are not yet in the fact table, including late-arriving ones."""
    with warehouse.transaction("append-facts") as txn:
        valid_df = _enforce_required_columns(txn, rows, ("trans_id", "card"))
        append_facts(txn, find_new_transactions(valid_df, txn.base))


def merge_corrections(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Upsert each transaction's latest delivery, replacing all its rows, and return the changes.

    Only files that contain a replaced row are rewritten, partitioned by day.
    """
    required_columns = (
        "trans_id",
        "trans_date",
        "card",
        "amount",
        "oper_result",
        "terminal",
    )
    with warehouse.transaction("merge-corrections") as txn:
        valid_df = _enforce_required_columns(txn, rows, required_columns)
        candidate_facts_df = txn.base.read_near(FACTS, IdRange.of(valid_df))
        existing_df = candidate_facts_df.groupBy("trans_id").agg(
            F.expr("count(1) as copies"), F.expr(f"min({_FACT_STRUCT}) as stored")
        )
        changes_df = (
            to_facts(last_per_key(valid_df, ["trans_id"], DELIVERY_ORDER))
            .join(existing_df, "trans_id", "left")
            .filter(f"not (copies <=> 1 and stored <=> {_FACT_STRUCT})")
            .selectExpr(
                *FACTS.columns,
                "if(copies is null, 'insert', 'update') as change_type",
                "coalesce(copies, 0) as replaced_rows",
            )
        )
        changes_df = txn.append_by_day(FACTS, changes_df, "trans_date").result().rows
        updated_ids_df = changes_df.filter("change_type = 'update'").select("trans_id")
        outdated_df = candidate_facts_df.join(
            updated_ids_df,
            candidate_facts_df.trans_id == updated_ids_df.trans_id,
            "semi",
        )
        rewrite_df = txn.take_out(FACTS, outdated_df)
        txn.append_by_day(
            FACTS,
            lookup_join(rewrite_df, updated_ids_df, "trans_id", "anti"),
            "trans_date",
        )
        invalidate_recent_activity(txn)
    return changes_df


def deduplicate_facts(warehouse: Warehouse) -> DataFrame:
    """Keep and return the latest row per transaction id, with its prior count in ``stored_rows``.

    All other rows move to ``removed_facts``, where identical rows are grouped and counted.
    """
    with warehouse.transaction("deduplicate-facts") as txn:
        existing_df = txn.read(FACTS)
        latest_df = last_per_key(
            existing_df.filter("trans_id is not null"),
            ["trans_id"],
            ["trans_date"],
            stored_rows=F.count("*"),
        )
        txn.drop(FACTS)
        deduplicated_df = (
            txn.append_by_day(FACTS, latest_df, "trans_date").result().rows
        )
        duplicate_ids_df = deduplicated_df.filter("stored_rows > 1").selectExpr(
            "trans_id", f"{_FACT_STRUCT} as kept"
        )
        removed_df = (
            lookup_join(existing_df, duplicate_ids_df, "trans_id")
            .filter("trans_id is null or kept is not null")
            .groupBy(*FACTS.columns)
            .agg(F.expr(f"count(1) - int(any(kept <=> {_FACT_STRUCT})) as copies"))
            .filter("copies > 0")
            .selectExpr(
                "*", "if(trans_id is null, 'missing_id', 'repeated_id') as reason"
            )
        )
        txn.append(REMOVED_FACTS, removed_df)
        invalidate_recent_activity(txn)
    return deduplicated_df


def quarantine_new_rows(txn: Transaction, rows: DataFrame) -> None:
    """Quarantine rows, skipping those an earlier run quarantined for the same reasons."""
    row_struct = f"struct({', '.join(QUARANTINE.columns)})"
    quarantined_df = txn.read(QUARANTINE).selectExpr(f"{row_struct} as known")
    txn.append(
        QUARANTINE, rows.join(quarantined_df, F.expr(f"{row_struct} = known"), "anti")
    )


def _enforce_required_columns(
    txn: Transaction, rows: DataFrame, required: tuple[str, ...]
) -> DataFrame:
    """Quarantine rows missing a required value and return the rest without dimension columns."""
    valid_df, invalid_df = RowChecks(LANDING, required).split(rows)
    quarantine_new_rows(txn, invalid_df)
    return drop_dimension_columns(valid_df)


def drop_dimension_columns(rows: DataFrame) -> DataFrame:
    """Drop the dimension-only columns from extract rows."""
    fact_columns = (
        "trans_id",
        "trans_date",
        "card",
        "oper_type",
        "amount",
        "oper_result",
        "terminal",
    )
    return rows.select(*DELIVERY_ORDER, *fact_columns)


def fact_append(spark: SparkSession, location: str) -> DataFrame:
    """Return a copy of the fact table after loading the extracts twice to demonstrate idempotency.

    Each id's first delivery with a card is appended, even if late. Existing rows are unchanged.
    """
    tables = open_tables(spark, location)
    warehouse = Warehouse.scratch_copy(tables, [FACTS])
    archive_df = read_archive(tables)
    append_new_facts(warehouse, archive_df)
    append_new_facts(warehouse, archive_df)
    return warehouse.read(FACTS)


def fact_merge_corrections(spark: SparkSession, location: str) -> DataFrame:
    """Merge the extracts into a copy of the fact table and return the inserts and updates.

    Each id's latest complete delivery is applied. ``replaced_rows`` counts the existing rows it
    replaces. Ids that are stored exactly once and are unchanged are omitted.
    """
    tables = open_tables(spark, location)
    return merge_corrections(
        Warehouse.scratch_copy(tables, [FACTS]), read_archive(tables)
    )


def fact_deduplicate(spark: SparkSession, location: str) -> DataFrame:
    """Return a deduplicated copy of the fact table, with one row per transaction.

    The latest row per id is kept, with ties broken by the greatest column values. ``stored_rows``
    is the id's row count before deduplication.
    """
    return deduplicate_facts(
        Warehouse.scratch_copy(open_tables(spark, location), [FACTS])
    )


def feed_fact_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Return daily totals and counts of feed-only, fact-only, matched and amount-mismatched ids.

    The two sides are unioned and grouped rather than joined, so duplicate facts cause no fan-out.
    """
    tables = open_tables(spark, location)
    has_id_and_date = "trans_id is not null and trans_date is not null"
    columns = (
        "to_date(trans_date) as trans_day",
        "string(trans_id) as trans_id",
        "amt",
    )
    delivered_df = (
        read_archive(tables)
        .filter(has_id_and_date)
        .select(
            *DELIVERY_ORDER,
            "trans_id",
            "trans_date",
            round_to_cents("amount").alias("amt"),
        )
    )
    latest_df = last_per_key(delivered_df, ["trans_id"], DELIVERY_ORDER)
    feed_df = latest_df.selectExpr(*columns, "true as is_feed")
    facts_df = (
        tables.read(FACTS)
        .filter(has_id_and_date)
        .selectExpr(*columns, "false as is_feed")
    )
    amounts_differ = "min(amt) < max(amt) or count(amt) between 1 and count(1) - 1"
    return (
        feed_df.unionByName(facts_df)
        .groupBy("trans_day", "trans_id")
        .agg(
            F.expr("any(is_feed) as in_feed"),
            F.expr("any(not is_feed) as in_facts"),
            F.expr(f"{amounts_differ} as differs"),
            F.expr("max(if(is_feed, amt, null)) as feed_amt"),
            total("if(is_feed, null, amt)").alias("fact_amt"),
        )
        .groupBy("trans_day")
        .agg(
            F.expr("count_if(not in_facts) as feed_only"),
            F.expr("count_if(not in_feed) as fact_only"),
            F.expr("count_if(in_feed and in_facts) as matched"),
            F.expr("count_if(in_feed and differs) as mismatched"),
            total("feed_amt").alias("feed_total"),
            total("fact_amt").alias("fact_total"),
        )
    )
