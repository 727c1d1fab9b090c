"""Tests for the output, quarantine handling and idempotency of the merge and maintenance jobs."""

from datetime import timedelta

from cardloom.plans.history.timelines import compact_history
from cardloom.plans.loading.dimensions import merge_extracts
from cardloom.plans.loading.facts import (
    REMOVED_FACTS,
    append_new_facts,
    deduplicate_facts,
    merge_corrections,
)
from cardloom.plans.loading.staging import recover_late_rows
from cardloom.plans.loading.upkeep import add_missing_members
from cardloom.plans.quality.constraints import check_foreign_keys
from cardloom.plans.quality.feed import ACCEPTED, QUARANTINED, screen_extracts
from cardloom.schema import (
    CLIENTS,
    FACTS,
    QUARANTINE,
    RECEIVED,
    STAGING,
    STAR_TABLES,
    Table,
)
from cardloom.sources.tables import IdRange
from cardloom.sources.warehouse import Warehouse, open_tables
from tests.support import (
    make_archive_rows,
    assert_same_rows,
    at,
    to_row_multiset,
    delivery,
    make_fact,
    make_dataframe,
    values,
)


def archive(spark, extracts):
    return make_dataframe(spark, RECEIVED.columns, make_archive_rows(extracts))


def append_fact_batches(warehouse, *batches):
    for rows in batches:
        with warehouse.transaction("given") as txn:
            txn.append(FACTS, make_dataframe(warehouse.spark, FACTS.columns, rows))


def test_history_tracks_reverted_and_null_values_and_ignores_replays(spark, warehouse):
    names = {"03-01": "A", "03-02": "A", "03-03": None, "03-04": "A"}
    extracts_df = archive(
        spark, {day: [delivery(1, day, patronymic=names[day])] for day in names}
    )
    for _ in range(2):
        merge_extracts(warehouse, extracts_df, [CLIENTS])
        assert values(
            warehouse.read(CLIENTS.history), "start_date", "end_date", "patronymic"
        ) == [
            (at("03-01"), at("03-03"), "A"),
            (at("03-03"), at("03-04"), None),
        ]
        current_rows = values(warehouse.read(CLIENTS.current), "create_dt", "update_dt")
        assert current_rows == [(at("03-01"), at("03-04"))]


def test_capture_unchanged_writes_history_for_unchanged_rows(spark, warehouse):
    extracts_df = archive(
        spark, {day: [delivery(1, day)] for day in ("03-01", "03-02", "03-03")}
    )
    merge_extracts(warehouse, extracts_df, [CLIENTS], capture_unchanged=True)
    assert values(warehouse.read(CLIENTS.history), "end_date") == [
        at("03-02"),
        at("03-03"),
    ]


def test_append_is_idempotent_for_facts_and_quarantine(spark, warehouse):
    append_fact_batches(warehouse, [make_fact(9, "02-01"), make_fact("010", "02-01")])
    source_rows = [
        delivery(9, "03-01"),
        delivery(10, "03-01"),
        delivery(11, "03-01", card=None),
    ]
    for _ in range(2):
        append_new_facts(warehouse, archive(spark, {"03-01": source_rows}))
    assert values(warehouse.read(FACTS), "trans_id") == ["010", "10", "9"]
    assert values(warehouse.read(QUARANTINE), "trans_id") == [11]


def test_corrections_rewrite_only_affected_folders(spark, warehouse):
    facts_with_duplicates = [
        make_fact(2, "02-02"),
        make_fact(2, "02-02"),
        make_fact(None, "02-02"),
        make_fact(3, "02-02"),
    ]
    append_fact_batches(warehouse, [make_fact(1, "02-01")], facts_with_duplicates)
    unaffected_path, affected_path = warehouse.snapshot().paths(FACTS)
    source_rows = [
        delivery(1, "02-01"),
        delivery(2, "02-02", amount=5.0),
        delivery(4, "03-01"),
    ]
    extracts_df = archive(spark, {"03-01": [*source_rows, delivery(3, None)]})
    changes_df = merge_corrections(warehouse, extracts_df)
    assert values(changes_df, "trans_id", "change_type", "replaced_rows") == [
        ("2", "update", 2),
        ("4", "insert", 0),
    ]
    assert {unaffected_path, affected_path} & set(
        warehouse.snapshot().paths(FACTS)
    ) == {unaffected_path}
    assert merge_corrections(warehouse, extracts_df).isEmpty()
    stored_rows = values(warehouse.read(FACTS), "trans_id", "amt")
    assert stored_rows == [(None, 100), ("1", 100), ("2", 5), ("3", 100), ("4", 100)]
    assert values(warehouse.read(QUARANTINE), "trans_id") == [3]


def test_corrections_apply_to_linked_files_without_modifying_source(spark, odd):
    source_tables = open_tables(spark, odd)
    initial_count = source_tables.read(FACTS).count()
    warehouse = Warehouse.scratch_copy(source_tables, [FACTS])
    corrections = [delivery(trans_id, "03-01") for trans_id in range(50)]
    changes_df = merge_corrections(warehouse, archive(spark, {"03-01": corrections}))
    replaced_count = sum(values(changes_df, "replaced_rows"))
    assert replaced_count and warehouse.read(
        FACTS
    ).count() == initial_count - replaced_count + len(corrections)
    assert source_tables.read(FACTS).count() == initial_count


def test_correction_rewrites_only_affected_file_in_linked_folder(
    spark, warehouse, inbox
):
    df = make_dataframe(
        spark,
        FACTS.columns,
        [make_fact(n, f"02-{n % 3 + 1:02}") for n in range(10, 50)],
    )
    df.repartitionByRange(4, "trans_id").write.parquet(
        str(inbox / "fact_transactions.parquet")
    )
    with warehouse.transaction("adopt") as txn:
        txn.link(FACTS, open_tables(spark, str(inbox)).paths(FACTS))
    original_files = set(warehouse.read(FACTS).inputFiles())
    for correction_count, trans_id in enumerate((11, 48), start=1):
        corrections = [delivery(trans_id, "02-09", amount=5.0)]
        merge_corrections(warehouse, archive(spark, {"03-01": corrections}))
        snapshot = Warehouse(spark, warehouse.location).snapshot()
        assert (
            len(original_files - set(snapshot.read(FACTS).inputFiles()))
            == correction_count
        )
    assert values(snapshot.read(FACTS), "trans_id") == [str(n) for n in range(10, 50)]
    assert values(snapshot.read(FACTS).filter("amt = 5"), "trans_id") == ["11", "48"]
    assert snapshot.row_count(FACTS) == 40
    assert sum(part.day is None for part in snapshot.parts[FACTS.name]) == 1


def test_read_near_prunes_parts_outside_id_range(warehouse):
    append_fact_batches(
        warehouse, *([make_fact(n, "02-01")] for n in (-3, 200, 999, 1000, 5000))
    )
    pruned_df = warehouse.snapshot().read_near(FACTS, IdRange(998, 1001))
    assert (values(pruned_df, "trans_id"), len(pruned_df.inputFiles())) == (
        ["1000", "999"],
        2,
    )
    assert values(
        warehouse.snapshot().read_near(FACTS, IdRange(-5, 0)), "trans_id"
    ) == ["-3"]


def test_deduplication_accounts_for_every_row(spark, odd):
    source_tables = open_tables(spark, odd)
    warehouse = Warehouse.scratch_copy(source_tables, [FACTS])
    deduplicate_facts(warehouse)
    assert set(values(deduplicate_facts(warehouse), "stored_rows")) == {1}
    removed_df = warehouse.read(REMOVED_FACTS).selectExpr(
        "*", "explode(sequence(1, copies))"
    )
    assert_same_rows(
        warehouse.read(FACTS).union(removed_df.select(*FACTS.columns)),
        source_tables.read(FACTS),
    )


def test_late_rows_are_staged_only_within_lookback_window(spark, warehouse):
    late_rows = [
        delivery(2, "03-03 11:00"),
        delivery(3, "03-03 10:59:59"),
        delivery(1, "03-03 11:30"),
    ]
    extracts_df = archive(
        spark, {"03-03": [delivery(1, "03-03 12:00")], "03-04": late_rows}
    )
    recover_late_rows(warehouse, extracts_df, lookback=timedelta(hours=1))
    assert_same_rows(
        warehouse.read(STAGING), make_dataframe(spark, STAGING.columns, late_rows[:1])
    )
    violations_df = warehouse.read(QUARANTINE).selectExpr(
        "trans_id", "inline(violations)"
    )
    assert values(violations_df, "trans_id", "violation") == [(3, "too_late")]


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, warehouse, odd):
    input_df = open_tables(spark, odd).read(RECEIVED)
    for _ in range(2):
        screen_extracts(warehouse, input_df)
    quarantined_df = warehouse.read(QUARANTINED).drop("violations")
    assert_same_rows(warehouse.read(ACCEPTED).union(quarantined_df), input_df)


def test_compaction_accounts_for_every_row_and_is_idempotent(spark, odd):
    source_tables = open_tables(spark, odd)
    warehouse = Warehouse.scratch_copy(source_tables, [CLIENTS.history])
    merged_count = sum(values(compact_history(warehouse, CLIENTS), "merged_rows"))
    compacted_rows = to_row_multiset(warehouse.read(CLIENTS.history))
    assert set(values(compact_history(warehouse, CLIENTS), "merged_rows")) == {1}
    assert to_row_multiset(warehouse.read(CLIENTS.history)) == compacted_rows
    quarantined_df = warehouse.read(
        Table("quarantined_dim_clients_history", CLIENTS.history.columns)
    )
    assert (
        merged_count + quarantined_df.count()
        == source_tables.read(CLIENTS.history).count()
    )


def test_adding_missing_members_resolves_all_orphaned_foreign_keys(spark, odd):
    warehouse = Warehouse.scratch_copy(open_tables(spark, odd), STAR_TABLES)
    assert not add_missing_members(warehouse).isEmpty()
    assert (
        values(check_foreign_keys(spark, warehouse.location), "orphan_rows") == [0] * 8
    )
    assert add_missing_members(warehouse).isEmpty()
