"""Tests for the daily job, checking each table after loading two synthetic extracts."""

from datetime import date, datetime

import pytest

from cardloom.plans.fraud.rules import RuleConfig
from cardloom.plans.loading.backfill import backfill
from cardloom.plans.loading.daily import run_daily
from cardloom.plans.loading.facts import merge_corrections
from cardloom.plans.loading.increment import load_extract
from cardloom.plans.loading.reset import shallow_clone_tables, reset_warehouse
from cardloom.plans.loading.restart import InjectedFailure, fail_before_facts
from cardloom.plans.loading.staging import read_watermark
from cardloom.plans.quality.constraints import check_foreign_keys
from cardloom.schema import (
    CLIENTS,
    FACTS,
    LANDING,
    WATERMARK,
    QUARANTINE,
    RECEIVED,
    REPORT,
    STAGING,
    STAR_TABLES,
)
from cardloom.sources.extracts import Extract, read_extract, write_extract_workbooks
from cardloom.sources.report_files import read_export
from cardloom.sources.warehouse import Warehouse, open_tables
from tests.support import (
    make_archive_rows,
    assert_same_rows,
    at,
    delivery,
    list_exports,
    make_fact,
    make_dataframe,
    make_star_tables,
    values,
    write_extract,
    write_tables,
)

SOUTH_TERMINAL = {"terminal": "T2", "city": "South"}
EXTRACTS = {
    "03-01": [
        delivery(1, "03-01 22:00", amount=900.0, oper_result="REJECT"),
        delivery(2, "03-01 23:30", amount=500.0, oper_result="REJECT"),
        delivery(2, "03-01 23:40", amount=1.0),
        delivery(3, "03-05 00:00", phone="", address="x" * 256),
    ],
    "03-02": [
        delivery(4, "03-01 23:40"),
        delivery(2, "03-02 00:05"),
        delivery(5, "03-02 00:30", **SOUTH_TERMINAL),
        delivery(6, "03-02 09:00", phone="+0002", account_valid_to=date(2024, 3, 1)),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("daily")


@pytest.fixture(scope="module")
def files(folder):
    return [write_extract(folder, day, rows) for day, rows in EXTRACTS.items()]


@pytest.fixture(scope="module")
def loaded(spark, folder, files):
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    for path, run_time in zip(files, (at("03-02 06:05:09"), at("03-03 16:00"))):
        run_daily(path, warehouse, str(folder / "reports"), run_time=run_time)
    return warehouse


def test_multipart_extract_rows_are_numbered_in_part_file_order(spark, tmp_path):
    df = make_dataframe(
        spark, LANDING.columns, [delivery(i, "03-01") for i in range(40)]
    )
    extract = Extract("", date(2024, 3, 1), df.repartitionByRange(4, "trans_id"))
    extract.rows.write.parquet(str(tmp_path / "2024-03-01.parquet"))
    for path in (
        tmp_path / "2024-03-01.parquet",
        write_extract_workbooks(extract, str(tmp_path)),
    ):
        trans_id_by_row = dict(
            values(read_extract(spark, str(path)).rows, "row_id", "trans_id")
        )
        assert [trans_id // 10 for trans_id in trans_id_by_row.values()] == sorted(
            [0, 1, 2, 3] * 10
        )


def test_landing_and_staging_contain_only_latest_extract(loaded):
    assert values(loaded.read(LANDING), "trans_id") == [2, 4, 5, 6]
    assert values(loaded.read(STAGING), "trans_id") == [2, 5, 6]


def test_invalid_row_is_quarantined_with_violations_and_does_not_advance_watermark(
    loaded,
):
    violations_df = loaded.read(QUARANTINE).selectExpr("trans_id", "inline(violations)")
    expected = [(3, "address", "too_long"), (3, "phone", "missing")]
    assert values(violations_df, *violations_df.columns) == expected
    assert read_watermark(loaded.snapshot(1)) == at("03-01 23:40")
    assert read_watermark(loaded.snapshot(2)) == at("03-02 09:00")


def test_deduplicates_transactions_keeping_first_received(spark, loaded):
    facts = values(loaded.read(FACTS), "trans_id", "amt")
    assert facts == [("1", 900), ("2", 500), ("5", 100), ("6", 100)]
    assert values(check_foreign_keys(spark, loaded.location), "orphan_rows") == [0] * 8


def test_dimension_update_moves_previous_version_to_history(loaded):
    current = values(loaded.read(CLIENTS.current), "phone", "create_dt", "update_dt")
    assert current == [("+0002", at("03-01"), at("03-02"))]
    history = values(loaded.read(CLIENTS.history), "phone", "start_date", "end_date")
    assert history == [("+0001", at("03-01"), at("03-02"))]


def test_rules_span_extracts_and_report_latest_contact_details(loaded):
    assert values(
        loaded.read(REPORT), "fraud_type", "fraud_dt", "phone", "report_dt"
    ) == [
        ("city_hop", at("03-02 00:30"), "+0002", at("03-03")),
        ("decline_run", at("03-02 00:30"), "+0002", at("03-03")),
        ("expired_account", at("03-02 09:00"), "+0002", at("03-03")),
    ]


def test_every_run_exports_full_report_even_when_empty(spark, loaded, folder):
    first, second = (
        folder / "reports" / name for name in list_exports(folder / "reports")
    )
    assert first.name == "report_2024-03-02_6-5-9.csv"
    assert second.name == "report_2024-03-03_16-0-0.csv"
    assert [part.read_text() for part in first.glob("part-*")] == [
        ",".join(REPORT.columns) + "\n"
    ]
    assert_same_rows(read_export(spark, str(second)), loaded.read(REPORT))


def test_rerun_is_idempotent_and_writes_missing_export_once(loaded, files, reports):
    for path in files:
        run_daily(path, loaded, str(reports))
    assert loaded.snapshot().version == 2
    assert len(list_exports(reports)) == 1


def test_snapshot_row_counts_match_table_contents(loaded):
    snapshot = loaded.snapshot()
    for table in snapshot.tables.values():
        assert snapshot.row_count(table) == snapshot.read(table).count(), table.name


def test_failed_load_is_not_committed_and_completes_on_restart(
    spark, warehouse, files, loaded
):
    first, second = (read_extract(spark, path) for path in files)
    load_extract(warehouse, first)
    with pytest.raises(InjectedFailure):
        load_extract(warehouse, second, on_step=fail_before_facts)
    restarted = Warehouse(spark, warehouse.location)
    assert values(restarted.read(CLIENTS.current), "phone") == ["+0001"]
    for extract in (first, second):
        load_extract(restarted, extract)
    assert restarted.snapshot().version == 2
    for table in (*STAR_TABLES, WATERMARK, QUARANTINE):
        assert_same_rows(restarted.read(table), loaded.read(table))


@pytest.mark.parametrize("days", [1, 2])
def test_backfill_plus_incremental_loads_matches_daily_loads(
    spark, warehouse, files, loaded, days
):
    archive_df = make_dataframe(
        spark, RECEIVED.columns, make_archive_rows(dict(list(EXTRACTS.items())[:days]))
    )
    backfill(warehouse, archive_df)
    for path in files[days:]:
        load_extract(warehouse, read_extract(spark, path))
    for table in (*STAR_TABLES, WATERMARK):
        assert_same_rows(warehouse.read(table), loaded.read(table))
    assert values(warehouse.read(QUARANTINE), "trans_id") == [3]
    with pytest.raises(ValueError, match="reset"):
        backfill(warehouse, archive_df)


def test_rule_lookback_includes_cloned_facts_even_after_config_change(
    spark, warehouse, inbox, reports, tmp_path
):
    declined_fact = make_fact(1, "02-29 23:50", "900", oper_result="REJECT")
    source_dir = write_tables(tmp_path / "given", **make_star_tables([declined_fact]))
    shallow_clone_tables(warehouse, open_tables(spark, source_dir))
    decline_fields = {"oper_result": "REJECT", **SOUTH_TERMINAL}
    first_rows = [
        delivery(2, "02-29 23:50"),
        delivery(3, "03-01 00:10", amount=800.0, **decline_fields),
        delivery(4, "03-01 00:20", amount=700.0, **decline_fields),
    ]
    run_daily(write_extract(inbox, "03-01", first_rows), warehouse, str(reports))
    second_path = write_extract(
        inbox, "03-02", [delivery(5, "03-01 23:50", **SOUTH_TERMINAL)]
    )
    run_daily(second_path, warehouse, str(reports), RuleConfig(run_length=4))
    assert values(warehouse.read(FACTS), "trans_id") == ["1", "3", "4", "5"]
    assert values(warehouse.read(REPORT), "fraud_type", "fraud_dt") == [
        ("city_hop", at("03-01 00:10")),
        ("decline_run", at("03-01 23:50")),
    ]


def test_next_load_uses_corrected_facts(spark, warehouse, files, inbox, reports):
    run_daily(files[0], warehouse, str(reports))
    correction = write_extract(
        inbox, "03-01", [delivery(2, "03-01 23:30", amount=500.0)]
    )
    merge_corrections(warehouse, read_extract(spark, correction).rows)
    run_daily(files[1], warehouse, str(reports))
    assert values(warehouse.read(REPORT), "fraud_type") == [
        "city_hop",
        "expired_account",
    ]


def test_decline_run_can_start_with_infinite_amount_but_not_nan(
    warehouse, inbox, reports
):
    rows = []
    for first_amount in ("inf", "nan"):
        for amount, result in (
            (float(first_amount), "REJECT"),
            (500.0, "REJECT"),
            (100.0, "SUCCESS"),
        ):
            attempt = {
                "client": first_amount,
                "phone": first_amount,
                "amount": amount,
                "oper_result": result,
            }
            rows.append(delivery(len(rows), "03-01", **attempt))
    run_daily(write_extract(inbox, "03-01", rows), warehouse, str(reports))
    assert values(warehouse.read(REPORT), "fraud_type", "phone") == [
        ("decline_run", "inf")
    ]


def test_sentinel_timestamp_does_not_fail_load(warehouse, inbox, reports):
    for i, day in enumerate(("03-01", "03-02")):
        row = delivery(i, None, trans_date=datetime(1, 1, 1, i), city=day, terminal=day)
        config = RuleConfig(run_length=3 + i)
        run_daily(write_extract(inbox, day, [row]), warehouse, str(reports), config)
    assert values(warehouse.read(REPORT), "fraud_type") == ["city_hop"]


def test_reset_registers_schema_and_clears_watermark_and_load_history(
    spark, warehouse, files
):
    load_extract(warehouse, read_extract(spark, files[0]))
    reset_warehouse(warehouse)
    reset_warehouse(warehouse)
    snapshot = Warehouse(spark, warehouse.location).snapshot()
    tables = snapshot.tables.values()
    assert (snapshot.version, len(tables), read_watermark(snapshot)) == (2, 13, None)
    assert sum(table.key is not None for table in tables) == 5
    assert sum(len(table.references) for table in tables) == 8
    assert len(snapshot.tables[LANDING.name].required) == 18
    assert snapshot.read(STAGING).schema == snapshot.read(LANDING).schema
    load_extract(warehouse, read_extract(spark, files[0]))
    assert values(warehouse.read(FACTS), "trans_id") == ["1", "2"]
