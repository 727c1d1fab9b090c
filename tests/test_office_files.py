"""Tests for loading office text files from directories on disk."""

from datetime import date

import pytest

from cardloom.plans.history.timelines import history_interval_audit
from cardloom.plans.loading.reset import shallow_clone_tables
from cardloom.plans.offices.intake import REJECTED_LINES
from cardloom.plans.offices.load import (
    FACTS_WITH_FILE,
    OFFICE_FILES,
    extract_files_to_report,
    load_office_files,
)
from cardloom.plans.quality.constraints import check_foreign_keys
from cardloom.schema import CLIENTS
from cardloom.sources.office_files import list_files, read_lines
from cardloom.sources.warehouse import open_tables
from tests.support import (
    HEADER,
    at,
    delivery,
    make_fact,
    office_line,
    make_star_tables,
    values,
    write_tables,
)


def write_file(path, *lines, line_break="\n"):
    path.parent.mkdir(exist_ok=True)
    text_lines = (
        line if isinstance(line, str) else office_line(line) for line in lines
    )
    path.write_bytes(line_break.join(text_lines).encode())


def test_line_numbers_are_preserved_across_input_splits(spark, inbox):
    lines = [f"line {number}" for number in range(1, 2001)]
    write_file(inbox / "large.csv", *lines)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    lines_df = read_lines(str(inbox), list_files(session, str(inbox)))
    assert values(lines_df, "line_id", "line_text") == list(enumerate(lines, start=1))


def test_load_records_invalid_files_and_lines_and_ingests_valid_rows(
    spark, warehouse, inbox
):
    # Synthetic invalid lines: a truncated line, a malformed number and a missing card.
    invalid_lines = [
        "1;2",
        delivery("4.5E+9", "03-01"),
        delivery(3, "03-01", card=None),
    ]
    write_file(
        inbox / "a.csv", HEADER, delivery(1, "03-01"), *invalid_lines, line_break="\r\n"
    )
    write_file(
        inbox / "b.csv",
        HEADER,
        delivery("001", "03-01"),
        delivery(2, "03-01", card="0002"),
    )
    write_file(inbox / "c.csv", HEADER.upper(), delivery(5, "03-01"))
    for ignored_path in ("old/d.csv", "old.csv/d.csv", "e.csv.tmp"):
        write_file(inbox / ignored_path, HEADER, delivery(6, "03-01"))
    load_office_files(str(inbox), warehouse)

    facts = values(warehouse.read(FACTS_WITH_FILE), "trans_id", "file_name")
    assert facts == [("1", "a.csv"), ("2", "b.csv")]
    assert (
        values(check_foreign_keys(spark, warehouse.location), "orphan_rows") == [0] * 8
    )
    expected_rejects = [
        (3, "cell_count", None),
        (4, "bad_value", "trans_id"),
        (5, "missing", "card"),
    ]
    assert (
        values(warehouse.read(REJECTED_LINES), "line_id", "reason", "bad_columns")
        == expected_rejects
    )
    assert values(
        warehouse.read(OFFICE_FILES).filter("status != 'new'"), "file_name", "status"
    ) == [
        ("c.csv", "bad_header"),
        ("e.csv.tmp", "ignored"),
        ("old.csv/d.csv", "ignored"),
        ("old/d.csv", "ignored"),
    ]

    write_file(inbox / "c.csv", HEADER, delivery(5, "03-01"), delivery(2, "03-01"))
    load_office_files(str(inbox), warehouse)
    assert values(warehouse.read(FACTS_WITH_FILE), "trans_id") == ["1", "2", "5"]
    assert warehouse.read(REJECTED_LINES).count() == len(expected_rejects)
    assert warehouse.read(OFFICE_FILES).count() == 7


def test_late_file_adds_facts_without_overwriting_newer_attributes(
    spark, warehouse, inbox, tmp_path
):
    source_location = write_tables(
        tmp_path / "given", **make_star_tables([], update_dt=at("03-05"))
    )
    shallow_clone_tables(warehouse, open_tables(spark, source_location))
    write_file(inbox / "2024-03-01.csv", HEADER, delivery(1, "03-01", phone="+0 old"))
    write_file(inbox / "2024-03-06.csv", HEADER, delivery(2, "03-06", phone="+0 new"))
    load_office_files(str(inbox), warehouse)
    assert warehouse.read(FACTS_WITH_FILE).count() == 2
    assert values(warehouse.read(CLIENTS.current), "phone") == ["+0 new"]
    history = values(warehouse.read(CLIENTS.history), "phone", "start_date", "end_date")
    assert history == [("+0001", at("03-05"), at("03-06"))]


def test_exported_report_lookback_includes_stored_facts(spark, tmp_path):
    stored_facts = [
        make_fact(1, "02-28 10:00"),
        make_fact(2, "02-28 10:01", terminal="T2"),
        make_fact(3, "02-29 08:00", "900", oper_result="REJECT"),
        make_fact(4, "02-29 23:30", "500", oper_result="REJECT"),
    ]
    incoming_rows = [
        delivery(4, "02-29 23:30", passport_valid_to=date(2020, 1, 1)),
        delivery(5, "03-01 00:10", terminal="T2", city="South"),
        delivery(6, "03-01 12:00", account_valid_to=date(2024, 2, 29)),
    ]
    text_lines = [HEADER, *map(office_line, incoming_rows)]
    lines = [
        (line_id, "2024-03-01.csv", text) for line_id, text in enumerate(text_lines)
    ]
    location = write_tables(
        tmp_path, extract_lines=lines, **make_star_tables(stored_facts)
    )
    assert values(
        extract_files_to_report(spark, location), "fraud_type", "fraud_dt"
    ) == [
        ("city_hop", at("03-01 00:10")),
        ("decline_run", at("03-01 00:10")),
        ("expired_account", at("03-01 12:00")),
    ]


def test_late_row_triggers_city_hop_alert_for_stored_transaction(spark, tmp_path):
    stored_facts = [
        make_fact(1, "02-28 00:20"),
        make_fact(2, "02-28 00:30", terminal="T2"),
    ]
    text_lines = [
        HEADER,
        office_line(delivery(3, "02-27 23:50", terminal="T2", city="South")),
    ]
    lines = [
        (line_id, "2024-03-01.csv", text) for line_id, text in enumerate(text_lines)
    ]
    location = write_tables(
        tmp_path, extract_lines=lines, **make_star_tables(stored_facts)
    )
    report_df = extract_files_to_report(spark, location)
    assert values(report_df, "fraud_dt", "report_dt") == [
        (at("02-28 00:20"), at("03-02"))
    ]


def test_hidden_empty_and_modified_files_are_not_skipped(warehouse, inbox):
    write_file(inbox / "_b_2024-03-01.csv", HEADER, delivery(1, "03-01"))
    write_file(inbox / "zero.csv")
    load_office_files(str(inbox), warehouse)
    file_statuses = values(warehouse.read(OFFICE_FILES), "file_name", "status")
    assert file_statuses == [("_b_2024-03-01.csv", "new"), ("zero.csv", "bad_header")]
    write_file(
        inbox / "_b_2024-03-01.csv", HEADER, delivery(1, "03-01"), delivery(2, "03-01")
    )
    load_office_files(str(inbox), warehouse)
    facts = values(warehouse.read(FACTS_WITH_FILE), "trans_id", "file_name")
    assert facts == [("1", "_b_2024-03-01.csv"), ("2", "_b_2024-03-01.csv")]


@pytest.mark.parametrize("hours", [(8, 18), (18, 8)])
def test_dimension_uses_latest_same_day_transaction_in_any_load_order(
    spark, warehouse, inbox, hours
):
    for hour in hours:
        row = delivery(hour, f"03-01 {hour:02}:00", phone=f"+0 {hour}")
        write_file(inbox / f"2024-03-01 office {hour}.csv", HEADER, row)
        load_office_files(str(inbox), warehouse)
    current = values(warehouse.read(CLIENTS.current), "phone", "create_dt", "update_dt")
    assert current == [("+0 18", at("03-01"), None)]
    assert history_interval_audit(spark, warehouse.location).isEmpty()
