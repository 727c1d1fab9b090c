"""Tests that ingestion either loads each file or records in the ledger why it did not."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from cardloom.plans.loading.deliveries import load_extract_files
from cardloom.plans.loading.ledger import COUNT_COLUMNS, DELIVERIES
from cardloom.schema import (
    CLIENTS,
    FACTS,
    HEADER_NAMES,
    LANDING,
    QUARANTINE,
    REPORT,
    WORKBOOK_ROWS,
)
from cardloom.sources import sheet_xml
from cardloom.sources.extracts import parse_file_date, parse_file_date_column
from cardloom.sources.sheets import describe_sheets, parse_sheets
from cardloom.streaming.folder_watch import watch_folder
from tests.support import (
    make_arrow_table,
    at,
    delivery,
    make_dataframe,
    office_line,
    values,
)


def write_parquet(path, *rows, without=()):
    table = make_arrow_table(LANDING.columns, rows).drop_columns(list(without))
    pq.write_table(table.rename_columns({"trans_date": "date"}), path)


def write_workbook(path, *rows, header=tuple(HEADER_NAMES.values())):
    sheet_rows = [header, *(office_line(row).split(";") for row in rows)]
    path.write_bytes(
        sheet_xml.serialize_workbook(
            [[f"s{text}" for text in cells] for cells in sheet_rows]
        )
    )


def test_parses_file_name_date_in_both_formats(spark):
    expected = {
        "a_2024-03-01.parquet": date(2024, 3, 1),
        "b_02032024_office7.xlsx": date(2024, 3, 2),
        "c_2024-02-30.parquet": None,
        "d_102032024.xlsx": None,
    }
    assert {name: parse_file_date(name) for name in expected} == expected
    df = make_dataframe(spark, {"name": "string"}, [(name,) for name in expected])
    assert (
        dict(
            values(df.withColumn("day", parse_file_date_column(df.name)), "name", "day")
        )
        == expected
    )


def test_watch_folder_loads_any_file_name_and_records_rejections(
    warehouse, inbox, reports
):
    def run_watcher():
        watch_folder(str(inbox), warehouse, str(reports))

    write_parquet(inbox / "transactions_01032024.parquet", delivery(1, "03-01 10:00"))
    write_parquet(inbox / "_undated.PARQUET", delivery(4, "03-04 00:10"))
    write_workbook(inbox / "extract_2024-02-30.xlsx", delivery(2, "03-02 10:00"))
    south_row = delivery(3, "03-03 23:50", terminal="T2", city="South")
    write_parquet(inbox / "2024-03-03.parquet", south_row, without=["card"])
    for corrupt_name in ("cut.parquet", "cut.xlsx"):
        (inbox / corrupt_name).write_text("made-up content that is of neither format")
    (inbox / "zero.parquet").touch()
    run_watcher()
    assert values(
        warehouse.read(DELIVERIES), "file_name", "status", "extract_date"
    ) == [
        ("2024-03-03.parquet", "refused", None),
        ("_undated.PARQUET", "loaded", date(2024, 3, 4)),
        ("cut.parquet", "refused", None),
        ("cut.xlsx", "refused", None),
        ("extract_2024-02-30.xlsx", "loaded", date(2024, 3, 2)),
        ("transactions_01032024.parquet", "loaded", date(2024, 3, 1)),
        ("zero.parquet", "refused", None),
    ]
    assert "missing columns: card" in values(warehouse.read(DELIVERIES), "reason")
    assert values(warehouse.read(FACTS), "trans_id") == ["1", "2", "4"]

    write_parquet(inbox / "2024-03-03.parquet", south_row)
    os.utime(inbox / "transactions_01032024.parquet", (0, 0))
    run_watcher()
    assert values(warehouse.read(FACTS), "trans_id") == ["1", "2", "3", "4"]
    assert values(warehouse.read(REPORT), "fraud_dt") == [at("03-04 00:10")]
    statuses = values(warehouse.read(DELIVERIES), "status")
    assert statuses == ["loaded"] * 4 + ["refused"] * 4 + ["repeat"]
    version = warehouse.snapshot().version
    run_watcher()
    assert warehouse.snapshot().version == version


def test_batch_load_records_one_ledger_entry_per_file(warehouse, inbox):
    def load_inbox():
        load_extract_files(
            sorted(map(str, inbox.iterdir())), warehouse, date(2024, 3, 9)
        )

    write_workbook(
        inbox / "a.xlsx", delivery(1, "03-08"), delivery(2, "03-08", phone=None)
    )
    write_parquet(inbox / "b.parquet", delivery(1, "03-08"), delivery(3, "01-01"))
    write_workbook(inbox / "c.xlsx", header=[*HEADER_NAMES.values(), "city", "note"])
    (inbox / "notes.txt").touch()
    os.utime(inbox / "a.xlsx", (0, 0))
    load_inbox()
    write_workbook(
        inbox / "a.xlsx", delivery(1, "03-08"), delivery(2, "03-08", phone="+0002")
    )
    load_inbox()
    assert values(
        warehouse.read(DELIVERIES), "file_name", "status", *COUNT_COLUMNS, "reason"
    ) == [
        ("a.xlsx", "loaded", 2, 0, 1, None),
        ("a.xlsx", "loaded", 2, 1, 1, None),
        ("b.parquet", "loaded", 2, 0, 1, None),
        ("c.xlsx", "refused", 0, 0, 0, "unknown columns: note; repeated columns: city"),
        ("notes.txt", "ignored", 0, 0, 0, None),
    ]
    assert values(warehouse.read(FACTS), "trans_id") == ["1", "2", "3"]
    assert values(warehouse.read(QUARANTINE), "trans_id") == [2]
    assert values(warehouse.read(CLIENTS.current), "phone", "create_dt") == [
        ("+0002", at("03-09"))
    ]


@pytest.mark.parametrize(
    ("column", "date1904", "expected"),
    [
        ("trans_date", False, [at("03-01 12:05"), None, None, None]),
        ("date_of_birth", True, [date(2028, 3, 2), None, date(1904, 1, 13), None]),
        ("card", False, [None, "4530000000", "12", None]),
        ("amount", False, [45352.503472222219, 4.53e9, 12.0, 1e15]),
    ],
)
def test_numeric_cell_is_parsed_by_column_type(spark, column, date1904, expected):
    raw_values = ["45352.503472222219", "4.53E+09", "12.0", "1E+15"]
    header = [("text", name) for name in HEADER_NAMES.values()]
    sheet_rows = [header, *([("number", value)] * len(header) for value in raw_values)]
    df = make_dataframe(
        spark,
        WORKBOOK_ROWS.columns,
        [(n, 0, 1, cells) for n, cells in enumerate(sheet_rows)],
    )
    df = df.selectExpr("*", "delivery_id as sheet", f"{date1904} as date1904")
    parsed_df = parse_sheets(df, describe_sheets(df))
    assert values(parsed_df, "row_id", column) == list(enumerate(expected, start=1))
