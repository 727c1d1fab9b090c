"""Test helpers for building small tables and files and comparing results."""

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cardloom.schema import (
    EXTERNAL_TABLES,
    HEADER_NAMES,
    LANDING,
    RECEIVED,
    STAR_TABLES,
    Table,
)

INPUT_TABLES = (RECEIVED, *EXTERNAL_TABLES, *STAR_TABLES)
HEADER = ";".join(HEADER_NAMES.values())

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<struct<kind:string,value:string>>": pa.list_(
        pa.struct({"kind": pa.string(), "value": pa.string()})
    ),
}


def at(text):
    """Parse an ISO timestamp without a year as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def delivery(trans_id, time, **overrides):
    """Build a valid extract row for a synthetic client that triggers no fraud rule."""
    return {
        "trans_id": trans_id,
        "trans_date": time and at(time),
        "card": "0001",
        "account": "0099",
        "account_valid_to": date(2030, 1, 1),
        "client": "C1",
        "last_name": "Тестова",
        "first_name": "Проба",
        "patronymic": None,
        "date_of_birth": date(1990, 1, 1),
        "passport": 1111,
        "passport_valid_to": date(2030, 1, 1),
        "phone": "+0001",
        "oper_type": "PAYMENT",
        "amount": 100.0,
        "oper_result": "SUCCESS",
        "terminal": "T1",
        "terminal_type": "POS",
        "city": "North",
        "address": "1 Test Street",
    } | overrides


def make_fact(trans_id, time, amt="100", **overrides):
    """Build the fact table row that corresponds to a ``delivery`` row."""
    return {
        "trans_id": trans_id and str(trans_id),
        "trans_date": time and at(time),
        "card_num": "0001",
        "oper_type": "PAYMENT",
        "amt": amt and Decimal(amt),
        "oper_result": "SUCCESS",
        "terminal": "T1",
    } | overrides


def make_star_tables(facts, **client_overrides):
    """Build star schema rows for one client, one card and terminals T1 (North) and T2 (South)."""
    client = (
        delivery(0, None)
        | {"client_id": "C1", "passport_num": "1111"}
        | client_overrides
    )
    terminal = {"terminal_type": "POS", "terminal_address": "1 Test Street"}
    dimensions = {
        "dim_clients": [client],
        "dim_accounts": [
            {"account_num": "0099", "valid_to": date(2030, 1, 1), "client": "C1"}
        ],
        "dim_cards": [{"card_num": "0001", "account_num": "0099"}],
        "dim_terminals": [
            terminal | {"terminal_id": "T1", "terminal_city": "North"},
            terminal | {"terminal_id": "T2", "terminal_city": "South"},
        ],
    }
    audit_fields = {"create_dt": at("01-01")}
    tables = {
        name: [audit_fields | row for row in rows] for name, rows in dimensions.items()
    }
    return tables | {"fact_transactions": facts}


def office_line(row, columns=tuple(HEADER_NAMES)):
    return ";".join("" if row[name] is None else str(row[name]) for name in columns)


def make_arrow_table(columns, rows):
    """Build an Arrow table from dicts or tuples using Spark type names; omitted values are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark, columns, rows):
    return spark.createDataFrame(
        make_arrow_table(columns, rows), Table("rows", columns).ddl
    )


def make_archive_rows(extracts):
    """Flatten ``{"MM-dd": rows}`` into one list, adding ``extract_date`` and ``row_id``."""
    rows = [
        {"extract_date": at(day).date()} | row
        for day in extracts
        for row in extracts[day]
    ]
    return [{"row_id": row_id} | row for row_id, row in enumerate(rows)]


def write_extract(folder, day, rows):
    path = Path(folder) / f"extract_2024-{day}.parquet"
    pq.write_table(make_arrow_table(LANDING.columns, rows), path)
    return str(path)


def write_tables(folder, **rows):
    """Write every input table to ``folder`` as Parquet; unspecified tables are empty."""
    Path(folder).mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table.columns, rows.get(table.name, []))
        pq.write_table(arrow_table, Path(folder) / f"{table.name}.parquet")
    return str(folder)


def collect_records(result):
    """Collect a Spark DataFrame or Arrow table as a list of dicts."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def values(result, *columns):
    """Return the selected columns as sorted tuples, or a single column as sorted values."""
    rows = [tuple(row[name] for name in columns) for row in collect_records(result)]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(location, sql):
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{location}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def to_row_multiset(result):
    """Return the rows as a multiset for order-independent comparison.

    Floats are rounded to 11 significant digits because their sums depend on summation order.
    """

    def normalize_value(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.11g}")
        return repr(value) if isinstance(value, list) else value

    return Counter(
        tuple((name, normalize_value(value)) for name, value in row.items())
        for row in collect_records(result)
    )


def assert_same_rows(actual, expected):
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"surplus: {extra[:3]}\nmissing: {missing[:3]}"


def list_exports(folder):
    return sorted(path.name for path in Path(folder).glob("report_*"))
