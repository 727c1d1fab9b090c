"""Warehouse schema definitions: tables, types, required columns, primary and foreign keys.

All readers, validations and loads use these schemas; types are never inferred from data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

MAX_TEXT_LENGTH = 255


@dataclass(frozen=True)
class Table:
    """A table's schema (an ordered mapping of column name to Spark type) and constraints.

    ``references`` maps each foreign key column to the table it references. ``is_external`` marks
    a table that is populated elsewhere, so it cannot be assumed to be empty when it is missing.
    """

    name: str
    columns: dict[str, str]
    required: tuple[str, ...] = ()
    key: str | None = None
    references: dict[str, str] = field(default_factory=dict)
    is_external: bool = False

    def __hash__(self) -> int:
        return hash(self.name)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def text_columns(self) -> list[str]:
        return [
            name for name, data_type in self.columns.items() if data_type == "string"
        ]


@dataclass(frozen=True)
class Dimension:
    """A slowly changing dimension, stored as a current table and a history table.

    ``sources`` maps a column to the SQL expression that derives it from an extract row. Columns
    that have the same name and type in the extract need no entry.
    """

    name: str
    key: str
    attributes: dict[str, str]
    sources: dict[str, str]
    references: dict[str, str] = field(default_factory=dict)

    @property
    def current(self) -> Table:
        columns = self._columns("create_dt", "update_dt")
        return Table(
            f"dim_{self.name}", columns, (self.key,), self.key, self.references
        )

    @property
    def tracked(self) -> Table:
        """The current table plus ``seen``, each row's latest source transaction, if known."""
        seen_type = (
            "struct<load_dt:timestamp_ntz,trans_date:timestamp_ntz,trans_id:bigint>"
        )
        return Table(self.current.name, {**self.current.columns, "seen": seen_type})

    @property
    def history(self) -> Table:
        columns = self._columns("start_date", "end_date")
        references = {self.key: self.current.name}
        return Table(
            f"dim_{self.name}_history", columns, (self.key,), references=references
        )

    def source(self, column: str) -> str:
        return self.sources.get(column, column)

    def _columns(self, *ts_cols: str) -> dict[str, str]:
        return {
            self.key: "string",
            **self.attributes,
            **dict.fromkeys(ts_cols, "timestamp_ntz"),
        }


# The 20 columns of a transaction extract, in source system order.
EXTRACT_COLUMNS = {
    "trans_id": "bigint",
    "trans_date": "timestamp_ntz",
    "card": "string",
    "account": "string",
    "account_valid_to": "date",
    "client": "string",
    "last_name": "string",
    "first_name": "string",
    "patronymic": "string",
    "date_of_birth": "date",
    "passport": "bigint",
    "passport_valid_to": "date",
    "phone": "string",
    "oper_type": "string",
    "amount": "double",
    "oper_result": "string",
    "terminal": "string",
    "terminal_type": "string",
    "city": "string",
    "address": "string",
}
OPTIONAL_EXTRACT_COLUMNS = ("patronymic", "oper_type")
# Maps each extract column to its header name in text files and workbooks.
HEADER_NAMES = {
    name: "date" if name == "trans_date" else name for name in EXTRACT_COLUMNS
}

# Added at ingestion: the row's position in the extract and the extract's business date.
INGESTION_COLUMNS = {"row_id": "bigint", "extract_date": "date"}
DELIVERY_ORDER = ("extract_date", "row_id")

LANDING = Table(
    "src_increment",
    EXTRACT_COLUMNS,
    required=tuple(
        name for name in EXTRACT_COLUMNS if name not in OPTIONAL_EXTRACT_COLUMNS
    ),
    key="trans_id",
)
# The landing table including its ingestion columns; an archive stores multiple extracts in it.
RECEIVED = Table(LANDING.name, {**INGESTION_COLUMNS, **EXTRACT_COLUMNS})
STAGING = Table("stg_increment", LANDING.columns, LANDING.required)
WATERMARK = Table("meta_increment", {"max_date": "timestamp_ntz"})

CLIENTS = Dimension(
    "clients",
    key="client_id",
    attributes={
        "last_name": "string",
        "first_name": "string",
        "patronymic": "string",
        "date_of_birth": "date",
        "passport_num": "string",
        "passport_valid_to": "date",
        "phone": "string",
    },
    sources={"client_id": "client", "passport_num": "cast(passport as string)"},
)
ACCOUNTS = Dimension(
    "accounts",
    key="account_num",
    attributes={"valid_to": "date", "client": "string"},
    sources={"account_num": "account", "valid_to": "account_valid_to"},
    references={"client": CLIENTS.current.name},
)
CARDS = Dimension(
    "cards",
    key="card_num",
    attributes={"account_num": "string"},
    sources={"card_num": "card", "account_num": "account"},
    references={"account_num": ACCOUNTS.current.name},
)
TERMINALS = Dimension(
    "terminals",
    key="terminal_id",
    attributes={
        "terminal_type": "string",
        "terminal_city": "string",
        "terminal_address": "string",
    },
    sources={
        "terminal_id": "terminal",
        "terminal_city": "city",
        "terminal_address": "address",
    },
)
DIMENSIONS = (CLIENTS, ACCOUNTS, CARDS, TERMINALS)

FACTS = Table(
    "fact_transactions",
    {
        "trans_id": "string",
        "trans_date": "timestamp_ntz",
        "card_num": "string",
        "oper_type": "string",
        "amt": "decimal(18,2)",
        "oper_result": "string",
        "terminal": "string",
    },
    required=("card_num",),
    references={"card_num": CARDS.current.name, "terminal": TERMINALS.current.name},
)

_REPORT_COLUMNS = {
    "fraud_dt": "timestamp_ntz",
    "passport": "bigint",
    "fio": "string",
    "phone": "string",
    "fraud_type": "string",
    "report_dt": "timestamp_ntz",
}
REPORT = Table("report", _REPORT_COLUMNS, required=tuple(_REPORT_COLUMNS))

STAR_TABLES = (
    FACTS,
    *(dimension.current for dimension in DIMENSIONS),
    *(dimension.history for dimension in DIMENSIONS),
)
WAREHOUSE_TABLES = (LANDING, STAGING, WATERMARK, *STAR_TABLES, REPORT)

EXTRACT_LINES = Table(
    "extract_lines",
    {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    is_external=True,
)
WORKBOOK_FILES = Table(
    "workbook_files",
    {
        "delivery_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "date1904": "boolean",
    },
    is_external=True,
)
WORKBOOK_ROWS = Table(
    "workbook_rows",
    {
        "row_id": "bigint",
        "delivery_id": "bigint",
        "sheet_no": "int",
        "cells": "array<struct<kind:string,value:string>>",
    },
    is_external=True,
)
CHARGEBACKS = Table(
    "chargebacks",
    {
        "chargeback_id": "bigint",
        "trans_id": "string",
        "filed_at": "timestamp_ntz",
        "reason": "string",
    },
    is_external=True,
)
EXTERNAL_TABLES = (EXTRACT_LINES, WORKBOOK_FILES, WORKBOOK_ROWS, CHARGEBACKS)

VIOLATIONS = {"violations": "array<struct<column_name:string,violation:string>>"}
QUARANTINE = Table("quarantined_rows", {**RECEIVED.columns, **VIOLATIONS})
