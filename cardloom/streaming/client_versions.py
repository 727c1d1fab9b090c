"""Track each client's passport and phone from the transaction stream as SCD Type 2 history.

The daily load stores one state per client per day. This job records each change at its event time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.operators.joins import lookup_join
from cardloom.operators.marks import filter_after_key_watermarks
from cardloom.operators.picking import last_per_key
from cardloom.operators.sequence import with_next, with_previous
from cardloom.schema import Table
from cardloom.sources.extracts import stream_extracts
from cardloom.sources.replay import FileReplay
from cardloom.sources.tables import Snapshot
from cardloom.sources.transaction import Transaction
from cardloom.sources.warehouse import open_tables
from cardloom.streaming.client_state import ClientState, materialize_batch_clients
from cardloom.streaming.runner import StreamJob

_TRACKED_COLUMNS = {
    "passport": "bigint",
    "passport_valid_to": "date",
    "phone": "string",
}
_REQUIRED_COLUMNS = ["client", "trans_date", *_TRACKED_COLUMNS]
_TIMESTAMP_COLUMNS = ("start_date", "trans_date")
_VERSION_SCHEMA = {
    "client_id": "string",
    **_TRACKED_COLUMNS,
    "start_date": "timestamp_ntz",
    "end_date": "timestamp_ntz",
}

CONTACTS_HISTORY = Table("client_contacts_history", _VERSION_SCHEMA)
# Each client's current version and last-seen timestamp.
_LATEST_CONTACTS = ClientState(
    Table(
        "client_contacts",
        {
            "client": "string",
            **_TRACKED_COLUMNS,
            **dict.fromkeys(_TIMESTAMP_COLUMNS, "timestamp_ntz"),
        },
    ),
    order=["trans_date"],
)


def current_contacts(stored: Snapshot) -> DataFrame:
    """Return each client's current version with the ``CONTACTS_HISTORY`` schema."""
    return _LATEST_CONTACTS.current(stored.read(_LATEST_CONTACTS.table)).selectExpr(
        "client as client_id",
        *_TRACKED_COLUMNS,
        "start_date",
        "cast(null as timestamp_ntz) as end_date",
    )


def _apply_scd2_changes(txn: Transaction, rows: DataFrame) -> None:
    """Open a new version and close the previous one whenever a tracked column changes."""
    valid_df = rows.dropna(subset=_REQUIRED_COLUMNS)
    state_df = _LATEST_CONTACTS.of(txn, materialize_batch_clients(txn, valid_df))
    new_df = filter_after_key_watermarks(valid_df, "client", state_df)
    updates_df = last_per_key(new_df, ["client", "trans_date"], ["row_id"]).selectExpr(
        "client",
        *_TRACKED_COLUMNS,
        "trans_date as start_date",
        "trans_date",
        "true as is_new",
    )
    combined_df = txn.keep(updates_df.unionByName(state_df, allowMissingColumns=True))

    lagged_df = with_previous(
        combined_df, ["client"], ["trans_date"], list(_TRACKED_COLUMNS)
    )
    changes_df = lagged_df.filter(
        f"not (prev1 <=> struct({', '.join(_TRACKED_COLUMNS)}))"
    )
    versions_df = with_next(
        changes_df.drop("trans_date"), ["client"], "start_date", ["start_date"]
    )
    last_seen_df = (
        combined_df.filter("is_new")
        .groupBy("client")
        .agg(F.expr("max(trans_date) as trans_date"))
    )
    updated_versions_df = lookup_join(
        versions_df, last_seen_df, "client", "inner"
    ).selectExpr(
        *_LATEST_CONTACTS.table.columns,
        "client as client_id",
        "next.start_date as end_date",
    )
    txn.distribute(
        updated_versions_df,
        {
            _LATEST_CONTACTS.table: "end_date is null",
            CONTACTS_HISTORY: "end_date is not null",
        },
    )
    txn.compact(CONTACTS_HISTORY)


def client_versions() -> StreamJob:
    """Build the job that maintains ``current_contacts`` and ``CONTACTS_HISTORY``.

    Late-arriving rows do not rewrite history.
    """
    return StreamJob(
        "client-versions",
        partial(stream_extracts, columns=_REQUIRED_COLUMNS),
        _apply_scd2_changes,
    )


def stream_client_versions(spark: SparkSession, location: str) -> DataFrame:
    """Stream the extracts and return every version of each client's passport and phone.

    A version starts at the first transaction with its values and ends when the next one starts.
    """
    warehouse = client_versions().replay(
        FileReplay.of_extracts(open_tables(spark, location))
    )
    return warehouse.read(CONTACTS_HISTORY).unionByName(
        current_contacts(warehouse.snapshot())
    )
