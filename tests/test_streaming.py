"""Test exactly-once file processing across restarts, crashes and resets, regardless of batching."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardloom.plans.loading.reset import reset_warehouse
from cardloom.schema import FACTS, LANDING, QUARANTINE, RECEIVED, REPORT
from cardloom.sources import transaction
from cardloom.sources.extracts import Extract, write_extract_workbooks
from cardloom.sources.replay import FileReplay
from cardloom.sources.report_files import read_export
from cardloom.sources.warehouse import Warehouse, open_tables
from cardloom.streaming import sql
from cardloom.streaming.client_versions import (
    CONTACTS_HISTORY,
    client_versions,
    current_contacts,
)
from cardloom.streaming.facts import FACTS_WITH_EXTRACT, fact_ingest
from cardloom.streaming.folder_watch import watch_folder
from cardloom.streaming.runner import StreamJob
from cardloom.streaming.sequence_alerts import (
    CITY_HOP_ALERTS,
    DECLINE_RUN_ALERTS,
    city_hop_alerts,
    decline_run_alerts,
)
from cardloom.streaming.totals import (
    EXPIRY_ALERTS,
    TERMINAL_HOURS,
    expiry_alerts,
    terminal_hours,
)
from tests.support import (
    make_archive_rows,
    make_arrow_table,
    assert_same_rows,
    at,
    to_row_multiset,
    delivery,
    list_exports,
    make_fact,
    make_dataframe,
    run_sql,
    make_star_tables,
    values,
    write_extract,
    write_tables,
)


def run_stream_to_completion(job, input_dir, warehouse):
    job.start(
        str(input_dir), Warehouse(warehouse.spark, warehouse.location)
    ).awaitTermination()


@pytest.mark.parametrize(
    ("job", "tables", "statement"),
    [
        (fact_ingest(), [FACTS_WITH_EXTRACT], sql.STREAM_FACT_INGEST_SQL),
        (city_hop_alerts(), [CITY_HOP_ALERTS], sql.STREAM_CITY_HOP_SQL),
        (decline_run_alerts(), [DECLINE_RUN_ALERTS], sql.STREAM_DECLINE_RUN_SQL),
        (
            client_versions(),
            [current_contacts, CONTACTS_HISTORY],
            sql.STREAM_CLIENT_VERSIONS_SQL,
        ),
        (terminal_hours(), [TERMINAL_HOURS], sql.STREAM_TERMINAL_HOURS_SQL),
    ],
    ids=["facts", "hops", "runs", "versions", "hours"],
)
def test_extracts_in_single_micro_batch_match_reference_sql(
    spark, warehouse, odd, job, tables, statement
):
    replay = FileReplay.of_extracts(open_tables(spark, odd))
    assert len(list(replay)) > 1
    run_stream_to_completion(job, replay.inbox, warehouse)
    snapshot = warehouse.snapshot()
    assert snapshot.version == 1
    first, *rest = (
        to_row_multiset(table(snapshot) if callable(table) else snapshot.read(table))
        for table in tables
    )
    assert sum(rest, first) == to_row_multiset(run_sql(odd, statement))


def test_failed_batch_is_retried_in_full(warehouse, inbox):
    job = fact_ingest()

    def apply_then_fail(txn, batch_df):
        job.apply(txn, batch_df)
        raise OSError("lost the file system")

    write_extract(inbox, "03-01", [delivery(1, "03-01"), delivery(2, None)])
    with pytest.raises(StreamingQueryException, match="lost the file system"):
        run_stream_to_completion(
            StreamJob(job.name, job.read, apply_then_fail), inbox, warehouse
        )
    assert warehouse.read(FACTS).isEmpty()
    run_stream_to_completion(job, inbox, warehouse)
    assert values(warehouse.read(FACTS), "trans_id") == ["1"]
    assert values(warehouse.read(QUARANTINE), "trans_id") == [2]


def test_replaying_committed_batch_is_idempotent(warehouse, inbox):
    write_extract(inbox, "03-01", [delivery(1, "03-01"), delivery(2, None)])
    run_stream_to_completion(fact_ingest(), inbox, warehouse)
    # Delete Spark's checkpoint commit log to simulate a crash right after the warehouse commit.
    for commit_file in Path(warehouse.location.removeprefix("file:")).glob(
        "streams/*/*/commits/*"
    ):
        commit_file.unlink()
    write_extract(inbox, "03-02", [delivery(3, "03-02")])
    run_stream_to_completion(fact_ingest(), inbox, warehouse)
    assert values(warehouse.read(FACTS), "trans_id") == ["1", "3"]
    assert values(warehouse.read(QUARANTINE), "trans_id") == [2]


def test_stream_reprocesses_files_after_warehouse_reset(warehouse, inbox):
    write_extract(inbox, "03-01", [delivery(1, "03-01")])
    run_stream_to_completion(fact_ingest(), inbox, warehouse)
    reset_warehouse(warehouse)
    run_stream_to_completion(fact_ingest(), inbox, warehouse)
    assert values(warehouse.read(FACTS), "trans_id") == ["1"]


def test_late_row_rewrites_only_its_day_partition(warehouse, inbox):
    write_extract(
        inbox, "03-02", [delivery(1, "03-01 10:10"), delivery(2, "03-02 10:10")]
    )
    run_stream_to_completion(terminal_hours(), inbox, warehouse)
    parts_before = warehouse.snapshot().parts[TERMINAL_HOURS.name]
    write_extract(
        inbox, "03-09", [delivery(3, "03-01 10:50"), delivery(2, "03-02 10:10")]
    )
    run_stream_to_completion(terminal_hours(), inbox, warehouse)
    totals = values(warehouse.read(TERMINAL_HOURS), "hour_start", "transactions")
    assert totals == [(at("03-01 10:00"), 2), (at("03-02 10:00"), 1)]
    parts_after = warehouse.snapshot().parts[TERMINAL_HOURS.name]
    assert [part.day for part in parts_after if part in parts_before] == ["2024-03-02"]


@pytest.mark.parametrize(
    ("job", "state"),
    [
        (city_hop_alerts(), "city_hop_alerts_state"),
        (client_versions(), "client_contacts"),
    ],
    ids=["hops", "versions"],
)
def test_batch_writes_state_only_for_affected_clients(
    warehouse, inbox, monkeypatch, job, state
):
    monkeypatch.setattr(transaction, "MAX_PARTS", 3)
    write_extract(
        inbox, "03-01", [delivery(n, "03-01", client=f"C{n}") for n in range(50)]
    )
    run_stream_to_completion(job, inbox, warehouse)
    (initial_part,) = warehouse.snapshot().parts[state]
    for day in range(2, 7):
        row = delivery(
            100 + day, f"03-01 00:0{day}", city=f"City {day}", phone=f"+0{day}"
        )
        write_extract(inbox, f"03-0{day}", [row])
        run_stream_to_completion(job, inbox, warehouse)
        base_part, *delta_parts = warehouse.snapshot().parts[state]
        assert (
            base_part == initial_part
            and {part.rows for part in delta_parts} == {1}
            and len(delta_parts) <= 2
        )
    assert (
        warehouse.read(CITY_HOP_ALERTS).count()
        + warehouse.read(CONTACTS_HISTORY).count()
        == 5
    )


def test_stream_ingests_undated_extract_with_source_column_name(warehouse, inbox):
    arrow_table = make_arrow_table(LANDING.columns, [delivery(1, "03-01 10:00")])
    pq.write_table(
        arrow_table.rename_columns({"trans_date": "date"}),
        inbox / "sent 2024-02-30.parquet",
    )
    run_stream_to_completion(fact_ingest(), inbox, warehouse)
    assert values(warehouse.read(FACTS), "trans_id", "trans_date") == [
        ("1", at("03-01 10:00"))
    ]


def test_facts_are_deduplicated_regardless_of_arrival_delay(spark, warehouse, inbox):
    location = write_tables(
        inbox / "tables", **make_star_tables([], passport_valid_to=at("01-31").date())
    )
    job = expiry_alerts(open_tables(spark, location))
    null_id_fact = make_fact(None, "02-01 12:00", terminal=None)
    batches = [
        [null_id_fact],
        [make_fact(2, "02-20")],
        [null_id_fact, make_fact(3, "02-01 08:00")],
    ]
    for batch_id, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table(FACTS.columns, rows), inbox / f"facts_{batch_id}.parquet"
        )
        run_stream_to_completion(job, inbox, warehouse)
    assert values(warehouse.read(EXPIRY_ALERTS), "first_date", "last_date", "hits") == [
        (at("02-01 08:00"), at("02-01 12:00"), 2),
        (at("02-20"), at("02-20"), 1),
    ]


def test_watch_folder_loads_parquet_and_excel_extracts_in_date_order(
    spark, warehouse, inbox, reports
):
    def run_watcher():
        watch_folder(str(inbox), warehouse, str(reports), export_as="xlsx")

    city_hop_rows = make_archive_rows(
        {"03-02": [delivery(2, "03-02 00:10", terminal="T2", city="South")]}
    )
    second_extract = Extract(
        "", at("03-02").date(), make_dataframe(spark, RECEIVED.columns, city_hop_rows)
    )
    write_extract_workbooks(second_extract, str(inbox))
    write_extract(inbox, "03-01", [delivery(1, "03-01 23:50")])
    (inbox / "archive").mkdir()
    write_extract(inbox / "archive", "03-05", [delivery(9, "03-05")])
    for ignored_file in (
        "notes_2024-03-01.txt",
        "undated.parquet",
        "extract_2024-03-04.parquet.tmp",
    ):
        (inbox / ignored_file).write_text("not an extract")
    run_watcher()
    run_watcher()
    assert values(warehouse.read(FACTS), "trans_id") == ["1", "2"]
    assert values(warehouse.read(REPORT), "fraud_type") == ["city_hop"]
    first_export_df, second_export_df = (
        read_export(spark, str(reports / name)) for name in list_exports(reports)
    )
    assert_same_rows(first_export_df.union(second_export_df), warehouse.read(REPORT))
