"""Tests for the CLI commands and typical end-to-end workflows."""

import pyarrow.parquet as pq
import pytest

from cardloom.cli import main
from cardloom.plans.scoring.model import SCORES
from cardloom.schema import FACTS, REPORT
from cardloom.streaming.totals import EXPIRY_ALERTS
from tests.support import (
    HEADER,
    make_archive_rows,
    make_arrow_table,
    at,
    delivery,
    list_exports,
    make_fact,
    office_line,
    make_star_tables,
    values,
    write_extract,
    write_tables,
)


def run(*args):
    main([str(arg) for arg in args])


def test_list_prints_queries_with_descriptions(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("fraud_report ") for line in lines)
    assert all(len(line.split()) > 3 for line in lines)


def test_rejected_extract_fails_daily_and_appears_in_deliveries(
    warehouse, inbox, reports, capsys
):
    (inbox / "cut.parquet").write_text("made-up content that is no Parquet")
    with pytest.raises(ValueError, match="unreadable"):
        run("daily", inbox / "cut.parquet", warehouse.location, reports)
    run("deliveries", warehouse.location)
    assert "|cut.parquet|refused|" in capsys.readouterr().out


def test_query_accepts_named_arguments(spark, tmp_path):
    tables_dir = write_tables(tmp_path / "tables", **make_star_tables([]))
    settings = ("--set", "run_day=2029-12-30", "--set", "days_ahead=2")
    run(
        "query",
        "expiry_watchlist",
        tables_dir,
        *settings,
        "--output",
        tmp_path / "result",
    )
    assert values(pq.read_table(tmp_path / "result"), "days_left") == [2, 2]
    with pytest.raises(ValueError, match="days_ahead"):
        run("query", "expiry_watchlist", tables_dir, "--set", "days=2")


def test_score_saves_model_and_scores(warehouse, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables",
        **make_star_tables([make_fact(1, "02-01"), make_fact(2, "02-09")]),
    )
    run("score", tables_dir, warehouse.location, tmp_path / "model", "2024-02-05")
    assert (tmp_path / "model" / "metadata").is_dir()
    assert values(warehouse.read(SCORES), "trans_id") == ["2"]


def test_backfill_daily_load_and_query_workflow(
    warehouse, inbox, reports, tmp_path, capsys
):
    archive = make_archive_rows({"03-01": [delivery(1, "03-01 22:00")]})
    run("reset", warehouse.location)
    run(
        "backfill",
        write_tables(tmp_path / "tables", src_increment=archive),
        warehouse.location,
    )
    extract = write_extract(
        inbox, "03-02", [delivery(2, "03-02", terminal="T2", city="South")]
    )
    options = (
        "--hop-seconds",
        7200,
        "--run-time",
        "2024-03-03T06:05:09",
        "--export-as",
        "xlsx",
    )
    run("daily", extract, warehouse.location, reports, *options)
    assert values(warehouse.read(REPORT), "fraud_type") == ["city_hop"]
    assert list_exports(reports) == ["report_2024-03-03_6-5-9.xlsx"]

    (inbox / "office.csv").write_bytes(
        f"{HEADER}\n{office_line(delivery(3, '02-01'))}".encode()
    )
    run("watch", inbox, warehouse.location, reports)
    run("offices", inbox, warehouse.location, reports)
    run("query", "fact_star_join", warehouse.location, "--output", tmp_path / "result")
    assert values(pq.read_table(tmp_path / "result"), "trans_id") == ["1", "2", "3"]

    capsys.readouterr()
    run("ledger", warehouse.location)
    run("unused", warehouse.location, "--keep-versions", 1)
    stdout = capsys.readouterr().out
    assert "2024-03-02" in stdout and "/tables/meta_increment/" in stdout


def test_adopt_repair_and_alert_workflow(warehouse, inbox, reports, tmp_path):
    source_tables = make_star_tables(
        [make_fact(1, "02-02")] * 2, passport_valid_to=at("02-01").date()
    )
    run("adopt", write_tables(tmp_path / "tables", **source_tables), warehouse.location)
    run("repair", warehouse.location)
    correction = write_extract(tmp_path, "03-01", [delivery(1, "02-02", amount=7.0)])
    run("correct", correction, warehouse.location)
    assert values(warehouse.read(FACTS), "trans_id", "amt") == [("1", 7)]
    for _ in range(2):
        run("report", warehouse.location, warehouse.location, reports)
    assert values(warehouse.read(REPORT), "fraud_type") == ["expired_passport"]

    pq.write_table(
        make_arrow_table(FACTS.columns, [make_fact(2, "03-05")]),
        inbox / "facts.parquet",
    )
    run("stream", "expiry-alerts", inbox, warehouse.location)
    assert values(warehouse.read(EXPIRY_ALERTS), "first_date") == [at("03-05")]
