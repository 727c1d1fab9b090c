"""Tests that compare query results with values calculated by hand, independently of the SQL."""

from datetime import date

import pytest

from cardloom.plans.fraud.labels import add_disputes
from cardloom.plans.fraud.network import compromised_terminals, fraud_risk_propagation
from cardloom.plans.fraud.report import fraud_report_as_of
from cardloom.plans.fraud.revisions import city_hop_late_revisions
from cardloom.plans.fraud.tuning import rule_backtest
from cardloom.plans.history.timelines import history_interval_audit
from cardloom.plans.loading.reset import shallow_clone_tables, reset_warehouse
from cardloom.plans.offices.intake import extract_file_intake
from cardloom.schema import CHARGEBACKS
from cardloom.sources.warehouse import open_tables
from tests.support import (
    HEADER,
    make_archive_rows,
    assert_same_rows,
    at,
    delivery,
    make_fact,
    make_star_tables,
    values,
    write_tables,
)


def disputes(*trans_ids):
    return [(trans_id, str(trans_id), at("03-01"), "FRAUD") for trans_id in trans_ids]


def test_risk_propagates_only_through_shared_terminals(spark, tmp_path):
    edges = [("A", "T1"), ("A", "T1"), ("B", "T1"), ("C", "T2"), ("D", None)]
    facts = [
        make_fact(n, "02-01", card_num=edge[0], terminal=edge[1])
        for n, edge in enumerate(edges, 1)
    ]
    location = write_tables(
        tmp_path, fact_transactions=facts, chargebacks=disputes(1, 5)
    )
    # The risk scores of cards A and B always sum to 1, so their shared terminal stays at 0.5.
    expected = {"A": 0.15 + 0.85 / 2, "B": 0.85 / 2, "T1": 0.5, "C": 0, "T2": 0}
    risk_scores = values(fraud_risk_propagation(spark, location), "node_id", "risk")
    assert dict(risk_scores) == pytest.approx(expected)


def test_compromised_terminals_counts_cards_used_in_week_before_fraud(spark, tmp_path):
    facts = [
        make_fact(1, "02-10 12:00", terminal="scene"),
        make_fact(2, "02-03 12:00", terminal="skimmer"),
        make_fact(3, "02-03 11:59:59", terminal="too early"),
        make_fact(4, "02-04", terminal="skimmer", card_num="unharmed"),
    ]
    location = write_tables(tmp_path, fact_transactions=facts, chargebacks=disputes(1))
    ranked_df = compromised_terminals(spark, location)
    assert values(ranked_df, *ranked_df.columns) == [
        ("scene", 1, 0, 0.0, 2),
        ("skimmer", 2, 1, 0.5, 1),
        ("too early", 1, 0, 0.0, 2),
    ]


def test_late_transaction_supersedes_previously_flagged_city_hop(spark, tmp_path):
    extracts = {
        "03-01": [delivery(1, "03-01 10:00"), delivery(2, "03-01 10:30", city="South")],
        "03-02": [delivery(3, "03-01 10:15", city="South")],
        "03-03": [delivery(4, "03-01 10:10")],
    }
    location = write_tables(tmp_path, src_increment=make_archive_rows(extracts))
    revisions_df = city_hop_late_revisions(spark, location)
    assert values(revisions_df, "extract_date", "trans_id", "revision") == [
        (date(2024, 3, 1), 2, "added"),
        (date(2024, 3, 2), 2, "withdrawn"),
        (date(2024, 3, 2), 3, "added"),
    ]


def test_history_interval_audit_detects_each_issue_type(spark, tmp_path):
    periods = [(1, 5), (1, 5), (4, 8), (9, 10), (7, 7), (None, 3)]
    history_rows = [
        ("K", "A", *(day and at(f"02-{day:02}") for day in period))
        for period in periods
    ]
    current_rows = [("K", "A", at("02-01"), at("02-10"))]
    location = write_tables(
        tmp_path, dim_cards=current_rows, dim_cards_history=history_rows
    )
    expected_issues = ["empty_period", "gap", "missing_date", "overlap", "repeated"]
    actual = values(history_interval_audit(spark, location), "issue", "occurrences")
    assert actual == [(issue, 1) for issue in expected_issues]


def test_as_of_report_flags_expired_passport_despite_later_renewal(spark, tmp_path):
    period = {"start_date": at("01-01"), "end_date": at("02-10")}
    old_version = {
        "client_id": "C1",
        "passport_num": "old",
        "passport_valid_to": date(2024, 2, 1),
    }
    tables = make_star_tables(
        [make_fact(1, "02-01"), make_fact(2, "02-09"), make_fact(3, "02-10")],
        update_dt=at("02-10"),
    )
    location = write_tables(
        tmp_path, dim_clients_history=[old_version | period], **tables
    )
    actual = values(
        fraud_report_as_of(spark, location), "trans_id", "fraud_type", "passport_num"
    )
    assert actual == [("2", "expired_passport", "old")]


def test_file_is_duplicate_only_when_lines_and_order_match(spark, tmp_path):
    files = {
        "A/a.csv": [HEADER, "1", "2"],
        "b.csv": [HEADER, "1", "2"],
        "c.csv": [HEADER, "2", "1"],
        "d.csv": [HEADER, "1", "2"],
        "e.csv": [HEADER],
        "f.csv": ["1", "2"],
    }
    file_line_pairs = [(name, line) for name, lines in files.items() for line in lines]
    lines = [(line_number, *line) for line_number, line in enumerate(file_line_pairs)]
    intake_df = extract_file_intake(spark, write_tables(tmp_path, extract_lines=lines))
    assert values(intake_df, *intake_df.columns) == [
        ("A/a.csv", "ignored", 2, None),
        ("b.csv", "new", 2, None),
        ("c.csv", "new", 2, None),
        ("d.csv", "repeat", 2, "b.csv"),
        ("e.csv", "empty", 0, None),
        ("f.csv", "bad_header", 1, None),
    ]


def test_chargebacks_are_cloned_required_for_backtest_and_added_idempotently(
    spark, warehouse, tmp_path
):
    tables = make_star_tables(
        [make_fact(1, "02-02")], passport_valid_to=date(2024, 2, 1)
    )
    location = write_tables(tmp_path / "given", chargebacks=disputes(1), **tables)
    shallow_clone_tables(warehouse, open_tables(spark, location))
    assert_same_rows(
        rule_backtest(spark, warehouse.location), rule_backtest(spark, location)
    )
    assert warehouse.read(CHARGEBACKS).count() == 1

    reset_warehouse(warehouse)
    with pytest.raises(LookupError, match="chargebacks"):
        rule_backtest(spark, warehouse.location)
    for _ in range(2):
        add_disputes(warehouse, open_tables(spark, location).read(CHARGEBACKS))
    assert warehouse.read(CHARGEBACKS).count() == 1
