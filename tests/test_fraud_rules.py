"""Tests for fraud rule boundary conditions, custom parameters and report persistence."""

from datetime import date, timedelta

import pytest

from cardloom.plans.fraud.exports import append_and_export
from cardloom.plans.fraud.report import QUARANTINED_HITS, build_report, fraud_cases
from cardloom.plans.fraud.rules import RuleConfig
from cardloom.plans.fraud.signals import card_velocity_alerts, spend_after_phone_change
from cardloom.plans.fraud.single_rules import (
    rule_city_hop,
    rule_decline_run,
    rule_expired_passport,
)
from cardloom.schema import REPORT
from cardloom.sources.report_files import read_export
from cardloom.sources.warehouse import open_tables
from tests.support import (
    assert_same_rows,
    at,
    make_fact,
    make_dataframe,
    make_star_tables,
    values,
    write_tables,
)

EXPIRED_PASSPORT = {"passport_valid_to": date(2024, 2, 1)}


@pytest.fixture
def tables(tmp_path):
    def write_star_tables(facts, history=(), **client_overrides):
        rows = make_star_tables(facts, **client_overrides)
        return write_tables(tmp_path / "tables", dim_clients_history=history, **rows)

    return write_star_tables


def test_passport_is_valid_through_expiry_date(spark, tables):
    location = tables(
        [make_fact(1, "02-01 23:59:59"), make_fact(2, "02-02"), make_fact(2, "02-02")],
        **EXPIRED_PASSPORT,
    )
    assert values(
        rule_expired_passport(spark, location), "trans_id", "days_expired"
    ) == [("2", 1)]


def test_city_hop_limit_is_inclusive_and_unknown_city_breaks_sequence(spark, tables):
    visits = [
        ("10:00", "T1"),
        ("11:00", "T2"),
        ("12:00:01", "T1"),
        ("12:05", "?"),
        ("12:10", "T2"),
    ]
    location = tables(
        [
            make_fact(n, f"02-01 {time}", terminal=terminal)
            for n, (time, terminal) in enumerate(visits, 1)
        ]
    )
    assert values(rule_city_hop(spark, location), "trans_id", "gap_seconds") == [
        ("2", 3600)
    ]
    two_hour_config = RuleConfig(hop_limit=timedelta(hours=2))
    assert values(rule_city_hop(spark, location, two_hour_config), "trans_id") == [
        "2",
        "3",
    ]


@pytest.mark.parametrize(
    ("length", "hours", "first_amounts"),
    [(2, 1, [200]), (4, 3, [400]), (4, 2, []), (5, 9, [])],
)
def test_decline_run_uses_configured_length_limit_and_labels(
    spark, tables, length, hours, first_amounts
):
    attempts = [
        ("400", "no"),
        ("400", "no"),
        ("300", "no"),
        ("200", "no"),
        ("100", "it's ok"),
    ]
    location = tables(
        [
            make_fact(1, f"02-01 1{n}:00", amt, oper_result=result)
            for n, (amt, result) in enumerate(attempts)
        ]
    )
    labels = {"success_label": "it's ok", "reject_label": "no"}
    config = RuleConfig(run_length=length, run_limit=timedelta(hours=hours), **labels)
    assert (
        values(rule_decline_run(spark, location, config), "first_amt") == first_amounts
    )


def test_run_length_must_include_at_least_one_decline():
    with pytest.raises(ValueError, match="refusal"):
        RuleConfig(run_length=1)


def test_velocity_window_spans_midnight(spark, tables):
    times = ["02-01 23:57:59", "02-01 23:58", "02-02 00:01", "02-02 00:01"]
    location = tables(
        [make_fact(trans_id, time) for trans_id, time in enumerate(times, 1)]
    )
    alerts_df = card_velocity_alerts(
        spark, location, uses=3, within=timedelta(minutes=3)
    )
    assert values(alerts_df, "alert_day", "flagged", "max_burst") == [
        (date(2024, 2, 2), 2, 3)
    ]


def test_spend_window_after_phone_change_includes_start_and_excludes_end(spark, tables):
    times = ["02-05 09:59:59", "02-05 10:00", "02-05 10:59:59", "02-05 11:00"]
    old_version = {"client_id": "C1", "phone": "+0009", "end_date": at("02-05 10:00")}
    location = tables(
        [make_fact(1, time) for time in times],
        [old_version],
        update_dt=old_version["end_date"],
    )
    spend_df = spend_after_phone_change(spark, location, within=timedelta(hours=1))
    assert values(spend_df, "transactions", "first_date") == [(2, at("02-05 10:00"))]


def test_case_closes_only_when_inactivity_gap_is_exceeded(spark, tables):
    times = ["02-02 10:00", "02-03 10:00", "02-04 10:00:01"]
    cases_df = fraud_cases(
        spark, tables([make_fact(1, time) for time in times], **EXPIRED_PASSPORT)
    )
    assert values(cases_df, "opened_at", "hits") == [
        (at(times[0]), 2),
        (at(times[2]), 1),
    ]


def test_report_append_is_idempotent_per_run(spark, warehouse, tables):
    source = open_tables(
        spark, tables([make_fact(1, "02-02")], passport_num="0042", **EXPIRED_PASSPORT)
    )
    for run_time in ("03-01", "03-01", "03-02"):
        build_report(source, warehouse, at(run_time))
    report_rows = values(warehouse.read(REPORT), "passport", "report_dt")
    assert report_rows == [(42, at("03-01")), (42, at("03-02"))]


def test_hit_with_invalid_contact_details_is_quarantined(spark, warehouse, tables):
    location = tables(
        [make_fact(1, "02-02")], passport_num="11 11", phone="", **EXPIRED_PASSPORT
    )
    build_report(open_tables(spark, location), warehouse, at("03-01"))
    assert warehouse.read(REPORT).isEmpty()
    violations_df = warehouse.read(QUARANTINED_HITS).selectExpr(
        "client_id", "inline(violations)"
    )
    assert values(violations_df, "client_id", "column_name") == [
        ("C1", "passport"),
        ("C1", "phone"),
    ]


def test_exports_preserve_special_characters_and_are_immutable(
    spark, warehouse, reports
):
    # A synthetic name with all the characters that need quoting or escaping in CSV.
    hit = (
        at("03-01 10:00:00.25"),
        7,
        ' Ли, "Б"\\\r\nВ ',
        "+0 ",
        "city_hop",
        at("03-02"),
    )
    hits_df = make_dataframe(spark, REPORT.columns, [hit])
    paths = [
        append_and_export(warehouse, hits_df, str(reports), at(run_time))
        for run_time in ("03-02", "03-03", "03-02")
    ]
    assert paths[0] == paths[2]
    assert_same_rows(read_export(spark, paths[0]), hits_df)
    assert read_export(spark, paths[1]).count() == warehouse.read(REPORT).count() == 2
