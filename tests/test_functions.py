"""Edge case tests for the money, text and time column expressions."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from cardloom.functions.money import round_to_cents
from cardloom.functions.text import (
    empty_text_to_null,
    build_full_name,
    matches_fully,
    normalize_digits,
)
from cardloom.functions.times import (
    hour_start,
    instant,
    is_on_days,
    seconds_between,
    time_bucket,
)
from tests.support import at, make_dataframe, collect_records


def evaluate_expression(spark, data_type, inputs, expression):
    df = make_dataframe(spark, {"x": data_type}, [(value,) for value in inputs])
    return [row["y"] for row in collect_records(df.select(expression.alias("y")))]


def test_round_to_cents_rounds_shortest_decimal_form_half_away_from_zero(spark):
    amounts = [2.675, 1.005, -1.005, 0.004, 1e16, float("nan"), float("inf")]
    expected = [*map(Decimal, ("2.68", "1.01", "-1.01", "0")), None, None, None]
    assert (
        evaluate_expression(spark, "double", amounts, round_to_cents("x")) == expected
    )


def test_empty_string_becomes_null_but_whitespace_is_preserved(spark):
    df = make_dataframe(spark, {"x": "string"}, [("",), (" ",)])
    assert collect_records(empty_text_to_null(df)) == [{"x": None}, {"x": " "}]


def test_full_name_skips_null_parts(spark):
    columns = dict.fromkeys(("last_name", "first_name", "patronymic"), "string")
    names_df = make_dataframe(
        spark, columns, [("A", None, "C "), (None, None, None)]
    ).select(build_full_name())
    assert [row[0] for row in names_df.collect()] == ["A C ", None]


def test_pattern_must_match_entire_string(spark):
    matches = evaluate_expression(
        spark,
        "string",
        ["12", "12\n", " 12", "١٢"],
        F.expr(matches_fully("x", "[0-9]+")),
    )
    assert matches == [True, False, False, False]


def test_normalize_digits_strips_non_digits_and_leading_zeros(spark):
    normalized = evaluate_expression(
        spark, "string", ["+0 (10) 2-0", "000", "n/a"], normalize_digits("x")
    )
    assert normalized == ["1020", "", ""]


def test_time_functions_ignore_session_time_zone_dst_gap(spark):
    times = [at("03-10 01:59:59.5"), at("03-10 02:30"), at("03-10 03:00")]
    hour_starts = evaluate_expression(spark, "timestamp_ntz", times, hour_start("x"))
    assert hour_starts == [at("03-10 01:00"), at("03-10 02:00"), at("03-10 03:00")]
    elapsed_seconds = seconds_between("timestamp_ntz'2024-03-10 01:00:00'", "x")
    assert evaluate_expression(spark, "timestamp_ntz", times, elapsed_seconds) == [
        3599,
        5400,
        7200,
    ]
    buckets = evaluate_expression(
        spark, "timestamp_ntz", times, time_bucket("x", timedelta(hours=1))
    )
    assert [bucket - buckets[0] for bucket in buckets] == [0, 1, 2]
    assert evaluate_expression(
        spark, "timestamp_ntz", times[:1], instant(times[1])
    ) == [times[1]]


def test_is_on_days_covers_midnight_through_last_microsecond(spark):
    times = [at("03-01"), at("03-02 12:00"), at("03-03 23:59:59.999999"), at("03-04")]
    predicate = is_on_days("x", [date(2024, 3, 1), date(2024, 3, 3)])
    assert evaluate_expression(spark, "timestamp_ntz", times, predicate) == [
        True,
        False,
        True,
        False,
    ]
