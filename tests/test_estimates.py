"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from cardloom.plans.quality.profile import approx_busiest_keys, approx_feed_profile
from cardloom.plans.quality.sql import EXACT_FEED_PROFILE_SQL, EXACT_KEY_COUNTS_SQL
from cardloom.plans.traffic.active_cards import (
    CARD_SKETCHES,
    estimate_active_cards,
    approx_active_cards,
    store_card_sketches,
)
from cardloom.plans.traffic.sql import EXACT_ACTIVE_CARDS_SQL, SORTED_AMOUNTS_SQL
from cardloom.plans.traffic.turnover import QUANTILES, approx_amount_quantiles
from cardloom.sources.warehouse import open_tables
from tests.support import collect_records, run_sql


@pytest.fixture(params=["large_sample", "odd"])
def location(request):
    return request.getfixturevalue(request.param)


def index_by_key(result, *key):
    rows = collect_records(result)
    by_key = {tuple(row[name] for name in key): row for row in rows}
    assert rows and len(by_key) == len(rows)
    return by_key


def about(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2 if exact_count else 0)


def test_active_cards_within_error_bounds(spark, location):
    exact = index_by_key(run_sql(location, EXACT_ACTIVE_CARDS_SQL), "city", "trans_day")
    estimated = index_by_key(approx_active_cards(spark, location), "city", "trans_day")
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        assert row["day_cards"] == about(exact[key]["day_cards"])
        assert row["week_cards"] == about(exact[key]["week_cards"])


def test_stored_sketches_support_arbitrary_date_ranges(spark, warehouse, sample):
    store_card_sketches(open_tables(spark, sample), warehouse)
    sketches_df = warehouse.read(CARD_SKETCHES)
    estimates_df = estimate_active_cards(
        sketches_df, date(2024, 2, 3), date(2024, 2, 20)
    )
    exact_sql = """select terminal_city as city, count(distinct card_num) as cards
        from fact_transactions join dim_terminals on terminal_id = terminal
        where trans_date::date between '2024-02-03' and '2024-02-20' and city is not null
        group by city"""
    expected = {
        row["city"]: about(row["cards"])
        for row in collect_records(run_sql(sample, exact_sql))
    }
    assert {
        row["city"]: row["cards"] for row in collect_records(estimates_df)
    } == expected


def test_amount_quantiles_within_error_bounds(spark, location):
    exact = index_by_key(
        run_sql(location, SORTED_AMOUNTS_SQL), "terminal_type", "oper_type"
    )
    estimated = index_by_key(
        approx_amount_quantiles(spark, location), "terminal_type", "oper_type"
    )
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        amounts = exact[key]["amounts"]
        assert row["transactions"] == len(amounts)
        tolerance = 0.0005 * len(amounts) + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank, "the quantile is not an amount of the group"
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_feed_profile_within_error_bounds(spark, location):
    exact = index_by_key(
        run_sql(location, EXACT_FEED_PROFILE_SQL), "extract_date", "column_name"
    )
    estimated = index_by_key(
        approx_feed_profile(spark, location), "extract_date", "column_name"
    )
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        assert row["filled_rows"] == exact[key]["filled_rows"]
        assert row["distinct_values"] == about(exact[key]["distinct_values"])


def test_heavy_hitters_within_error_bounds(spark, location):
    exact = index_by_key(
        run_sql(location, EXACT_KEY_COUNTS_SQL), "column_name", "key_value"
    )
    estimated = index_by_key(
        approx_busiest_keys(spark, location), "column_name", "key_value"
    )
    heavy_hitters = {
        key
        for key, row in exact.items()
        if 100 * row["true_rows"] >= row["filled_rows"]
    }
    assert estimated.keys() >= heavy_hitters
    for key, row in estimated.items():
        true_rows = exact[key]["true_rows"]
        filled_rows = exact[key]["filled_rows"]
        assert row["filled_rows"] == filled_rows
        assert true_rows >= 0.008 * filled_rows
        assert abs(row["estimated_rows"] - true_rows) <= 0.002 * filled_rows
