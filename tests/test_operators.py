"""Compare skew-resistant operators with brute-force results on random data with ties and gaps."""

import random
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardloom.operators.components import find_component_roots
from cardloom.operators.joins import lookup_join
from cardloom.operators.periods import merge_periods
from cardloom.operators.picking import first_per_key, last_per_key
from cardloom.operators.sequence import (
    last_n_per_key,
    with_running_totals,
    with_next,
    with_previous,
    with_row_numbers,
)
from cardloom.operators.similarity import fuzzy_self_join
from cardloom.operators.temporal_joins import VersionIndex, intersect_periods
from tests.support import assert_same_rows, at, make_dataframe, values

_PERIOD_SCHEMA = {
    "key": "string",
    "label": "bigint",
    "start_date": "timestamp_ntz",
    "end_date": "timestamp_ntz",
}


@pytest.fixture(scope="module")
def sequence(spark):
    """Return skewed data in which each bucket of 10 positions has zero to about a dozen rows."""
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot"] * 6 + ["warm", "warm", None]), rng.randrange(300), number)
        for number in range(300)
    ]
    schema = {"key": "string", "position": "bigint", "number": "bigint"}
    return make_dataframe(spark, schema, [*rows, ("lone", 5, 300)])


def flatten_neighbours(df, *neighbour_columns):
    return df.selectExpr(
        "number", *(f"{name}.number as {name}" for name in neighbour_columns)
    )


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_bucketed_lag_matches_native_window(sequence, depth):
    order_by = ["position", "number"]
    window = Window.partitionBy("key").orderBy(*order_by)
    lags = {
        f"prev{n}": F.lag(F.struct("number"), n).over(window)
        for n in range(1, depth + 1)
    }
    actual_df = with_previous(sequence, ["key"], order_by, ["number"], depth)
    assert_same_rows(
        flatten_neighbours(actual_df, *lags),
        flatten_neighbours(sequence.withColumns(lags), *lags),
    )
    last_rows_df = sequence.withColumn(
        "later", F.lead("number", depth).over(window)
    ).filter("later is null")
    assert_same_rows(
        last_n_per_key(sequence, ["key"], order_by, depth), last_rows_df.drop("later")
    )


def test_bucketed_lead_matches_native_window(sequence):
    timestamp_expr = "timestamp_ntz'2024-03-01' + make_dt_interval(0, 0, 0, position * 30 + number / 1000)"
    df = sequence.withColumn("moment", F.expr(timestamp_expr))
    expected = F.lead(F.struct("number")).over(
        Window.partitionBy("key").orderBy("moment")
    )
    actual_df = with_next(df, ["key"], "moment", ["number"])
    assert_same_rows(
        flatten_neighbours(actual_df, "next"),
        flatten_neighbours(df.withColumn("next", expected), "next"),
    )


def test_bucketed_running_totals_match_native_window(sequence):
    order_by = ["position", "number"]
    expected = F.sum("number").over(Window.partitionBy("key").orderBy(*order_by))
    actual_df = with_running_totals(
        sequence, ["key"], order_by, F.expr("position div 10"), n=F.col("number")
    )
    assert_same_rows(actual_df, sequence.withColumn("n", expected))


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(500).selectExpr(
        "if(id % 2 = 0, 0, id % 7) as key", "-id * id as step"
    )
    expected = F.row_number().over(Window.partitionBy("key").orderBy("step"))
    assert_same_rows(
        with_row_numbers(df, ["key"], ["step"], "n"), df.withColumn("n", expected)
    )


def test_first_and_last_per_key_return_whole_rows_and_sort_nulls_first(spark):
    schema = {"key": "string", "rank": "bigint", "note": "string"}
    df = make_dataframe(
        spark, schema, [("a", 2, "x"), ("a", None, "z"), ("a", 2, None), (None, 1, "y")]
    )
    first_df = first_per_key(df, ["key"], ["rank"])
    assert values(first_df, *schema) == [(None, 1, "y"), ("a", None, "z")]
    last_df = last_per_key(df, ["key"], ["rank"], size=F.count("*"))
    assert values(last_df, *schema, "size") == [(None, 1, "y", 1), ("a", 2, "x", 3)]


@pytest.mark.parametrize(
    ("how", "kept"),
    [("left", [None, "", "a"]), ("inner", [""]), ("semi", [""]), ("anti", [None, "a"])],
)
def test_null_join_key_matches_neither_null_nor_empty_string(spark, how, kept):
    df = make_dataframe(spark, {"key": "string"}, [(None,), ("",), ("a",)])
    lookup_df = make_dataframe(spark, {"key": "string"}, [(None,), (None,), ("",)])
    assert values(lookup_join(df, lookup_df, "key", how), "key") == kept


def generate_random_periods(rng, count):
    """Generate random periods lasting from microseconds to centuries, some of them open-ended."""
    timestamps = [at("02-01") + timedelta(microseconds=offset) for offset in range(8)]
    timestamps += [at("02-01") + timedelta(hours=rng.randrange(500)) for _ in range(25)]
    timestamps += [at("02-01").replace(year=year) for year in (1900, 9000)]
    bounds = [sorted(rng.sample(sorted(set(timestamps)), 2)) for _ in range(count)]
    return [
        (
            rng.choice(["hot"] * 8 + ["cold"]),
            label,
            start,
            rng.choice([end] * 9 + [None]),
        )
        for label, (start, end) in enumerate(bounds)
    ]


def period_contains(period, timestamp):
    return period[2] <= timestamp and (period[3] is None or timestamp < period[3])


@pytest.mark.parametrize("capacity", [8, 1000])
def test_as_of_lookup_returns_latest_valid_version_for_any_bucket_capacity(
    spark, capacity
):
    periods = generate_random_periods(random.Random(5), 120)
    bounds = {bound for period in periods for bound in period[2:] if bound}
    probes = [
        (key, bound + timedelta(microseconds=offset))
        for key in ("hot", "cold", "unknown", None)
        for bound in bounds
        for offset in (-1, 0)
    ]
    schema = {"key": "string", "moment": "timestamp_ntz"}

    def get_expected_label(key, timestamp):
        valid_versions = [
            (p[2], p[1])
            for p in periods
            if p[0] == key and timestamp and period_contains(p, timestamp)
        ]
        return max(valid_versions, default=(None, None))[1]

    probes.append(("hot", None))
    index = VersionIndex(
        make_dataframe(spark, _PERIOD_SCHEMA, periods), "key", ["label"], capacity
    )
    expected_df = make_dataframe(
        spark,
        schema | {"label": "bigint"},
        [(*p, get_expected_label(*p)) for p in probes],
    )
    assert_same_rows(
        index.add_to(make_dataframe(spark, schema, probes), "moment"), expected_df
    )


@pytest.mark.parametrize("capacity", [8, 1000])
def test_intersect_periods_returns_each_overlapping_pair_once(spark, capacity):
    rng = random.Random(7)
    left = generate_random_periods(rng, 50)
    right = generate_random_periods(rng, 50)
    expected = sorted(
        (a[1], b[1], max(a[2], b[2]), min(filter(None, (a[3], b[3])), default=None))
        for a in left
        for b in right
        if a[0] == b[0] and (period_contains(a, b[2]) or period_contains(b, a[2]))
    )
    right_df = make_dataframe(spark, _PERIOD_SCHEMA, right).withColumnRenamed(
        "label", "other"
    )
    overlaps_df = intersect_periods(
        make_dataframe(spark, _PERIOD_SCHEMA, left), right_df, "key", capacity
    )
    assert values(overlaps_df, "label", "other", "start_date", "end_date") == expected


def test_merge_periods_combines_adjacent_and_nested_periods_but_preserves_gaps(spark):
    day_ranges = [(1, 9), (2, 3), (2, 3), (9, 10), (11, 12), (20, None), (21, 22)]
    periods = [
        ("a", 0, at(f"02-{start:02}"), end and at(f"02-{end:02}"))
        for start, end in day_ranges
    ]
    merged_df = merge_periods(make_dataframe(spark, _PERIOD_SCHEMA, periods), ["key"])
    assert values(merged_df, "start_date", "end_date", "merged_rows") == [
        (at("02-01"), at("02-10"), 4),
        (at("02-11"), at("02-12"), 1),
        (at("02-20"), None, None),
    ]


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    chain = random.Random(11).sample(range(300), 300)
    edges = list(zip(chain, chain[1:]))
    edges += [(1500, spoke) for spoke in range(1000, 1200)]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2002, 2000), (3000, 3000)]
    roots_df = find_component_roots(
        make_dataframe(spark, {"a": "bigint", "b": "bigint"}, edges)
    )
    nodes = sorted({node for edge in edges for node in edge if node % 1000})
    assert values(roots_df, "node", "root") == [
        (node, node // 1000 * 1000) for node in nodes
    ]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(
                    previous_row[j] + (char_a != char_b),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("pieces", [3, 8])
def test_fuzzy_self_join_returns_each_similar_pair_once(spark, pieces):
    rng = random.Random(13)

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", "a", "ж", "𝔘"])
                + text[index + rng.randrange(2) :]
            )
        return text

    base_names = ["", "aж", "aжaжa", "abcdefgh", "жёлтый 𝔘 котёнок на крыше"]
    rows = [
        (row_id, rng.randrange(2), add_typos(rng.choice(base_names)))
        for row_id in range(250)
    ]
    distances = (
        (a[0], b[0], edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
    )
    df = make_dataframe(
        spark, {"id": "bigint", "block": "bigint", "name": "string"}, rows
    )
    matches_df = fuzzy_self_join(df, "id", "block", "name", pieces, tile=3).selectExpr(
        "least(a.id, b.id) as low", "greatest(a.id, b.id) as high", "distance"
    )
    assert values(matches_df, "low", "high", "distance") == [
        pair for pair in distances if pair[2] <= 2
    ]
