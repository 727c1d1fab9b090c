"""Check query plans for the optimizations that keep jobs efficient on large, skewed data."""

import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardloom.catalog import get_all_queries
from cardloom.operators.dimensions import apply_extract, apply_images, get_latest_images
from cardloom.operators.joins import lookup_join
from cardloom.operators.sequence import (
    last_n_per_key,
    with_running_totals,
    with_previous,
)
from cardloom.plans.fraud.feed_report import report_on_load
from cardloom.plans.fraud.rules import DEFAULT_RULES
from cardloom.plans.loading import facts
from cardloom.plans.loading.facts import find_new_transactions
from cardloom.plans.loading.sql import DAILY_LOAD_REPORT_SQL
from cardloom.plans.star import get_client_transactions
from cardloom.plans.traffic.sql import TURNOVER_ROLLUP_SQL
from cardloom.schema import CLIENTS, RECEIVED
from cardloom.sources.extracts import read_archive
from cardloom.sources.scratch import materialize
from cardloom.sources.tables import IdRange, read_parquet
from cardloom.sources.warehouse import Warehouse, open_tables
from tests.support import (
    make_archive_rows,
    assert_same_rows,
    delivery,
    make_fact,
    make_dataframe,
    run_sql,
    make_star_tables,
    write_tables,
)

ROW_COUNT = 90_000


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Return a session that plans queries on small tables as a cluster would on large ones."""
    session = spark.newSession()
    for name, value in {
        "shuffle.partitions": "32",
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "16k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.fixture(scope="module")
def skewed(cluster_like):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    df = cluster_like.range(0, ROW_COUNT, numPartitions=16)
    return df.selectExpr("if(id % 3 = 0, 0, id % 5000) as key", "id as position")


def get_max_partition_fraction(df):
    partition_ids = [
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    assert len(partition_ids) == ROW_COUNT
    return max(Counter(partition_ids).values()) / ROW_COUNT


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_large_shuffle_row_counts(df):
    """Return the row count of each shuffle that writes at least half as many rows as `df` has."""

    def iter_shuffle_row_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_row_counts(node.plan())
        for index in range(node.children().size()):
            yield from iter_shuffle_row_counts(node.children().apply(index))

    row_count = len(df.collect())
    plan = df._jdf.queryExecution().executedPlan().executedPlan()
    return [count for count in iter_shuffle_row_counts(plan) if count >= row_count / 2]


def test_sequence_rules_spread_hot_key_across_partitions(skewed):
    lagged_df = with_previous(skewed, ["key"], ["position"], ["position"], depth=2)
    assert get_max_partition_fraction(lagged_df) < 0.08


@pytest.mark.parametrize("hot_second", ["position", "45000"])
def test_hot_key_is_spread_across_partitions_even_with_identical_timestamps(
    skewed, hot_second
):
    interval_expr = f"make_dt_interval(0, 0, 0, if(key = 0, {hot_second}, position))"
    df = skewed.selectExpr(
        "*", f"timestamp_ntz'2024-03-01' + {interval_expr} as moment"
    )
    order_by = ["moment", "position"]
    lagged_df = with_previous(df, ["key"], order_by, ["position"], depth=2)
    actual_df = lagged_df.selectExpr(*df.columns, "prev2.position as earlier")
    assert get_max_partition_fraction(actual_df) < 0.08
    expected = F.lag("position", 2).over(Window.partitionBy("key").orderBy(*order_by))
    assert actual_df.exceptAll(df.withColumn("earlier", expected)).isEmpty()


def test_sequence_rules_shuffle_facts_at_most_four_times(cluster_like, sample, skewed):
    transactions_df = get_client_transactions(open_tables(cluster_like, sample))
    assert len(get_large_shuffle_row_counts(transactions_df)) == 3
    (shuffle_row_count,) = get_large_shuffle_row_counts(
        with_previous(skewed, ["key"], ["position"], ["position"], depth=2)
    )
    assert shuffle_row_count < 1.05 * ROW_COUNT


def test_running_totals_spread_hot_key_across_partitions(skewed):
    bucket = F.expr("position div 200")
    assert (
        get_max_partition_fraction(
            with_running_totals(skewed, ["key"], ["position"], bucket, n=F.lit(1))
        )
        < 0.08
    )


def test_lookup_join_splits_hot_key_when_joining_table_to_its_aggregate(skewed):
    key_counts_df = skewed.groupBy("key").count()
    assert get_max_partition_fraction(skewed.join(key_counts_df, "key")) > 0.3
    assert get_max_partition_fraction(lookup_join(skewed, key_counts_df, "key")) < 0.08


def test_last_n_per_key_applies_partial_limit_before_shuffle(skewed, capsys):
    plan = get_query_plan(last_n_per_key(skewed, ["key"], ["position"], 2), capsys)
    assert "row_number(), 2, Partial" in plan


def test_single_extract_upsert_shuffles_each_side_at_most_once(spark, capsys):
    initial_rows = [delivery(n, "03-01 09:00", client=f"C{n}") for n in range(4)]
    incremental_rows = [
        delivery(5, "03-02 09:00", client="C1"),
        delivery(6, "03-02 09:00", client="C2", patronymic="Пробовна"),
        delivery(7, "03-02 10:00", client="C3", phone="+0003"),
        delivery(8, "03-02 09:00", client="C3", phone="+0002"),
        delivery(9, "03-02 09:00", client="C9"),
    ]
    current_df = read_parquet(spark, CLIENTS.tracked, [])
    for day, rows in {
        "03-01": initial_rows,
        "03-02": incremental_rows,
        "03-03": initial_rows[:3],
    }.items():
        extract_df = make_dataframe(
            spark, RECEIVED.columns, make_archive_rows({day: rows})
        )
        versions_df = apply_extract(current_df, extract_df, CLIENTS)
        plan = get_query_plan(versions_df, capsys)
        assert plan.count(") Exchange") <= 2 and "Window" not in plan
        actual_and_expected = versions_df, apply_images(
            current_df, get_latest_images(extract_df, CLIENTS), CLIENTS
        )
        assert_same_rows(
            *(df.selectExpr("* except (seen)", "seen.*") for df in actual_and_expected)
        )
        current_df = materialize(
            versions_df.filter("end_date is null").select(current_df.columns), "clients"
        )


@pytest.mark.parametrize(("most_ids", "stay_in_place"), [(2, True), (1, False)])
def test_rows_with_new_ids_are_not_rewritten(
    warehouse, monkeypatch, most_ids, stay_in_place
):
    def make_extract(ids):
        rows = [
            delivery(n, "03-01 09:00", amount=float(index))
            for index, n in enumerate(ids)
        ]
        return make_dataframe(
            warehouse.spark, RECEIVED.columns, make_archive_rows({"03-01": rows})
        )

    monkeypatch.setattr(facts, "FEW_ROWS", 0)
    monkeypatch.setattr(facts, "MOST_BROADCAST_IDS", most_ids)
    facts.append_new_facts(warehouse, make_extract([2, 4]))
    staged_df = materialize(make_extract([1, 2, 3, 3, 5]), "staged")
    with warehouse.transaction("load") as txn:
        new_df = facts.materialize_new_transactions(txn, staged_df, IdRange(1, 5), 5)
        assert new_df.count() == 3
        assert_same_rows(new_df, find_new_transactions(staged_df, txn.base))
        assert (set(staged_df.inputFiles()) < set(new_df.inputFiles())) == stay_in_place


def test_daily_report_matches_reference_sql_when_reusing_staged_files(
    spark, odd, monkeypatch
):
    monkeypatch.setattr(facts, "FEW_ROWS", 0)
    report_df = get_all_queries()["daily_load_report"](spark, odd)
    assert_same_rows(report_df, run_sql(odd, DAILY_LOAD_REPORT_SQL))


def test_report_shuffles_contacts_only_for_flagged_clients(
    cluster_like, tmp_path, monkeypatch
):
    def capture_append(table, report_df):
        shuffle_row_counts.extend(get_large_shuffle_row_counts(report_df))
        report_rows.extend(report_df.select("fraud_type", "phone").collect())

    rows = [delivery(n, "03-01 09:00", client=f"C{n}") for n in range(200)]
    rows.append(delivery(200, "03-01 09:30", client="C7", city="Elsewhere"))
    rows.append(delivery(201, "03-01 20:00", client="C7", phone="+0007"))
    loaded_df = make_dataframe(
        cluster_like, RECEIVED.columns, make_archive_rows({"03-01": rows})
    )
    shuffle_row_counts, report_rows = [], []
    with Warehouse(cluster_like, str(tmp_path)).transaction("load") as txn:
        monkeypatch.setattr(txn, "append", capture_append)
        report_on_load(txn, loaded_df, None, DEFAULT_RULES)
    assert report_rows == [("city_hop", "+0007")]
    assert max(shuffle_row_counts) <= 3


def test_rollup_subtotals_do_not_inflate_shuffle_size(cluster_like, tmp_path):
    rows = [
        make_fact(
            n, f"03-0{1 + n % 7 % 2} 09:00", card_num=str(n // 4), terminal=f"T{n % 3}"
        )
        | {"oper_type": "PAYMENT" if n % 5 else None}
        for n in range(1, 400)
    ]
    location = write_tables(tmp_path, **make_star_tables(rows))
    rollup_df = get_all_queries()["turnover_rollup"](cluster_like, location)
    assert max(get_large_shuffle_row_counts(rollup_df)) <= len(rows)
    assert_same_rows(rollup_df, run_sql(location, TURNOVER_ROLLUP_SQL))


def test_load_pushes_down_id_range_and_prunes_fact_columns(spark, sample, capsys):
    tables = open_tables(spark, sample)
    plan = get_query_plan(find_new_transactions(read_archive(tables), tables), capsys)
    assert "GreaterThanOrEqual(trans_id," in plan
    assert "ReadSchema: struct<trans_id:string>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "card_ownership_periods",
        "client_activity_profile",
        "client_fuzzy_duplicates",
        "fraud_cases",
        "fraud_report_as_of",
        "rule_backtest",
        "spend_after_phone_change",
    ],
)
def test_queries_use_equi_joins_without_forced_table_broadcasts(
    cluster_like, sample, capsys, name
):
    plan = get_query_plan(get_all_queries()[name](cluster_like, sample), capsys)
    assert not re.search("NestedLoop|CartesianProduct|EvalPython", plan)
    # Hot-key split points are safe to broadcast: there are only a few per task at any data volume.
    assert all(
        "_cuts" in broadcast_input
        for broadcast_input in re.findall(r"\) BroadcastExchange\n(.*)", plan)
    )
