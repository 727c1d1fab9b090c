"""Tests that warehouse commits are atomic and never overwrite existing data."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cardloom.plans.loading.upkeep import find_unreferenced_folders
from cardloom.schema import Table
from cardloom.sources.scratch import materialize, get_shared_folder
from cardloom.sources.warehouse import Warehouse, open_tables
from tests.support import at, make_dataframe, values

TABLE_ONE = Table("one", {"id": "bigint"})
TABLE_TWO = Table("two", {"id": "bigint"})


def to_local_path(location):
    return Path(location.removeprefix("file:"))


def test_commit_is_atomic_and_retains_previous_versions(spark, warehouse):
    with warehouse.transaction("first") as txn:
        txn.append(TABLE_ONE, spark.range(2))
    with warehouse.transaction("second") as txn:
        txn.replace(TABLE_ONE, spark.range(5, 6)).result()
        txn.append(TABLE_TWO, txn.read(TABLE_ONE)).result()
        reader = Warehouse(spark, warehouse.location)
        assert (
            values(reader.read(TABLE_ONE), "id"),
            reader.read(TABLE_TWO).count(),
        ) == ([0, 1], 0)
    assert (
        values(reader.read(TABLE_ONE), "id"),
        values(reader.read(TABLE_TWO), "id"),
    ) == ([5], [0, 1])
    assert values(reader.snapshot(1).read(TABLE_ONE), "id") == [0, 1]
    assert values(reader.history(), "run", "table_name", "rows") == [
        ("first", "one", 2),
        ("second", "one", 1),
        ("second", "two", 2),
    ]


def test_failed_write_aborts_transaction(spark, warehouse):
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("bigint").alias("id")
    )
    with pytest.raises(PySparkException, match="disk full"), warehouse.transaction(
        "run"
    ) as txn:
        txn.append(TABLE_ONE, spark.range(2))
        txn.append(TABLE_TWO, failing_df)
    assert Warehouse(spark, warehouse.location).snapshot().version == 0


def test_task_retries_do_not_duplicate_or_double_count_rows(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the executor")

    df = spark.range(0, 50_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, TABLE_ONE.ddl
    )
    with warehouse.transaction("run") as txn:
        txn.append(TABLE_ONE, df)
    assert (
        warehouse.snapshot().row_count(TABLE_ONE)
        == warehouse.read(TABLE_ONE).count()
        == 50_000
    )


def test_append_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(ValueError, match="id bigint"), warehouse.transaction(
        "run"
    ) as txn:
        txn.append(TABLE_ONE, spark.range(1).selectExpr("string(id) as id"))


def test_concurrent_write_fails_without_overwriting_earlier_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction("slow") as slow_txn:
        slow_txn.append(TABLE_ONE, spark.range(1))
        with Warehouse(spark, warehouse.location).transaction("fast") as fast_txn:
            fast_txn.append(TABLE_ONE, spark.range(7, 8))
    assert values(warehouse.read(TABLE_ONE), "id") == [7]


def test_distribute_routes_rows_to_all_matching_tables(spark, warehouse):
    with warehouse.transaction("run") as txn:
        result = txn.distribute(
            spark.range(7), {TABLE_ONE: "id % 2 = 0", TABLE_TWO: "id % 3 = 0"}
        ).result()
    assert (
        values(result.rows, "id")
        == values(warehouse.read(TABLE_ONE), "id")
        == [0, 2, 4, 6]
    )
    assert values(warehouse.read(TABLE_TWO), "id") == [0, 3, 6]
    assert warehouse.snapshot().row_count(TABLE_TWO) == 3


def test_replacing_day_partition_preserves_other_partitions(spark, warehouse):
    daily_table = Table("daily", {"business_day": "date", "id": "bigint"})
    first_day = at("03-01").date()
    second_day = at("03-02").date()
    for rows in ([(first_day, 1), (second_day, 2)], [(second_day, 3)]):
        with warehouse.transaction("run") as txn:
            days = [day for day, _ in rows]
            txn.append_by_day(
                daily_table,
                make_dataframe(spark, daily_table.columns, rows),
                "business_day",
                days,
            )
    assert values(warehouse.read(daily_table), "id") == [1, 3]
    assert values(warehouse.snapshot().read_days(daily_table, [first_day]), "id") == [1]
    assert (
        len(
            {*warehouse.snapshot(1).paths(daily_table)}
            & {*warehouse.snapshot(2).paths(daily_table)}
        )
        == 1
    )


def test_copy_without_unreferenced_folders_is_complete(spark, warehouse, tmp_path):
    for start in range(3):
        with warehouse.transaction("run") as txn:
            txn.drop(TABLE_ONE)
            txn.distribute(
                spark.range(start, start + 2), {TABLE_ONE: "true", TABLE_TWO: "id = 0"}
            )
    with warehouse.transaction("in progress") as txn:
        txn.append(TABLE_TWO, spark.range(9, 10)).result()
        unreferenced_paths = [
            to_local_path(path)
            for path in find_unreferenced_folders(warehouse, versions_kept=1)
        ]
    assert [path.name.partition("-")[0] for path in unreferenced_paths] == [
        "target=one",
        "2",
    ]

    def ignore_unreferenced(folder, names):
        return [name for name in names if Path(folder, name) in unreferenced_paths]

    copy_path = shutil.copytree(
        to_local_path(warehouse.location), tmp_path / "copy", ignore=ignore_unreferenced
    )
    tables = open_tables(spark, str(copy_path))
    assert all(str(copy_path) in path for path in tables.paths(TABLE_TWO))
    assert (
        values(tables.read(TABLE_ONE), "id"),
        values(tables.read(TABLE_TWO), "id"),
    ) == ([2, 3], [0, 9])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
