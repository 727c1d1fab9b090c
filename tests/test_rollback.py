"""Check that a rollback restores the warehouse to its state before later extracts were loaded."""

from cardloom.plans.loading.daily import run_daily
from cardloom.plans.loading.ledger import DELIVERIES
from cardloom.plans.loading.rollback import roll_back
from cardloom.schema import WATERMARK, REPORT, STAR_TABLES
from tests.support import assert_same_rows, at, delivery, values, write_extract


def assert_same_tables(actual, expected):
    for table in (*STAR_TABLES, WATERMARK, REPORT):
        assert_same_rows(actual.read(table), expected.read(table))


def test_rollback_reverts_load_in_one_commit_and_allows_reload(
    warehouse, inbox, reports
):
    changed_attributes = {"phone": "+0002", "city": "South"}
    first_path = write_extract(inbox, "03-01", [delivery(1, "03-01 23:50")])
    second_path = write_extract(
        inbox, "03-02", [delivery(2, "03-02", **changed_attributes)]
    )
    for path in (first_path, second_path):
        run_daily(path, warehouse, str(reports))
    first_snapshot = warehouse.snapshot(1)
    second_snapshot = warehouse.snapshot(2)
    assert second_snapshot.row_count(REPORT) == 1

    reverted_counts = values(roll_back(warehouse, at("03-02")), "dimension", "undone")
    assert reverted_counts == [
        ("accounts", 0),
        ("cards", 0),
        ("clients", 1),
        ("terminals", 1),
    ]
    assert warehouse.snapshot().version == 3
    assert_same_tables(warehouse.snapshot(), first_snapshot)
    assert set(values(roll_back(warehouse, at("03-02")), "undone")) == {0}
    assert_same_tables(warehouse.snapshot(), first_snapshot)
    assert values(warehouse.read(DELIVERIES), "status") == ["loaded", "rolled_back"]

    for path in (first_path, second_path):
        run_daily(path, warehouse, str(reports))
    assert_same_tables(warehouse.snapshot(), second_snapshot)
