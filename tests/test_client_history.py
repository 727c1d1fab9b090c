"""Tests for point-in-time snapshots and identity resolution over synthetic client history."""

import pytest

from cardloom.plans.clients.identity import client_identity_groups
from cardloom.plans.history.as_of import warehouse_snapshot_as_of
from tests.support import at, make_star_tables, values, write_tables


@pytest.mark.parametrize(
    ("instant", "phone"),
    [
        ("02-01", "+0 old"),
        ("02-04 23:59:59", "+0 old"),
        ("02-05", None),
        ("02-09", "+0001"),
    ],
)
def test_version_validity_includes_start_and_excludes_end(
    spark, tmp_path, instant, phone
):
    old_version = {
        "client_id": "C1",
        "phone": "+0 old",
        "start_date": at("02-01"),
        "end_date": at("02-05"),
    }
    tables = make_star_tables([], update_dt=at("02-09")) | {
        "dim_clients_history": [old_version]
    }
    snapshot_df = warehouse_snapshot_as_of(
        spark, write_tables(tmp_path, **tables), at(instant)
    )
    assert values(snapshot_df, "client_id", "phone") == [("C1", phone)]


def test_links_clients_only_on_valid_identifiers_of_same_type(spark, tmp_path):
    def make_clients(*rows):
        return [dict(zip(("client_id", "passport_num", "phone"), row)) for row in rows]

    location = write_tables(
        tmp_path,
        dim_clients=make_clients(
            ("a", "1", None),
            ("b", "2", "+0 (7)"),
            ("d", "7", "n/a"),
            ("e", "000", "00"),
        ),
        dim_clients_history=make_clients(
            ("b", "0 1", None), ("c", None, "7"), ("f", "0", "")
        ),
    )
    assert values(
        client_identity_groups(spark, location), "group_id", "group_size"
    ) == [
        *[("a", 3)] * 3,
        *[(client_id, 1) for client_id in "def"],
    ]
