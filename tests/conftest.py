"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from cardloom.session import create_session_builder
from cardloom.sources.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with task retries and a DST time zone, which must not affect any result."""
    session = (
        create_session_builder("cardloom-tests")
        .master("local[*, 2]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def large_sample(samples):
    """Return the path of a dataset large enough for sketches to become approximate."""
    return os.path.join(samples, "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a new warehouse whose path contains glob and URL special characters."""
    return Warehouse(spark, str(tmp_path / "ware house [50%+]"))


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "in box"
    inbox_dir.mkdir()
    return inbox_dir


@pytest.fixture
def reports(tmp_path):
    return tmp_path / "reports"
