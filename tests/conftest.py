"""Shared fixtures for the Spark session and sample data."""

import os

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import write_table
from windrow.session import build_session
from windrow.sources.catalog import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to catch jobs that depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles stay partitioned like large ones."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
