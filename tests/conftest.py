"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from hiremill.operators import joins
from hiremill.session import build_session, session_setting
from hiremill.warehouse.store import Warehouse
from tests.made_up import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with DST to check that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable automatic broadcast joins and force the code paths for large, skewed tables."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 3)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def little_is_small(spark):
    """Lower the broadcast threshold so that tables with more than a few rows count as large."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10000"):
        yield
