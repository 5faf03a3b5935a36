"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from mainstreet.session import build_session
from mainstreet.sources.store import Store
from tests import awkward
from tests.support import HOT_KEY_SETTINGS, session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # The suite runs thousands of tiny jobs; small buffers and a short UI history speed them up.
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-Xms3g -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to catch unintended shifts in wall-clock timestamps.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample tables", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def hot_key_paths(spark):
    """Force small tables to use the skew-handling query plans intended for large ones."""
    with session_settings(spark, HOT_KEY_SETTINGS):
        yield
