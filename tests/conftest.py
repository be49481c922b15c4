"""Shared fixtures for the Spark session and input datasets."""

import os
from pathlib import Path

import pytest

from duebook.session import build_session
from tests.awkward import write_edge_case_tables
from tests.books import write_input_tables
from tests.settings import CLUSTER_LIKE_CONF, override_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def cluster_like(spark):
    """Yield the session, configured to exercise the code paths used for large datasets."""
    with override_conf(spark, CLUSTER_LIKE_CONF):
        yield spark


@pytest.fixture(scope="session")
def test_data():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_book(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def large_book(test_data):
    return str(test_data / "sf0.1")


@pytest.fixture(scope="session")
def awkward_book(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def book(tmp_path_factory):
    """Return a factory that writes rows to a new input directory; unspecified tables are empty."""
    return lambda **tables: write_input_tables(
        tmp_path_factory.mktemp("book"), **tables
    )


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
