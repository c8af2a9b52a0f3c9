"""Shared fixtures for the Spark session and test data folders."""

import os

import pytest

from quayside.session import build_session
from tests import bruteforce, made_up
from tests.support import TABLE_SCHEMAS, read_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # This zone observed DST in the sample years; results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a copy of the smallest sample with edge-case rows appended to every table."""
    smallest_sample_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    edge_cases = made_up.make_edge_case_rows()
    tables = {
        name: read_rows(smallest_sample_dir, name) + edge_cases[name]
        for name in TABLE_SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="session")
def site(odd_dir):
    return bruteforce.ReferencePortal(odd_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
