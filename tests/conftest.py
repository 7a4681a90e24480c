"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from starsift.session import build_session
from starsift.workspace import scratch_scope
from tests.support import limits, odd_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("starsift tests", settings)
    with scratch_scope(session):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of generated tables that are large enough to measure accuracy."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small tables with nulls, duplicates and edge-case IDs, and return their directory."""
    return odd_tables.write(odd_tables.build_tables(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["usual limits", "tiny limits"])
def any_limits(request):
    """Run a test with default limits, then with limits that treat every key as hot and every group as oversized."""
    with limits.tiny(request.param == "tiny limits"):
        yield


@pytest.fixture(scope="session")
def unmerged_spark(spark):
    """Return a session with partition coalescing and automatic broadcast joins disabled, to simulate large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
