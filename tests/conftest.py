"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from strongroom.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.samples import write_exports
from tests.settings import NO_BROADCAST_CONFIG, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with one task retry and a daylight saving time zone. Results must not depend on the zone."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        # The code cache must hold generated code for thousands of small queries.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
        # Skipping checksum files halves the number of files per write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory of sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of exports with skewed keys, nulls, duplicates and extreme values."""
    return write_exports(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a directory of empty exports."""
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins so the test uses the query plans for large tables."""
    with settings(spark, NO_BROADCAST_CONFIG):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test twice, with the query plans for small tables and for large tables."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
