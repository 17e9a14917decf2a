"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from hopgauge.session import build_session
from hopgauge.store import Store
from tests.odd_tables import write_edge_case_tables

# The tests run thousands of jobs on a few rows each, so tune for low per-job overhead.
TEST_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.default.parallelism": "2",
    "spark.broadcast.blockSize": "128k",
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # DST skips 2024-03-10 02:00 in this zone, but that hour is valid in element timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            **TEST_SPARK_CONF,
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(sample_root, tmp_path_factory) -> str:
    """Write the smallest sample tables with edge-case rows added and return their path."""
    return write_edge_case_tables(
        sample_root / "sf0.001", tmp_path_factory.mktemp("tables")
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
