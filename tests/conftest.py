"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from shoptrail.session import build_session
from tests.odd_shop import write_edge_case_shop

JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.shuffle.partitions": "8",
            # Run hot key detection on even the smallest tables so that the tests cover salting.
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1b",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample shop dataset at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    """Write a small edge-case dataset, skewed so that one session has a third of the events."""
    return write_edge_case_shop(tmp_path_factory.mktemp("odd-shop"))
