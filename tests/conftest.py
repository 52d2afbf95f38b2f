"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from propensa.session import build_session
from tests import rough_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory) -> str:
    """Directory of the small tables with many more ties, non-finite values and malformed strings."""
    return rough_tables.write_dirty_tables(small_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    """Directory with an empty copy of every table."""
    return rough_tables.write_empty_tables(small_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span partitions, as they do at scale."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


def _data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))
