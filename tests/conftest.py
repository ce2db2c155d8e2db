"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reeltally import Store
from reeltally.plans import skew
from tests.datasets import generate_messy_rows, make_worked_example, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving time, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.maxMetadataStringLength", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample() -> Path:
    """Return a realistic dataset of about 4,000 users."""
    return _get_sample_data_dir() / "sf0.01"


@pytest.fixture(scope="session")
def large_sample() -> Path:
    """Return a realistic dataset of about 40,000 users, enough to test estimates and predictions."""
    return _get_sample_data_dir() / "sf0.1"


@pytest.fixture(scope="session")
def example(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("example"), **make_worked_example())


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_rows())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths by disabling auto-broadcast and lowering the hot key threshold."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 40)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
