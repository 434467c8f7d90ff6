"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from quotelake.runtime import SESSION_SETTINGS
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local session with partition coalescing disabled and 4 buckets per layer, so small tables span partitions.

    Failed tasks are retried once. The time zone is deliberately unusual because no result should depend on it.
    """
    session = (
        SparkSession.builder.master("local[4, 2]")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.quotelake.buckets", "4")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> str:
    """Root directory containing the sample data at three scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small tables covering every data quality issue the jobs must handle."""
    return awkward_data.write(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory in which every input table is empty."""
    return awkward_data.write(tmp_path_factory.mktemp("empty"), {})
