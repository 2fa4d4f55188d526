"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lakeload-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("lakeload-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}/derby")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder of all scales."""
    return _data_root()


@pytest.fixture(scope="session")
def sf_small() -> str:
    """Folder of the smallest scale's tables."""
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    """Folder of the 0.01 scale's tables."""
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture()
def scratch_dir() -> str:
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="lakeload-test-")
