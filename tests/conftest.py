"""Shared fixtures for the Spark session and the test data exports."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerline import Namespace
from ledgerline.runtime import SESSION_SETTINGS
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_DATA_CONFIG, settings, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone with DST. Results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/Kyiv")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def namespace(spark):
    return Namespace.scratch(spark)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_export(data_folder):
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def medium_export(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def large_export(data_folder):
    return str(data_folder / "sf0.1")


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=0)
    )


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))
