"""Shared fixtures. TEST_DATA_DIR names the folder that holds the table sets sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from blotter.sources.store import Store
from tests import samples
from tests.helpers import TableSet

DATASET_BUILDERS = {"awkward": samples.awkward_tables, "empty": dict}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,awkward",
        help="table sets to check whole jobs on: folders in TEST_DATA_DIR, or the built sets awkward and empty",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table_set(tmp_path_factory):
    """Return a function that loads a dataset by name and caches it for the session."""
    datasets = {}

    def load_dataset(name: str) -> TableSet:
        if name not in datasets:
            if name in DATASET_BUILDERS:
                data_dir = samples.write_tables(
                    tmp_path_factory.mktemp(name), DATASET_BUILDERS[name]()
                )
            elif "TEST_DATA_DIR" not in os.environ:
                pytest.exit(
                    "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
                    returncode=4,
                )
            else:
                data_dir = Path(os.environ["TEST_DATA_DIR"]) / name
            datasets[name] = TableSet(str(data_dir))
        return datasets[name]

    return load_dataset


@pytest.fixture
def tables(request, table_set):
    return table_set(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture(scope="session")
def small_city(tmp_path_factory):
    """Return the path to a 16-incident dataset whose expected results are calculated by hand."""
    return str(
        samples.write_tables(tmp_path_factory.mktemp("small_city"), samples.SMALL_CITY)
    )
