"""Shared fixtures for the Spark session and the input folders."""

import os

import pytest

from kerbside.session import start_session
from tests import small_city
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Every job runs on several inputs; these settings let the runs reuse generated code.
        "spark.sql.codegen.cache.maxEntries": "10000",
        "spark.sql.artifact.isolation.enabled": "false",
        # A large, half-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    with start_session("kerbside tests", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def sample_data():
    """An input folder with about 30,000 realistic trips covering one month."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """An input folder with a few hundred trips covering every kind of data quality issue."""
    return write_inputs(tmp_path_factory.mktemp("odd"), **small_city.tables())


@pytest.fixture(scope="session")
def no_data(tmp_path_factory):
    """An input folder in which every table is empty."""
    return write_inputs(tmp_path_factory.mktemp("empty"), zone_cells=[])


@pytest.fixture(params=["sample_data", "odd_data", "no_data"])
def any_data(request):
    """Parametrize a test over the three input folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a session setting for the duration of the test."""
    original_values = {}

    def set_for_test(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_for_test
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
