"""Shared fixtures for the Spark session and the input table directories."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_plant
from tests.support import data_dir
from yieldloom.session import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY, build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    options = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        # A time zone with daylight saving exposes any function that shifts wall-clock times.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("yieldloom-tests", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session options, and restore the original values after the test."""
    original_values = {}

    def set_options(options: dict) -> None:
        for key, value in options.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_options
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("odd-plant")
    odd_plant.write_tables(directory)
    return str(directory)


@pytest.fixture(params=["sample", "odd"])
def plant_dir(request, configure) -> str:
    """Return the sample or edge-case table directory. The latter lowers thresholds to force every large-input code path."""
    if request.param == "sample":
        return data_dir("sf0.001")
    configure(
        {
            ROWS_PER_TASK_KEY: 60,
            BROADCAST_BYTES_KEY: 600,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 25,
        }
    )
    return request.getfixturevalue("odd_dir")
