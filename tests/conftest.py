"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hotleg.session import build_session, session_settings
from tests.odd_fleet import write_edge_case_fleet
from tests.support import LARGE_SCALE_SETTINGS


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session whose time zone has DST and a half-hour offset; neither may affect results."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("hotleg-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample tables (about 20,000 readings)."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables, skewed so that one reactor has over a third of the rows."""
    data_dir = tmp_path_factory.mktemp("odd-fleet")
    write_edge_case_fleet(data_dir)
    return str(data_dir)


@pytest.fixture
def large_scale_plans(spark: SparkSession) -> Iterator[None]:
    """Force the operators to use their query plans for large inputs."""
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield
