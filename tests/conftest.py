"""Shared fixtures: a local Spark session and the data directories for query tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tablelearn.session import SHARED_FOLDER_KEY, start_session
from tests.support.limits import limits
from tests.support.odd_tables import write_empty_tables, write_edge_case_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption("--tables", help="a folder of tables to use in place of sf0.01")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with daylight saving, which must not affect results."""
    conf = {
        SHARED_FOLDER_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = start_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def usual_tables(request: pytest.FixtureRequest) -> str:
    override_dir = request.config.getoption("--tables", None)
    return override_dir or str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(small_tables, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(small_tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["usual", "odd"])
def job_tables(request: pytest.FixtureRequest) -> str:
    """Return standard or edge-case tables with default limits, for jobs that fit many models."""
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(params=["usual", "odd"])
def tables(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Yield standard tables, or edge-case tables with limits lowered to trigger skew handling."""
    overrides = (
        {"group_rows": 300, "block_rows": 1_500} if request.param == "odd" else {}
    )
    with limits(spark, **overrides):
        yield request.getfixturevalue(f"{request.param}_tables")
