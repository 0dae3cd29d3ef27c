"""Shared fixtures: a Spark session and the sample tables extended with edge-case rows."""

from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyloom.project import Config
from tallyloom.session import build_session
from tallyloom.sources.local import local_table
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Fail tests on codegen compilation errors instead of silently falling back to slower execution.
        "spark.sql.codegen.fallback": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows and a DDL schema."""
    return partial(local_table, spark)


@pytest.fixture(scope="session")
def data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory with the smallest sample tables plus the edge-case rows from ``odd_tables``."""
    return write_edge_case_tables(tmp_path_factory.mktemp("data"))


@pytest.fixture
def config(data: str, tmp_path) -> Config:
    return Config(data, str(tmp_path / "work"))


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as they would at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
