"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from showtide.session import build_session
from showtide.sources.stages import Workspace
from tests.support import made_up


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        help="check the analyses on this folder of TEST_DATA_DIR, not on the made-up tables",
    )
    parser.addoption(
        "--slow", action="store_true", help="also run the tests that train at full size"
    )


def pytest_runtest_setup(item: pytest.Item) -> None:
    if item.get_closest_marker("slow") and not item.config.getoption("--slow"):
        pytest.skip("takes minutes; pass --slow to run it")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Use a DST time zone to expose time zone dependence, and C1-only JIT compilation to speed up short jobs."""
    settings = {
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def separate_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that tests exercise partition boundaries."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def rows_per_batch(spark: SparkSession) -> Iterator[int]:
    """Set a small Arrow batch size so that tests exercise batch boundaries."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, 7)
    yield 7
    spark.conf.unset(config_key)


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def made_up_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])
