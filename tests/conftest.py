"""Shared pytest fixtures for the Spark session and test data folders."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from corpus_stats.session import SESSION_SETTINGS
from tests import odd_tables

# A Turkish locale lowercases "I" differently. The other flags tune the JVM for many short jobs.
JVM_OPTIONS = (
    "-Duser.language=tr -Duser.country=TR "
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session configured to expose results that depend on the time zone or locale.

    Workers exclude the current folder from ``sys.path``, so task code importing the package fails.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.driver.memory", "4g")
        .config("spark.executorEnv.PYTHONSAFEPATH", "1")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to exercise the code path for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[None]:
    """Run a test with ANSI mode (Spark's built-in overflow checks) enabled and disabled."""
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest generated dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data folder of edge cases: nulls, duplicates, ties and extreme values."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.ROWS_BY_TABLE)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data folder of empty tables."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run a test against each data folder, disabling broadcast joins for the edge-case data."""
    if request.param == "odd_dir":
        request.getfixturevalue("without_broadcasts")
    return request.getfixturevalue(request.param)
