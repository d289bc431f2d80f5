"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import LARGE_INPUT_CONF, settings

# The tests run thousands of tiny Spark jobs, so compilation and bookkeeping overhead dominate the runtime.
TEST_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local Spark session in a time zone far from UTC to expose time zone dependencies."""
    builder = SparkSession.builder.master("local[*]").config(
        "spark.sql.shuffle.partitions", "8"
    )
    # Make implicit cross joins fail everywhere, including inside a job or upstream of a scratch table.
    builder = builder.config("spark.sql.crossJoin.enabled", "false")
    session = (
        builder.config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config(map=TEST_SPARK_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    """Run a test against both the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
