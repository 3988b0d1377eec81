"""Shared pytest fixtures for the Spark session and the test fleets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from fleetwarden.session import build_session
from tests.awkward_fleet import generate_edge_case_tables
from tests.support import CLUSTER_LIKE_CONF, settings, write_fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs gain nothing from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample fleet of about 300 domains."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small fleet of edge cases and return its path."""
    return write_fleet(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def like_a_cluster(spark) -> Iterator[None]:
    """Run a test with the query plans Spark would choose for large datasets."""
    with settings(spark, CLUSTER_LIKE_CONF):
        yield
