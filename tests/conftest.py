"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from marketlake import clock
from marketlake.session import build_session
from tests.awkward import EdgeCaseGenerator
from tests.landing import Landing, utc


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session", autouse=True)
def sample_time() -> None:
    """Freeze the clock at the snapshot time of the sample data."""
    clock.freeze_time(utc("2024-03-16"))


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    return build_session(spark_conf)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    landing_zone = Landing(spark, tmp_path_factory.mktemp("awkward"))
    EdgeCaseGenerator(seed=1).land(landing_zone)
    return landing_zone.data_dir


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return Landing(spark, tmp_path_factory.mktemp("empty")).data_dir


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, tmp_path)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that sets a Spark config option for the duration of the test."""
    changed_keys = []

    def set_conf(key: str, value: str) -> None:
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_tasks(configure) -> None:
    """Disable automatic broadcast joins and AQE partition coalescing to mimic query plans for large inputs."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
