"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cohortlab.session import build_session
from cohortlab.workspace import CHECKPOINT_DIR, TASK_ROWS, setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path to a dataset of about 2,000 people."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path to a dataset of about 20,000 people, large enough for model evaluation."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def at_scale(spark) -> Iterator[None]:
    """Set the per-task row limit to 1 to force the large-data code paths."""
    with setting(spark, TASK_ROWS, "1"):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    """Run a test twice: with the default row limit and with the `at_scale` fixture."""
    if request.param == "large":
        request.getfixturevalue("at_scale")
