"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import time
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from playtally.scratch import scratch_scope
from playtally.session import build_session
from tests.support import HUGE_INPUT_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Collected timestamps use the process time zone, and the tests specify timestamps in UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "playtally-tests",
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so use an unusual one.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope(session):
        yield session


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the data folder {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return data_folder("sf0.01")


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force small inputs to use the query plans of a large cluster."""
    with settings(spark, HUGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["small", "huge"])
def either_scale(request: pytest.FixtureRequest) -> None:
    """Run a test with both the small-input and the large-input query plans."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
