"""Shared fixtures for the Spark session, data directories and a trained forecaster."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfcast.plans.inputs import TrainingArtifacts, train_and_save_forecaster
from shelfcast.session import MAX_BROADCAST_BYTES, MAX_QUANTILE_VALUES, get_session
from tests.awkward_shop import write_edge_case_dataset
from tests.building import session_settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Return the path to the supplied sf0.01 dataset, which has over 100 forecastable SKUs."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Generate a small edge-case dataset and return its directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def trained(spark, shop_dir) -> TrainingArtifacts:
    return train_and_save_forecaster(spark, shop_dir)


@pytest.fixture(scope="module")
def ahead(spark) -> Iterator[ThreadPoolExecutor]:
    """Yield a thread pool to prefetch a module's queries, as one small query leaves most cores idle."""
    pool = ThreadPoolExecutor(max_workers=4)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def beyond_limits(spark) -> Iterator[None]:
    """Force every operator to use its execution plan for very large inputs."""
    limits = {
        MAX_BROADCAST_BYTES: "0",
        MAX_QUANTILE_VALUES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, limits):
        yield


@pytest.fixture(params=["within_limits", "beyond_limits"])
def either_plan(request) -> None:
    if request.param == "beyond_limits":
        request.getfixturevalue("beyond_limits")
