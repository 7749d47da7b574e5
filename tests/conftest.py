"""Fixtures for Spark sessions, test data, and end-to-end job runs that start early and are shared between tests."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetledger.scale.hot_keys import GROUP_ROWS_SETTING
from fleetledger.session import open_session
from tests.runs import Run, Runner

# Query planning dominates on tiny tables, so run several jobs concurrently and disable the JVM's slower C2 compiler.
CONCURRENT_RUNS = 7
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    # Lets sessions and streaming queries share compiled classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.log.level": "ERROR",
    # Use a time zone with daylight saving time; results must not depend on it.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return open_session("local[*]", TEST_SETTINGS)


@pytest.fixture(scope="session")
def slicing_spark(spark: SparkSession) -> SparkSession:
    """Return a session with a hot-key threshold of 12 rows, so small tables exercise the skew-handling code paths."""
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "12")
    return session


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_spark(
    request: pytest.FixtureRequest, spark: SparkSession, slicing_spark: SparkSession
) -> SparkSession:
    return spark if request.param == "whole keys" else slicing_spark


@pytest.fixture(scope="session")
def data_folder() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_folder: Path) -> str:
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session", autouse=True)
def started_runs(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Start every run that a selected test requests through :func:`tests.runs.parametrize_runs`."""
    requested_runs = dict.fromkeys(
        filter(None, map(_get_run_param, request.session.items))
    )
    if not requested_runs:
        yield {}
        return
    tmp_dir = request.getfixturevalue("tmp_path_factory").mktemp("runs")
    runner = Runner(
        *map(request.getfixturevalue, ("spark", "slicing_spark", "data_folder")),
        tmp_dir
    )
    pool = ThreadPoolExecutor(CONCURRENT_RUNS)
    with runner.watching():
        longest_first = sorted(requested_runs, key=lambda case: case[1] != "steady")
        yield {case: pool.submit(runner.run, *case) for case in longest_first}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(
    request: pytest.FixtureRequest, started_runs: dict[tuple[str, str], Future]
) -> Run:
    return started_runs[request.param].result()


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Order tests that block on a background run last, so other tests execute while the runs are in progress."""
    items.sort(key=lambda item: _get_run_param(item) is not None)


def _get_run_param(item: pytest.Item) -> tuple[str, str] | None:
    return item.callspec.params.get("run") if hasattr(item, "callspec") else None
